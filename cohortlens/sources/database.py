"""Partitioned JDBC reads of relational database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.names import column
from cohortlens.sources.tables import filter_by_prefixes

_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC table source. The `driver` class must be on the cluster's classpath.

    `readers` is the maximum number of concurrent connections per table read, and `properties`
    holds additional connection options such as `user`.
    """

    spark: SparkSession
    url: str
    driver: str
    readers: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding views and system tables."""
        connection = self._connect()
        try:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), None, "%", None
            )
            names = []
            while result_set.next():
                if result_set.getString("TABLE_TYPE") in ("TABLE", "BASE TABLE"):
                    names.append(result_set.getString("TABLE_NAME"))
            return sorted(names)
        finally:
            connection.close()

    def schema(self, name: str) -> StructType:
        """Return the table's schema as declared in the database."""
        return self._reader().option("dbtable", name).load().schema

    def read(
        self,
        name: str,
        partition_column: str | None = None,
        prefixes: Mapping[str, str] | None = None,
        bounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read a table using the column types declared in the database.

        With an integer `partition_column`, the read is partitioned over `bounds`, which defaults to
        the column's full range. Rows outside the bounds, and nulls, are still read exactly once.

        Collations differ on case and trailing spaces, so all string comparisons run in Spark. Of
        these, only `prefixes` filters are also pushed down, as no collation drops their matches.
        """
        reader = self._reader().option("dbtable", name)
        if partition_column is not None and self.readers > 1:
            lower_bound, upper_bound = bounds or self._range(name, partition_column)
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                    numPartitions=self.readers,
                )
        df = filter_by_prefixes(reader.load(), prefixes)
        # Concatenating an empty string is a no-op that blocks pushdown of later string filters.
        string_exprs = {
            col_name: F.concat(column(col_name), F.lit(""))
            for col_name, data_type in df.dtypes
            if data_type == "string"
        }
        return filter_by_prefixes(df.withColumns(string_exprs), prefixes)

    def _range(self, name: str, partition_column: str) -> tuple[int | None, int | None]:
        quoted_col = self._dialect().quoteIdentifier(partition_column)
        query = f"SELECT min({quoted_col}) AS low_end, max({quoted_col}) AS high_end FROM {name}"
        return tuple(self._reader().option("query", query).load().first())

    def _reader(self) -> DataFrameReader:
        options = {"url": self.url, "driver": self.driver, "fetchsize": _FETCH_SIZE}
        return self.spark.read.format("jdbc").options(**{**options, **self.properties})

    def _connect(self):
        """Open a raw JDBC connection, since Spark's reader cannot list tables."""
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for key, value in self.properties.items():
            jdbc_properties.setProperty(key, value)
        driver_class = (
            java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self.driver)
        )
        return driver_class.newInstance().connect(self.url, jdbc_properties)

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
