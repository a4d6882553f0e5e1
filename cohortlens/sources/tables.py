"""Access to named tables stored in a directory or a database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.functions.names import column, snake_case
from cohortlens.plans.overlap import run_concurrently
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.files import validate_overwrite_path, exists, list_directory

_SUFFIXES = (".parquet", ".csv")


class TableSource(Protocol):
    """Interface for listing tables and reading them with their source schemas."""

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables."""

    def schema(self, name: str) -> StructType:
        """Return the table's schema as declared by the source."""

    def read(
        self,
        name: str,
        partition_column: str | None = None,
        prefixes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the rows of a table whose string columns start with the given `prefixes`.

        `partition_column` is an integer column used to parallelise the read for sources that are
        not natively splittable.
        """


@dataclass(frozen=True)
class DirectoryTableSource:
    """A directory with one `<name>.parquet` or `<name>.csv` file or subdirectory per table.

    Set `multiline` if quoted values in the CSV files may contain line breaks.
    """

    spark: SparkSession
    folder: str
    multiline: bool = False
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def table_names(self) -> list[str]:
        entries = list_directory(self.spark, self.folder)
        return sorted(
            {entry.rpartition(".")[0] for entry in entries if entry.endswith(_SUFFIXES)}
        )

    def schema(self, name: str) -> StructType:
        return self._open(name).schema

    def read(
        self,
        name: str,
        partition_column: str | None = None,
        prefixes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        return filter_by_prefixes(self._open(name), prefixes)

    def _open(self, name: str) -> DataFrame:
        """Load and memoise a table's DataFrame, since CSV schema inference requires a scan."""
        if name not in self._opened:
            paths = (f"{self.folder}/{name}{suffix}" for suffix in _SUFFIXES)
            path = next((path for path in paths if exists(self.spark, path)), None)
            if path is None:
                raise LookupError(f"there is no table {name!r} in {self.folder}")
            self._opened[name] = read_table(self.spark, path, multiline=self.multiline)
        return self._opened[name]


def filter_by_prefixes(
    rows: DataFrame, prefixes: Mapping[str, str] | None
) -> DataFrame:
    """Return the rows where every column in `prefixes` starts with its prefix."""
    for name, prefix in (prefixes or {}).items():
        rows = rows.filter(column(name).startswith(prefix))
    return rows


def table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table in `folder`."""
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def load_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several named tables, fetching their schemas concurrently."""
    tables = run_concurrently(
        spark, *(partial(load, spark, folder, name) for name in names)
    )
    return dict(zip(names, tables, strict=True))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path or one of its direct children has a `.parquet` extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(name.endswith(".parquet") for name in list_directory(spark, path))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **csv_options: bool,
) -> DataFrame:
    """Read Parquet with its embedded schema, falling back to `read_csv` for any other path."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    return read_csv(spark, path, schema, **csv_options)


def read_job_input(
    spark: SparkSession, path: str, schema: str | None = None, **csv_options: bool
) -> DataFrame:
    """Read a job's input and normalise its column names to snake case."""
    df = read_table(spark, path, schema, **csv_options)
    return df.toDF(*map(snake_case, df.columns))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    validate_overwrite_path(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
