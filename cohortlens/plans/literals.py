"""Small DataFrames built from Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of labels or model parameters, with an explicit schema for typed nulls.

    Converting through Arrow embeds the rows in the query plan. A plain list would become an RDD of
    unknown size that starts Python workers on every read.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table that matches a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
