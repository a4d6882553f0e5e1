"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName, column
from cohortlens.plans.storage import run_folder

_HASH_SPACE_SIZE = 2**64


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Convert text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column(text).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and non-null `text`, to avoid name collisions with output columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate total text size in bytes, with a per-row overhead so that empty rows also count."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )


def get_num_splits(spark: SparkSession, total_size: int, max_split_size: int) -> int:
    """Return the number of splits of at most `max_split_size`, with at least one per core."""
    return max(
        math.ceil(total_size / max_split_size), spark.sparkContext.defaultParallelism
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared[Tables](spark: SparkSession, instance: Tables) -> Callable[[], Tables]:
    """Broadcast a dataclass of bounded size and return a function that rebuilds it in a task.

    Only its fields are broadcast, because executors may not be able to import its class.
    """
    cls, broadcast_fields = type(instance), spark.sparkContext.broadcast(vars(instance))
    return lambda: cls(**broadcast_fields.value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage and read it back, so that Spark has accurate size statistics."""
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids and sorts by id first."""
    # Match the nullable type of a stored key. A cast in the join would cause a second shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `row_key` in the single-column DataFrame `keys`."""
    keyed_df = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_df.join(keys.toDF("key"), "key", "left_semi")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
        )
        .filter("copy = 1")
        .select("row.*")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread: str
) -> DataFrame:
    """Join `df` many-to-one to `lookup_df` on `join_key`, salting the key to handle skew.

    The salt is a hash of the `spread` column, and each lookup row is replicated only for the salts
    that occur. Hot keys are distributed across all tasks without replicating rare keys.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"]).drop("_salt")


def sample_ids(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct `doc_id`s by hash, independently of partitioning."""
    ids = df.select("doc_id").dropna()
    id_hash = F.xxhash64("doc_id")
    # Pre-filter so that the final top-k task does not receive `sample_size` rows from every task.
    fraction = (2 * sample_size + 100) / max(ids.count(), 1)
    if fraction < 1:
        ids = ids.filter(
            id_hash < int(fraction * _HASH_SPACE_SIZE) - _HASH_SPACE_SIZE // 2
        )
    return ids.distinct().orderBy(id_hash).limit(sample_size)
