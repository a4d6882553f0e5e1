"""Joins that handle key skew through broadcasting and salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import column, quoted
from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.overlap import run_concurrently
from cohortlens.plans.sketches import find_frequent_values
from cohortlens.plans.storage import get_rows_per_task

# Keys below this share are left to Spark's adaptive skew handling, which bounds the hot key list.
MIN_HOT_SHARE = 0.001
# Broadcast limit for a narrow table with a known row count, as a multiple of rows per task.
_BROADCAST_FACTOR = 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping one column per join key."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    )
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {
                key: F.coalesce(quoted(key), quoted(alias))
                for key, alias in right_aliases.items()
            }
        )
    return joined_df.drop(*right_aliases.values())


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_rows: int | None = None,
) -> DataFrame:
    """Inner join a large table to a lookup table of any size. Either may have hot keys.

    A small lookup is broadcast, based on `lookup_rows` if given and on Spark's statistics
    otherwise. For a larger lookup, each hot key is salted across several tasks, and only that
    key's rows are replicated on the other side of the join.
    """
    if can_broadcast(lookup, lookup_rows):
        return facts.join(F.broadcast(lookup), list(keys))
    key_hash = F.xxhash64(
        *(column(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    salting_plan = _build_salting_plan(facts, lookup, key_hash)
    if salting_plan is None:
        return facts.join(lookup, list(keys))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Hashing the partition id spreads duplicate rows and, unlike rand(), is stable on retry.
        row_hash = (
            f"xxhash64({', '.join(map(quoted, df.columns))}, spark_partition_id())"
        )
        return (
            df.withColumn("_hash", key_hash)
            .join(F.broadcast(salting_plan), "_hash", "left")
            .withColumn(
                f"{side}_salt",
                F.expr(f"if({side} > 1, int(pmod({row_hash}, {side})), 0)"),
            )
            .withColumn(
                f"{other_side}_salt",
                F.expr(f"explode(sequence(0, coalesce({other_side}, 1) - 1))"),
            )
            .drop(*salting_plan.columns)
        )

    salt_cols = ["_facts_salt", "_lookup_salt"]
    left = add_salt(facts, "_facts", "_lookup")
    right = add_salt(lookup, "_lookup", "_facts")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def join_on(
    facts: DataFrame, lookup: DataFrame, facts_key: str, lookup_key: str
) -> DataFrame:
    """Apply `join_lookup` to differently named join keys, keeping both key columns."""
    left = facts.withColumn("_key", column(facts_key))
    right = lookup.withColumn("_key", column(lookup_key))
    return join_lookup(left, right, ["_key"]).drop("_key")


def can_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether `df` can be broadcast, using `row_count` if given, else Spark's threshold."""
    spark = df.sparkSession
    if row_count is not None:
        return row_count <= _BROADCAST_FACTOR * get_rows_per_task(spark)
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return int(str(estimated_bytes)) <= threshold


def _build_salting_plan(
    facts: DataFrame, lookup: DataFrame, key_hash: Column
) -> DataFrame | None:
    """Return each side's salt bucket count per hot key, targeting a quarter task per bucket."""
    spark = facts.sparkSession
    bucket_share = 1 / (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def count_buckets(df: DataFrame) -> dict[int, int]:
        hashes_df = df.select(key_hash.alias("key"))
        hot_keys = find_frequent_values(
            hashes_df, "key", max(bucket_share, MIN_HOT_SHARE)
        ).collect()
        # Cap buckets at the row count so that replicated rows never outnumber the joined rows.
        return {
            row.key: min(math.ceil(row.approx_share / bucket_share), row.approx_rows)
            for row in hot_keys
        }

    fact_buckets, lookup_buckets = run_concurrently(
        spark, lambda: count_buckets(facts), lambda: count_buckets(lookup)
    )
    plan_rows = [
        (key, fact_buckets.get(key, 1), lookup_buckets.get(key, 1))
        for key in fact_buckets | lookup_buckets
    ]
    return (
        create_literal_df(spark, plan_rows, "_hash bigint, _facts int, _lookup int")
        if plan_rows
        else None
    )
