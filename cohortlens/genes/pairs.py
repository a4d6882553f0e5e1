"""Count and rank V-J gene pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.groups import with_share
from cohortlens.operators.ranking import top_k

HAS_BOTH_GENES = "v_gene != '' AND j_gene != ''"


def extract_gene(call_col: str) -> Column:
    """Extract the first (best) gene from a call such as `RXV3-5*01,RXV3-7*02`, without its allele.

    Return an empty string if the call is null or contains no gene.
    """
    return F.expr(
        f"substring_index(substring_index(coalesce({call_col}, ''), ',', 1), '*', 1)"
    )


def count_reads_by_pair(
    reads_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count distinct reads per `v_gene` and `j_gene`, including empty gene names."""
    gene_cols = extract_gene("v_call").alias("v_gene"), extract_gene("j_call").alias(
        "j_gene"
    )
    return reads_df.groupBy(*group_cols, *gene_cols).agg(
        F.count_distinct("read_id").alias("read_count")
    )


def get_top_pairs(
    counts_df: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` pairs per group and their share of the group's reads with both genes."""
    valid_df = counts_df.filter(HAS_BOTH_GENES)
    top_pairs_df = top_k(
        valid_df, [F.desc("read_count"), "v_gene", "j_gene"], k, group_cols
    )
    return with_share(top_pairs_df, "read_count", group_cols, among=valid_df).select(
        *group_cols, "place", "v_gene", "j_gene", "read_count", "share"
    )
