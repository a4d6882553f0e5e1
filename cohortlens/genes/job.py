"""Entry point for the gene pair counting job."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.genes.pairs import HAS_BOTH_GENES, count_reads_by_pair, get_top_pairs
from cohortlens.plans.storage import summary_snapshot
from cohortlens.sources.tables import read_job_input

log = logging.getLogger(__name__)

TOP_PAIRS_LIMIT = 20


@dataclass(frozen=True)
class PairReport:
    """The most frequent gene pairs and the number of reads missing a V or J gene."""

    pairs: DataFrame
    reads_without_gene: int


def count_gene_pairs(
    spark: SparkSession,
    source: str,
    pairs: int = TOP_PAIRS_LIMIT,
    multiline: bool = False,
) -> PairReport:
    """Find the most frequent V-J gene pairs in a single scan of the reads."""
    counts_df = summary_snapshot(
        count_reads_by_pair(read_job_input(spark, source, multiline=multiline))
    )
    missing_count = (
        counts_df.filter(f"NOT ({HAS_BOTH_GENES})").agg(F.sum("read_count")).first()[0]
        or 0
    )
    log.info("%d reads lack a V or J gene", missing_count)
    return PairReport(get_top_pairs(counts_df, pairs), missing_count)
