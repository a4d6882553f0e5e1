"""Predefined gene queries over a folder containing the `gene_reads` table."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.genes.job import count_gene_pairs
from cohortlens.genes.pairs import HAS_BOTH_GENES, count_reads_by_pair, get_top_pairs
from cohortlens.sources.tables import load, table_path

PAIRS_PER_SAMPLE = 5


def pair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gene pair job and return the 20 most frequent pairs."""
    return count_gene_pairs(spark, table_path(folder, "gene_reads")).pairs


def pairs_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent gene pairs per sample."""
    counts_df = count_reads_by_pair(load(spark, folder, "gene_reads"), ["sample_id"])
    return get_top_pairs(counts_df, PAIRS_PER_SAMPLE, ["sample_id"])


def pair_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the read count of every observed pair, suitable for a gene usage heat map."""
    return count_reads_by_pair(load(spark, folder, "gene_reads")).filter(HAS_BOTH_GENES)
