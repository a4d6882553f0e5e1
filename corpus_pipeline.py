"""Corpus pipeline: drop toxic, duplicate and contaminated documents, then tokenise the rest.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Filter stages preserve the input schema and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import BpeTokenizer
from cohortlens.llm.corpus import materialize
from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.exact_dedup import DigestIndex
from cohortlens.llm.pieces import get_tokenizer_path
from cohortlens.llm.queries import WORD_TOKENIZER
from cohortlens.llm.simhash import drop_near_duplicates
from cohortlens.llm.toxicity import train_from_labels
from cohortlens.plans.storage import run_folder
from cohortlens.sources.tables import load


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in `sf_dir`.

    Each row is classified on its full text only, so null and empty texts are kept and duplicate
    rows get the same result. If there are no toxic labels, all rows are kept.
    """
    model = train_from_labels(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, and null ids sort lowest. Identical rows are reduced to one.
    """
    return DigestIndex(spark, run_folder(spark, "digest-index")).keep_new(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected SimHash cluster.

    Null texts and texts with no words form one cluster. A null id is kept only if its cluster has
    no non-null id. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir` anywhere in their text.

    Null and empty texts are kept, and duplicate rows get the same result. If the benchmark is
    empty, all rows are kept.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `decoded` and `n_tokens` per row. Null text has no tokens."""
    bpe = BpeTokenizer(spark, get_tokenizer_path(WORD_TOKENIZER))
    encoded = docs.select("doc_id", bpe.round_trip().alias("coded"))
    return encoded.select(
        "doc_id", "coded.*", F.size("coded.ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("bpe", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
