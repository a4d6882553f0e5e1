"""Predefined queries that run the corpus operators on a folder of tables, with compact output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import BpeTokenizer
from cohortlens.llm.corpus import salted_join
from cohortlens.llm.decontamination import find_contamination
from cohortlens.llm.exact_dedup import DigestIndex
from cohortlens.llm.html_extraction import extract_main_text
from cohortlens.llm.language import train_language_model
from cohortlens.llm.pieces import get_tokenizer_path
from cohortlens.llm.simhash import find_near_duplicates
from cohortlens.llm.substring_dedup import remove_repeated_passages
from cohortlens.llm.token_files import read_token_files, write_token_files
from cohortlens.llm.toxicity import THRESHOLD, train_from_labels
from cohortlens.plans.storage import run_folder, snapshot
from cohortlens.sources.tables import load

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(load(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    cleaned = remove_repeated_passages(load(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and maximum similarity."""
    result = find_contamination(
        load(spark, folder, "documents"), load(spark, folder, "benchmark")
    )
    return result.selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "coalesce(array_max(matches.similarity), 0) AS similarity",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of them from training."""
    docs = load(spark, folder, "documents")
    held_out = _fold_id(5) == 0
    model = train_from_labels(
        docs.filter(~held_out), load(spark, folder, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    path = run_folder(spark, "token-shards")
    write_token_files(
        load(spark, folder, "documents"), path, get_tokenizer_path(BYTE_TOKENIZER)
    )
    tokenized = read_token_files(spark, path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's primary language, holding out a quarter of them from training."""
    docs = load(spark, folder, "documents")
    held_out = _fold_id(4) == 2
    preds = train_language_model(docs.filter(~held_out)).identify(docs)
    num_languages = F.size("proportions").alias("n_languages")
    return preds.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", num_languages
    )


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    bpe = BpeTokenizer(spark, get_tokenizer_path(WORD_TOKENIZER))
    encoded = load(spark, folder, "documents").select(
        "doc_id", bpe.round_trip().alias("coded")
    )
    return encoded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    groups = find_near_duplicates(load(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate with a new digest index and return the id retained for each document's text.

    Documents are added in two batches, so the second is deduplicated against a populated index.
    Higher ids go first so that each text retains its largest id. `group_size` counts both batches.
    """
    docs = load(spark, folder, "documents")
    index = DigestIndex(spark, run_folder(spark, "digest-index"))
    # Any split point gives the same result; the approximate median balances the batches.
    median_id = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    above_median = F.coalesce(F.col("doc_id") > F.lit(median_id), F.lit(False))
    added = index.add(docs.filter(above_median)).union(
        index.add(docs.filter(~above_median))
    )
    rows = snapshot(
        added.drop("group_size").withColumn("serial", F.monotonically_increasing_id())
    )
    group_sizes = snapshot(rows.groupBy("digest").agg(F.count("*").alias("group_size")))
    return salted_join(rows, group_sizes, "digest", spread="serial").select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
