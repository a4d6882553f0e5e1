"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.literals import create_literal_df

# Synthetic edge cases covering nulls, whitespace, Unicode, special tokens and long repeats.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ ǅ ﬁn",
    "e\u0301 \u0301x a\u00a0b \u00a0 c\u2003 d\u2028 e\u3000 f\u0085 g\u180e h\x1c i",
    "日本語のテキスト、そして中文。 한국어 \U0001f600\U0001f468\u200d\U0001f469",
    "nul\x00byte \x00 and \x7f \ufeff \ufffd",
    "it's they'RE we'll 'd ''s 1234567 3.14 ²½",
    "a<|endoftext|>b  <|endoftext|> \n\n <|startoftext|> <|ENDOFTEXT|> </w> x</w>",
    "trailing spaces   \n\n\n  indented\r\nline\t\ttab  ",
    "!!!???...---" * 20,
    "a" * 700,
    "ab" * 300 + " " + "ba" * 301,
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row copy _salt serial digest batch keep_id kept fingerprint root component_id block"
    " score toxic n_tokens ids tree start matches host shard n_chars"
).split()


def generate_text(
    num_words: int, seed: int, consonants: str = "bcdfghklmnprstvz"
) -> str:
    """Generate random words of two or three syllables, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        )
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to test name collisions."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names the operators also use, plus one whose name needs quoting."""
    names = (
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"] if name not in df.columns
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows for the edge-case texts.

    Also includes null, negative and duplicate ids, a duplicate row and a very long text.
    """
    duplicate_row = (first_id + 100, generate_text(60, 9000))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, generate_text(50, 9001)),
        (None, None),
        (-7, generate_text(45, 9002)),
        duplicate_row,
        duplicate_row,
        (first_id + 100, generate_text(55, 9003)),
        (2**62, generate_text(70_000, 9004)),
    ]
