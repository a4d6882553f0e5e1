"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Each document window is fingerprinted from its word bigrams. A Hamming index returns all item
fingerprints within the radius, and each candidate is verified by the exact weighted Jaccard
similarity between the item's shingles and those of a window of the same length.

Fingerprinting costs one pass per window size, so items of similar length share a window size and
are indexed by their spans of that size. The corpus is never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortlens.llm.arrays import iter_text_chunks
from cohortlens.llm.corpus import materialize, sanitize_text
from cohortlens.llm.hamming_index import HammingIndex
from cohortlens.llm.words import Words, mix64, rolling_hashes
from cohortlens.plans.ordered import OrderedTable

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "similarity": pa.float64(),
        }
    )
)
_SPANS_PER_ITEM = 8
_WINDOWS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search parameters for contamination detection.

    Case, punctuation and whitespace are ignored. A shingle's weight is its character length times
    its frequency, which down-weights runs of short common words. Verbatim items are always found;
    edited items are found if one of their spans is within `radius` bits. With many thousands of
    items, a radius of 7 or 3 reduces fingerprint comparisons by a factor of 8 or 137, respectively.

    Window sizes grow by the fraction `size_step`; with 0, each item length has its own window size.
    About `max_index_bytes` of items are broadcast at once. A larger benchmark is split into slices
    of that size, each requiring one pass over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    size_step: float = 0.25
    max_index_bytes: int = 2 << 20

    def window_size(self, num_words: int) -> int:
        """Return the largest window size that fits in an item of `num_words` words."""
        size = 2
        while (next_size := size + max(1, int(size * self.size_step))) <= num_words:
            size = next_size
        return size


DEFAULT_SEARCH_CONFIG = SearchConfig()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `matches` for every row of `docs`, including duplicates.

    `benchmark` has `item_id` and `text` columns. `matches` holds each item's best window:
    `item_id`, the word range [`start`, `end`) and `similarity`. Ties go to the earliest window.
    Null items, items shorter than a shingle, and null or empty documents never match. Benchmark
    items are deduplicated, ids may be null, and either table may be empty.
    """
    return _with_matches(docs.select("doc_id", "text"), benchmark, config).selectExpr(
        "row.doc_id", "size(matches) > 0 AS contaminated", "matches"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark item, preserving all columns."""
    return (
        _with_matches(docs, benchmark, config)
        .where("size(matches) = 0")
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each document as a `row` struct with its benchmark `matches`."""
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(from_arrow_type(_MATCHES_TYPE))
    )
    df = df.toDF("row", "matches")
    for slice_index, items in enumerate(
        _iter_benchmark_slices(benchmark, config.max_index_bytes)
    ):
        slice_matches = _build_matches_column(docs.sparkSession, items, config)
        df = materialize(df, "contamination") if slice_index else df
        df = df.withColumn(
            "matches", F.sort_array(F.array_union("matches", slice_matches))
        )
    return df


def _iter_benchmark_slices(
    benchmark: DataFrame, slice_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    ordered_items = OrderedTable.of(items, ["item_id", "text"])
    offsets_df = ordered_items.with_running_sums(
        {"end": F.octet_length("text") + 16}
    ).rows
    sliced_df = offsets_df.selectExpr(
        "item_id", "text", f"end div {slice_bytes:d} AS slice"
    )
    for (slice_id,) in sorted(sliced_df.select("slice").distinct().collect()):
        yield sliced_df.where(F.col("slice") == slice_id).toArrow()


def _build_matches_column(
    spark: SparkSession, items: pa.Table, config: SearchConfig
) -> Column:
    broadcast_items = spark.sparkContext.broadcast(items)

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def benchmark_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _BenchmarkIndex(broadcast_items.value, config)
        for texts in iter_text_chunks(batches):
            yield pa.array(index.matches(texts), _MATCHES_TYPE)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return benchmark_matches.asNondeterministic()(sanitize_text(F.col("row.text")))


class _BenchmarkIndex:
    """One Hamming index of item spans per window size, with each span's item and offset."""

    def __init__(self, items: pa.Table, config: SearchConfig) -> None:
        self._ids = items["item_id"].to_pylist()
        self._search = config
        self._words = words = Words.folded(items["text"])
        self._lengths = np.diff(words.offsets)
        spans_by_size = defaultdict(list)
        for item, length in enumerate(self._lengths.tolist()):
            if length >= max(config.shingle_words, 2):
                size = config.window_size(length)
                step = math.ceil((length - size + 1) / _SPANS_PER_ITEM)
                offsets = [*range(0, length - size, step), length - size]
                spans_by_size[size] += [(item, offset) for offset in offsets]
        self._by_size = {}
        for size, fingerprints in _window_fingerprints(
            words, list(spans_by_size)
        ).items():
            item, offset = np.array(spans_by_size[size]).T
            index = HammingIndex(
                fingerprints[words.offsets[item] + offset], config.radius
            )
            self._by_size[size] = index, item, offset

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return, for each text, the best window per item that meets the similarity threshold."""
        words, config = Words.folded(texts), self._search
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for doc, item, start, end in sorted(self._candidates(words)):
            item_words = self._words.between(*self._words.offsets[item : item + 2])
            similarity = weighted_jaccard(
                item_words, words.between(start, end), config.shingle_words
            )
            if (
                similarity >= config.min_similarity
                and similarity > best_matches[doc].get(item, [-1])[-1]
            ):
                doc_start = int(words.offsets[doc])
                best_matches[doc][item] = (
                    self._ids[item],
                    start - doc_start,
                    end - doc_start,
                    similarity,
                )
        return [list(doc_matches.values()) for doc_matches in best_matches]

    def _candidates(self, words: Words) -> set[tuple[int, int, int, int]]:
        """Return (doc, item, start, end) for the item-sized word range around each index hit."""
        candidates = set()
        for size, fingerprints in _window_fingerprints(
            words, list(self._by_size)
        ).items():
            index, items, offsets = self._by_size[size]
            window, entry = index.search(fingerprints)
            doc = np.searchsorted(words.offsets, window, "right") - 1
            doc_start = words.offsets[doc]
            doc_end = words.offsets[doc + 1]
            item = items[entry]
            start = window - offsets[entry]
            end = start + self._lengths[item]
            spans = np.column_stack(
                [doc, item, start.clip(min=doc_start), end.clip(max=doc_end)]
            )
            candidates.update(map(tuple, spans[window + size <= doc_end].tolist()))
        return candidates


def weighted_jaccard(
    left: list[bytes], right: list[bytes], shingle_words: int
) -> float:
    """Compute the weighted Jaccard similarity between the shingles of two word sequences."""

    def count_shingles(words: list[bytes]) -> Counter:
        shifted = (words[offset:] for offset in range(shingle_words))
        return Counter(map(b" ".join, zip(*shifted, strict=False)))

    def total_weight(counts: Counter) -> int:
        return sum(len(shingle.decode()) * count for shingle, count in counts.items())

    left_counts = count_shingles(left)
    right_counts = count_shingles(right)
    return total_weight(left_counts & right_counts) / (
        total_weight(left_counts | right_counts) or 1
    )


def _window_fingerprints(words: Words, sizes: list[int]) -> dict[int, np.ndarray]:
    """Compute the SimHash of the word bigrams in every sliding window, for each window size.

    Prefix sums of the 64 bits are packed into narrow lanes, several per machine word. Overflow
    between lanes cancels out when two sums are subtracted to get a window's bit counts.
    """
    bigram_hashes = mix64(rolling_hashes(words.hashes(), 2))
    fingerprints_by_size = {
        size: np.empty(max(0, len(words) - size + 1), np.uint64) for size in sizes
    }
    max_size = max(sizes, default=0)
    lane_dtype = np.min_scalar_type(max_size)
    step = max(_WINDOWS_PER_BATCH, max_size)
    for start in range(0, len(bigram_hashes), step):
        bits = np.unpackbits(
            bigram_hashes[start : start + step + max_size].view(np.uint8)
        ).reshape(-1, 64)
        prefix_sums = np.zeros((len(bits) + 1, 64), lane_dtype).view(np.uint64)
        np.cumsum(
            bits.astype(lane_dtype, copy=False).view(np.uint64),
            axis=0,
            out=prefix_sums[1:],
        )
        for size, fingerprints in fingerprints_by_size.items():
            count = len(fingerprints[start : start + step])
            bit_counts = (prefix_sums[size - 1 :][:count] - prefix_sums[:count]).view(
                lane_dtype
            )
            fingerprints[start : start + step] = np.packbits(
                bit_counts > (size - 1) // 2
            ).view(np.uint64)
    return fingerprints_by_size
