"""Extract the main text of web pages by removing content repeated across pages of the same host.

Pages are tokenized into streams of tags and words. Each host's streams are concatenated, and a
suffix array finds long substrings shared by distinct pages. Blocks covered by these substrings are
boilerplate, and the unique runs between them are the main text. Markup heuristics handle what
repetition cannot detect: comments and ads differ on every page, and a host may have only one page.

Large hosts are hash-partitioned into shards of a few megabytes, each with its own suffix array.
Each distinct page is counted in exactly one shard. A shard emits a substring as a candidate if it
reaches a quarter of the required page fraction locally, even on a single page. Unreported
occurrences therefore total less than a quarter of the host-level threshold, so no repeat is missed.
Candidates are then counted over all distinct pages of the host, making the output independent of
the partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortlens.llm.arrays import (
    iter_text_chunks,
    window_coverage_mask,
    isin_sorted,
    sizes_to_offsets,
    segment_ids,
)
from cohortlens.llm.corpus import materialize, sanitize_text
from cohortlens.llm.html_blocks import BLOCK_SCHEMA, Region, parse_blocks
from cohortlens.llm.suffix_array import find_shared_substrings
from cohortlens.llm.words import Words, mix64, rolling_hashes
from cohortlens.plans.literals import to_arrow_table

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_PAGE_OVERHEAD_BYTES = 200
_MIN_COVERAGE_RATIO = 0.8
_CANDIDATE_THRESHOLD_FACTOR = 0.25
_REPEATS_SCHEMA = "host string, shards long, substring long, pages long"
_DIGESTS_SCHEMA = "host string, shard long, digest binary"
_RESULT_SCHEMA = "page_id long, url string, text string"


@dataclass(frozen=True)
class RepetitionThreshold:
    """The minimum count and fraction of a host's distinct pages that a repeat must appear on."""

    pages: int
    share: float


BOILERPLATE_THRESHOLD = RepetitionThreshold(pages=2, share=0.02)
TEMPLATE_THRESHOLD = RepetitionThreshold(pages=4, share=0.5)


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    boilerplate: RepetitionThreshold = BOILERPLATE_THRESHOLD,
    template: RepetitionThreshold = TEMPLATE_THRESHOLD,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's full `html`, blocks joined by \\n\\n.

    A block is repeated when shared substrings of at least `min_tokens` cover 80% of its words.
    Blocks outside the article are removed at the `boilerplate` threshold. Blocks inside it must
    reach the `template` threshold, because articles quote and copy each other. Duplicate pages are
    counted once, and all keep their text. Null or textless HTML yields an empty string, and pages
    whose URL has no host are classified by markup alone. Ids may be null or duplicated, and empty
    input returns no rows.
    """
    shards = _parse_and_shard_pages(pages, shard_bytes).groupBy("host", "shard")
    candidate_threshold = RepetitionThreshold(
        2, _CANDIDATE_THRESHOLD_FACTOR * min(boilerplate.share, template.share)
    )
    empty_counts = _empty_table(_REPEATS_SCHEMA)
    empty_digests = _empty_table(_DIGESTS_SCHEMA)

    def list_page_digests(shard: pa.Table) -> pa.Table:
        return _Shard(shard).digests() if _is_multi_shard_host(shard) else empty_digests

    def find_candidates(shard: pa.Table, lookup_keys: pa.Table) -> pa.Table:
        if not lookup_keys.num_rows:
            return empty_counts
        return _Shard(shard).repeats(
            min_tokens, RepetitionThreshold(1, candidate_threshold.share), lookup_keys
        )

    def count_candidates(shard: pa.Table, lookup_keys: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return empty_counts
        if _is_multi_shard_host(shard):
            return _Shard(shard).counts(min_tokens, lookup_keys)
        return _Shard(shard).repeats(min_tokens, candidate_threshold)

    def extract_texts(shard: pa.Table, repeats: pa.Table) -> pa.Table:
        texts = _Shard(shard).main_texts(min_tokens, repeats)
        return shard.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    # Count a duplicated page only in the lowest-numbered shard that contains it.
    digests = shards.applyInArrow(list_page_digests, _DIGESTS_SCHEMA)
    assignments = digests.groupBy("host", "digest").agg(F.min("shard").alias("shard"))
    cogrouped = shards.cogroup(assignments.groupBy("host", "shard"))
    candidates = _find_host_repeats(
        cogrouped.applyInArrow(find_candidates, _REPEATS_SCHEMA),
        nominated=candidate_threshold,
    )
    keys_by_shard = candidates.unionByName(
        assignments, allowMissingColumns=True
    ).groupBy("host", "shard")
    page_counts = shards.cogroup(keys_by_shard).applyInArrow(
        count_candidates, _REPEATS_SCHEMA
    )
    repeats = _find_host_repeats(
        page_counts, boilerplate=boilerplate, template=template
    )
    return shards.cogroup(repeats.groupBy("host", "shard")).applyInArrow(
        extract_texts, _RESULT_SCHEMA
    )


def _parse_and_shard_pages(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Parse each page into blocks and add `host`, `shards` (the host's shard count) and `shard`."""
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host"),
        sanitize_text("html").alias("html"),
    )
    required_shards = F.ceil(
        F.sum(F.octet_length("html") + _PAGE_OVERHEAD_BYTES) / shard_bytes
    )
    large_hosts = materialize(
        rows.groupBy("host").agg(required_shards.alias("shards")).where("shards > 1"),
        "hosts",
    )
    blocks_type = DataType.fromDDL(f"array<{BLOCK_SCHEMA}>")

    @F.arrow_udf(blocks_type)
    def html_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            parsed = [parse_blocks(html) for html in chunk.to_pylist()]
            yield pa.array(parsed, to_arrow_type(blocks_type))

    num_shards = F.coalesce("shards", F.lit(1))
    return rows.join(large_hosts, "host", "left").select(
        "page_id",
        "url",
        "host",
        num_shards.alias("shards"),
        F.pmod(F.xxhash64("page_id", "url", "html"), num_shards).alias("shard"),
        html_blocks("html").alias("blocks"),
    )


def _empty_table(schema: str) -> pa.Table:
    return to_arrow_table([], DataType.fromDDL(schema))


def _is_multi_shard_host(shard: pa.Table) -> bool:
    return shard["shards"][0].as_py() > 1


def _find_host_repeats(
    shard_counts: DataFrame, **thresholds: RepetitionThreshold
) -> DataFrame:
    """Return each host's repeated substrings, flagged per threshold and replicated to its shards.

    Each must appear on a fixed fraction of the pages, so their number depends only on page size.
    """
    host_counts = shard_counts.groupBy("host", "shards", "substring").agg(
        F.sum("pages").alias("pages")
    )
    # The null substring holds the total page count. Filtering for it would recompute the search.
    totals = host_counts.groupBy("host").agg(F.max("pages").alias("host_pages"))

    def meets_threshold(threshold: RepetitionThreshold) -> Column:
        return F.col("pages") >= F.greatest(
            F.lit(threshold.pages), threshold.share * F.col("host_pages")
        )

    return (
        host_counts.where(
            F.col("pages") >= min(threshold.pages for threshold in thresholds.values())
        )
        .join(totals, "host")
        .withColumns(
            {name: meets_threshold(threshold) for name, threshold in thresholds.items()}
        )
        .where(" OR ".join(thresholds))
        .repartition("substring")
        .withColumn("shard", F.expr("explode(sequence(0L, shards - 1))"))
        .select("host", "shard", "substring", *thresholds)
    )


class _Shard:
    """The concatenated tokens of one shard of a host's pages: each block's tags, then its words."""

    def __init__(self, pages: pa.Table) -> None:
        self._host = pages.select(["host", "shards", "shard"])[:1]
        page_blocks = pages["blocks"].combine_chunks()
        self._blocks = page_blocks.flatten()
        self._page_offsets = sizes_to_offsets(
            pc.list_value_length(page_blocks).to_numpy()
        )
        self._words = words = Words.verbatim(self._blocks.field("text"))
        markup = self._blocks.field("markup")
        tag_offsets = sizes_to_offsets(pc.list_value_length(markup).to_numpy())
        tags = mix64(markup.flatten().to_numpy().astype(np.uint64), seed=1)
        self._tokens = np.insert(
            words.hashes(), words.offsets[segment_ids(tag_offsets)], tags
        )
        self._word_places = (
            np.arange(len(words)) + tag_offsets[segment_ids(words.offsets) + 1]
        )
        self._token_offsets = (words.offsets + tag_offsets)[self._page_offsets]

    def repeats(
        self,
        min_tokens: int,
        threshold: RepetitionThreshold,
        lookup_keys: pa.Table | None = None,
    ) -> pa.Table:
        """Count distinct pages per substring meeting `threshold`; a null substring holds the total.

        If `lookup_keys` is given, only pages whose `digest` it lists are counted.
        """
        streams = self._streams(lookup_keys)
        tokens = np.concatenate([self._tokens[:0], *streams])
        offsets = sizes_to_offsets(np.array([len(stream) for stream in streams]))
        min_pages = max(threshold.pages, threshold.share * len(streams))
        starts, page_counts = find_shared_substrings(
            tokens, offsets, min_tokens, min_pages
        )
        hashes = rolling_hashes(tokens, min_tokens)[starts].view(np.int64)
        return self._counts_table(hashes, page_counts, len(streams))

    def digests(self) -> pa.Table:
        """Return the `digest` of each distinct page."""
        digests = pa.array(list(self._distinct_pages()), pa.binary())
        return self._labels("shard", len(digests)).append_column("digest", digests)

    def counts(self, min_tokens: int, lookup_keys: pa.Table) -> pa.Table:
        """Count pages as in `repeats`, for the substrings and page digests in `lookup_keys`."""
        substrings = np.sort(lookup_keys["substring"].drop_null().to_numpy())
        streams = self._streams(lookup_keys)
        page_counts = np.zeros(len(substrings), np.int64)
        for stream in streams:
            windows = rolling_hashes(stream, min_tokens).view(np.int64)
            # NumPy increments a duplicate index only once, so each page counts once per substring.
            page_counts[
                np.searchsorted(substrings, windows[isin_sorted(windows, substrings)])
            ] += 1
        return self._counts_table(substrings, page_counts, len(streams))

    def main_texts(self, min_tokens: int, repeats: pa.Table) -> list[str]:
        """Return the main text of each page, given its host's repeated substrings."""
        field_names = ("path", "region", "kinship", "is_headline", "is_link")
        features = {name: np.array(self._blocks.field(name)) for name in field_names}
        features["words"] = np.diff(self._words.offsets)
        windows = rolling_hashes(self._tokens, min_tokens).view(np.int64)
        page_ends = np.repeat(self._token_offsets[1:], np.diff(self._token_offsets))
        for level in ("boilerplate", "template"):
            substrings = (
                repeats["substring"].filter(repeats[level]).drop_null().to_numpy()
            )
            starts = np.flatnonzero(isin_sorted(windows, np.sort(substrings)))
            # Drop windows that cross a page boundary, since they depend on page order.
            starts = starts[starts + min_tokens <= page_ends[starts]]
            is_covered = window_coverage_mask(starts, min_tokens, len(self._tokens))[
                self._word_places
            ]
            covered_words = np.diff(sizes_to_offsets(is_covered)[self._words.offsets])
            features[level] = covered_words >= _MIN_COVERAGE_RATIO * features["words"]
        blocks = np.rec.fromarrays(list(features.values()), names=list(features)).view(
            np.ndarray
        )
        texts = self._blocks.field("text").to_numpy(zero_copy_only=False)
        bounds = pairwise(self._page_offsets.tolist())
        return [
            "\n\n".join(texts[start:end][_main_content_mask(blocks[start:end])])
            for start, end in bounds
        ]

    def _distinct_pages(self) -> dict[bytes, np.ndarray]:
        """Return non-empty token streams keyed by digest. Pages without a host are excluded."""
        bounds = pairwise(self._token_offsets) if self._host["host"][0].as_py() else ()
        streams = (self._tokens[start:end] for start, end in bounds if end > start)
        return {xxhash.xxh3_128_digest(stream.tobytes()): stream for stream in streams}

    def _streams(self, lookup_keys: pa.Table | None) -> list[np.ndarray]:
        """Return the distinct token streams whose `digest` is in `lookup_keys`, or all if None."""
        streams = self._distinct_pages()
        digests = (
            streams
            if lookup_keys is None
            else lookup_keys["digest"].drop_null().to_pylist()
        )
        return [streams[digest] for digest in digests]

    def _labels(self, column_name: str, num_rows: int) -> pa.Table:
        return self._host.select(["host", column_name]).take(np.zeros(num_rows, int))

    def _counts_table(
        self, substrings: np.ndarray, pages: np.ndarray, total_pages: int
    ) -> pa.Table:
        with_sentinel = pa.concat_arrays(
            [pa.array(substrings), pa.nulls(1, pa.int64())]
        )
        return (
            self._labels("shards", len(with_sentinel))
            .append_column("substring", with_sentinel)
            .append_column("pages", pa.array(np.append(pages, total_pages)))
        )


def _main_content_mask(blocks: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the blocks that make up a page's main text."""
    is_link = blocks["is_link"]
    is_headline = blocks["is_headline"]
    word_counts = blocks["words"]
    region = blocks["region"].max(initial=Region.UNMARKED, where=~is_link | is_headline)
    in_body = blocks["region"] == region
    if region == Region.ARTICLE:
        # A single link may be a sentence of the article, but consecutive links are a menu.
        is_link = is_link & in_body & ~is_headline
        in_body &= ~(
            is_link & (np.append(is_link[1:], False) | np.append(False, is_link[:-1]))
        )
    else:
        in_body &= ~is_link | is_headline

    is_content = in_body & ~blocks["template"]
    if region == Region.ARTICLE:
        is_widely_copied = (
            word_counts[is_content].sum()
            < (1 - _MIN_COVERAGE_RATIO) * word_counts[in_body].sum()
        )
        return in_body if is_widely_copied else is_content
    is_unique = is_content & ~blocks["boilerplate"] & ~is_headline
    if not is_unique.any():
        # The article also appears on other pages, so fall back to its position in the page.
        is_content = is_content if is_content.any() else in_body
        is_unique = is_content & ~is_headline
    if (is_content & is_headline).any() and is_unique.any():
        # Restrict to the headline's deepest ancestor that contains half of the unique words.
        ancestor_depths = np.sort(
            np.repeat(blocks["kinship"][is_unique], word_counts[is_unique])
        )
        is_content &= blocks["kinship"] >= ancestor_depths[len(ancestor_depths) // 2]
    return is_content & (
        is_headline | np.isin(blocks["path"], blocks["path"][is_unique & is_content])
    )
