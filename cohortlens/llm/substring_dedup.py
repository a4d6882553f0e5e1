"""Remove repeated passages from a corpus, using a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks of a few megabytes. This is the only shuffle of the
text. The blocks are then processed in three passes:

1. Build a sketch of each block's word windows and merge the sketches (see `count_min`).
2. Group only the windows with an estimated count above one, by a 128-bit digest of their words.
   The sketch never underestimates, so no repeat is missed, and grouping removes false positives.
3. Drop the words covered by repeated windows from each block.

Candidate windows are deduplicated within each block before the shuffle. This limits skew: even a
passage found in a third of all documents sends only one record per block to its task.
"""

import math
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortlens.llm.arrays import (
    window_coverage_mask,
    segment_ids,
    pack,
    find_run_offsets,
    unpack,
)
from cohortlens.llm.corpus import (
    select_id_and_text,
    get_num_splits,
    estimate_text_bytes,
)
from cohortlens.llm.count_min import MAX_STRIPE_CELLS, SKETCH_SCHEMA, CountMin
from cohortlens.llm.words import Words, rolling_hashes

_CANDIDATE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("start", "<u4")])
_CANDIDATES_SCHEMA = "block long, shard long, suspects binary, starts binary"
_REPEATS_SCHEMA = "block long, starts binary"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    sketch_depth: int = 2,
    cells_per_byte: float = 2.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a window that repeats within or across documents.

    Words are split on ASCII whitespace without normalization. Each input row produces one row with
    `doc_id`, `n_words`, `n_removed`, `removed` (zero-based, end-exclusive word ranges) and
    `kept_text` (the remaining words joined by single spaces). All occurrences of a passage are
    removed, so duplicate rows all become empty. Texts shorter than a window keep all their words,
    and null text is treated as empty. Ids may be null or duplicated. Empty input produces empty
    output.

    Each sketch row has `cells_per_byte` counters per byte of text. The sketch dimensions and block
    size affect performance but never the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    text_bytes = estimate_text_bytes(docs)
    num_blocks = get_num_splits(spark, text_bytes, block_bytes)
    sketch_width = max(1, math.ceil(text_bytes * cells_per_byte))
    num_stripes = get_num_splits(spark, sketch_width, MAX_STRIPE_CELLS)
    sketch = CountMin(sketch_depth, num_stripes, math.ceil(sketch_width / num_stripes))

    def group_by_block() -> GroupedData:
        # All three calls produce the same plan, so Spark reuses a single shuffle.
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        return select_id_and_text(docs).withColumn("block", block_id).groupBy("block")

    def sketch_block(rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window_words)
        return sketch.of_block(block.number, block.windows()[1])

    def merge_stripe(sketches: pa.Table) -> pa.Table:
        return sketch.merge_stripe(sketches)

    def find_candidates(rows: pa.Table, merged: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window_words)
        starts, hashes = block.windows()
        return block.suspects(
            starts[sketch.estimated_repeated(hashes, merged)], num_blocks
        )

    def drop_repeats(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        return _DocumentBlock(rows, window_words).without(
            unpack(repeats["starts"], "<u4")[0]
        )

    sketches = group_by_block().applyInArrow(sketch_block, SKETCH_SCHEMA)
    merged = sketches.groupBy("stripe").applyInArrow(merge_stripe, SKETCH_SCHEMA)
    cogrouped = group_by_block().cogroup(merged.groupBy("block"))
    candidates = cogrouped.applyInArrow(find_candidates, _CANDIDATES_SCHEMA)
    repeats = candidates.groupBy("shard").applyInArrow(
        _confirm_repeats, _REPEATS_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(drop_repeats, _RESULT_SCHEMA)
    )


class _DocumentBlock:
    """A block of documents, sorted so that word indices are stable across passes."""

    def __init__(self, rows: pa.Table, window_words: int) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self._ids = rows["doc_id"]
        self._words = Words.verbatim(rows["text"])
        self._width = window_words

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and rolling hash of each window."""
        starts = self._words.window_starts(self._width)
        return starts, rolling_hashes(self._words.hashes(), self._width)[starts]

    def suspects(self, starts: np.ndarray, num_shards: int) -> pa.Table:
        """Return distinct candidates sharded by digest, plus one row of within-block repeats."""
        candidates = np.empty(len(starts), _CANDIDATE_DTYPE)
        candidates["high"], candidates["low"] = self._digests(starts).T
        candidates["start"] = starts
        unique_idx, is_repeated = _group_by_digest(candidates)
        shard_ids, packed = pack(
            candidates["low"][unique_idx] % num_shards, candidates[unique_idx]
        )
        repeats = candidates["start"][is_repeated].tobytes()
        return pa.table(
            {
                "block": np.full(len(shard_ids) + 1, self.number),
                "shard": np.append(shard_ids, self.number),
                "suspects": pa.concat_arrays([packed, pa.array([b""])]),
                "starts": pa.concat_arrays(
                    [pa.repeat(b"", len(shard_ids)), pa.array([repeats])]
                ),
            }
        )

    def without(self, starts: np.ndarray) -> pa.Table:
        """Return the documents after removing the words covered by the windows at `starts`."""
        words = self._words
        is_removed = window_coverage_mask(
            starts.astype(np.int64), self._width, len(words)
        )
        removed_counts, spans, texts = [], [], []
        for start, end in pairwise(words.offsets.tolist()):
            doc_words = words.between(start, end)
            drop_mask = is_removed[start:end]
            bounds = []
            removed_counts.append(np.count_nonzero(drop_mask))
            if removed_counts[-1]:
                doc_words = compress(doc_words, (~drop_mask).tolist())
                bounds = np.flatnonzero(
                    np.diff(drop_mask, prepend=False, append=False)
                ).tolist()
            spans.append(list(zip(bounds[0::2], bounds[1::2], strict=True)))
            texts.append(b" ".join(doc_words))
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": np.diff(words.offsets),
                "n_removed": pa.array(removed_counts, pa.int64()),
                "removed": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "kept_text": pa.array(texts, pa.string()),
            }
        )

    def _digests(self, starts: np.ndarray) -> np.ndarray:
        """Return window digests as two uint64 columns. Consecutive windows share a text buffer."""
        words = self._words
        width = self._width
        digests = bytearray()
        for i, j in pairwise(
            find_run_offsets(starts - np.arange(len(starts))).tolist()
        ):
            start, end = starts[i], starts[j - 1] + width
            passage = b" ".join(words.between(start, end))
            offsets = [
                0,
                *np.cumsum(
                    words.ends[start:end] - words.starts[start:end] + 1
                ).tolist(),
            ]
            for left, right in zip(offsets, offsets[width:], strict=False):
                digests += xxhash.xxh3_128_digest(passage[left : right - 1])
        return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _group_by_digest(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct digest and a mask of the candidates with duplicate digests."""
    order = np.lexsort((candidates["low"], candidates["high"]))
    group_offsets = find_run_offsets(candidates[["high", "low"]][order])
    is_repeated = np.empty(len(candidates), bool)
    is_repeated[order] = (np.diff(group_offsets) > 1)[segment_ids(group_offsets)]
    return order[group_offsets[:-1]], is_repeated


def _confirm_repeats(shard: pa.Table) -> pa.Table:
    """Discard false positives and return the start indices of each block's repeated windows."""
    source_blocks = shard["block"].to_numpy()
    candidates, offsets = unpack(shard["suspects"], _CANDIDATE_DTYPE)
    local_repeats, local_offsets = unpack(shard["starts"], "<u4")
    _, is_repeated = _group_by_digest(candidates)
    rows = np.concatenate(
        [segment_ids(offsets)[is_repeated], segment_ids(local_offsets)]
    )
    blocks, starts = pack(
        source_blocks[rows],
        np.concatenate([candidates["start"][is_repeated], local_repeats]),
    )
    return pa.table({"block": blocks, "starts": starts})
