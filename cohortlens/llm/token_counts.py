"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree whose leaves are spans of complete pre-tokens. Whether a position
is a valid span boundary depends only on the two adjacent characters. Each edit is therefore
extended by one character on each side, the overlapping leaves are re-encoded, and their ancestors
are updated. The count always matches that of encoding the edited text from scratch.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from cohortlens.llm.arrays import (
    segment_ids,
    get_data_and_offsets,
    iter_row_chunks,
    find_run_offsets,
)
from cohortlens.llm.corpus import select_id_and_text, shared, sanitize_text
from cohortlens.llm.pieces import (
    CHUNK_BYTES,
    ByteLevelTokenizer,
    PieceCache,
    safe_split_mask,
    split_pieces,
)
from cohortlens.llm.segment_tree import SegmentTree
from cohortlens.plans.literals import to_arrow_table

LEAF_BYTES = 128
_CHARS_PER_BATCH = 1 << 20
_TREES_SCHEMA = (
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("n_tokens", LongType())
    .add("tree", BinaryType())
)
_EDITED_TREES_SCHEMA = (
    StructType([*_TREES_SCHEMA])
    .add("n_tokens_before", LongType())
    .add("n_edits", LongType())
    .add("n_chars_encoded", LongType())
)


def build_count_trees(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens` and `tree` per row: the state to persist between edits.

    Null text becomes an empty string with zero tokens. Ids may be null or duplicated.
    """
    get_tokenizer = shared(docs.sparkSession, ByteLevelTokenizer.load(tokenizer_file))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PieceCache(get_tokenizer().encode_pieces)
        for chunk in iter_row_chunks(batches, CHUNK_BYTES):
            trees = [
                SegmentTree.of(leaves) for leaves in _build_leaves(cache, chunk["text"])
            ]
            with_counts = chunk.append_column(
                "n_tokens", [tree.tokens for tree in trees]
            )
            yield with_counts.append_column("tree", [tree.to_bytes() for tree in trees])

    return select_id_and_text(docs).mapInArrow(build_trees, _TREES_SCHEMA)


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply edits to the trees, adding `n_tokens_before`, `n_edits` and `n_chars_encoded`.

    An edit replaces `length` code points at zero-based offset `start` in document `doc_id` with
    `replacement`. A document's edits are applied in `sequence` order, nulls first, with ties broken
    by the other columns. Duplicate edits are each applied. Ranges are clamped to the text.
    A null `length` is treated as zero and a null `replacement` as empty. Edits with a null `start`
    or no matching document are ignored. Rows that share an id each receive that id's edits, and
    rows without edits pass through unchanged.
    """
    get_tokenizer = shared(trees.sparkSession, ByteLevelTokenizer.load(tokenizer_file))
    valid_edits = edits.dropna(subset=["doc_id", "start"]).select(
        F.col("doc_id").cast("long"),
        "sequence",
        F.col("start").cast("long"),
        F.greatest(F.col("length").cast("long"), F.lit(0)).alias("length"),
        sanitize_text("replacement").alias("text"),
    )

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk.to_pylist() for chunk in iter_row_chunks(batches))
        buffer, buffer_size = [], 0
        for document in _iter_edited_documents(
            get_tokenizer(), chain.from_iterable(chunks)
        ):
            buffer.append(document.row())
            buffer_size += len(document.text) + LEAF_BYTES
            if buffer_size >= _CHARS_PER_BATCH:
                yield from to_arrow_table(buffer, _EDITED_TREES_SCHEMA).to_batches()
                buffer, buffer_size = [], 0
        yield from to_arrow_table(buffer, _EDITED_TREES_SCHEMA).to_batches()

    # Sort edits after their document so they can be streamed instead of collected in memory.
    return (
        trees.select(*_TREES_SCHEMA.names)
        .unionByName(valid_edits, allowMissingColumns=True)
        .repartition(F.coalesce("doc_id", F.xxhash64("text")))
        .sortWithinPartitions(
            "doc_id", F.isnull("tree"), "sequence", "start", "length", "text"
        )
        .drop("sequence")
        .mapInArrow(edit_partition, _EDITED_TREES_SCHEMA)
    )


class _Document:
    """A document's text and segment tree, kept in sync as edits are applied."""

    def __init__(self, row: dict) -> None:
        self.text = row["text"]
        self._doc_id = row["doc_id"]
        self._tree = SegmentTree.from_bytes(row["tree"])
        self._tokens_before = self._tree.tokens
        self._edits = 0
        self._chars_encoded = 0

    def edit(
        self, tokenizer: ByteLevelTokenizer, start: int, length: int, new_text: str
    ) -> None:
        start, end = (
            max(0, min(offset, len(self.text))) for offset in (start, start + length)
        )
        first_leaf, region_start, _ = self._tree.locate(start - 1)
        last_leaf, _, region_end = self._tree.locate(end)
        region = self.text[region_start:start] + new_text + self.text[end:region_end]
        leaf_texts = _split_into_leaves(region)
        leaf_counts = zip(
            map(len, leaf_texts), map(len, tokenizer.encode(leaf_texts)), strict=True
        )
        self._tree.replace(first_leaf, last_leaf + 1, list(leaf_counts))
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self._edits += 1
        self._chars_encoded += len(region)

    def row(self) -> tuple:
        state = self._doc_id, self.text, self._tree.tokens, self._tree.to_bytes()
        return *state, self._tokens_before, self._edits, self._chars_encoded


def _iter_edited_documents(
    tokenizer: ByteLevelTokenizer, rows: Iterable[dict]
) -> Iterator[_Document]:
    for doc_id, group in groupby(rows, itemgetter("doc_id")):
        if doc_id is None:
            yield from map(_Document, group)
            continue
        documents = []
        for row in group:
            if row["tree"] is not None:
                documents.append(_Document(row))
                continue
            for document in documents:
                document.edit(tokenizer, row["start"], row["length"], row["text"])
        yield from documents


def _build_leaves(cache: PieceCache, texts: pa.Array) -> list[np.ndarray]:
    """Split each text into leaves of about `LEAF_BYTES` and count their characters and tokens."""
    pieces, text_offsets = split_pieces(texts)
    data, byte_offsets = get_data_and_offsets(pieces)
    relative_offsets = (
        byte_offsets[:-1] - byte_offsets[text_offsets[segment_ids(text_offsets)]]
    )
    bounds = np.union1d(find_run_offsets(relative_offsets // LEAF_BYTES), text_offsets)
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    char_offsets = byte_offsets[bounds] - np.searchsorted(
        continuation_idx, byte_offsets[bounds]
    )
    token_offsets = cache.piece_ids(pieces).offsets.to_numpy()[bounds]
    leaves = np.column_stack([np.diff(char_offsets), np.diff(token_offsets)])
    return np.split(leaves, np.searchsorted(bounds, text_offsets[1:-1]))


def _split_into_leaves(region: str) -> list[str]:
    """Return a region as one leaf, or split it if it exceeds three times `LEAF_BYTES`."""
    data = region.encode()
    if len(data) <= 3 * LEAF_BYTES:
        return [region]
    split_points = np.append(
        0, np.flatnonzero(safe_split_mask(np.frombuffer(data, np.uint8)))
    )
    leaf_starts = split_points[
        find_run_offsets(split_points // LEAF_BYTES)[:-1]
    ].tolist()
    return [
        data[start:end].decode() for start, end in pairwise([*leaf_starts, len(data)])
    ]
