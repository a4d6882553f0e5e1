"""Read and write a tokenised corpus as binary shards with Elias-Fano encoded document offsets.

Each shard contains the following little-endian sections, in order:

- the concatenated token ids of its documents, 16-bit if the vocabulary fits and 32-bit otherwise;
- the start offset of each document plus the final end offset, Elias-Fano encoded;
- the document ids relative to the first one, also Elias-Fano encoded;
- a fixed-size footer with the section lengths.

The Parquet table `manifest` lists the shards in order. It is written last and references only files
from successful task attempts, so orphaned files from a lost executor are never read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    iter_row_chunks,
    find_run_offsets,
)
from cohortlens.llm.corpus import (
    select_id_and_text,
    get_num_splits,
    shared,
    estimate_text_bytes,
)
from cohortlens.llm.elias_fano import EliasFano
from cohortlens.llm.pieces import CHUNK_BYTES, ByteLevelTokenizer, PieceCache
from cohortlens.plans.ordered import OrderedTable
from cohortlens.sources.files import get_qualified_uri, list_directory

MAGIC = b"EFTOKEN1"
# Bytes per token, token count, offset section bytes, doc id section bytes, first doc id, magic.
_FOOTER_FORMAT = "<BQIIq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_IDS_PER_BATCH = 1 << 20
_SHARDS_SCHEMA = "shard int, file string, n_docs long, n_tokens long"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenise each full text, append `end_id`, and write the token ids sorted by `doc_id`.

    Each shard covers about `shard_bytes` of input text. A null or empty text encodes to just
    `end_id`. Null document ids sort first, and rows with duplicate ids are all written, ordered by
    text hash. Empty input produces no shards. `output_dir` must be new or empty, on storage that
    PyArrow can access from every executor.

    Returns the manifest, with columns `shard`, `file`, `n_docs`, `n_tokens` and `start`.
    """
    spark = docs_df.sparkSession
    if list_directory(spark, output_dir, hidden=True):
        raise FileExistsError(f"{output_dir} is not empty")
    tokenizer = ByteLevelTokenizer.load(tokenizer_path)
    token_dtype = np.dtype(
        "<u2" if max(end_id, len(tokenizer.token_bytes) - 1) < 1 << 16 else "<u4"
    )
    get_tokenizer = shared(spark, tokenizer)
    uri = _to_arrow_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PieceCache(get_tokenizer().encode_pieces)
        chunks = iter_row_chunks(batches, CHUNK_BYTES)
        encoded_chunks = (
            (chunk["doc_id"], cache.text_ids(chunk["text"])) for chunk in chunks
        )
        if (first_chunk := next(encoded_chunks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:08d}-{uuid.uuid4().hex[:12]}.tokens"
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            n_docs, n_tokens = _write_shard(
                file, chain([first_chunk], encoded_chunks), end_id, token_dtype
            )
        shard_ids = pa.array([shard_id], pa.int32())
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "file": [file_name],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    sort_cols = ["doc_id", "text_hash"]
    shards_df = (
        select_id_and_text(docs_df)
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(
            get_num_splits(spark, estimate_text_bytes(docs_df), shard_bytes), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(write_partition, _SHARDS_SCHEMA)
    )
    running_totals = OrderedTable.of(shards_df, ["shard"]).with_running_sums(
        {"end": F.col("n_tokens")}
    )
    manifest_df = running_totals.rows.selectExpr(
        *shards_df.columns, "end - n_tokens AS start"
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is set, a binary of little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(f"{input_dir}/manifest")
    uri = _to_arrow_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _iter_document_batches(
                    TokenShard(file), entry["start"], packed
                )

    num_partitions = (manifest_df.agg(F.max("shard")).first()[0] or 0) + 1
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest_df.repartitionById(num_partitions, "shard").mapInArrow(
        read_partition, schema
    )


class TokenShard:
    """Random-access reader for the documents in an open shard, for training data loaders."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(0, file.size() - _FOOTER_BYTES))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("this is not a complete token shard")
        id_bytes, n_tokens, offset_bytes, doc_id_bytes, first_doc_id, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index = file.read_at(offset_bytes + doc_id_bytes, n_tokens * id_bytes)
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._first_doc_id = first_doc_id
        self._boundaries = EliasFano.from_bytes(index[:offset_bytes])
        self._doc_ids = EliasFano.from_bytes(index[offset_bytes:])

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in the shard."""
        return self.ids(*self.offsets(index, index + 1).tolist())

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents in `[start, stop)`, plus the final end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets `[start, stop)`."""
        id_bytes = self._id_type.itemsize
        buffer = self._file.read_at((stop - start) * id_bytes, start * id_bytes)
        return np.frombuffer(buffer, self._id_type)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the `doc_id` of each document in `[start, stop)`."""
        null_count = len(self) - self._doc_ids.count
        relative_ids = self._doc_ids.select(
            max(start - null_count, 0), max(stop - null_count, 0)
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self._first_doc_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )


def _write_shard(
    file: pa.NativeFile,
    encoded_chunks: Iterable[tuple[pa.Array, pa.ListArray]],
    end_id: int,
    token_dtype: np.dtype,
) -> tuple[int, int]:
    """Stream documents to a shard and return its document and token counts."""
    doc_ids, lengths = [], []
    for chunk_doc_ids, token_ids in encoded_chunks:
        offsets = token_ids.offsets.to_numpy()
        file.write(
            np.insert(
                token_ids.values.to_numpy().astype(token_dtype), offsets[1:], end_id
            ).data
        )
        doc_ids.append(pc.drop_null(chunk_doc_ids).to_numpy())
        lengths.append(np.diff(offsets) + 1)
    non_null_ids = np.concatenate(doc_ids)
    offsets = sizes_to_offsets(np.concatenate(lengths))
    first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    n_tokens = int(offsets[-1])
    encoded_offsets = EliasFano.of(offsets).to_bytes()
    encoded_doc_ids = EliasFano.of(
        (non_null_ids - first_doc_id).view(np.uint64)
    ).to_bytes()
    footer = (
        token_dtype.itemsize,
        n_tokens,
        len(encoded_offsets),
        len(encoded_doc_ids),
        first_doc_id,
        MAGIC,
    )
    file.write(encoded_offsets + encoded_doc_ids + struct.pack(_FOOTER_FORMAT, *footer))
    return len(offsets) - 1, n_tokens


def _iter_document_batches(
    shard: TokenShard, shard_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    batch_bounds = find_run_offsets(
        shard.offsets(0, len(shard))[:-1] // _IDS_PER_BATCH
    ).tolist()
    for start, stop in pairwise(batch_bounds):
        offsets = shard.offsets(start, stop)
        ids = shard.ids(offsets[0], offsets[-1]).astype("<i4")
        local_offsets = offsets - offsets[0]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids(start, stop),
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    build_binary_array(ids, local_offsets)
                    if packed
                    else pa.ListArray.from_arrays(local_offsets, ids)
                ),
            }
        )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return get_qualified_uri(spark, path).replace("s3a://", "s3://", 1)
