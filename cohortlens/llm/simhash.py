"""Near-duplicate detection using SimHash (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming radius share a bit-flip variant halfway between them. Each
distinct fingerprint therefore emits its variants within half the radius, the variants are
shuffled, and fingerprints that collide on a variant are linked. Fingerprints are deduplicated
first, and the size of the Hamming ball bounds how many can produce the same variant, so large
clusters of documents do not cause task skew.

An odd radius 2t + 1 has no midpoint: one side must flip t + 1 bits. Of 2t + 1 differing bits, at
least t + 1 are set in the same fingerprint, so outside the ball of radius t it is enough to emit
the variants that clear t + 1 bits. At radius 3 this yields about 570 variants instead of 2,081,
with no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName
from cohortlens.llm.arrays import (
    iter_text_chunks,
    isin_sorted,
    segment_ids,
    pack,
    find_run_offsets,
    unpack,
)
from cohortlens.llm.components import find_component_roots
from cohortlens.llm.corpus import (
    salted_join,
    select_rows_by_key,
    get_num_splits,
    row_key,
    materialize,
    sanitize_text,
)
from cohortlens.llm.words import mix64

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Above this radius, the number of variants overflows the 16-bit mask index.
MAX_RADIUS = 6
_VARIANTS_PER_SHARD = 1 << 19
_VARIANTS_PER_TASK = 1 << 23
_MASKS_PER_BATCH = 1 << 21
_SHINGLES_PER_BATCH = 1 << 16
_VARIANT_DTYPE = np.dtype([("value", "<u8"), ("flip", "<u2")])


def fingerprint(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    Text is ASCII-lowercased and split into words on ASCII whitespace. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words forms
    a single shingle, and a null or empty text has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            raw_texts = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [_compute_simhash(raw, shingle_words) for raw in raw_texts], pa.int64()
            )

    return simhash(sanitize_text(text))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicate rows.

    Documents are linked when their fingerprints differ in at most `radius` bits. `component_id` is
    the smallest id in the connected component, and is null only if all of its ids are null.
    Null and empty texts are linked like any other. Empty input produces empty output.
    """
    rows, nodes = _cluster_fingerprints(docs, shingle_words, radius)
    min_ids = nodes.groupBy("root").agg(F.min("first.key.doc_id").alias("component_id"))
    labels = salted_join(
        nodes.select("fingerprint", "root"), min_ids, "root", spread="fingerprint"
    )
    return salted_join(rows, labels, "fingerprint", spread="key").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    _, nodes = _cluster_fingerprints(docs, shingle_words, radius)
    return select_rows_by_key(
        docs, nodes.groupBy("root").agg(F.min("first")["key"]).drop("root")
    )


def build_fingerprint_edges(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Build distinct edges (`a`, `b`) within `radius` from a column of distinct fingerprints.

    Fingerprints that collide on a variant are linked to one representative rather than pairwise.
    This yields the same connected components as linking all pairs within the radius.
    """
    spark = fingerprints.sparkSession
    ball = _HalfBall.of(radius)
    estimated_variants = fingerprints.count() * ball.mean_variants
    num_shards = get_num_splits(spark, estimated_variants, _VARIANTS_PER_SHARD)

    def find_collisions(shard: pa.Table) -> pa.Table:
        return ball.colliding_pairs(unpack(shard["variants"], _VARIANT_DTYPE)[0])

    return (
        fingerprints.toDF("fingerprint")
        .repartition(
            get_num_splits(spark, estimated_variants, _VARIANTS_PER_TASK), "fingerprint"
        )
        .mapInArrow(
            partial(_emit_variants, ball, num_shards), "shard long, variants binary"
        )
        .groupBy("shard")
        .applyInArrow(find_collisions, "a long, b long")
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint's first row and component root."""
    hashed = docs.select(row_key().alias("key"), fingerprint("text", shingle_words))
    rows = materialize(hashed.toDF("key", "fingerprint"), "fingerprints")
    nulls_last = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(nulls_last).alias("first")), "classes"
    )
    roots = find_component_roots(
        build_fingerprint_edges(distinct.select("fingerprint"), radius)
    )
    nodes = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return rows, nodes.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


@dataclass(frozen=True)
class _HalfBall:
    """Bit-flip masks for half the search radius, in ascending order of Hamming weight.

    The first `inner` masks always apply. The rest apply only if all the bits they flip are set.
    """

    masks: np.ndarray
    inner: int
    mean_variants: int

    @classmethod
    def of(cls, radius: int) -> "_HalfBall":
        if not 0 <= radius <= MAX_RADIUS:
            raise ValueError(f"the radius must be from 0 to {MAX_RADIUS}, not {radius}")
        max_flips = math.ceil(radius / 2)
        flips = (
            bits
            for k in range(max_flips + 1)
            for bits in combinations(range(FINGERPRINT_BITS), k)
        )
        masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
        num_inner = int((np.bitwise_count(masks) <= radius // 2).sum())
        return cls(masks, num_inner, num_inner + (len(masks) - num_inner >> max_flips))

    def variants(self, fingerprints: np.ndarray) -> np.ndarray:
        is_applicable = fingerprints[:, None] & self.masks == self.masks
        is_applicable[:, : self.inner] = True
        row_idx, mask_idx = np.nonzero(is_applicable)
        variants = np.empty(len(mask_idx), _VARIANT_DTYPE)
        variants["value"], variants["flip"] = (
            fingerprints[row_idx] ^ self.masks[mask_idx],
            mask_idx,
        )
        return variants

    def colliding_pairs(self, variants: np.ndarray) -> pa.Table:
        """Pair fingerprints that share a variant with the fingerprint nearest to that variant.

        A variant is skipped unless its nearest fingerprint is within the inner ball.
        """
        values = np.sort(variants["value"])
        matches = variants[
            isin_sorted(variants["value"], values[1:][values[1:] == values[:-1]])
        ]
        matches = matches[np.lexsort((matches["flip"], matches["value"]))]
        fingerprints = (matches["value"] ^ self.masks[matches["flip"]]).view(np.int64)
        group_offsets = find_run_offsets(matches["value"])
        nearest = group_offsets[segment_ids(group_offsets)]
        has_edge = (matches["flip"][nearest] < self.inner) & (
            nearest != np.arange(len(matches))
        )
        src = fingerprints[has_edge]
        dst = fingerprints[nearest[has_edge]]
        return pa.table({"a": np.minimum(src, dst), "b": np.maximum(src, dst)})


def _emit_variants(
    ball: _HalfBall, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = _MASKS_PER_BATCH // len(ball.masks)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for offset in range(0, len(fingerprints), chunk_size):
            variants = ball.variants(fingerprints[offset : offset + chunk_size])
            shard_ids, packed = pack(mix64(variants["value"]) % shards, variants)
            yield pa.record_batch({"shard": shard_ids, "variants": packed})
