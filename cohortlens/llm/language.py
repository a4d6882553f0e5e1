"""Identify the languages of a document and their proportions (based on Lui, Lau and Baldwin 2014).

Each language is modelled as a distribution over hashed byte n-grams, counted over all training
documents. A text is split into short segments, each assumed to be monolingual, and
expectation-maximisation estimates the maximum-likelihood proportions. Languages are added to the
mixture greedily, as long as each improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.arrays import (
    iter_text_chunks,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    get_data_and_offsets,
    iter_row_chunks,
)
from cohortlens.llm.corpus import select_id_and_text, shared, sanitize_text
from cohortlens.llm.words import SPACE

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
SEGMENT_BYTES = 32
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Knuth's multiplier for hashing 32-bit keys.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Interpolation weight of the background distribution pooled over all languages.
_SMOOTHING_WEIGHT = 0.02
_LANGUAGES_PER_BATCH = 16
_EM_STEPS = 12
_MIN_LOG_RATIO = -60.0
_NON_LETTERS_AS_SPACE = bytes(
    b if b > 0x7F or chr(b).isalpha() else SPACE for b in range(256)
)
_RESULT_SCHEMA = (
    "doc_id long, lang_pred string, score double, proportions map<string, double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, with their log-probabilities for each n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame, penalty: float = 1.0) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and the language `proportions` for every row.

        `lang_pred` is the language with the largest proportion, with ties broken alphabetically.
        `score` is that proportion times the probability that this part of the text is in that
        language. Each additional language must improve the log-likelihood by `penalty` times the
        log of the text length. Null texts and texts without letters get `und` with score 0, as do
        all texts if the model has no languages.
        """
        get_model = shared(docs.sparkSession, self)

        def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_row_chunks(batches):
                predictions = get_model()._mixtures(chunk["text"], penalty)
                yield pa.record_batch({"doc_id": chunk["doc_id"], **predictions})

        return select_id_and_text(docs).mapInArrow(identify, _RESULT_SCHEMA)

    def _mixtures(self, texts: pa.Array, penalty: float) -> dict[str, pa.Array]:
        labels = pa.array([*self.languages, UNDETERMINED])
        weights = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(np.array(pc.match_substring_regex(texts, r"\pL")))
        if self.languages and len(valid_rows):
            log_likelihoods, offsets = self._segment_evidence(texts.take(valid_rows))
            mixtures = select_mixtures(log_likelihoods, offsets, penalty)
            weights[valid_rows, :-1] = mixtures.T
            scores[valid_rows] = mixtures.max(axis=0) * _confidence(
                log_likelihoods, offsets, mixtures
            )
        rows, lang_ids = np.nonzero(weights)
        map_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        proportions = pa.MapArray.from_arrays(
            map_offsets, labels.take(lang_ids), weights[rows, lang_ids]
        )
        top_langs = labels.take(
            np.where(weights.any(axis=1), weights.argmax(axis=1), len(labels) - 1)
        )
        return {
            "lang_pred": top_langs,
            "score": pa.array(scores.clip(0, 1)),
            "proportions": proportions,
        }

    def _segment_evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods by language and segment, and each text's segment offsets.

        Log-likelihoods are relative to the most likely language for each segment.
        """
        buckets, byte_offsets = _ngram_buckets(texts)
        segment_counts = np.maximum(
            1, (np.diff(byte_offsets) + SEGMENT_BYTES // 2) // SEGMENT_BYTES
        )
        segment_indices = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        starts = (
            np.repeat(byte_offsets[:-1], segment_counts)
            + segment_indices * SEGMENT_BYTES
        )
        log_likelihoods = np.array(
            [
                np.add.reduceat(
                    sum(log_probs.take(bucket_ids) for bucket_ids in buckets), starts
                )
                for log_probs in self.log_probabilities
            ],
            np.float64,
        )
        # Divide by the number of n-grams covering each byte, as they are strongly correlated.
        log_ratios = (log_likelihoods - log_likelihoods.max(axis=0)) / sum(NGRAM_ORDERS)
        return log_ratios.clip(min=_MIN_LOG_RATIO), sizes_to_offsets(segment_counts)


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text` by `lang`, skipping null labels.

    The model takes half a megabyte per language and is broadcast, so exceeding `max_languages`
    raises a ValueError. Duplicate rows are counted each time.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    languages = sorted(row.lang for row in language_rows)
    totals = (
        labelled.mapInArrow(partial(_count_ngrams, languages), "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.put(totals["cell"].to_numpy(), totals["count"].to_numpy())
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    pooled = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT * pooled
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def select_mixtures(
    log_likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate proportions by language and text from log-likelihoods by language and segment."""
    sizes = np.diff(offsets)
    min_gain = penalty * np.log(sizes * SEGMENT_BYTES)
    top_langs = np.add.reduceat(log_likelihoods, offsets[:-1], axis=1).argmax(axis=0)
    mixtures = np.eye(len(log_likelihoods))[:, top_langs]
    current_loglik = log_likelihoods[
        np.repeat(top_langs, sizes), np.arange(offsets[-1])
    ]
    active = np.arange(len(sizes))
    while len(active):
        segments = concat_ranges(offsets[active], sizes[active])
        bounds = sizes_to_offsets(sizes[active])
        # A language can only improve segments where it is more likely than the current mixture.
        segment_gains = (log_likelihoods[:, segments] - current_loglik[segments]).clip(
            min=0
        )
        max_gains = np.add.reduceat(segment_gains, bounds[:-1], axis=1) * (
            mixtures[:, active] == 0
        )
        can_improve = max_gains.max(axis=0) > min_gain[active]
        active = active[can_improve]
        candidate_langs = max_gains.argmax(axis=0)[can_improve]

        segments = concat_ranges(offsets[active], sizes[active])
        bounds = sizes_to_offsets(sizes[active])
        lang_mask = mixtures[:, active] > 0
        lang_mask[candidate_langs, np.arange(len(active))] = True
        new_mixtures, new_loglik = _expectation_maximisation(
            np.exp(log_likelihoods[:, segments]), bounds, lang_mask
        )
        improved = (
            np.add.reduceat(new_loglik - current_loglik[segments], bounds[:-1])
            > min_gain[active]
        )
        current_loglik[segments] = new_loglik
        active = active[improved]
        mixtures[:, active] = new_mixtures[:, improved]
    return mixtures


def _expectation_maximisation(
    likelihoods: np.ndarray, offsets: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's proportions over `lang_mask`; return them with segment log-likelihoods."""
    sizes = np.diff(offsets)
    mixtures = lang_mask / lang_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(mixtures, sizes, axis=1)
        mixtures = (
            np.add.reduceat(joint / joint.sum(axis=0), offsets[:-1], axis=1) / sizes
        )
    return mixtures, np.log(
        (likelihoods * np.repeat(mixtures, sizes, axis=1)).sum(axis=0)
    )


def _confidence(
    log_likelihoods: np.ndarray, offsets: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Return the posterior of each text's top language, given the segments attributed to it."""
    text_ids = segment_ids(offsets)
    top_langs = mixtures.argmax(axis=0)
    joint = np.exp(log_likelihoods) * mixtures[:, text_ids]
    responsibilities = joint[top_langs[text_ids], np.arange(len(text_ids))] / joint.sum(
        axis=0
    )
    totals = np.add.reduceat(log_likelihoods * responsibilities, offsets[:-1], axis=1)
    odds = np.exp(totals - totals.max(axis=0))
    return odds[top_langs, np.arange(len(top_langs))] / odds.sum(axis=0)


def _count_ngrams(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts before the shuffle, flushing if too many languages accumulate."""
    counts: dict[str, np.ndarray] = defaultdict(
        partial(np.zeros, _NUM_BUCKETS, np.int64)
    )

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            language, bucket_counts = counts.popitem()
            cells = languages.index(language) * _NUM_BUCKETS + np.flatnonzero(
                bucket_counts
            )
            yield pa.record_batch(
                {"cell": cells, "count": bucket_counts[bucket_counts > 0]}
            )

    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            for texts in iter_text_chunks(
                [batch["text"].filter(pc.equal(batch["lang"], language))]
            ):
                for buckets in _ngram_buckets(texts)[0]:
                    counts[language] += np.bincount(buckets, minlength=_NUM_BUCKETS)
            if len(counts) > _LANGUAGES_PER_BATCH:
                yield from flush_counts()
    yield from flush_counts()


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every byte position for each n-gram order, and the text offsets.

    Texts are first normalised to lowercase letters, with one space around and between words.
    """
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
    )
    data, offsets = get_data_and_offsets(lowercased)
    padded = np.insert(data, np.repeat(offsets, 2)[1:-1], SPACE).tobytes()
    data = np.frombuffer(padded.translate(_NON_LETTERS_AS_SPACE), np.uint8)
    offsets = offsets + 2 * np.arange(len(offsets))
    is_extra_space = np.append(False, (data[1:] == SPACE) & (data[:-1] == SPACE))
    is_extra_space[offsets[:-1]] = False
    data = data[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)

    ngrams = np.ndarray(
        len(data), "<u4", data.tobytes() + bytes(3), strides=(1,)
    ).copy()
    for bytes_left in (1, 2, 3):
        ngrams[(offsets[1:] - bytes_left).clip(min=0)] &= (1 << 8 * bytes_left) - 1
    hashes_by_order = (
        (ngrams & (1 << 8 * order) - 1) * _HASH_MULTIPLIER for order in NGRAM_ORDERS
    )
    return [
        (hashes >> 32 - _BUCKET_BITS).astype(np.intp) for hashes in hashes_by_order
    ], offsets
