"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

Training uses non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017), so no negative
labels are required. Unlabelled texts are treated as negatives, and their risk is corrected for the
known class prior and clamped at zero. The model is linear in hashed words and word stems. Feature
counting and selection run in Spark; only the sampled examples' feature counts are collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName
from cohortlens.llm.arrays import (
    iter_text_chunks,
    segment_ids,
    iter_row_chunks,
    find_run_offsets,
)
from cohortlens.llm.corpus import sample_ids, materialize, sanitize_text
from cohortlens.llm.words import Words

THRESHOLD = 0.5
# Hash each word in full and by prefix, so that unseen forms of a known stem also match.
# A feature's low bits store its index in this tuple, which is ordered from most to least specific.
_STEM_BYTES = (None, 6, 4)
_KIND_BITS = 2
# Per-text feature counts are clipped to this value.
_MAX_FEATURE_COUNT = 3
_MIN_PRECISION = 0.4
_MIN_EVIDENCE = 5.0
_FILTER_BITS = 18
_STEPS = 300
_LOGISTIC_STEPS = 100
_LEARNING_RATE = 0.1
_RIDGE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: feature hashes in ascending order (`cues`), their weights, and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: ColumnOrName = "text") -> Column:
        """Score each full text from 0 to 1; >= 0.5 is toxic. Null or empty text has no features."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches):
                row_idx, feature_idx, counts = _count_selected_features(
                    self.cues, texts
                )
                logits = (
                    np.bincount(row_idx, self.weights[feature_idx] * counts, len(texts))
                    + self.bias
                )
                yield pa.array(_sigmoid(logits))

        return toxicity(sanitize_text(text_col))

    def drop_toxic(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that score below the threshold, preserving duplicates and all columns."""
        return docs_df.filter(self.score() < THRESHOLD)


def train_from_labels(
    docs_df: DataFrame, labels_df: DataFrame, **options
) -> ToxicityModel:
    """Train from `doc_id` and `toxic` labels. Negatives are only used to estimate the prior."""
    is_toxic = F.col("toxic").cast("boolean")
    prior = labels_df.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    return train_toxicity_model(docs_df, labels_df.filter(is_toxic), prior, **options)


def train_toxicity_model(
    docs_df: DataFrame,
    toxic_ids_df: DataFrame,
    prior: float,
    max_examples: int = 10_000,
) -> ToxicityModel:
    """Train with each `doc_id` in `toxic_ids_df` as a positive and all documents as unlabelled.

    `prior` is the fraction of toxic documents. The weights are fitted on at most `max_examples`
    from each set, sampled by id hash; rows with a null id are never sampled. Every word and stem
    that distinguishes the sampled positives from all of `docs_df` is selected as a feature.
    Duplicate texts all contribute to the risk, as they do to the prior, but count once in feature
    selection. With no examples or no discriminative features, the model flags nothing as toxic.
    """
    examples_df = _sample_examples(docs_df, toxic_ids_df, max_examples)
    num_positive, num_unlabelled = examples_df.agg(
        F.sum("positive"), F.sum("unlabelled")
    ).first()
    features, llr = np.empty(0, np.uint64), np.empty(0)
    if num_positive and num_unlabelled:
        positive_df = examples_df.filter("positive > 0")
        positive_weight = prior * docs_df.count() / num_positive
        features, llr = _select_features(
            positive_df, _deduplicate_texts(docs_df), positive_weight
        )
    if not len(features):
        return ToxicityModel(
            features, np.empty(0), float(np.log(np.clip(prior, 1e-6, 0.5)))
        )

    @F.arrow_udf("array<int>")
    def extract_feature_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            row_idx, feature_idx, counts = _count_selected_features(features, texts)
            offsets = np.searchsorted(
                np.repeat(row_idx, counts), np.arange(len(texts) + 1)
            )
            yield pa.ListArray.from_arrays(
                offsets, np.repeat(feature_idx, counts).astype(np.int32)
            )

    training_table = (
        examples_df.withColumn("cues", extract_feature_indices("text"))
        .groupBy("cues")
        .agg(F.sum("positive") / num_positive, F.sum("unlabelled") / num_unlabelled)
        .orderBy("cues")
        .toArrow()
    )
    feature_lists, *fractions = (
        values.combine_chunks() for values in training_table.columns
    )
    ridge = _RIDGE * prior / num_positive / llr
    return ToxicityModel(
        features,
        *minimise_pu_risk(feature_lists, *map(np.array, fractions), prior, ridge),
    )


def minimise_pu_risk(
    feature_lists: pa.ListArray,
    positive_frac: np.ndarray,
    unlabelled_frac: np.ndarray,
    prior: float,
    ridge: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam and return the weights and bias.

    Each entry of `feature_lists` holds feature indices and represents the given fractions of the
    positive and unlabelled examples. The negative-class risk is the risk on unlabelled examples
    minus `prior` times the risk on positives. It is clamped at zero, since only overfitting could
    make it negative. Weights are non-negative, with a per-feature L2 penalty given by `ridge`.

    Training uses the sigmoid loss, which is robust to a slightly misspecified prior. The warm-up
    steps use the logistic loss, whose gradient does not vanish on initially misclassified examples.
    """
    row_idx = segment_ids(feature_lists.offsets.to_numpy())
    feature_idx = feature_lists.flatten().to_numpy()
    negative_frac = unlabelled_frac - prior * positive_frac
    params = np.append(np.ones(len(ridge)), -2.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(row_idx, params[feature_idx], len(feature_lists)) + params[-1]
        )
        scores = _sigmoid(logits)
        if step <= _LOGISTIC_STEPS:
            loss = np.logaddexp(0, logits)
            neg_slope = scores
            pos_slope = 1 - scores
        else:
            loss = scores
            neg_slope = scores * (1 - scores)
            pos_slope = scores * (1 - scores)
        logit_grad = (
            negative_frac @ loss >= 0
        ) * negative_frac * neg_slope - prior * positive_frac * pos_slope
        weight_grad = (
            np.bincount(feature_idx, logit_grad[row_idx], len(ridge))
            + ridge * params[:-1]
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        params -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(params[-1])


def _sample_examples(
    docs_df: DataFrame, toxic_ids_df: DataFrame, sample_size: int
) -> DataFrame:
    """Return each sampled `text` with its counts in the `positive` and `unlabelled` samples."""
    sampled_ids_df = (
        sample_ids(toxic_ids_df, sample_size)
        .selectExpr("doc_id", "true AS positive")
        .union(sample_ids(docs_df, sample_size).selectExpr("doc_id", "false"))
    )
    # Document ids may be duplicated, so keep one text per id in each sample.
    texts_df = (
        docs_df.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_ids_df), "doc_id")
        .groupBy("doc_id", "positive")
        .agg(F.min("text").alias("text"))
    )
    counts_df = texts_df.groupBy("text").agg(
        F.count_if("positive"), F.count_if(~F.col("positive"))
    )
    return materialize(
        counts_df.toDF("text", "positive", "unlabelled"), "toxicity-examples"
    )


def _deduplicate_texts(docs_df: DataFrame) -> DataFrame:
    """Deduplicate `text`. Only texts with a duplicate hash need to be shuffled and compared."""
    texts_df = docs_df.select(sanitize_text().alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    duplicate_hashes_df = (
        texts_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    duplicate_hashes_df = materialize(duplicate_hashes_df, "toxicity-copies")
    deduped_df = (
        texts_df.join(duplicate_hashes_df, "hash", "left_semi")
        .select("text")
        .distinct()
    )
    return (
        texts_df.join(duplicate_hashes_df, "hash", "left_anti")
        .select("text")
        .union(deduped_df)
    )


def _select_features(
    positive_df: DataFrame, unlabelled_df: DataFrame, positive_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in positive texts and their log-likelihood ratios.

    To estimate precision, each positive represents `positive_weight` toxic unlabelled texts.
    Among features that occur in exactly the same positives, only the most specific are kept.
    Otherwise the stem of a single insult would flag every harmless word with the same prefix.
    """
    num_positive = positive_df.count()
    base_rate = num_positive / (num_positive + unlabelled_df.count())
    counts_df = (
        positive_df.selectExpr("text", "1 AS positive", "0 AS unlabelled")
        .union(unlabelled_df.selectExpr("text", "0", "1"))
        .withColumn("mark", F.hash("text"))
        .mapInArrow(
            _count_features, "feature long, texts long, marks long, p long, u long"
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "marks", "p", "u")))
    )
    p, u = F.col("p"), F.col("u") + 0.5
    precision = positive_weight * p / u
    llr = p * F.log(p / (p + u) / base_rate) + u * F.log(u / (p + u) / (1 - base_rate))
    specificity_window = Window.partitionBy("marks", "p").orderBy(
        F.pmod("feature", F.lit(1 << _KIND_BITS))
    )
    selected = (
        counts_df.filter((F.col("texts") > 1) & (p / (p + u) > base_rate))
        .filter((precision >= _MIN_PRECISION) & (llr >= _MIN_EVIDENCE))
        .select(
            "feature",
            llr.alias("evidence"),
            F.rank().over(specificity_window).alias("place"),
        )
        .filter("place = 1")
        .toArrow()
    )
    features = selected["feature"].to_numpy().view(np.uint64)
    return np.sort(features), selected["evidence"].to_numpy()[np.argsort(features)]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per feature.

    `texts` counts the positive texts that contain the feature and `marks` sums their hashes.
    `p` and `u` are its clipped occurrence counts in positive and unlabelled texts.
    """
    for chunk in iter_row_chunks(batches):
        row_idx, features = _extract_features(chunk["text"])
        unique_features, feature_idx = np.unique(features, return_inverse=True)
        row_idx, feature_idx, counts = _clipped_counts(
            row_idx, feature_idx, len(unique_features)
        )
        is_positive, is_unlabelled = (
            np.array([chunk["positive"], chunk["unlabelled"]])[:, row_idx] > 0
        )
        terms = {
            "texts": is_positive,
            "marks": is_positive * chunk["mark"].to_numpy()[row_idx],
        }
        terms |= {"p": is_positive * counts, "u": is_unlabelled * counts}
        sums = {
            name: np.bincount(feature_idx, term).astype(np.int64)
            for name, term in terms.items()
        }
        yield pa.record_batch({"feature": unique_features.view(np.int64), **sums})


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word and stem."""
    words = Words.folded(texts)
    hashes = [
        words.hashes(size) << _KIND_BITS | kind for kind, size in enumerate(_STEM_BYTES)
    ]
    return np.tile(segment_ids(words.offsets), len(hashes)), np.concatenate(hashes)


def _count_selected_features(
    selected: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, indices into `selected` and clipped counts, sorted by row and feature."""
    row_idx, features = _extract_features(texts)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[selected >> 64 - _FILTER_BITS] = True
    candidates = np.flatnonzero(
        prefilter[(features >> 64 - _FILTER_BITS).view(np.int64)]
    )
    feature_idx = np.searchsorted(selected, features[candidates]).clip(
        max=len(selected) - 1
    )
    is_match = selected[feature_idx] == features[candidates]
    return _clipped_counts(
        row_idx[candidates[is_match]], feature_idx[is_match], len(selected)
    )


def _clipped_counts(
    row_idx: np.ndarray, feature_idx: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    flat_idx = np.sort(row_idx * num_features + feature_idx)
    run_offsets = find_run_offsets(flat_idx)
    return *np.divmod(flat_idx[run_offsets[:-1]], num_features), np.diff(
        run_offsets
    ).clip(max=_MAX_FEATURE_COUNT)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
