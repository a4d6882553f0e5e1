"""Tests for the toxicity and language classifiers on unseen synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm.language import select_mixtures, train_language_model
from cohortlens.llm.toxicity import (
    minimise_pu_risk,
    train_from_labels,
    train_toxicity_model,
)
from cohortlens.plans.literals import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic toxic words, and the consonants of three synthetic languages.
TOXIC_WORDS = ["xwyq", "quxjy", "jywxqq", "wwyjxqu", "yxyxqj"]
LANGUAGE_ALPHABETS = {"aa": "bdgl", "bb": "ptkr", "cc": "мнжш"}
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    words = generate_text(num_words, seed).split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(num_words), toxic_word)
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(80, n))
        for n in range(800)
    ]
    positives_df = create_literal_df(
        spark, [(None,), *((n,) for n in range(0, 800, 16))], "doc_id long"
    )
    return train_toxicity_model(
        documents(spark, rows + make_edge_case_rows()),
        positives_df,
        1 / 8,
        max_examples=500,
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (generate_text(200, n, LANGUAGE_ALPHABETS[lang]), lang)
        for lang in LANGUAGE_ALPHABETS
        for n in range(20)
    ]
    rows += [(generate_text(500, 1, "xyz"), None), (None, "aa"), ("", "bb")]
    labelled_df = create_literal_df(spark, rows, "text string, lang string")
    return train_language_model(with_conflicting_columns(labelled_df))


def test_toxicity_model_trains_without_negative_labels(spark, toxicity):
    clean_rows = [
        *((n, generate_text(80, n)) for n in range(2000, 2100)),
        *make_edge_case_rows(),
    ]
    toxic_rows = [(n, generate_toxic_text(n)) for n in range(3000, 3100)]
    toxic_rows.append((4000, f"{generate_text(60_000, 1)} XWYQ! Quxjy, yxyxqj."))
    docs_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = toxicity.drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert all(
        0 <= score <= 1 for (score,) in docs_df.select(toxicity.score()).collect()
    )
    assert toxicity.drop_toxic(documents(spark, [])).isEmpty()


def test_training_is_robust_to_heavily_duplicated_toxic_text(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(80, n))
        for n in range(800)
    ]
    rows += [(n, generate_toxic_text(1)) for n in range(800, 4000, 8)]
    labels_df = create_literal_df(
        spark, [(n, int(n % 8 == 0)) for n, _ in rows[::3]], LABELS_SCHEMA
    )
    docs_df = documents(spark, rows)
    filtered_df = train_from_labels(docs_df, labels_df).drop_toxic(docs_df)
    assert_same_rows(filtered_df.select("doc_id"), [(n,) for n, _ in rows if n % 8])


def test_toxicity_feature_count_is_not_capped(spark):
    # Synthetic toxic words: 3,000 that occur in ten documents each, and 30 that occur in six.
    toxic_phrases = [
        " ".join(f"{30 * group + n:04d}" for n in range(30)) for group in range(101)
    ]
    toxic_texts = [
        f"{toxic_phrases[n // 10]} {generate_text(5, n)}" for n in range(1006)
    ]
    clean_texts = [generate_text(30, n) for n in range(2000, 11_054)]
    positives_df = spark.range(len(toxic_texts)).toDF("doc_id")
    model = train_toxicity_model(
        documents(spark, enumerate(toxic_texts + clean_texts)), positives_df, 0.1
    )
    assert len(model.cues) >= 3030
    unseen_df = documents(spark, enumerate([generate_text(30, 20_000), *toxic_phrases]))
    assert_same_rows(model.drop_toxic(unseen_df).select("doc_id"), [(0,)])


def test_feature_selection_uses_all_distinct_texts(spark, either_size):
    rows = [
        (n, f"{generate_text(20, n)} {TOXIC_WORDS[0] * (n < 20)}") for n in range(200)
    ]
    positives_df = spark.range(20).toDF("doc_id")

    def is_feature_selected(extra_texts):
        # Rows with a null doc_id are never sampled as training examples.
        docs_df = documents(spark, rows + [(None, text) for text in extra_texts])
        model = train_toxicity_model(docs_df, positives_df, 0.1)
        scores_df = documents(spark, enumerate([TOXIC_WORDS[0], ""])).select(
            model.score()
        )
        return len(set(scores_df.collect())) > 1

    assert not is_feature_selected(
        f"{generate_text(20, n)} {TOXIC_WORDS[0]}" for n in range(1000, 1400)
    )
    assert is_feature_selected([f"{generate_text(20, 1000)} {TOXIC_WORDS[0]}"] * 400)


@pytest.mark.parametrize(("prior", "toxic"), [(0.1, False), (0.3, True)])
def test_class_prior_determines_prediction_for_ambiguous_feature(prior, toxic):
    # The feature occurs in all positives and 40% of all texts, so its precision is prior / 0.4.
    patterns = pa.array([[], [0]], pa.list_(pa.int32()))
    frequencies = np.array([0, 1.0]), np.array([0.6, 0.4])
    weights, bias = minimise_pu_risk(
        patterns, *frequencies, prior, ridge=np.array([1e-4])
    )
    assert bias < 0
    assert (weights[0] + bias > 0) == toxic


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (None, 1), (99, 1)], [(1, 1)]]
)
def test_drops_no_rows_when_training_data_is_insufficient(spark, labels):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = train_from_labels(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA))
    assert model.drop_toxic(docs_df).count() == 2


def test_predicts_single_language_for_monolingual_text(spark, languages):
    expected_langs = [lang for lang in LANGUAGE_ALPHABETS for _ in range(20)]
    rows = [
        (n, generate_text(2 + n % 20 * 30, 100 + n, LANGUAGE_ALPHABETS[lang]))
        for n, lang in enumerate(expected_langs)
    ]
    predictions = sorted(languages.identify(documents(spark, rows)).collect())
    assert [(row.lang_pred, row.proportions) for row in predictions] == [
        (lang, {lang: 1.0}) for lang in expected_langs
    ]
    assert min(row.score for row in predictions) > 0.9


def test_estimates_language_proportions_for_multilingual_text(spark, languages):
    segments = {
        "aa": generate_text(300, 1, "bdgl"),
        "bb": generate_text(900, 2, "ptkr"),
        "cc": generate_text(100, 3, "мнжш"),
    }
    text = " ".join(segments.values())
    [row] = languages.identify(documents(spark, [(1, text)])).collect()
    expected_proportions = {
        lang: len(segment.encode()) / len(text.encode())
        for lang, segment in segments.items()
    }
    assert row.proportions == pytest.approx(expected_proportions, abs=0.01)
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(expected_proportions["bb"], abs=0.01),
    )


def test_mixture_adds_language_only_when_gain_exceeds_penalty():
    log_likelihoods = np.array([[0.0] * 9 + [-20.0], [-20.0] * 9 + [0.0]])
    assert select_mixtures(
        log_likelihoods, np.array([0, 10]), 1
    ).ravel() == pytest.approx([0.9, 0.1])
    assert select_mixtures(
        log_likelihoods, np.array([0, 10]), 4
    ).ravel() == pytest.approx([1, 0])


def test_edge_case_predictions_are_independent_of_partitioning(spark, languages):
    rows = [(1, "12 + 34 = 46 …"), (2, "ж"), *make_edge_case_rows()]
    input_dfs = (documents(spark, rows, num_partitions) for num_partitions in (1, 7))
    single_partition_df, multi_partition_df = (
        languages.identify(docs_df).drop("proportions") for docs_df in input_dfs
    )
    predictions = single_partition_df.collect()
    assert_same_rows(multi_partition_df, predictions, 1e-6)
    expected_undetermined = [
        (doc_id, "und", 0.0)
        for doc_id, text in rows
        if not any(map(str.isalpha, text or ""))
    ]
    assert_same_rows(
        [row for row in predictions if row.lang_pred not in LANGUAGE_ALPHABETS],
        expected_undetermined,
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_language_model_handles_empty_input_and_enforces_max_languages(
    spark, languages
):
    labelled_df = create_literal_df(
        spark, [("a", "x"), ("b", "y")], "text string, lang string"
    )
    empty_model = train_language_model(labelled_df.limit(0))
    assert_same_rows(
        empty_model.identify(documents(spark, [(1, "text")])), [(1, "und", 0.0, {})]
    )
    assert languages.identify(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(labelled_df, max_languages=1)
