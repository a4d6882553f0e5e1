"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from cohortlens.llm.hamming_index import HammingIndex
from cohortlens.plans.literals import create_literal_df
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (n, generate_text(size, n)) for n, size in enumerate([5, 13, 37, 59, 120, 700])
]
EDGE_CASE_ITEMS = [
    (50, None),
    (51, ""),
    (52, "Two words"),
    (None, generate_text(20, 53)),
    BENCHMARK_ITEMS[1],
]


def benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def max_window_similarity(item_text, doc_text):
    def compute_shingle_weights(words):
        counts = Counter(
            " ".join(words[start : start + 5]) for start in range(len(words) - 4)
        )
        return Counter(
            {shingle: count * len(shingle) for shingle, count in counts.items()}
        )

    item_words, doc_words = (
        re.findall(r"\w+", text.lower()) for text in (item_text, doc_text)
    )
    windows = (
        compute_shingle_weights(doc_words[start : start + len(item_words)])
        for start in range(len(doc_words))
    )
    return max(
        (compute_shingle_weights(item_words) & window).total()
        / (compute_shingle_weights(item_words) | window).total()
        for window in windows
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    queries = rng.choice(fingerprints, len(noise)) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(max_index_bytes=900), SearchConfig(size_step=0)],
)
def test_finds_items_regardless_of_position_case_and_whitespace(spark, search):
    rows, expected = make_edge_case_rows(), []
    for n, (item_id, text) in enumerate([*BENCHMARK_ITEMS, EDGE_CASE_ITEMS[3]]):
        num_words = len(text.split())
        reformatted_text = text.upper().replace(" ", ",\u00a0\n")
        rows += [
            (n, text),
            (
                n + 20,
                f"{generate_text(5000 + n, 77)} “{reformatted_text}” {generate_text(n, 78)}",
            ),
        ]
        expected += [
            (n, item_id, 0, num_words, 1.0),
            (n + 20, item_id, 5000 + n, 5000 + n + num_words, 1.0),
        ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    results = find_contamination(docs_df, benchmark_df, search).collect()
    assert len(results) == len(rows)
    assert all(row.contaminated == bool(row.matches) for row in results)
    assert_same_rows(
        [(row.doc_id, *match) for row in results for match in row.matches], expected
    )


def test_reports_exact_similarity_for_edited_items(spark):
    item_words = BENCHMARK_ITEMS[4][1].split()
    edited_items = [
        [*item_words[:i], "changed", *item_words[i + 1 :]] for i in range(0, 120, 6)
    ]
    dissimilar_items = [
        item_words[:60],
        item_words[60:],
        item_words[::-1],
        [word if n % 9 else "x" for n, word in enumerate(item_words)],
    ]
    texts = [
        f"{generate_text(9, 80)} {' '.join(words)} {generate_text(9, 81)}"
        for words in edited_items + dissimilar_items
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts), 1), benchmark(spark, BENCHMARK_ITEMS)
    )
    similarity_by_doc_id = {
        row.doc_id: match.similarity
        for row in result_df.collect()
        for match in row.matches
    }
    assert len(similarity_by_doc_id) >= 0.9 * len(edited_items)
    assert max(similarity_by_doc_id) < len(edited_items)
    expected = {
        doc_id: max_window_similarity(BENCHMARK_ITEMS[4][1], texts[doc_id])
        for doc_id in similarity_by_doc_id
    }
    assert similarity_by_doc_id == pytest.approx(expected)


def test_similarity_is_computed_against_full_item(spark):
    item_words = BENCHMARK_ITEMS[2][1].split()
    # Synthetic leaks of a short item: verbatim, with one word changed, and truncated.
    leaks = [
        item_words,
        [*item_words[:18], "changed", *item_words[19:]],
        item_words[:31],
    ]
    texts = [
        f"{generate_text(9, 80)} {' '.join(words)} {generate_text(9, 81)}"
        for words in leaks
    ]
    assert [
        max_window_similarity(BENCHMARK_ITEMS[2][1], text) >= 0.8 for text in texts
    ] == [True, False, False]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(result_df.filter("contaminated").select("doc_id"), [(0,)])


def test_drop_contaminated_preserves_clean_rows_in_single_pass(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[2][1]), *make_edge_case_rows()])
    filtered_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert filtered_df.dtypes == docs_df.dtypes
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df.select("doc_id", "text"), make_edge_case_rows())


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    for items in ([], EDGE_CASE_ITEMS[:3]):
        result_df = find_contamination(
            documents(spark, [(1, "two words")]), benchmark(spark, items)
        )
        assert_same_rows(result_df, [(1, False, [])])
