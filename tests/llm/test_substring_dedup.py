"""Tests for substring deduplication against exact in-memory sliding-window counts."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cohortlens.llm.count_min import CountMin
from cohortlens.llm.substring_dedup import remove_repeated_passages
from cohortlens.sources.tables import load
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def reference_substring_dedup(rows, width):
    tokenized_texts = [
        tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows
    ]
    windows = (
        words[start : start + width]
        for words in tokenized_texts
        for start in range(len(words) - width + 1)
    )
    window_counts = Counter(windows)
    for (doc_id, _), words in zip(rows, tokenized_texts, strict=True):
        duplicate_starts = (
            start
            for start in range(len(words))
            if window_counts[words[start : start + width]] > 1
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        removed_spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), [
            (span[0], span[-1] + 1) for span in removed_spans
        ], kept_text


@pytest.mark.parametrize(
    ("width", "shape"),
    [
        (35, {}),
        (35, {"cells_per_byte": 0.0001, "sketch_depth": 1}),
        (35, {"cells_per_byte": 300, "sketch_depth": 3, "block_bytes": 20_000}),
        (1, {}),
    ],
)
def test_result_is_exact_regardless_of_sketch_dimensions(spark, width, shape):
    passage = generate_text(35, 1)
    below_threshold_passage = generate_text(34, 2)
    intra_doc_passage = generate_text(40, 3)
    rows = [
        (
            1,
            f"{generate_text(20, 4)} {passage} {generate_text(9, 5)} {below_threshold_passage}",
        ),
        (2, passage.replace(" ", " \n\t")),
        (3, passage.upper()),
        (4, f"{below_threshold_passage} {generate_text(5, 6)}"),
        (5, f"{intra_doc_passage} between {intra_doc_passage}"),
        (6, "la " * 36),
        (7, "lo " * 35),
        *(
            (
                n,
                f"{generate_text(8, n)} {generate_text(50, 7)} {generate_text(3, n + 500)}",
            )
            for n in range(10, 70)
        ),
        *make_edge_case_rows(),
    ]
    results = remove_repeated_passages(documents(spark, rows), width, **shape).collect()
    actual = [
        (*row[:3], [tuple(span) for span in row.removed], row.kept_text)
        for row in results
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, width))


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    items = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    blocks = [items[:10_100], items[10_000:]]
    sketch = CountMin(depth=2, stripes=3, stripe_cells=90_000)
    partial_sketches = pa.concat_tables(
        sketch.of_block(n, block) for n, block in enumerate(blocks)
    )
    merged = pa.concat_tables(
        sketch.merge_stripe(partial_sketches.filter(pc.field("stripe") == stripe))
        for stripe in range(6)
    )
    candidate_indices = set(
        sketch.estimated_repeated(blocks[1], merged.filter(pc.field("block") == 1))
    )
    assert set(range(100)) <= candidate_indices
    assert len(candidate_indices) < 200


def test_texts_are_shuffled_once(spark, tiny):
    plan = get_executed_plan(remove_repeated_passages(load(spark, tiny, "documents")))
    assert plan.count("ReusedExchange") == 2


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)),
        reference_substring_dedup(rows, 35),
    )
