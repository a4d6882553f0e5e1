"""Tests for exact deduplication with DigestIndex against an in-memory reference."""

import hashlib
from collections import defaultdict

import pytest

from cohortlens.llm import queries
from cohortlens.llm.exact_dedup import DigestIndex, text_digest
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import documents, make_edge_case_rows


def reference_exact_dedup(rows):
    doc_ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        doc_ids_by_digest[
            hashlib.sha256((text or "").encode().lower()).digest()
        ].append(doc_id)
    for digest, doc_ids in doc_ids_by_digest.items():
        keep_id = max(
            (candidate_id for candidate_id in doc_ids if candidate_id is not None),
            default=None,
        )
        for position, doc_id in enumerate(doc_ids):
            yield doc_id, keep_id, len(doc_ids), position == doc_ids.index(
                keep_id
            ), digest


def test_deduplicates_edge_cases_and_skewed_data(spark, tmp_path, either_size):
    rows = [
        (1, "École"),
        (2, "ÉCOLE"),
        (3, "école"),
        (4, "K"),
        (5, "k"),
        *make_edge_case_rows(),
    ]
    rows += [(n, "Hot text" if n % 2 else "hOT TEXT") for n in range(10, 200)]
    result_df = DigestIndex(spark, str(tmp_path)).add(documents(spark, rows))
    assert_same_rows(result_df, reference_exact_dedup(rows))


def test_deduplication_preserves_schema(spark, tmp_path):
    rows = [(1, "Same"), (2, "same"), *make_edge_case_rows()]
    docs_df = documents(spark, rows)
    deduplicated_df = DigestIndex(spark, str(tmp_path)).keep_new(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in reference_exact_dedup(rows) if row[3]],
    )


def test_deduplicates_incremental_batches_against_reopened_index(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    first_result_df = DigestIndex(spark, index_dir, buckets=5).add(
        documents(spark, [(1, "a"), (2, "b")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    index = DigestIndex(spark, index_dir)
    second_batch_df = documents(spark, [(2, "b"), (7, "A"), (8, "c"), (9, "C")])
    for _ in range(2):
        result_df = index.add(second_batch_df, batch="second").select(
            "doc_id", "keep_id", "kept"
        )
        assert_same_rows(
            result_df, [(2, 2, False), (7, 1, False), (8, 9, False), (9, 9, True)]
        )
    assert index.buckets == 5
    assert_same_rows(index.entries().select("keep_id"), [(1,), (2,), (9,)])
    assert first_result_df.filter("kept").count() == 2
    assert_same_rows(
        index.compacted(f"{tmp_path}/compact", buckets=1).entries(), index.entries()
    )
    assert len(list(tmp_path.glob("compact/*/*.parquet"))) == 1


@pytest.mark.parametrize(
    ("rows", "batches"),
    [
        ([(1, "Same"), (2, "same"), (5000, "SAME"), *make_edge_case_rows()], 2),
        ([(None, "a")] * 2, 1),
        ([], 0),
    ],
)
def test_batched_dedup_matches_full_table_dedup(
    spark, tmp_path, monkeypatch, rows, batches
):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "run_folder", lambda *_: f"{tmp_path}/index")
    expected = [(*row, digest.hex()) for *row, digest in reference_exact_dedup(rows)]
    assert_same_rows(queries.exact_duplicate_groups(spark, str(tmp_path)), expected)
    entries_df = DigestIndex(spark, f"{tmp_path}/index").entries()
    assert entries_df.select("batch").distinct().count() == batches


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.add(documents(spark, [(1, "a"), (2, "b")]))
    incoming_df = (
        spark.range(50)
        .selectExpr("string(id) AS text")
        .select(text_digest().alias("digest"))
    )
    plan = get_executed_plan(index.unseen(incoming_df))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_handles_empty_input(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert index.add(documents(spark, [])).isEmpty()
    assert index.keep_new(documents(spark, [])).isEmpty()
