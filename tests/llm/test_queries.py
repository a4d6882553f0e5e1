"""End-to-end tests for the built-in corpus queries and the corpus pipeline."""

import hashlib
import html
import re
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import expected_sql, queries
from cohortlens.llm.pieces import get_tokenizer_path
from cohortlens.sources.tables import load
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").select(columns).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_tokenize(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return tokenizer, [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicate_groups, expected_sql.EXACT_DUPLICATE_GROUPS),
        (queries.repeated_passages, expected_sql.REPEATED_PASSAGES),
    ],
    ids=["exact duplicates", "repeated passages"],
)
def test_query_matches_reference_sql(spark, tiny, query, sql):
    assert_matches_sql(query(spark, tiny), sql, tiny)


def test_main_texts_match_article_content(spark, small):
    expected = []
    for page_id, url, page_html in read_rows(small, "pages", "page_id", "url", "html"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.main_texts(spark, small), expected)


def test_flags_documents_containing_benchmark_items(spark, small):
    def normalise_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalise_text(text) for (text,) in read_rows(small, "benchmark", "text")]
    rows = read_rows(small, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(map(normalise_text(text).__contains__, items)))
        for doc_id, text in rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.benchmark_leaks(spark, small)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


def test_held_out_accuracy(spark, small):
    toxicity_eval_df = queries.toxicity_scores(spark, small).join(
        load(spark, small, "labels"), "doc_id"
    )
    outcomes = [
        (row.toxic, row.predicted)
        for row in toxicity_eval_df.filter("held_out").collect()
    ]
    assert outcomes.count((1, 1)) > 2 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )
    held_out_df = queries.language_predictions(spark, small).filter("held_out")
    language_eval_df = held_out_df.join(load(spark, small, "documents"), "doc_id")
    assert language_eval_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.99


def test_token_file_checksums(spark, tiny):
    rows = sorted(read_rows(tiny, "documents", "doc_id", "text"))
    sequences_with_eos = [
        [*ids, 0] for ids in reference_tokenize(queries.BYTE_TOKENIZER, rows)[1]
    ]
    expected = [
        (
            doc_id,
            end - len(ids),
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for (doc_id, _), ids, end in zip(
            rows,
            sequences_with_eos,
            accumulate(map(len, sequences_with_eos)),
            strict=True,
        )
    ]
    assert_same_rows(queries.token_file_checksums(spark, tiny), expected)


def test_bpe_digests(spark, tiny):
    rows = read_rows(tiny, "documents", "doc_id", "text")
    reference_tokenizer, sequences = reference_tokenize(queries.WORD_TOKENIZER, rows)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference_tokenizer.decode(ids, False)),
        )
        for (doc_id, _), ids in zip(rows, sequences, strict=True)
    ]
    assert_same_rows(queries.bpe_digests(spark, tiny), expected)


def test_pipeline_drops_injected_bad_documents_and_keeps_valid_ones(
    spark, small, tmp_path
):
    text_by_doc_id = dict(read_rows(small, "documents", "doc_id", "text"))
    labels = read_rows(small, "labels", "doc_id", "toxic")
    [(benchmark_text,), *_] = read_rows(small, "benchmark", "text")
    # Inject synthetic documents, some of which embed text from the source tables.
    duplicated_text, unique_text, leak_prefix = (
        " ".join(f"{stem}{n}" for n in range(3000)) for stem in "qxz"
    )
    toxic_text = " ".join(text_by_doc_id[doc_id] for doc_id, label in labels if label)
    injected_texts = [
        duplicated_text,
        duplicated_text.upper(),
        f"{duplicated_text} more",
        unique_text,
        f"{leak_prefix} {benchmark_text}",
        toxic_text,
    ]
    rows = [*text_by_doc_id.items(), *enumerate(injected_texts, 10**6)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        load(spark, small, table).write.parquet(f"{tmp_path}/{table}.parquet")

    tokens_by_doc_id = {
        row.doc_id: row.ids
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert {doc_id - 10**6 for doc_id in tokens_by_doc_id if doc_id >= 10**6} == {1, 3}
    assert len(tokens_by_doc_id) > 0.7 * len(text_by_doc_id)
    retained_rows = [row for row in rows if row[0] in tokens_by_doc_id]
    assert [
        tokens_by_doc_id[doc_id] for doc_id, _ in retained_rows
    ] == reference_tokenize(queries.WORD_TOKENIZER, retained_rows)[1]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small, name, stage):
    docs_df = documents(spark, make_edge_case_rows())
    # Three texts are empty, two more contain no words, and one row is duplicated.
    expected_drop_count = {"exact_dedup": 3, "simhash_near_dedup": 5}.get(name, 0)
    result_df = stage(spark, docs_df, small)
    assert len(result_df.collect()) == len(make_edge_case_rows()) - expected_drop_count
    assert name == "bpe" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), small).collect() == []
