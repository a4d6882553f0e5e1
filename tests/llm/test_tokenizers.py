"""Tests for BPE, token shards and incremental token counts against the `tokenizers` library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from cohortlens.llm import pieces
from cohortlens.llm.backtracking import BacktrackingEncoder
from cohortlens.llm.bpe import BpeTokenizer
from cohortlens.llm.elias_fano import EliasFano
from cohortlens.llm.pieces import ByteLevelTokenizer, PieceCache, get_tokenizer_path
from cohortlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cohortlens.llm.token_counts import apply_edits, build_count_trees
from cohortlens.llm.token_files import TokenShard, read_token_files, write_token_files
from cohortlens.plans.literals import create_literal_df
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r'!.9aAséİΣ日",
    "  ",
    "\u00a0",
    "\u2003",
    "\u0085",
    "\u0301",
    "'ll",
    "the",
]
FRAGMENTS += ["<|endoftext|>", "\x1f", "\u3000", "\U0001f600", "\n\n", " word"]
EDITS_SCHEMA = "doc_id long, sequence long, start long, length long, replacement string"


def generate_boundary_text(rng, num_fragments):
    """Generate random text with a high density of pre-token boundaries."""
    return "".join(rng.choices(FRAGMENTS, k=num_fragments))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_file():
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(byte_file):
    return Tokenizer.from_file(byte_file)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [generate_boundary_text(rng, 40) for _ in range(500)]
    texts.append(
        " ".join(
            f"{chr(code_point)} a{chr(code_point)}b" for code_point in range(0x3100)
        )
    )
    texts.append(" ".join("".join(rng.choices("aabehlnst", k=14)) for _ in range(5000)))
    texts.append("".join(rng.choices("abcdefgh", k=100_000)))
    rows = [*enumerate(texts), *make_edge_case_rows()]
    bpe = BpeTokenizer(spark, get_tokenizer_path(name))
    encoded_df = documents(spark, rows).select("doc_id", bpe.encode().alias("ids"))
    expected_encoded = [
        (doc_id, reference_token_ids(reference_tokenizer, text))
        for doc_id, text in rows
    ]
    expected_decoded = [
        (*row, reference_tokenizer.decode(row[1], skip_special_tokens=False))
        for row in expected_encoded
    ]
    assert_same_rows(encoded_df.withColumn("decoded", bpe.decode()), expected_decoded)
    round_trip_df = documents(spark, rows).select(
        "doc_id", bpe.round_trip().alias("coded")
    )
    assert_same_rows(round_trip_df.select("doc_id", "coded.*"), expected_decoded)
    assert (
        get_executed_plan(round_trip_df.select("coded.*")).count("bpe_round_trip") == 1
    )

    # Invalid input: out-of-vocabulary IDs, a null, and an incomplete multi-byte character.
    invalid_ids_df = create_literal_df(
        spark, [([64, -1, None, 10**6, 127],), (None,)], "ids array<int>"
    )
    assert_same_rows(
        invalid_ids_df.select(bpe.decode()),
        [(reference_tokenizer.decode([64, 127]),), ("",)],
    )
    assert documents(spark, []).select(bpe.decode(bpe.encode())).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(list(vocab), k=2)
        if left + right not in vocab and len(left + right) < 8:
            vocab[left + right] = len(vocab)
            merges.append((left, right))
    merge_ids = [
        (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
    ]
    encoder = BacktrackingEncoder.of(dict(enumerate(vocab)), merge_ids)
    reference_model = models.BPE(vocab, merges)
    for word in ("".join(rng.choices("ab", k=size)) for size in range(200)):
        assert encoder.encode(word) == [
            token.id for token in reference_model.tokenize(word)
        ]


def test_rejects_unsupported_pre_tokenizers(spark, byte_file, tmp_path):
    tokenizer_config = json.loads(Path(byte_file).read_text("utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "altered.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="not supported"):
        BpeTokenizer(spark, str(tmp_path / "altered.json"))
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer.load(get_tokenizer_path(WORD_TOKENIZER))


def test_encoding_is_correct_across_cache_resets(byte_file, library, monkeypatch):
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 2000)
    rng = random.Random(2)
    cache = PieceCache(ByteLevelTokenizer.load(byte_file).encode_pieces)
    for _ in range(60):
        texts = [
            generate_boundary_text(rng, rng.randrange(30))
            for _ in range(rng.randint(1, 20))
        ]
        expected = [reference_token_ids(library, text) for text in texts]
        assert cache.text_ids(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)),
    st.integers(1, 40),
    st.randoms(),
)
def test_elias_fano_selects_any_range(values, num_copies, rng):
    values = sorted(values * num_copies)
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    start, end = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert encoded.select(0, len(values)).tolist() == values
    assert encoded.select(start, end).tolist() == values[start:end]


def test_elias_fano_size_is_near_theoretical_minimum():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < np.log2(1000) + 2.2
    )


def test_token_files_contain_all_documents_in_doc_id_order(
    spark, byte_file, library, tmp_path
):
    rows = [(n * 3, generate_text(n % 9, n)) for n in range(-1200, 300)]
    rows += [(-(2**63), "lowest"), (2**63 - 1, "highest"), *make_edge_case_rows()]
    output_dir = tmp_path / "token shards"
    manifest = write_token_files(
        documents(spark, rows), str(output_dir), byte_file
    ).collect()
    # Simulate an orphaned file from a failed task attempt.
    (output_dir / "shard-00000000-lost.tokens").write_bytes(b"half")

    results = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*reference_token_ids(library, text), 0]) for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in results], expected)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in results] == [None, None, *non_null_doc_ids]
    end_offsets = np.cumsum([len(row.ids) for row in results]).tolist()
    assert [row.start + row.n_tokens for row in results] == end_offsets

    for entry in manifest:
        with pa.OSFile(str(output_dir / entry.file)) as file:
            shard = TokenShard(file)
            expected_sequences = [
                row.ids
                for row in results
                if 0 <= row.start - entry.start < entry.n_tokens
            ]
            assert [shard[n].tolist() for n in range(len(shard))] == expected_sequences
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), byte_file)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_token_files_handle_missing_text_and_32_bit_token_ids(
    spark, byte_file, tmp_path, rows
):
    write_token_files(documents(spark, rows), str(tmp_path), byte_file, end_id=70_000)
    packed_df = read_token_files(spark, str(tmp_path), packed=True)
    assert_same_rows(
        packed_df, [(None, 0, 1, (70_000).to_bytes(4, "little"))] * len(rows)
    )


def test_token_counts_match_reference_across_two_edit_batches(
    spark, byte_file, library
):
    rng = random.Random(3)
    rows = [
        *((n, generate_boundary_text(rng, 12 * n)) for n in range(60)),
        *make_edge_case_rows(),
    ]
    trees_df = build_count_trees(documents(spark, rows), byte_file)
    rows = [(doc_id, text or "") for doc_id, text in rows]
    for _ in range(2):
        previous_rows, edits = rows, []
        for doc_id, text in dict(rows).items():
            for sequence in range(rng.choice([0, 1, 25])):
                start = rng.randint(-3, len(text) + 3)
                length = rng.choice([0, 1, 2, 9, 400])
                replacement = generate_boundary_text(rng, rng.choice([0, 1, 3, 300]))
                edits.append((doc_id, sequence, start, length, replacement))
        for edited_doc_id, _, start, length, replacement in edits:
            left, right = max(start, 0), max(start + length, 0)
            if edited_doc_id is not None:
                rows = [
                    (
                        doc_id,
                        (
                            text[:left] + replacement + text[right:]
                            if doc_id == edited_doc_id
                            else text
                        ),
                    )
                    for doc_id, text in rows
                ]
        edits_df = with_conflicting_columns(
            create_literal_df(spark, edits, EDITS_SCHEMA)
        )
        trees_df = apply_edits(trees_df, edits_df, byte_file)
        expected = [
            (
                doc_id,
                new_text,
                len(reference_token_ids(library, new_text)),
                len(reference_token_ids(library, old_text)),
            )
            for (doc_id, new_text), (_, old_text) in zip(
                rows, previous_rows, strict=True
            )
        ]
        assert_same_rows(
            trees_df.select("doc_id", "text", "n_tokens", "n_tokens_before"), expected
        )


def test_edits_retokenize_only_surrounding_text(spark, byte_file):
    text = generate_text(20_000, 4)
    trees_df = build_count_trees(documents(spark, [(1, text)]), byte_file)
    same_sequence_edits = [
        (1, 5, 9000, None, "b"),
        (1, 5, 9000, None, "a"),
        (1, 5, 9000, None, "a"),
    ]
    edge_case_edits = [
        (1, None, 0, 3, None),
        (1, 9, None, 3, "no start"),
        (2, 1, 0, 0, "no document"),
    ]
    [edited_row] = apply_edits(
        trees_df,
        create_literal_df(spark, same_sequence_edits + edge_case_edits, EDITS_SCHEMA),
        byte_file,
    ).collect()
    assert edited_row.text == text[3:9003] + "baa" + text[9003:]
    assert edited_row.n_edits == 4
    assert edited_row.n_chars_encoded < 1200


def test_token_counts_handle_empty_input(spark, byte_file):
    trees_df = build_count_trees(documents(spark, []), byte_file)
    assert apply_edits(
        trees_df, create_literal_df(spark, [(1, 1, 0, 0, "x")], EDITS_SCHEMA), byte_file
    ).isEmpty()
