"""Tests for SimHash near-duplicate clustering against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from cohortlens.llm.components import find_component_roots
from cohortlens.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from cohortlens.plans.literals import create_literal_df
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = (
        bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if distance(a, b) <= radius
    ]


def reference_near_dedup(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in doc_fingerprints]
    roots = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    docs_with_ids = sorted(
        (pair for pair in doc_fingerprints if pair[0] is not None), reverse=True
    )
    min_doc_id_by_root = {
        roots[fingerprint]: doc_id for doc_id, fingerprint in docs_with_ids
    }
    return [
        (doc_id, fingerprint, min_doc_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    words = generate_text(400, 1).split()
    versions = []
    for step in range(40):
        words[step * 7] = f"edit{step}"
        versions.append((500 - step, " ".join(words)))
    return [
        *versions,
        *((n, generate_text(30, 2).upper()) for n in range(60)),
        *make_edge_case_rows(),
    ]


def test_components_match_brute_force(spark, rows):
    expected = reference_near_dedup(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(find_near_duplicates(documents(spark, rows)), expected)


def test_keeps_one_row_per_component_and_shuffles_documents_once(
    spark, as_if_large, rows
):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:cast\()?(key#\d+)",
        get_executed_plan(deduplicated_df),
    )
    assert len(shuffle_keys) == len(set(shuffle_keys)) == 2
    representatives = {row for row in reference_near_dedup(rows) if row[0] == row[2]}
    assert_same_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in representatives]
    )


@pytest.mark.parametrize("radius", range(6))
def test_edges_are_within_radius_and_preserve_components(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        flipped_bits = rng.sample(
            range(64), rng.choice([1, radius, radius, radius + 1])
        )
        fingerprints |= {
            to_signed_int64(base),
            to_signed_int64(base ^ sum(1 << bit for bit in flipped_bits)),
        }
    fingerprints |= {rng.getrandbits(10) << 20 for _ in range(40)}
    fingerprints_df = create_literal_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "value long"
    )
    edges = [
        tuple(edge)
        for edge in build_fingerprint_edges(fingerprints_df, radius).collect()
    ]
    assert len(edges) == len(set(edges))
    assert all(distance(a, b) <= radius for a, b in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, radius)
    )


def test_finds_component_roots_in_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(200, 400)),
        (5, 5),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(create_literal_df(spark, edges, "x long, y long"))
    assert_same_rows(
        roots_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
