"""Test fingerprints, tree search and connected components against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from farelake.llm.components import connected_components
from farelake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from farelake.llm.vantage_trees import find_spanning_edges
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        src_component, dst_component = (
            component_by_node.setdefault(node, {node}) for node in (src, dst)
        )
        if src_component is not dst_component:
            src_component |= dst_component
            component_by_node.update(dict.fromkeys(dst_component, src_component))
    return {
        frozenset(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    }


def find_pairs_within_radius(fingerprints, radius):
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius).tolist()


@pytest.fixture(scope="module")
def rows():
    """Edge-case documents plus 30 versions of one text, each with one more word edited."""
    words = generate_text("drift", 600).split()
    versions = []
    for version in range(30):
        words[version * 20] = f"edit{version}"
        versions.append((200 - version, " ".join(words)))
    return make_edge_case_documents() + versions


@pytest.fixture(scope="module")
def components(rows):
    fingerprints = [simhash(text) for _, text in rows]
    return [
        [(rows[i][0], fingerprints[i]) for i in c]
        for c in find_connected_components(find_pairs_within_radius(fingerprints, 4))
    ]


def min_doc_id(members):
    return min((doc_id for doc_id, _ in members if doc_id is not None), default=None)


def test_components_match_brute_force(spark, rows, components):
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", min_doc_id(members))
        for members in components
        for doc_id, fingerprint in members
    )
    assert (
        to_multiset(
            find_near_duplicates(
                with_clashing_columns(create_documents_df(spark, rows))
            )
        )
        == expected
    )
    assert any(
        (a ^ b).bit_count() > 4
        for members in components
        for _, a in members
        for _, b in members
    )


def test_keeps_one_complete_row_per_component(spark, rows, components):
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and to_multiset(
        deduplicated_df
    ) <= to_multiset(docs)
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (min_doc_id(members),) for members in components
    )


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(4, 50), (4, 10_000), (1, 50), (7, 200)]
)
def test_tree_search_connects_pairs_across_partition_boundaries(
    spark, radius, shard_size
):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(1500):
        fingerprint = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.choice([radius, radius + 1]))
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in flipped_bits),
        }
    # Add skew: about a third of the fingerprints differ only within a 13-bit range.
    fingerprints = [
        fingerprint - 2**63
        for fingerprint in fingerprints
        | {rng.getrandbits(13) << 16 for _ in range(1500)}
    ]

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = find_spanning_edges(fingerprints_df, radius, shard_size).collect()
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_pairs_within_radius(fingerprints, radius)
        if a < b
    ]
    assert find_connected_components(edges) == find_connected_components(expected)


def test_chain_and_hub_nodes_map_to_min_node_id(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (7, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "first long, second long")
    )
    expected = [(node, 0) for node in chain] + [
        (n, 1000) for n in (*range(1000, 1300), 2000)
    ]
    assert to_multiset(components_df) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
