"""Tests for SimHash fingerprints, the trie join and connected components against an all-pairs reference."""

import random

import pytest

from tallystar.llm import queries
from tallystar.llm.components import connected_components
from tallystar.llm.simhash import drop_near_duplicates
from tallystar.llm.trie_join import link_similar_fingerprints
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import generate_text, read_rows


def test_components_match_brute_force(spark, corpus):
    expected = brute_force.find_near_duplicates(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.near_duplicate_components(spark, corpus), expected)


@pytest.mark.parametrize(
    ("distance", "capacity"), [(4, 1024), (4, 24), (1, 2), (0, 1024), (9, 1024)]
)
def test_trie_join_components_match_all_pairs_comparison(table, distance, capacity):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for unsigned_fingerprint in (rng.getrandbits(64) for _ in range(40)):
        for _ in range(12):
            unsigned_fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(distance, distance + 1))
            )
            fingerprints.add(unsigned_fingerprint - 2**63)
    varying_bits = rng.sample(range(63), 18)
    fingerprints |= {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.4) for _ in range(300)
    }
    edges_df = link_similar_fingerprints(
        table("fingerprint long", *fingerprints), distance, capacity
    )
    clusters = brute_force.cluster_by_hamming_distance(fingerprints, distance)
    expected = [
        (fingerprint, min(cluster))
        for cluster in clusters
        for fingerprint in cluster - {min(cluster)}
    ]
    assert_rows_equal(connected_components(edges_df), expected)


def test_dense_cluster_produces_few_edges(table):
    assert (
        link_similar_fingerprints(table("fingerprint long", *range(1000)), 4).count()
        < 5 * 1000
    )


def test_randomly_ordered_chain_forms_one_component(table):
    nodes = random.Random(1).sample(range(200), 200)
    components_df = connected_components(
        table("one long, other long", *zip(nodes, nodes[1:]), (500, 500), (601, 600))
    )
    assert_rows_equal(
        components_df, [*((node, 0) for node in range(1, 200)), (601, 600)]
    )


def test_keeps_one_row_per_near_duplicate_group(table):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (3, other_text),
        (None, "alone"),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        table("doc_id long, text string", *rows, (9, " "))
    )
    assert_rows_equal(
        deduplicated_df,
        [(3, text + " more"), (3, other_text), (None, "alone"), (8, None)],
    )
