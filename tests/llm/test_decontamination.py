"""Tests for window fingerprints and the Hamming index against brute force, and for finding injected benchmark items."""

import random

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.decontamination import (
    HammingIndex,
    MatchingConfig,
    drop_contaminated,
    find_leaks,
    window_fingerprints,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import generate_text, read_rows


def test_finds_verbatim_items_without_false_positives(spark, corpus):
    items = read_rows(corpus, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        matched_ids = brute_force.find_verbatim_matches(text, items)
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                len(matched_ids),
                ",".join(map(str, matched_ids)),
                float(bool(matched_ids)),
            )
        )
    assert_rows_equal(queries.benchmark_leaks(spark, corpus), expected)


@pytest.mark.parametrize("sizes", [[5, 14], [255], [7, 300]])
def test_window_fingerprints_match_bitwise_majority(sizes):
    hashes = np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64)
    hashes[1000:2000] = 2**64 - 1
    prefix_sums = (
        np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8))
        .reshape(-1, 64)
        .cumsum(axis=0)
    )
    for size in sizes:
        actual = np.hstack(
            [
                chunk
                for window_size, _, chunk in window_fingerprints(hashes, sizes)
                if window_size == size
            ]
        )
        assert np.array_equal(
            actual,
            np.packbits(2 * (prefix_sums[size:] - prefix_sums[:-size]) > size).view(
                np.uint64
            ),
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_returns_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(2**64, size=100, dtype=np.uint64)
    query_hashes = np.repeat(indexed_hashes, 30) ^ np.packbits(
        rng.random((3000, 64)) < radius / 64
    ).view(np.uint64)
    expected = set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
            ).tolist(),
        )
    )
    assert sorted(
        zip(*HammingIndex(indexed_hashes, radius).within_radius(query_hashes))
    ) == sorted(expected)


@pytest.mark.parametrize("shard_words", [10**6, 150])
def test_edits_reduce_similarity_by_removed_shingle_weight(table, docs, shard_words):
    items = [generate_text(seed, 100) for seed in range(3)]
    words = items[0].split()
    texts = [
        f"{generate_text(8, 9)} {', '.join(words).upper()}! {items[2]}",
        " ".join([*words[:50], "inserted", *words[50:]]),
        " ".join([*words[:50], "replaced", *words[51:]]),
        " ".join(words[:60]),
        " ".join(words[60:]),
        " ".join(reversed(words)),
    ]
    benchmark = table("item_id string, text string", *zip("abc", items))
    config = MatchingConfig(shard_words=shard_words)
    expected_leaks = [
        [("a", 1.0, 9), ("c", 1.0, 109)],
        [("a", 92 / 96, 0)],
        [("a", 91 / 96, 0)],
        [],
        [],
        [],
    ]
    assert_rows_equal(
        find_leaks(docs(*texts), benchmark, config).select("doc_id", "leaks"),
        list(enumerate(expected_leaks)),
    )
    assert_rows_equal(
        drop_contaminated(docs(*texts), benchmark, config), list(enumerate(texts))[3:]
    )


def test_instruction_shared_by_many_items_is_not_flagged(table, docs):
    instruction = generate_text(1, 60)
    benchmark = table(
        "item_id long, text string",
        *((n, f"{instruction} {generate_text(100 + n, 8)}") for n in range(30)),
    )
    clean_docs = drop_contaminated(
        docs(
            f"{instruction} {generate_text(2, 40)}",
            f"{instruction} {generate_text(100, 8)}",
        ),
        benchmark,
    )
    assert [row.doc_id for row in clean_docs.collect()] == [0]
    assert "Exchange" not in get_physical_plan(clean_docs)


def test_excerpt_is_flagged_iff_it_meets_similarity_threshold(table, docs):
    items = {
        length: generate_text(length, length).split()
        for length in (5, 6, 11, 14, 19, 26, 35, 47, 59)
    }
    excerpts = [
        (length, words[start : start + size])
        for length, words in items.items()
        for size in range(max(5, length * 2 // 3), length + 1)
        for start in range(length - size + 1)
    ]
    cases = [
        (length, words, padding)
        for length, words in excerpts
        for padding in ("", "so " * 20)
    ]
    texts = [f"{padding}{' '.join(words)} {padding}" for _, words, padding in cases]
    expected_ids = [
        [length] if 5 * (len(words) - 4) >= 4 * (length - 4) else []
        for length, words, _ in cases
    ]
    benchmark = table(
        "item_id long, text string",
        *((length, " ".join(words)) for length, words in items.items()),
    )
    assert_rows_equal(
        find_leaks(docs(*texts), benchmark).select("doc_id", "leaks.item_id"),
        list(enumerate(expected_ids)),
    )


def test_single_word_deletion_rarely_causes_false_negatives(table, docs):
    items = [generate_text(length, length).split() for length in range(29, 50, 3)]
    texts = [
        " ".join(words[:i] + words[i + 1 :])
        for words in items
        for i in range(len(words))
    ]
    benchmark = table("item_id long, text string", *enumerate(map(" ".join, items)))
    assert drop_contaminated(docs(*texts), benchmark).count() <= len(texts) // 100


def assert_leaks_match_brute_force(table, docs, texts, items, config=MatchingConfig()):
    benchmark = table("item_id long, text string", *enumerate(map(" ".join, items)))
    actual = find_leaks(docs(*map(" ".join, texts)), benchmark, config).selectExpr(
        "doc_id", "inline(leaks)"
    )
    expected = brute_force.leaks(texts, items, config.min_similarity)
    assert 0 < len({doc_id for doc_id, *_ in expected}) < len(texts)
    assert_rows_equal(actual.drop("first_word"), expected)


def test_leaks_match_brute_force_with_multi_word_edits(table, docs):
    # The items and their corrupted copies are synthetic test data.
    items = [generate_text(length, length).split() for length in range(30, 90, 3)]
    prefix, suffix, filler = (generate_text(seed, 20).split() for seed in range(3))
    texts = [
        [
            *prefix,
            *words[:position],
            *filler[:num_added],
            *words[position + num_removed :],
            *suffix,
        ]
        for words in items
        for position in (len(words) // 3, len(words) // 2)
        for num_removed, num_added in [
            (4, 4),
            (5, 5),
            (9, 9),
            (5, 0),
            (0, 5),
            (0, 8),
            (0, 20),
        ]
    ]
    assert_leaks_match_brute_force(table, docs, texts, items)


@pytest.mark.parametrize(
    "matching", [MatchingConfig(), MatchingConfig(min_similarity=0.55, shard_words=400)]
)
def test_leaks_match_brute_force_with_random_edits_and_uneven_weights(
    table, docs, matching
):
    # The items and their corrupted copies are synthetic test data.
    rng = random.Random(0)
    instruction = generate_text(0, 25).split()
    filler = generate_text(1, 100).split()
    items = [generate_text(length, length).split() for length in (5, 9, 40, 150)]
    items += [
        [*instruction, *generate_text(length, length).split()] for length in (8, 30, 61)
    ]
    items += [generate_text(2, 7).split() * 9, generate_text(3, 33).split() * 2]
    texts = []
    for words in map(list, items * 40):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            source = rng.choice([filler, words])
            words[position : position + rng.randrange(4)] = source[
                rng.randrange(len(source) + 1) :
            ][: rng.randrange(8)]
        texts.append(
            [*filler[: rng.randrange(30)], *words, *filler[: rng.randrange(30)]]
            * rng.randint(1, 2)
        )
    assert_leaks_match_brute_force(table, docs, texts, items, matching)
