"""Tests for suffix arrays (against a naive sort) and substring deduplication (against brute-force window counts)."""

import random

import numpy as np
import pytest

from tallystar.llm import queries, substrings
from tallystar.llm.substrings import remove_repeats
from tallystar.llm.suffix_array import COVER, PERIOD, sorted_buckets
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import generate_text, read_rows


def test_difference_cover_generates_every_residue():
    assert set(np.subtract.outer(COVER, COVER).ravel() % PERIOD) == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(12))
def test_sorted_buckets_concatenate_to_suffix_array(seed):
    rng = random.Random(seed)
    alphabet = [b"\0", b"a", b"\0 \xff", b"abcd"][seed % 4]
    fragments = [
        bytes(rng.choices(alphabet, k=rng.choice([1, 7, 64, 300]))) for _ in range(3)
    ]
    text = b"".join(rng.choices(fragments, k=rng.randint(1, 20)))
    buckets = sorted_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_size=50
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_digests_match_brute_force(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    expected = []
    for (doc_id, _), (spans, retained_bytes) in zip(
        rows, brute_force.remove_repeated_spans([text for _, text in rows], 200)
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + n_removed,
                n_removed,
                len(spans),
                brute_force.sha256(retained_bytes),
            )
        )
    assert_rows_equal(queries.repeated_substrings(spark, corpus), expected)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(2, 10**6), (9, 10**6), (12, 30), (70, 200), (200, 1)]
)
def test_matches_brute_force_across_lengths_and_bucket_sizes(
    docs, length, bucket_bytes
):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("abé\0", k=rng.randint(1, length))) for _ in range(12)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(60)]
    result = (
        remove_repeats(docs(*texts), length, bucket_bytes).orderBy("doc_id").collect()
    )
    assert [
        (list(map(tuple, row.removed)), row.kept) for row in result
    ] == brute_force.remove_repeated_spans(texts, length)


def test_repeat_must_reach_min_length_within_one_document(docs):
    shared_text = generate_text(1, 60)[:200]
    short_text = generate_text(2, 60)[:199]
    split_text = generate_text(3, 80)[:300]
    texts = [
        f"<{shared_text}>",
        f"[{shared_text}]",
        f"<{short_text}>",
        f"[{short_text}]",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    result = (
        remove_repeats(docs(*texts, "z" * 200, "y" * 201)).orderBy("doc_id").collect()
    )
    assert [list(map(tuple, row.removed)) for row in result] == [[(1, 201)]] * 2 + [
        []
    ] * 6 + [[(0, 201)]]


def test_periodic_near_duplicates_do_not_emit_one_row_per_window(docs, monkeypatch):
    # Synthetic texts that differ in their prefix, their suffix and how many times they repeat one bigram.
    texts = [f"<{i}>" + "of the " * (60 + i) + f"[{i}]" for i in range(40)]
    captured_dfs = []
    original_map_batches = substrings.map_batches
    monkeypatch.setattr(
        substrings,
        "map_batches",
        lambda *args: captured_dfs.append(original_map_batches(*args))
        or captured_dfs[-1],
    )
    result = remove_repeats(docs(*texts), bucket_bytes=2000).orderBy("doc_id").collect()
    assert [
        (list(map(tuple, row.removed)), row.kept) for row in result
    ] == brute_force.remove_repeated_spans(texts, 200)
    assert max(df.count() for df in captured_dfs) < 20 * len(texts)
