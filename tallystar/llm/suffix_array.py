"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007), run in memory within a single task."""

from collections.abc import Iterator

import numpy as np

from tallystar.llm.tasks import is_run_start, run_starts

PERIOD = 64
# Difference cover: every residue modulo the period is the difference of two of these values.
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
SUFFIXES_PER_BUCKET = 1 << 13

_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
# For each pair of residues, the smallest shift that puts both suffixes in the sample.
_STEPS = np.argmax(_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :], axis=2)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def sliding_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-copy view of every ``length``-byte window as a comparable byte string."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=1)


def sorted_buckets(
    text: np.ndarray, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
) -> Iterator[np.ndarray]:
    """Yield the given suffixes of ``text`` in lexicographic order, one bucket at a time.

    Suffixes with the same first two bytes share a bucket. Comparisons read at most one period of the text. Remaining
    ties are broken by the ranks of the cover sample, which use one seventh of the memory of a full rank array.
    """
    padded = np.append(text, np.zeros(3 * PERIOD, np.uint8))
    prefixes = sliding_windows(padded, PERIOD)
    ranks = _rank_sampled_suffixes(prefixes, len(text) // PERIOD + 2)
    bucket_keys = padded[suffixes].astype(np.uint16) << 8 | padded[suffixes + 1]
    order = np.argsort(bucket_keys, kind="stable")
    key_starts = run_starts(bucket_keys[order])
    for bucket in np.split(
        suffixes[order], key_starts[run_starts(key_starts // bucket_size)][1:]
    ):
        bucket = bucket[np.argsort(prefixes[bucket], kind="stable")]
        yield _break_ties(bucket, is_run_start(prefixes[bucket]), ranks)


def _rank_sampled_suffixes(prefixes: np.ndarray, n_periods: int) -> np.ndarray:
    """Rank the sampled suffixes by their first period, then refine ties by prefix doubling."""
    sampled = prefixes[np.add.outer(np.arange(n_periods) * PERIOD, COVER).ravel()]
    order = np.argsort(sampled, kind="stable")
    is_group_start = is_run_start(sampled[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = _group_starts(is_group_start)
    shift = len(COVER)
    while len(tied := _tied_indices(is_group_start)):
        members = order[tied]
        # Past the end of the text, the shorter suffix sorts first.
        next_ranks = np.where(
            members + shift < len(ranks),
            ranks.take(members + shift, mode="clip"),
            -members - 1,
        )
        refined_order = np.lexsort((next_ranks, ranks[members]))
        order[tied] = members[refined_order]
        is_group_start[tied] |= is_run_start(next_ranks[refined_order])
        ranks[order[tied]] = tied[_group_starts(is_group_start[tied])]
        shift *= 2
    return ranks


def _break_ties(
    suffixes: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Sort suffixes tied on their first period with a vectorized quicksort, using two rank lookups per comparison."""

    def get_ranks(positions: np.ndarray) -> np.ndarray:
        return ranks[
            positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]
        ]

    rng = np.random.default_rng(0)
    tied = _tied_indices(is_group_start)
    is_group_start = is_group_start[tied]
    while len(tied):
        members = suffixes[tied]
        starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        pivots = members[rng.integers(starts, np.append(starts[1:], len(tied)))][
            group_ids
        ]
        shifts = _STEPS[members % PERIOD, pivots % PERIOD]
        partition_ids = 3 * group_ids + np.sign(
            get_ranks(members + shifts) - get_ranks(pivots + shifts)
        )
        order = np.argsort(partition_ids, kind="stable")
        suffixes[tied] = members[order]
        is_group_start = is_run_start(partition_ids[order])
        still_tied = _tied_indices(is_group_start)
        tied = tied[still_tied]
        is_group_start = is_group_start[still_tied]
    return suffixes


def _tied_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices of elements in groups with more than one member."""
    return np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))


def _group_starts(is_group_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_group_start)) * is_group_start)
