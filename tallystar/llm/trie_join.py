"""Similarity self-join of 64-bit fingerprints by Hamming distance, traversing node pairs of a binary trie.

A node pair is pruned once the Hamming distance between its prefixes exceeds the maximum. A single trie allows almost
no pruning near the root, so the bits are split into more blocks than the maximum distance. By the pigeonhole principle,
two similar fingerprints then match exactly on some blocks, and share a subtree in the trie that orders those blocks
first. Traversing the subtrees of all such tries therefore finds every pair.

Spark expands the upper levels, with one row per fingerprint and node pair containing it. Once a node pair is small
enough, a single task traverses it locally down to the leaves.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from tallystar.functions.names import alias_expressions
from tallystar.llm.tasks import (
    Batches,
    map_batches,
    is_run_start,
    run_starts,
    rebatch_by_key,
)
from tallystar.operators.reshape import union_all
from tallystar.operators.skew import lookup_join, get_shuffle_partitions
from tallystar.scratch import materialize

PAIR_CAPACITY = 4096

_BITS = 64
_LEVELS_PER_STEP = 4
_MAX_EXACT_BLOCKS = 3
_BLOCK_BYTES = 1 << 21
_FRONTIER_PAIRS = 1 << 15


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, capacity: int = PAIR_CAPACITY
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect distinct fingerprints within ``max_distance`` of each other.

    The edges have the same connected components as the full set of matching pairs. Each task emits only a spanning
    forest, so a dense cluster produces few edges. ``capacity`` is the maximum number of fingerprints in a node pair
    processed by one task; it does not affect the components.
    """
    if not 0 <= max_distance < _BITS // 4 or capacity < 2:
        raise ValueError(
            f"the distance must be from 0 to {_BITS // 4 - 1} and the capacity at least 2"
        )
    depth, keys = _build_trie_keys(
        col("fingerprint"), fingerprints.count(), max_distance, capacity
    )
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*keys)).alias("trie", "key")
    )
    frontier = entries.withColumn("partner", _prefix(depth))
    small_pairs = union_all(_expand_frontier(frontier, depth, max_distance, capacity))
    partitioned = small_pairs.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "pair"
    )
    find_edges = partial(_spanning_links, max_distance=max_distance)
    return map_batches(
        partitioned.sortWithinPartitions("pair", "key"),
        find_edges,
        "one long, other long",
    )


def _build_trie_keys(
    fingerprint: Column, row_count: int, max_distance: int, capacity: int
) -> tuple[int, list[Column]]:
    """Return the length of the prefix that must match exactly, and the bit-permuted fingerprint for each trie.

    More exact-match blocks mean more tries but smaller subtrees, so that only unusually large ones exceed the capacity.
    """
    for n_exact in range(1, _MAX_EXACT_BLOCKS + 1):
        blocks = list(
            pairwise(
                _BITS * i // (max_distance + n_exact)
                for i in range(max_distance + n_exact + 1)
            )
        )
        depth = sum(sorted(end - start for start, end in blocks)[:n_exact])
        if row_count >> depth <= capacity // 16:
            break
    keys = []
    for prefix_blocks in combinations(blocks, n_exact):
        key = lit(0).cast("long")
        for start, end in (
            *prefix_blocks,
            *(block for block in blocks if block not in prefix_blocks),
        ):
            bits = shiftrightunsigned(
                shiftleft(fingerprint, start), _BITS - (end - start)
            )
            key = shiftleft(key, end - start).bitwiseOR(bits)
        keys.append(key)
    return depth, keys


def _prefix(depth: int) -> Column:
    """Return the first ``depth`` bits of ``key``, which identify its trie node at that depth."""
    return shiftrightunsigned("key", _BITS - depth)


def _expand_frontier(
    frontier: DataFrame, depth: int, max_distance: int, capacity: int
) -> Iterator[DataFrame]:
    """Yield the entries of node pairs that fit ``capacity``, and split oversized pairs into descendant pairs.

    Each entry belongs to the node given by its prefix and must be compared with every entry under ``partner``.
    """
    while True:
        node = _prefix(depth)
        pair_id = concat_ws(
            " ", "trie", lit(depth), least(node, "partner"), greatest(node, "partner")
        )
        entries = frontier.withColumn("pair", pair_id)
        output_cols = [
            "pair",
            "key",
            "fingerprint",
            (node != col("partner")).alias("apart"),
        ]
        oversized = materialize(
            entries.groupBy("pair")
            .count()
            .filter(col("count") > capacity)
            .select("pair")
        )
        if oversized.isEmpty():
            yield entries.select(*output_cols)
            return
        yield lookup_join(entries, oversized, "pair", "left_anti").select(*output_cols)

        depth = min(depth + _LEVELS_PER_STEP, _BITS)
        pending = lookup_join(entries, oversized, "pair", "left_semi")
        descendants = materialize(
            pending.select(
                "pair", *alias_expressions(partner=node, descendant=_prefix(depth))
            ).distinct()
        )
        distance = bit_count(_prefix(depth).bitwiseXOR(col("descendant")))
        candidates = lookup_join(pending, descendants, ["pair", "partner"]).filter(
            distance <= max_distance
        )
        frontier = materialize(
            candidates.select(
                "fingerprint", "trie", "key", col("descendant").alias("partner")
            )
        )


def _spanning_links(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_key(batches, "pair", _BLOCK_BYTES):
        keys = batch["key"].to_numpy().view(np.uint64)
        first = run_starts(batch["pair"].to_numpy(zero_copy_only=False))
        last = np.append(first[1:], len(keys)) - 1
        # For two distinct nodes, the highest bit that differs among their keys separates one node from the other.
        is_distinct = batch["apart"].to_numpy(zero_copy_only=False)[first]
        split = _right_children(keys, first, last)
        pairs = np.stack(
            [
                first,
                np.where(is_distinct, split - 1, last),
                np.where(is_distinct, split, first),
                last,
            ]
        )
        roots = _connect_close_leaves(keys, pairs, max_distance)
        non_roots = np.flatnonzero(roots != np.arange(len(keys)))
        fingerprints = batch["fingerprint"]
        yield pa.record_batch(
            {
                "one": fingerprints.take(non_roots),
                "other": fingerprints.take(roots[non_roots]),
            }
        )


def _connect_close_leaves(
    keys: np.ndarray, pairs: np.ndarray, max_distance: int
) -> np.ndarray:
    """Union the leaves within ``max_distance`` and return, for each key, the lowest index in its component.

    Keys are sorted, so a node is an inclusive index range, and each column of ``pairs`` holds the four bounds of a
    node pair. The traversal is depth-first and processes a bounded number of pairs at a time. It also skips pairs
    whose keys are all connected already, which avoids most of the work in a dense cluster.
    """
    roots = run_ids = np.arange(len(keys))
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _FRONTIER_PAIRS:
            stack.extend(np.array_split(pairs, 2, axis=1))
            continue
        bounds = keys[pairs]
        mask_a = _divergence_mask(bounds[0], bounds[1])
        mask_b = _divergence_mask(bounds[2], bounds[3])
        suffix_mask = mask_a | mask_b
        active = (
            np.bitwise_count((bounds[0] ^ bounds[2]) & ~suffix_mask) <= max_distance
        )
        active &= (roots[pairs[0]] != roots[pairs[2]]) | (
            run_ids[pairs[::2]] != run_ids[pairs[1::2]]
        ).any(axis=0)
        is_leaf_pair = active & (suffix_mask == 0)
        if is_leaf_pair.any():
            roots = _union_sets(roots, pairs[0, is_leaf_pair], pairs[2, is_leaf_pair])
            run_ids = np.cumsum(is_run_start(roots))

        # Expand the node that branches closer to the root. For a self-pair, expand both sides.
        first, last, *other = np.where(mask_a < mask_b, pairs[[2, 3, 0, 1]], pairs)[
            :, active & ~is_leaf_pair
        ]
        if len(first):
            split = _right_children(keys, first, last)
            left, right, is_self_pair = (
                (first, split - 1),
                (split, last),
                first == other[0],
            )
            cross_pairs = [
                np.stack([*child, *other])[:, ~is_self_pair] for child in (left, right)
            ]
            self_pairs = [
                np.stack([*a, *b])[:, is_self_pair]
                for a, b in ((left, left), (left, right), (right, right))
            ]
            stack.append(np.concatenate(cross_pairs + self_pairs, axis=1))
    return roots


def _divergence_mask(min_keys: np.ndarray, max_keys: np.ndarray) -> np.ndarray:
    """Return a mask covering the highest bit in which two keys differ and all lower bits."""
    mask = min_keys ^ max_keys
    for shift in (1, 2, 4, 8, 16, 32):
        mask |= mask >> shift
    return mask


def _right_children(
    keys: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Find the start index of each node's right child by binary search."""
    lower_bound = keys[last] & ~(_divergence_mask(keys[first], keys[last]) >> 1)
    while (last - first > 1).any():
        middle = (first + last) // 2
        in_right_child = keys[middle] >= lower_bound
        first = np.where(in_right_child, first, middle)
        last = np.where(in_right_child, middle, last)
    return last


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of the given pairs and return each element's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
