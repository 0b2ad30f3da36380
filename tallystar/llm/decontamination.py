"""Benchmark decontamination: find documents that contain an evaluation item, verbatim or lightly edited.

Each shingle-sized window of a document is fingerprinted with SimHash. A multi-index over the fingerprints of the items'
anchor shingles returns all matches within a Hamming radius, and the text around each match is verified by exact
weighted shingle similarity. Any passage that meets the similarity threshold must contain at least one of the item's
anchors, so candidate generation has no false negatives, however the item was edited.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode_outer,
    isnotnull,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallystar.functions.names import alias_expressions
from tallystar.llm.frames import ROW_KEY_COLUMNS, index_range, build_row_key
from tallystar.llm.tasks import concatenated_ranges, make_text_udf, run_starts
from tallystar.llm.words import SubstringHashes, TokenizedTexts, mix_bits
from tallystar.operators.reshape import union_all
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOW_BATCH_SIZE = 1 << 15
_CANDIDATE_BATCH_SIZE = 1 << 20
_SLOT_BITS = 20
_ROUNDING_TOLERANCE = 1e-6
# Scales weights to integers so that running sums do not accumulate floating-point error.
_WEIGHT_SCALE = 1 << 60
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


@dataclass(frozen=True)
class MatchingConfig:
    """Matching settings. ``shard_words`` limits the size of each broadcast shard and does not affect the result."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    shard_words: int = 200_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.shard_words) < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"settings out of range: {self}")

    def anchors(self, weights: Sequence[float]) -> np.ndarray:
        """Return the indices of enough top-weighted shingles that the rest cannot reach ``min_similarity``."""
        order = np.argsort(np.negative(weights), kind="stable")
        cumulative = np.cumsum(np.take(weights, order))
        return order[
            : np.searchsorted(
                cumulative,
                (1 - self.min_similarity + _ROUNDING_TOLERANCE) * cumulative[-1],
            )
            + 1
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, best ``similarity`` and 0-based ``first_word`` of each matched item, sorted by id.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters and digits, compared
    case-insensitively. Similarity is the fraction of the item's shingle weight contained in an item-sized window of
    the document. Shingles are down-weighted by the number of distinct items that contain them, so a shared
    instruction alone does not match. Null items and items shorter than a shingle would cause false positives and are
    never reported. Duplicate items are reported once, and a null text has no leaks.

    Every item that meets the similarity threshold is found, wherever it was truncated or edited. To allow for
    inserted words, the window is padded by 10% of the item's length at each end.

    A single-shard benchmark needs one pass over the documents and does not shuffle them. Each additional shard needs
    its own pass, from which only the leaks are materialized and joined back.
    """
    leaks_df = _find_leaks_per_row(docs, benchmark, config)
    return leaks_df.select(
        col("row").withField("leaks", col("leaks")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leaks, with their columns unchanged."""
    return (
        _find_leaks_per_row(docs, benchmark, config)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _find_leaks_per_row(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``leaks``."""
    first_search, *other_searches = _build_shard_searches(benchmark, config)
    rows_df = docs.select(
        *build_row_key(), *alias_expressions(row=struct("*"), leaks=first_search)
    )
    if other_searches:
        # Materialize each pass so Spark cannot fuse them, which would load every shard into one worker.
        shard_dfs = [
            docs.select(*build_row_key(), explode_outer(search).alias("leak"))
            for search in other_searches
        ]
        matches_df = union_all(
            [materialize(shard_df.where(isnotnull("leak"))) for shard_df in shard_dfs]
        )
        extra_leaks_df = matches_df.groupBy(*ROW_KEY_COLUMNS).agg(
            collect_set("leak").alias("more")
        )
        rows_df = rows_df.join(extra_leaks_df, ROW_KEY_COLUMNS, "left")
        rows_df = rows_df.withColumn(
            "leaks", concat("leaks", coalesce("more", array()))
        )
    return rows_df.select("row", sort_array("leaks").alias("leaks"))


def _build_shard_searches(
    benchmark: DataFrame, config: MatchingConfig
) -> Iterator[Column]:
    """Yield one column expression per benchmark shard that finds the shard's items in ``text``."""
    spark = benchmark.sparkSession
    return_type = f"array<struct<item_id: {dict(benchmark.dtypes)['item_id']}, similarity: double, first_word: bigint>>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    items_df = materialize(_compute_shingle_weights(benchmark, config.shingle_words))
    num_shards = math.ceil(
        (items_df.agg(F.sum(F.size("words"))).first()[0] or 1) / config.shard_words
    )
    for shard in range(num_shards):
        rows = items_df.where(
            pmod(xxhash64("item_id", "words"), num_shards) == shard
        ).collect()
        index = spark.sparkContext.broadcast(
            _BenchmarkIndex([_BenchmarkItem(*row) for row in rows], config)
        )
        yield make_text_udf(
            spark,
            lambda texts, index=index: pa.array(index.value.leaks(texts), arrow_type),
            return_type,
        )


def _compute_shingle_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item's ``words`` and its shingle ``weights``, in shingle order."""
    words = make_text_udf(benchmark.sparkSession, _tokenize_words, "array<string>")
    items_df = (
        benchmark.select("item_id", words.alias("words"))
        .distinct()
        .where(F.size("words") >= shingle_words)
    )
    items_df = materialize(items_df.withColumn("wording", xxhash64("words")))
    hashes = transform(
        index_range(F.size("words") - (shingle_words - 1)),
        lambda start: xxhash64(
            *[col("words")[start + offset] for offset in range(shingle_words)]
        ),
    )
    shingles_df = materialize(
        items_df.select(
            "wording", posexplode(hashes).alias("place", "shingle")
        ).distinct()
    )
    rarity_df = shingles_df.groupBy("shingle").agg(
        (1 / log2(1 + count_distinct("wording"))).alias("weight")
    )
    ordered_weights = sort_array(collect_list(struct("place", "weight")))["weight"]
    weights_df = (
        lookup_join(shingles_df, rarity_df, "shingle")
        .groupBy("wording")
        .agg(*alias_expressions(weights=ordered_weights))
    )
    return items_df.join(weights_df, "wording").select("item_id", "words", "weights")


def _tokenize_words(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts(texts)
    return pa.array(
        list(map(tokens.spelled, tokens.firsts[:-1], tokens.firsts[1:])),
        pa.list_(pa.string()),
    )


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Compute the SimHash of every sliding window of each size, yielding (size, offset, fingerprints) batches.

    A window's 64 per-bit counts are the difference of two prefix sums. Several counters are packed into one machine
    word: the sums overflow into adjacent counters, but the differences fit and are therefore exact.
    """
    counter_dtype = np.min_scalar_type(max(sizes))
    byte_to_counts = _BYTE_TO_BITS.astype(counter_dtype).view(np.uint64)
    for offset in range(0, len(hashes), _WINDOW_BATCH_SIZE):
        batch = np.append(
            np.uint64(0), hashes[offset : offset + _WINDOW_BATCH_SIZE + max(sizes) - 1]
        )
        sums = (
            byte_to_counts.take(batch.view(np.uint8), axis=0)
            .reshape(len(batch), -1)
            .cumsum(axis=0)
        )
        for size in sizes:
            counts = (sums[size:] - sums[:-size])[:_WINDOW_BATCH_SIZE].view(
                counter_dtype
            )
            yield size, offset, np.packbits(counts > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al. 2012) over four 16-bit blocks.

    Each block tolerates about a quarter of the radius, so a pair that exceeds all four tolerances also exceeds the
    radius. Each fingerprint is indexed under every block value within tolerance of its own, so four exact lookups
    find all neighbours of a query.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        self._tables = []
        for block_idx, block in enumerate(
            _split_into_blocks(fingerprints)[: radius + 1]
        ):
            flip_masks = values[
                np.bitwise_count(values) <= (radius - block_idx) // _NUM_BLOCKS
            ]
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
            members = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((counts > 0, offsets, members, fingerprints[members]))

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the Hamming radius."""
        pairs = [np.empty(0, np.int64)]
        for block, (occupied, offsets, members, fingerprints) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block.take(hits)
            starts = offsets.take(keys).astype(np.intp)
            counts = offsets[1:].take(keys) - starts
            batch_size = max(1, _CANDIDATE_BATCH_SIZE // counts.max(initial=1))
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(hits), batch_size)
            ):
                query_idxs = np.repeat(hits[batch], counts[batch])
                entries = concatenated_ranges(starts[batch], counts[batch])
                matches = np.flatnonzero(
                    np.bitwise_count(
                        queries.take(query_idxs) ^ fingerprints.take(entries)
                    )
                    <= self._radius
                )
                pairs.append(query_idxs[matches] << 32 | members[entries[matches]])
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Split fingerprints into 16-bit blocks, with one row per block and one column per fingerprint."""
    return (
        fingerprints.view(np.uint16)
        .reshape(-1, _NUM_BLOCKS)
        .T.astype(np.intp, order="C")
    )


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: Any
    words: list[str]
    weights: list[float]

    @property
    def stretch_words(self) -> int:
        """The match window size in words: the item's length, padded at both ends to allow for insertions."""
        return len(self.words) + 2 * (len(self.words) // 10)

    def best_overlap(self, passage: list[str]) -> tuple[float, int]:
        """Return the ``overlap`` of the passage's best-matching window. Ties go to the earliest window."""
        width = len(self.words) - len(self.weights) + 1
        shingles = [
            tuple(self.words[pos : pos + width]) for pos in range(len(self.weights))
        ]
        scaled_weights = {
            shingle: int(weight * _WEIGHT_SCALE)
            for shingle, weight in zip(shingles, self.weights)
        }
        missing_counts = Counter(shingles)
        window = deque()
        window_size = self.stretch_words
        window_weight = best_weight = best_start = 0
        for pos in range(len(passage) - width + 1):
            if (shingle := tuple(passage[pos : pos + width])) not in scaled_weights:
                continue
            start = max(pos + width - window_size, 0)
            while window and window[0][0] < start:
                _, evicted = window.popleft()
                missing_counts[evicted] += 1
                window_weight -= (
                    scaled_weights[evicted] if missing_counts[evicted] > 0 else 0
                )
            window.append((pos, shingle))
            window_weight += (
                scaled_weights[shingle] if missing_counts[shingle] > 0 else 0
            )
            missing_counts[shingle] -= 1
            if window_weight > best_weight:
                best_weight, best_start = window_weight, start
        similarity, pos = self.overlap(passage[best_start : best_start + window_size])
        return similarity, best_start + pos

    def overlap(self, passage: list[str]) -> tuple[float, int]:
        """Return the fraction of the item's shingle weight in the passage and the word offset of the first match."""
        width = len(self.words) - len(self.weights) + 1
        unmatched_positions = defaultdict(list)
        for pos in reversed(range(len(passage) - width + 1)):
            unmatched_positions[tuple(passage[pos : pos + width])].append(pos)
        matched_weights = {}
        for pos, weight in enumerate(self.weights):
            if positions := unmatched_positions.get(
                tuple(self.words[pos : pos + width])
            ):
                matched_weights[positions.pop()] = weight
        return math.fsum(matched_weights.values()) / math.fsum(self.weights), min(
            matched_weights, default=0
        )


class _SimilarityBound:
    """Vectorized upper bound on similarity, based on hashed shingle weights. Hash collisions can only raise it."""

    def __init__(
        self, items: list[_BenchmarkItem], hashes: list[np.ndarray], shingle_words: int
    ):
        self._width = shingle_words
        self._shares = np.zeros(1 << _SLOT_BITS, np.float32)
        for item_idx, (item, item_hashes) in enumerate(zip(items, hashes)):
            slots = self._slots(
                SubstringHashes(item_hashes),
                np.arange(len(item.weights)),
                np.array([item_idx]),
            )
            np.maximum.at(
                self._shares, slots, np.divide(item.weights, math.fsum(item.weights))
            )

    def _slots(
        self, span_hashes: SubstringHashes, starts: np.ndarray, item_idxs: np.ndarray
    ) -> np.ndarray:
        return mix_bits(
            span_hashes.between(starts, starts + self._width)
            + item_idxs.astype(np.uint64)
        ) >> (64 - _SLOT_BITS)

    def may_hold(
        self, span_hashes: SubstringHashes, item_idxs: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check whether each item may contain the paired shingle. Allows false positives but no false negatives."""
        return self._shares[self._slots(span_hashes, starts, item_idxs)] > 0

    def of(
        self,
        span_hashes: SubstringHashes,
        item_idxs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the similarity of each (item, word span) pair."""
        counts = np.maximum(ends - starts - (self._width - 1), 0)
        bounds = np.full(len(item_idxs), _ROUNDING_TOLERANCE)
        batch_size = max(1, _CANDIDATE_BATCH_SIZE // counts.max(initial=1))
        for batch in np.split(
            np.arange(len(item_idxs)), range(batch_size, len(item_idxs), batch_size)
        ):
            candidate_idxs = np.repeat(batch, counts[batch])
            slots = self._slots(
                span_hashes,
                concatenated_ranges(starts[batch], counts[batch]),
                item_idxs[candidate_idxs],
            )
            bounds += np.bincount(candidate_idxs, self._shares[slots], len(item_idxs))
        return bounds


class _BenchmarkIndex:
    """Index that maps anchor shingle fingerprints to their benchmark items."""

    def __init__(self, items: list[_BenchmarkItem], config: MatchingConfig):
        self._items = items
        self._min_similarity = config.min_similarity
        self._width = config.shingle_words
        hashes = [
            TokenizedTexts(pa.array([" ".join(item.words)])).hashes() for item in items
        ]
        self._stretch_words = np.array([item.stretch_words for item in items], np.int64)
        self._bound = _SimilarityBound(items, hashes, config.shingle_words)
        fingerprints = []
        for item, item_hashes in zip(items, hashes):
            item_fingerprints = np.hstack(
                [batch for *_, batch in window_fingerprints(item_hashes, [self._width])]
            )
            fingerprints.append(
                np.unique(item_fingerprints[config.anchors(item.weights)])
            )
        self._owners = np.repeat(np.arange(len(items)), list(map(len, fingerprints)))
        self._index = HammingIndex(
            np.hstack([np.empty(0, np.uint64), *fingerprints]), config.radius
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        tokens = TokenizedTexts(texts)
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in sorted(set(self._candidates(tokens))):
            item = self._items[item_idx]
            best_similarity = (
                best_matches[text_idx][item_idx][1]
                if item_idx in best_matches[text_idx]
                else 0.0
            )
            if best_similarity < 1:
                similarity, pos = item.best_overlap(tokens.spelled(start, end))
                if similarity >= self._min_similarity and similarity > best_similarity:
                    best_matches[text_idx][item_idx] = (
                        item.item_id,
                        similarity,
                        start + pos - int(tokens.firsts[text_idx]),
                    )
        return [list(matches.values()) for matches in best_matches]

    def _candidates(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start, end) for word spans around anchors that pass the similarity bound."""
        hashes = tokens.hashes()
        span_hashes = SubstringHashes(hashes)
        for size, offset, fingerprints in window_fingerprints(hashes, [self._width]):
            query_idxs, anchor_idxs = self._index.within_radius(fingerprints)
            hits = np.stack([self._owners[anchor_idxs], offset + query_idxs])
            hits = hits[:, self._bound.may_hold(span_hashes, *hits)]
            if not hits.size:
                continue
            item_idxs, positions = hits[:, np.lexsort(hits[::-1])]
            text_idxs = tokens.text_of(positions)
            # Edits may have moved an anchor anywhere within the match window. Overlapping spans are merged.
            starts = np.maximum(
                positions + size - self._stretch_words[item_idxs],
                tokens.firsts[text_idxs],
            )
            ends = np.minimum(
                positions + self._stretch_words[item_idxs], tokens.firsts[text_idxs + 1]
            )
            runs = run_starts(
                text_idxs, item_idxs, np.cumsum(starts >= np.roll(ends, 1))
            )
            text_idxs = text_idxs[runs]
            item_idxs = item_idxs[runs]
            starts = starts[runs]
            ends = np.maximum.reduceat(ends, runs)
            is_candidate = (
                self._bound.of(span_hashes, item_idxs, starts, ends)
                >= self._min_similarity
            )
            yield from zip(
                *np.stack([text_idxs, item_idxs, starts, ends])[
                    :, is_candidate
                ].tolist()
            )
