"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

A window is the first ``min_length`` bytes of a suffix. It is a duplicate if it equals an adjacent window in suffix
order. Building a global suffix array would shuffle many times the corpus size, so suffixes are partitioned into
independent buckets instead. The partition key is the anchor (minimizer): the minimum hash of the short substrings in
the window. Equal windows have equal anchors, and consecutive suffixes usually share an anchor, so they are shuffled
together as one text segment.

Only unique windows are joined back to their documents. Each belongs to exactly one document, so every step supports
partial aggregation, and a passage shared by half the corpus costs no more than any other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from tallystar.functions.names import alias_expressions
from tallystar.llm.frames import (
    ROW_KEY_COLUMNS,
    bind_once,
    build_row_key,
    text_or_empty,
)
from tallystar.llm.suffix_array import sorted_buckets, sliding_windows
from tallystar.llm.tasks import (
    Batches,
    concatenated_ranges,
    flatten_bytes,
    map_batches,
    is_run_start,
    run_starts,
    slice_by_bytes,
    rebatch_by_key,
)
from tallystar.llm.words import SubstringHashes
from tallystar.operators.reshape import union_all
from tallystar.operators.skew import lookup_join, get_shuffle_partitions
from tallystar.scratch import materialize

MIN_LENGTH = 200
BUCKET_BYTES = 1 << 17

_BLOCK_BYTES = 1 << 19
_SEGMENT_WINDOWS = 1 << 12
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ENDLESS = 2**31 - 1
_RANGE = "id_hash long, text_hash long, start int, end int"


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges, end exclusive) and ``kept`` bytes.

    Texts are processed as UTF-8. A byte is removed if it is part of a ``min_length``-byte substring that also occurs
    at another position in any document, including its own. All occurrences are removed, including the first, so a
    duplicate row loses all its bytes unless it is shorter than ``min_length``. Matches never cross document
    boundaries. ``kept`` is binary because a removal can split a multi-byte character.

    ``bucket_bytes`` limits the amount of distinct text per anchor. It does not affect the result.
    """
    if min_length < 2:
        raise ValueError("a repeat must be at least two bytes long")
    texts = docs.select(
        *build_row_key(), "doc_id", text_or_empty().cast("binary").alias("bytes")
    )
    anchor_length = max(1, min_length // 4)
    singletons = _stored(_find_singleton_windows(texts, min_length, anchor_length))

    n_bytes = octet_length("bytes")
    # Byte ranges covered by any window not yet known to be unique.
    candidate_ranges = _to_byte_ranges(
        _gaps(coalesce("unique", array()), n_bytes - (min_length - 1)), min_length
    )
    span_columns = [
        *ROW_KEY_COLUMNS,
        inline(_extract_byte_ranges(candidate_ranges)),
        lit(1).cast("long").alias("copies"),
    ]
    candidates = texts.join(singletons, ROW_KEY_COLUMNS, "left").select(*span_columns)
    segments = union_all(
        _split_into_bounded_buckets(candidates, min_length, anchor_length, bucket_bytes)
    )
    partitioned = segments.repartition(
        get_shuffle_partitions(docs.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    unique_windows = map_batches(
        partitioned, partial(_find_unique_windows, min_length=min_length), _RANGE
    )
    unique_ranges = _stored(
        _merge_unique_ranges(
            unique_windows.unionByName(
                singletons.select(*ROW_KEY_COLUMNS, inline("unique"))
            )
        )
    )

    annotated = texts.join(unique_ranges, ROW_KEY_COLUMNS, "left").withColumn(
        "remaining", _gaps(candidate_ranges, n_bytes)
    )
    kept_bytes = array_join(
        _extract_byte_ranges(col("remaining"))["bytes"].cast("array<string>"), ""
    ).cast("binary")
    output_columns = alias_expressions(
        n_bytes=n_bytes.cast("long"),
        removed=_gaps(col("remaining"), n_bytes),
        kept=kept_bytes,
    )
    return annotated.select("doc_id", *output_columns)


def _stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files immediately, since they are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, True)
    try:
        return materialize(df)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def _find_singleton_windows(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Find windows whose anchor occurs once in the corpus. They need no sorting, so their text is not shuffled."""
    full_texts = texts.select(*ROW_KEY_COLUMNS, "bytes", lit(0).alias("start"))
    extract_metadata = partial(
        _iter_segment_metadata, min_length=min_length, anchor_length=anchor_length
    )
    metadata = map_batches(
        full_texts, extract_metadata, f"{_RANGE}, anchor long, copies long"
    )
    return _merge_unique_ranges(
        _sum_copies_by_key(metadata, "anchor").filter(col("copies") == 1)
    )


def _split_into_bounded_buckets(
    spans: DataFrame, min_length: int, anchor_length: int, max_bytes: int
) -> Iterator[DataFrame]:
    """Split text spans into distinct segments, re-splitting oversized buckets with longer anchors.

    In the worst case the anchor grows to the full window, where a bucket holds almost only copies of one window.
    """
    while True:
        split_segments = partial(
            _iter_distinct_segments, min_length=min_length, anchor_length=anchor_length
        )
        partial_counts = map_batches(
            spans, split_segments, f"{_RANGE}, anchor long, copies long, bytes binary"
        )
        segments = _stored(_sum_copies_by_key(partial_counts, "anchor", "bytes"))
        bucket_sizes = segments.groupBy("anchor").agg(
            F.sum(col("end") - col("start") + (min_length - 1)).alias("size")
        )
        oversized = materialize(
            bucket_sizes.filter(col("size") > max_bytes).select("anchor")
        )
        if anchor_length == min_length or oversized.isEmpty():
            yield segments
            return
        yield lookup_join(segments, oversized, "anchor", "left_anti")
        spans = lookup_join(segments, oversized, "anchor", "left_semi")
        anchor_length = min_length - (min_length - anchor_length) // 4


def _sum_copies_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The document key and offsets are only meaningful when the sum is 1."""
    other_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in (*keys, "copies")
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *other_aggs)


def _merge_unique_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's ``unique`` window ranges into a sorted array, merging adjacent ranges."""
    sorted_ranges = sort_array(collect_list(struct("start", "end")))
    merged = _gaps(_gaps(sorted_ranges, lit(_ENDLESS)), lit(_ENDLESS))
    return ranges.groupBy(*ROW_KEY_COLUMNS).agg(merged.alias("unique"))


def _gaps(ranges: Column, total: Column) -> Column:
    """Return the maximal ranges in ``[0, total)`` not covered by ``ranges``, whose starts and ends must ascend."""

    def complement(covered: Column) -> Column:
        starts = array_prepend(covered["end"], 0)
        ends = array_append(covered["start"], total)
        spans = zip_with(
            starts,
            ends,
            lambda start, end: struct(*alias_expressions(start=start, end=end)),
        )
        return F.filter(spans, lambda span: span["start"] < span["end"])

    return bind_once(ranges, complement)


def _to_byte_ranges(ranges: Column, min_length: int) -> Column:
    """Convert window ranges to the byte ranges they cover."""
    return transform(
        ranges, lambda span: span.withField("end", span["end"] + (min_length - 1))
    )


def _extract_byte_ranges(ranges: Column) -> Column:
    """Return the ``start`` and ``bytes`` of each range.

    The binary column is referenced only once because every reference copies it.
    """

    def extract_span(text: Column, span: Column) -> Column:
        start = span["start"]
        return struct(
            *alias_expressions(
                start=start, bytes=substring(text, start + 1, span["end"] - start)
            )
        )

    return bind_once(
        col("bytes"),
        lambda text: transform(ranges, lambda span: extract_span(text, span)),
    )


def _iter_segment_metadata(
    batches: Batches, min_length: int, anchor_length: int
) -> Batches:
    """Yield segments without their text. ``copies`` counts the positions at which the anchor was selected."""
    for chunk, rows, starts, ends, anchors, anchor_counts in _iter_anchor_runs(
        batches, min_length, anchor_length
    ):
        yield _to_document_ranges(
            chunk, rows, starts, ends, anchor=anchors, copies=anchor_counts
        )


def _iter_distinct_segments(
    batches: Batches, min_length: int, anchor_length: int
) -> Batches:
    """Yield the distinct segments in each chunk of rows, with their occurrence counts as ``copies``.

    With a long anchor, periodic text produces the same few segments repeatedly, up to once per byte. They are
    pre-aggregated here to avoid emitting a row for each. Equal bytes have equal anchors, and the source document
    only matters for segments that occur once.
    """
    for chunk, rows, starts, ends, anchors, _ in _iter_anchor_runs(
        batches, min_length, anchor_length
    ):
        texts = chunk["bytes"].to_pylist()
        spans = zip(rows.tolist(), starts.tolist(), (ends + min_length - 1).tolist())
        segments = pa.array(
            [texts[row][start:end] for row, start, end in spans], pa.binary()
        ).dictionary_encode()
        segment_ids = segments.indices.to_numpy()
        _, first_indices = np.unique(segment_ids, return_index=True)
        copies = np.zeros(len(first_indices), np.int64)
        np.add.at(copies, segment_ids, chunk["copies"].to_numpy()[rows])
        locations = rows[first_indices], starts[first_indices], ends[first_indices]
        yield _to_document_ranges(
            chunk,
            *locations,
            anchor=anchors[first_indices],
            copies=copies,
            bytes=segments.dictionary,
        )


def _iter_anchor_runs(
    batches: Batches, min_length: int, anchor_length: int
) -> Iterator[tuple]:
    """Yield runs of windows that share an anchor, as ``(chunk, rows, starts, ends, anchors, anchor_counts)``."""
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in slice_by_bytes(batch["bytes"])):
            data, offsets = flatten_bytes(chunk["bytes"])
            if np.diff(offsets).max(initial=0) < min_length:
                continue
            hashes = SubstringHashes(data).between(
                np.s_[:-anchor_length], np.s_[anchor_length:]
            )
            anchor_positions = _leftmost_minima(hashes, min_length - anchor_length + 1)
            starts = np.union1d(
                run_starts(anchor_positions), offsets[offsets < len(anchor_positions)]
            )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            ends = np.minimum(
                np.append(starts[1:], len(anchor_positions)),
                offsets[rows + 1] - (min_length - 1),
            )
            anchors = hashes[anchor_positions[starts]].view(np.int64)
            runs = np.stack(
                [rows, starts - offsets[rows], ends - offsets[rows], anchors]
            )
            rows, starts, ends, anchors = runs[:, starts < ends]
            # Periodic text selects the same anchor at successive positions, so merge those runs.
            first_runs = run_starts(rows, anchors, starts // _SEGMENT_WINDOWS)
            anchor_counts = np.diff(first_runs, append=len(rows))
            yield chunk, rows[first_runs], starts[first_runs], ends[
                first_runs + anchor_counts - 1
            ], anchors[first_runs], anchor_counts


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32)


def _find_unique_windows(batches: Batches, min_length: int) -> Batches:
    """Sort the suffixes in each block of segments and yield the ranges of windows that differ from both neighbours."""
    for block in rebatch_by_key(batches, "anchor", _BLOCK_BYTES):
        text, offsets = flatten_bytes(block["bytes"])
        lengths = np.diff(offsets)
        is_unique = np.zeros(len(text), bool)
        for suffixes in sorted_buckets(
            text, concatenated_ranges(offsets[:-1], lengths - (min_length - 1))
        ):
            differs_from_previous = is_run_start(
                sliding_windows(text, min_length)[suffixes]
            )
            is_unique[suffixes] = differs_from_previous & np.append(
                differs_from_previous[1:], True
            )
        is_unique &= np.repeat(block["copies"].to_numpy() == 1, lengths)
        starts, ends = (
            np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        yield _to_document_ranges(
            block, rows, starts - offsets[rows], ends - offsets[rows]
        )


def _to_document_ranges(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_columns,
) -> pa.RecordBatch:
    """Convert ranges relative to the given rows of ``batch`` into ranges relative to their documents."""
    base_offsets = batch["start"].to_numpy()[rows]
    bounds = {
        "start": (base_offsets + starts).astype(np.int32),
        "end": (base_offsets + ends).astype(np.int32),
    }
    return pa.record_batch(
        {name: batch[name].take(rows) for name in ROW_KEY_COLUMNS}
        | bounds
        | extra_columns
    )
