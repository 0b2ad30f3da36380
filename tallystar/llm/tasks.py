"""Helpers for running NumPy code inside Spark tasks on batches of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallystar.llm.frames import text_or_empty
from tallystar.scratch import get_shared_dir
from tallystar.sources.files import FileSystem

Batches = Iterable[pa.RecordBatch]

# Small enough that arrays with one entry per character of a slice fit in the CPU cache.
SLICE_BYTES = 1 << 17


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors, once per application, when running from a source directory."""
    package_dir = Path(__file__).resolve().parents[1]
    path = f"{get_shared_dir(spark)}/{package_dir.name}-sources.zip"
    fs = FileSystem(spark, path)
    if not package_dir.is_dir() or fs.exists(path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow`` after making this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies ``function`` to the UTF-8 bytes of ``text``, in small batches of whole texts."""
    ship_package(spark)

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return apply_to_slices(text_or_empty().cast("binary"))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated values and their offsets, from 0 to the total length."""
    _, offsets_buffer, data = values.buffers()
    offset_dtype = (
        np.int64 if values.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices, each holding at most ``target_bytes`` bytes excluding its last value."""
    starts = run_starts(flatten_bytes(values)[1][:-1] // target_bytes).tolist() or [0]
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def rebatch_by_key(
    batches: Batches, key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into blocks of about ``target_bytes`` bytes without splitting a key's rows."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = run_starts(pending[key].to_numpy(zero_copy_only=False))
        rows_per_block = max(
            1, target_bytes * pending.num_rows // max(pending.nbytes, 1)
        )
        block_starts = group_starts[
            run_starts(group_starts // rows_per_block)
        ].tolist() or [0]
        for start, end in pairwise(block_starts):
            yield pending[start:end]
        pending = pending[block_starts[-1] :]
    if pending is not None and pending.num_rows:
        yield pending


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run in which all ``keys`` are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where ``is_run_start`` is true."""
    return np.flatnonzero(is_run_start(*keys))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
