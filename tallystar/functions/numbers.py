"""Numeric expressions that return null for invalid values instead of raising an error."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

from tallystar.functions.names import ColumnOrName, column


def figure(value: float | None) -> Column:
    """Return a literal of type double, even when the value is ``None``."""
    return lit(value).cast("double")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return when(F.abs(value.cast("double")) < math.inf, value)


def cut(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the label of the value's right-closed bin, such as ``(20, 40]``, or null if it is out of range."""
    bins = list(pairwise(edges))
    if not bins or any(low >= high for low, high in bins):
        raise ValueError(f"need at least two strictly rising edges, got {list(edges)}")
    value = column(value)
    return coalesce(
        *[
            when((value > low) & (value <= high), f"({low}, {high}]")
            for low, high in bins
        ]
    )


def percent_difference(base: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the absolute difference as a percentage of ``base``, rounded half-even to one decimal place."""
    base = column(base)
    return bround(F.abs(try_divide(base - column(other), base) * 100), 1)


def seeded_uniform(key: ColumnOrName, seed: int) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) that depends only on the seed and the key.

    The value is the first eight MD5 hex digits of ``<seed>:<key>`` divided by 2^32, so other tools can reproduce it.
    """
    digest = md5(concat_ws(":", lit(str(seed)), column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32
