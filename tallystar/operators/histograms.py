"""Histograms with equal-width bins from minimum to maximum. The last bin includes its upper edge.

Both operators return one row per group, ``column_name`` and ``bin`` (1-based), with the number of ``bins``, the
bin's edges and its ``count``. A constant column's range is padded by 0.5 on each side, and a column without
values produces no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    try_divide,
    when,
)

from tallystar.functions.names import Names, as_list, columns, alias_expressions
from tallystar.operators.profile import merge_summaries
from tallystar.operators.quantiles import quartiles_iqr
from tallystar.operators.reshape import melt_numbers
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize


def _compute_group_ranges(values: DataFrame, group_cols: list[str]) -> DataFrame:
    low, high = F.min("value"), F.max("value")
    padding = when(low == high, 0.5).otherwise(0.0)
    return values.groupBy(*columns(group_cols)).agg(
        *alias_expressions(
            _low=low - padding,
            _high=high + padding,
            _n=count("*"),
            _constant=low == high,
        )
    )


def _count_by_bin(
    values: DataFrame, ranges: DataFrame, group_cols: list[str], keep_empty: bool
) -> DataFrame:
    low = col("_low")
    high = col("_high")
    bins = col("bins")
    ranges = materialize(
        ranges.select(*columns(group_cols), low, high, bins.cast("bigint"))
    )
    # Pre-aggregate by value so that frequent values do not skew the join.
    value_counts = lookup_join(
        values.groupBy(*columns(values.columns)).count(),
        ranges,
        group_cols,
        null_safe=True,
    )
    bin_index = least(
        floor(try_divide(bins * (col("value") - low), high - low)) + 1, bins
    )
    binned = value_counts.select(
        *columns(ranges.columns), bin_index.alias("bin"), "count"
    )
    if keep_empty:
        binned = binned.union(
            ranges.select("*", explode(sequence(lit(1), bins)), lit(0))
        )
    bin_counts = binned.groupBy(*columns(ranges.columns), "bin").agg(
        F.sum("count").alias("count")
    )
    lower, upper = (
        low + (high - low) * (col("bin") - offset) / bins for offset in (1, 0)
    )
    return bin_counts.select(
        *columns(group_cols),
        "bin",
        "bins",
        *alias_expressions(lower_edge=lower, upper_edge=upper),
        "count",
    )


def histogram(df: DataFrame, names: Names, bins: int = 10, by: Names = ()) -> DataFrame:
    """Compute a histogram per column and group with a fixed number of bins, including empty ones."""
    if bins < 1:
        raise ValueError(f"need at least one bin, got {bins}")
    values = melt_numbers(df, by, names)
    group_cols = [*as_list(by), "column_name"]
    return _count_by_bin(
        values,
        _compute_group_ranges(values, group_cols).withColumn("bins", lit(bins)),
        group_cols,
        keep_empty=True,
    )


def histogram_auto(df: DataFrame, names: Names, by: Names = ()) -> DataFrame:
    """Compute histograms using the larger of the Sturges and Freedman-Diaconis bin counts.

    A single extreme outlier can produce a huge number of bins, so empty bins are omitted.
    """
    values = melt_numbers(df, by, names)
    group_cols = [*as_list(by), "column_name"]
    n = col("_n")
    # The bit length of n - 1 is ceil(log2(n)), without the rounding error of a logarithm.
    sturges = length(F.bin(n - 1)) + 1
    freedman_diaconis = ceil(
        try_divide(col("_high") - col("_low"), 2 * col("iqr") * F.pow(n, -1 / 3))
    )
    bins = when(col("_constant"), 1).otherwise(greatest(sturges, freedman_diaconis))
    ranges = merge_summaries(
        _compute_group_ranges(values, group_cols),
        quartiles_iqr(df, names, by),
        by=group_cols,
    )
    return _count_by_bin(
        values, ranges.withColumn("bins", bins), group_cols, keep_empty=False
    )
