"""Row numbers, running totals and lags for tables too large for a single window partition.

A window function processes a whole group in one task. These operators range-partition the table instead,
compute within each partition, and carry one summary value per partition across partition boundaries.
"""

from collections.abc import Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, create_map, expr, lag, lit, max_by, when

from tallystar.functions.names import (
    ColumnsOrNames,
    Names,
    as_list,
    column,
    columns,
    quote,
    quote_names,
)
from tallystar.scratch import checkpoint

# monotonically_increasing_id() stores the row offset in the lower 33 bits and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def _range_partition_and_sort(df: DataFrame, order_by: ColumnsOrNames) -> DataFrame:
    """Sort by ``order_by`` and add the partition ID ``_slice`` and the zero-based row offset ``_place``.

    Range boundaries are sampled and may differ on recomputation, so the result is checkpointed.
    """
    sort_cols = columns(order_by)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _row_id")
    ).selectExpr(
        *quote_names(df.columns),
        f"int(_row_id >> {_ROW_OFFSET_BITS}) AS _slice",
        f"_row_id % {2**_ROW_OFFSET_BITS} AS _place",
    )


def add_row_numbers_with_totals(
    df: DataFrame,
    order_by: ColumnsOrNames,
    output_col: str,
    start: int,
    aggs: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    """Number all rows and compute ``aggs`` in the pass that counts rows per partition. Empty input yields no totals."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = {
        row[0]: row
        for row in sorted_df.rollup("_slice").agg(count("*"), *aggs.values()).collect()
    }
    grand_totals = partition_stats.pop(None, ())
    sizes = [
        partition_stats[index][1] if index in partition_stats else 0
        for index in range(max(partition_stats, default=0))
    ]
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=start))
    numbered = sorted_df.selectExpr(
        *quote_names(df.columns),
        f"array({offsets})[_slice] + _place AS {quote(output_col)}",
    )
    return numbered, dict(zip(aggs, grand_totals[2:]))


def add_row_numbers(
    df: DataFrame,
    order_by: ColumnsOrNames,
    output_col: str,
    *,
    by: Names = (),
    start: int = 1,
) -> DataFrame:
    """Number rows consecutively from ``start``, globally or within each group.

    ``order_by`` should be unique within a group, because tied rows go to the same partition.
    """
    if not as_list(by):
        return add_row_numbers_with_totals(df, order_by, output_col, start, {})[0]
    running_counts = add_running_totals(
        df.withColumn("_one", lit(1)), "_one", order_by, by
    )
    return running_counts.selectExpr(
        *quote_names(df.columns), f"weight_before + {start:d} AS {quote(output_col)}"
    )


def add_running_totals(
    df: DataFrame, weight_col: str, order_by: ColumnsOrNames, by: Names
) -> DataFrame:
    """Add ``weight_before``, the sum of weights over the group's preceding rows, and the group's ``weight_total``."""
    group_keys = ", ".join(quote_names(by))
    weight_col = quote(weight_col)
    # A run is the part of one group that falls in one partition. A struct join key also matches null group keys.
    run_key = f"struct(_slice, {group_keys}) AS _run"
    sorted_df = _range_partition_and_sort(df, [*as_list(by), *as_list(order_by)])
    run_totals = sorted_df.groupBy("_slice", *columns(by)).agg(
        expr(f"sum({weight_col}) AS _weight")
    )
    run_offsets = run_totals.selectExpr(
        run_key,
        f"sum(_weight) OVER (PARTITION BY {group_keys} ORDER BY _slice) - _weight AS _carried",
        f"sum(_weight) OVER (PARTITION BY {group_keys}) AS weight_total",
    )
    running_sum = f"sum({weight_col}) OVER (PARTITION BY _run ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    return (
        sorted_df.selectExpr("*", run_key)
        .join(run_offsets, "_run")
        .selectExpr(
            *quote_names(df.columns),
            f"_carried + {running_sum} - {weight_col} AS weight_before",
            "weight_total",
        )
    )


def add_lag_column(
    df: DataFrame, value_col: str, order_by: ColumnsOrNames, output_col: str
) -> DataFrame:
    """Add the previous row's numeric ``value_col``, ordered over the whole table. The first row gets null."""
    sorted_df = _range_partition_and_sort(df, order_by)
    last_values = sorted(
        sorted_df.groupBy("_slice").agg(max_by(column(value_col), "_place")).collect()
    )
    boundary_values = [
        (next_partition, last)
        for (_, last), (next_partition, _) in zip(last_values, last_values[1:])
    ]
    previous = lag(column(value_col)).over(
        Window.partitionBy("_slice").orderBy("_place")
    )
    if boundary_values:
        boundary_lag = create_map(
            *[lit(item) for pair in boundary_values for item in pair]
        )[col("_slice")]
        previous = when(col("_place") == 0, boundary_lag).otherwise(previous)
    return sorted_df.withColumn(output_col, previous).drop("_slice", "_place")
