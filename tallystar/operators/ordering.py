"""Deduplication, sorting and top-k selection. Row order is not guaranteed, so each operator takes an explicit one."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct

from tallystar.functions.names import (
    ColumnOrName,
    Names,
    as_list,
    column,
    columns,
    alias_expressions,
    quote,
    quote_names,
)
from tallystar.operators.sequence import add_row_numbers


def _nulls_last(sort_col: ColumnOrName, ascending: bool) -> Column:
    return (
        column(sort_col).asc_nulls_last()
        if ascending
        else column(sort_col).desc_nulls_last()
    )


def _dedup_by_key(
    df: DataFrame,
    keys: Names,
    order_by: Names,
    agg_func: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    fields = [
        name
        for name in dict.fromkeys([*as_list(order_by), *df.columns])
        if name not in as_list(keys)
    ]
    selected_row = expr(
        f"{agg_func}(struct({', '.join(quote_names(fields))})) AS _kept"
    )
    select_exprs = [
        f"_kept.{quote(name)}" if name in fields else quote(name)
        for name in [*df.columns, *aggregates]
    ]
    return (
        df.groupBy(*columns(keys))
        .agg(selected_row, *alias_expressions(**aggregates))
        .selectExpr(*select_exprs)
    )


def dedup_keep_first(
    df: DataFrame, keys: Names, order_by: Names, **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. Null keys form one group.

    Implemented as an aggregation, so each task reduces its rows before the shuffle and hot keys do not
    cause skew. Ties are broken by the remaining columns. Any additional ``aggregates`` are computed
    over all rows of the key.
    """
    return _dedup_by_key(df, keys, order_by, "min", aggregates)


def dedup_keep_last(df: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Like ``dedup_keep_first``, but keep the last row for each key."""
    return _dedup_by_key(df, keys, order_by, "max", {})


def sort_rows(
    df: DataFrame, ascending: Mapping[str, bool], position: str | None = None
) -> DataFrame:
    """Sort with a direction per column and nulls last, optionally adding a row number column named by ``position``."""
    sort_exprs = [
        _nulls_last(name, is_ascending) for name, is_ascending in ascending.items()
    ]
    return (
        df.orderBy(*sort_exprs)
        if position is None
        else add_row_numbers(df, sort_exprs, position)
    )


def head_rows(df: DataFrame, n: int, order_by: Names) -> DataFrame:
    """Return the first ``n`` rows."""
    return df.orderBy(*columns(order_by)).limit(n)


def tail_rows(df: DataFrame, n: int, order_by: Names) -> DataFrame:
    """Return the last ``n`` rows, in ascending order."""
    sort_exprs = columns(order_by)
    return df.orderBy(*[key.desc() for key in sort_exprs]).limit(n).orderBy(*sort_exprs)


def drop_last_rows(df: DataFrame, n: int, order_by: Names) -> DataFrame:
    """Drop the last ``n`` rows without a full sort. ``order_by`` must uniquely identify each row."""
    if n == 0:
        return df
    sort_key = struct(*columns(order_by))
    return df.filter(
        sort_key < tail_rows(df, n, order_by).agg(F.min(sort_key)).scalar()
    )


def top_k(
    df: DataFrame,
    sort_col: str,
    k: int,
    ties: Names,
    *,
    ascending: bool = False,
    by: Names = (),
) -> DataFrame:
    """Return the top or bottom ``k`` rows of each group, with a 1-based ``rank``.

    Nulls sort last in both directions, and ties are broken by the ``ties`` columns in ascending order. Spark keeps
    only ``k`` rows per group in each task before the shuffle.
    """
    sort_exprs = [
        _nulls_last(sort_col, ascending),
        *[_nulls_last(name, True) for name in as_list(ties)],
    ]
    rank = row_number().over(Window.partitionBy(*columns(by)).orderBy(*sort_exprs))
    candidates = df if as_list(by) else df.orderBy(*sort_exprs).limit(k)
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)
