"""Distributed quantiles for groups of any size.

Spark's exact ``percentile`` collects all of a group's distinct values in one task. This module counts the
occurrences of each value first, then ranks the distinct values using distributed running totals.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, when

from tallystar.functions.names import Names, as_list, columns, alias_expressions, quote
from tallystar.operators.reshape import melt_numbers
from tallystar.operators.sequence import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# The relative rank error of an approximate quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def _value_at_rank_sql(rank: str) -> str:
    """Build SQL for the value at a zero-based rank within its group. A negative rank evaluates to null."""
    return f"max(CASE WHEN weight_before <= {rank} THEN value END)"


def _interpolated_quantile_sql(
    group_size: str,
    probability: float,
    value_at: Callable[[str], str] = _value_at_rank_sql,
) -> str:
    position = f"({group_size} - 1) * {float(probability)}D"
    lower = value_at(f"floor({position})")
    upper = value_at(f"ceil({position})")
    fraction = f"max({position} % 1)"
    return f"CASE WHEN {lower} = {upper} THEN {lower} ELSE {lower} * (1 - {fraction}) + {upper} * {fraction} END"


def _rank_values(df: DataFrame, cols: Names, by: Names) -> DataFrame:
    group_cols = [*as_list(by), "column_name"]
    value_counts = (
        melt_numbers(df, by, cols).groupBy(*columns(group_cols), "value").count()
    )
    return add_running_totals(value_counts, "count", "value", group_cols)


def approx_quantile_aggs(probabilities: Mapping[str, float]) -> dict[str, Column]:
    """Build aggregate expressions for approximate quantiles of ``value`` that share a single sketch."""
    sketch = percentile_approx(
        "value", list(probabilities.values()), PERCENTILE_ACCURACY
    )
    return {name: sketch[index] for index, name in enumerate(probabilities)}


def quantiles(
    df: DataFrame,
    cols: Names,
    probabilities: Mapping[str, float],
    by: Names = (),
    *,
    approximate: bool = False,
) -> DataFrame:
    """Return one row per group and ``column_name`` with finite values, and one quantile column per probability.

    Exact quantiles are interpolated linearly at position ``(n - 1) * probability`` of the sorted values.
    Approximate quantiles are computed from a mergeable sketch in a single pass.
    """
    if approximate:
        return (
            melt_numbers(df, by, cols)
            .groupBy(*columns(by), "column_name")
            .agg(*alias_expressions(**approx_quantile_aggs(probabilities)))
        )
    exact_aggs = [
        expr(f"{_interpolated_quantile_sql('weight_total', p)} AS {quote(name)}")
        for name, p in probabilities.items()
    ]
    return (
        _rank_values(df, cols, by).groupBy(*columns(by), "column_name").agg(*exact_aggs)
    )


def quartiles_after_imputation(df: DataFrame, cols: Names, filled: Names) -> DataFrame:
    """Compute the exact quartiles that ``cols`` will have after median imputation of the ``filled`` columns.

    This avoids ranking a column twice. Imputed values sort into the middle, so ranks in the lower half are
    unchanged and ranks in the upper half are offset by the number of imputed values.
    """
    imputed_count = when(
        col("column_name").isin(as_list(filled)), df.count() - col("weight_total")
    ).otherwise(0)
    ranked = _rank_values(df, cols, ()).withColumn("gaps", imputed_count)
    median = _interpolated_quantile_sql("weight_total", 0.5)

    def imputed_value_at(rank: str) -> str:
        return f"least({_value_at_rank_sql(rank)}, greatest({_value_at_rank_sql(f'{rank} - gaps')}, {median}))"

    q1, q3 = (
        _interpolated_quantile_sql("weight_total + gaps", p, imputed_value_at)
        for p in (0.25, 0.75)
    )
    return ranked.groupBy("column_name").agg(
        *alias_expressions(q1=expr(q1), median=expr(median), q3=expr(q3))
    )


def quartiles_iqr(
    df: DataFrame, cols: Names, by: Names = (), *, approximate: bool = False
) -> DataFrame:
    """Return ``q1``, ``median``, ``q3`` and the interquartile range ``iqr`` of each column."""
    return quantiles(df, cols, QUARTILES, by, approximate=approximate).withColumn(
        "iqr", col("q3") - col("q1")
    )
