"""Tukey's fences: a value is an outlier when it lies more than ``k`` interquartile ranges outside the quartiles."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from tallystar.functions.names import Names, any_of, as_list, stack_rows
from tallystar.functions.numbers import figure, finite


@dataclass(frozen=True)
class IqrBounds:
    """A column's quartiles and outlier bounds; all ``None`` if it has no values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None


def get_iqr_bounds(
    quartiles: DataFrame, names: Names, k: float = 1.5
) -> dict[str, IqrBounds]:
    """Compute outlier bounds for the given columns from a table with one row of quartiles per ``column_name``."""
    bounds_by_column = {
        name: IqrBounds(q1, median, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
        for name, q1, median, q3 in quartiles.select(
            "column_name", "q1", "median", "q3"
        ).collect()
    }
    return {name: bounds_by_column.get(name, IqrBounds()) for name in as_list(names)}


def _is_outlier(name: str, bounds: IqrBounds) -> Column:
    value = finite(name)
    return ((value < bounds.lower) | (value > bounds.upper)).eqNullSafe(True)


def flag_iqr_outliers(
    df: DataFrame, bounds_by_column: Mapping[str, IqrBounds]
) -> DataFrame:
    """Add ``<column>_outlier`` for each column: true if strictly outside its bounds, false for a missing value."""
    return df.withColumns(
        {
            f"{name}_outlier": _is_outlier(name, bounds)
            for name, bounds in bounds_by_column.items()
        }
    )


def remove_iqr_outliers(
    df: DataFrame, bounds_by_column: Mapping[str, IqrBounds]
) -> DataFrame:
    """Drop rows with an outlier in any of the given columns. Missing values are not treated as outliers."""
    return df.filter(
        ~any_of(_is_outlier(name, bounds) for name, bounds in bounds_by_column.items())
    )


def count_iqr_outliers(
    df: DataFrame, bounds_by_column: Mapping[str, IqrBounds]
) -> DataFrame:
    """Return each column's value count ``n``, quartiles, bounds, and exact counts of low and high outliers."""

    def summarize_column(name: str, bounds: IqrBounds) -> list[object]:
        value = finite(name)
        bound_exprs = map(figure, (bounds.q1, bounds.q3, bounds.lower, bounds.upper))
        return [
            name,
            count(value),
            *bound_exprs,
            count_if(value < bounds.lower),
            count_if(value > bounds.upper),
        ]

    rows = [summarize_column(*entry) for entry in bounds_by_column.items()]
    output_cols = [
        "column_name",
        "n",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "low_outliers",
        "high_outliers",
    ]
    return df.agg(stack_rows(output_cols, rows))
