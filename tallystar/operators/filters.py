"""Row filters and binary labels with explicit null handling."""

import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from tallystar.functions.names import Names, all_of, column, quote_names

_COMPARISONS = {
    "=": operator.eq,
    "!=": lambda left, right: ~left.eqNullSafe(right),
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def filter_compare(df: DataFrame, *conditions: tuple[str, str, object]) -> DataFrame:
    """Keep rows that satisfy every ``(column, operator, value)`` condition. Only ``!=`` keeps nulls."""
    return df.filter(
        all_of(_COMPARISONS[op](column(name), value) for name, op, value in conditions)
    )


def filter_isin(df: DataFrame, name: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where the column's value is in ``values``."""
    return df.filter(column(name).isin(list(values)))


def filter_nulls(df: DataFrame, names: Names, *, keep_null: bool = False) -> DataFrame:
    """Drop rows with a null in any of the given columns or, with ``keep_null``, keep only those rows."""
    all_not_null = (
        " AND ".join(f"{name} IS NOT NULL" for name in quote_names(names)) or "true"
    )
    return df.filter(f"NOT ({all_not_null})" if keep_null else all_not_null)


def add_binary_label(
    df: DataFrame, name: str, condition: Column, true_value: object, false_value: object
) -> DataFrame:
    """Add a binary label column. A condition that evaluates to null gives ``false_value``."""
    return df.withColumn(name, when(condition, true_value).otherwise(false_value))
