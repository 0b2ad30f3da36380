"""Normalise missing values to null, then impute them or drop the columns that contain them."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnan, isnotnull, lit, log, when

from tallystar.functions.names import Names, as_list, column, columns
from tallystar.functions.numbers import figure, finite
from tallystar.functions.text import is_blank
from tallystar.operators.columns import columns_of_type, drop_columns
from tallystar.operators.profile import describe_categorical, null_counts
from tallystar.operators.quantiles import quantiles
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize

_MEDIAN = {"_median": 0.5}


def _transform_columns_of_type(
    df: DataFrame, types: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {name: transform(column(name)) for name in columns_of_type(df, *types)}
    )


def sentinel_to_null(df: DataFrame, sentinel: str) -> DataFrame:
    """Replace strings that exactly match ``sentinel`` with null."""
    return _transform_columns_of_type(
        df, ["string"], lambda col: when(col != sentinel, col)
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty and whitespace-only strings with null."""
    return _transform_columns_of_type(
        df, ["string"], lambda col: when(~is_blank(col), col)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, leaving infinite values unchanged."""
    return _transform_columns_of_type(
        df, ["float", "double"], lambda col: when(~isnan(col), col)
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return _transform_columns_of_type(df, ["float", "double"], finite)


def log_finite(df: DataFrame, name: str) -> DataFrame:
    """Replace a column with its natural logarithm, dropping rows where the result is not a finite number."""
    return df.filter(finite(name) > 0).withColumn(name, log(column(name)))


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill each column's nulls. Unlike with ``fillna``, a fractional fill value widens an integer column."""
    return df.withColumns(
        {
            name: coalesce(column(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def impute_mean(df: DataFrame, names: Names) -> DataFrame:
    """Impute nulls with each column's mean. The columns become doubles."""
    means = df.agg(*[avg(col.cast("double")) for col in columns(names)]).first()
    return fill_missing(df, dict(zip(as_list(names), map(figure, means))))


def impute_median(df: DataFrame, names: Names) -> DataFrame:
    """Impute nulls with each column's exact median. The columns become doubles."""
    medians = dict(quantiles(df, names, _MEDIAN).collect())
    return fill_missing(
        df, {name: figure(medians.get(name)) for name in as_list(names)}
    )


def impute_mode(df: DataFrame, names: Names) -> DataFrame:
    """Impute nulls with each column's mode, using the lowest value on a tie. The columns must share a type."""
    return fill_missing(
        df,
        dict(
            describe_categorical(df, names).select("column_name", "top_value").collect()
        ),
    )


def impute_group_median(
    df: DataFrame, name: str, group_by: Names, learn_from: DataFrame | None = None
) -> DataFrame:
    """Impute nulls with the group median, computed from ``learn_from`` if given, and flag those rows as ``imputed``."""
    medians = quantiles(
        df if learn_from is None else learn_from, name, _MEDIAN, group_by
    ).drop("column_name")
    joined = lookup_join(df, materialize(medians), group_by, "left", null_safe=True)
    is_imputed = column(name).isNull() & isnotnull("_median")
    return joined.withColumns(
        {name: coalesce(column(name), "_median"), "imputed": is_imputed}
    ).drop("_median")


def column_gaps(df: DataFrame) -> DataFrame:
    """Count missing values per column and flag it ``is_empty`` or ``is_incomplete``. Both are false for zero rows."""
    has_missing = F.col("missing") > 0
    flags = {
        "is_empty": has_missing & (F.col("missing") == F.col("row_count")),
        "is_incomplete": has_missing,
    }
    return null_counts(df).drop("total_missing").withColumns(flags)


def _drop_flagged_columns(
    df: DataFrame, null_stats: DataFrame | None, flag: str
) -> DataFrame:
    flagged = (
        (column_gaps(df) if null_stats is None else null_stats).filter(flag).collect()
    )
    return drop_columns(df, [row.column_name for row in flagged])


def drop_empty_columns(df: DataFrame, null_stats: DataFrame | None = None) -> DataFrame:
    """Drop columns whose values are all missing. Pass the result of ``column_gaps`` to avoid recomputing it."""
    return _drop_flagged_columns(df, null_stats, "is_empty")


def drop_incomplete_columns(
    df: DataFrame, null_stats: DataFrame | None = None
) -> DataFrame:
    """Drop columns with any missing value. Pass the result of ``column_gaps`` to avoid recomputing it."""
    return _drop_flagged_columns(df, null_stats, "is_incomplete")
