"""Reshaping between wide and long formats, and cross-tabulations for grouped bar charts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    to_json,
    when,
)

from tallystar.functions.names import (
    ColumnOrName,
    Names,
    column,
    columns,
    quote_names,
    stack_rows,
)
from tallystar.functions.numbers import finite


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def melt(
    df: DataFrame,
    id_cols: Names,
    value_cols: Names,
    var_name: str = "column_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot from wide to long format, with one row per input row and value column. Nulls are kept."""
    return df.unpivot(
        quote_names(id_cols), quote_names(value_cols), var_name, value_name
    )


def melt_numbers(df: DataFrame, id_cols: Names, value_cols: Names) -> DataFrame:
    """Cast numeric columns of any type to double and ``melt`` them, keeping only finite values."""
    doubles = df.selectExpr(
        *quote_names(id_cols),
        *[f"double({name}) AS {name}" for name in quote_names(value_cols)],
    )
    return melt(doubles, id_cols, value_cols).filter(finite("value").isNotNull())


def pivot_values(
    df: DataFrame,
    index: Names,
    pivot_col: str,
    value_col: str,
    output_cols: Mapping[object, str],
) -> DataFrame:
    """Pivot from long to wide without combining values. ``output_cols`` maps ``pivot_col`` values to column names.

    Duplicate rows for the same index and pivot value fail the job instead of being silently deduplicated.
    """
    index = columns(index)
    conditions = {name: column(pivot_col) == key for key, name in output_cols.items()}
    pivoted = df.groupBy(*index).agg(
        *[
            F.max(when(condition, column(value_col))).alias(name)
            for name, condition in conditions.items()
        ],
        greatest(lit(0), *map(count_if, conditions.values())).alias("_fullest"),
    )
    error_message = concat(
        lit(f"more than one {value_col} per {pivot_col} for "), to_json(struct(*index))
    )
    return pivoted.filter(
        assert_true(col("_fullest") <= 1, error_message).isNull()
    ).drop("_fullest")


def pivot_counts(
    df: DataFrame,
    index: str,
    index_values: Sequence[object],
    pivot_col: str,
    output_cols: Mapping[object, str],
    other_col: str,
) -> DataFrame:
    """Build a contingency table with one row for each of ``index_values`` and zeros in empty cells.

    ``output_cols`` maps ``pivot_col`` values to column names; unmapped values are counted in ``other_col``.
    """
    pivot_label = coalesce(
        *[when(column(pivot_col) == key, name) for key, name in output_cols.items()],
        lit(other_col),
    )
    counts = df.groupBy(column(index), pivot_label.alias("_heading")).count()
    count_cols = [*output_cols.values(), other_col]

    def sum_counts(value: object, name: str) -> Column:
        return coalesce(
            F.sum(
                when((column(index) == value) & (col("_heading") == name), col("count"))
            ),
            lit(0),
        )

    return counts.agg(
        stack_rows(
            [index, *count_cols],
            [
                (value, *[sum_counts(value, name) for name in count_cols])
                for value in index_values
            ],
        )
    )


def two_way_counts(
    df: DataFrame,
    dimensions: Mapping[str, ColumnOrName],
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Cross-tabulate every dimension with every measure in one scan, treating null as a separate group.

    Returns ``dimension``, its ``category`` as a string, ``measure``, its ``response`` and ``count``.
    """
    crosstab_rows = [
        (dimension, column(category).cast("string"), measure, column(response))
        for dimension, category in dimensions.items()
        for measure, response in measures.items()
    ]
    group_cols = ["dimension", "category", "measure", "response"]
    return df.select(stack_rows(group_cols, crosstab_rows)).groupBy(*group_cols).count()


def multi_response_counts(
    df: DataFrame, flag_labels: Mapping[str, str], by: Names, option_col: str
) -> DataFrame:
    """Count responses to a multi-select question per group. A row counts once for every flag that equals 1.

    ``flag_labels`` maps each flag column to its label, which is returned in ``option_col``.
    """
    labels = array(
        *[when(column(flag) == 1, label) for flag, label in flag_labels.items()]
    )
    responses = df.select(*columns(by), explode(labels).alias(option_col)).filter(
        column(option_col).isNotNull()
    )
    return responses.groupBy(*columns(by), column(option_col)).count()
