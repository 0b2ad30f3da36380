"""Table profiling. Each statistic takes a single scan, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    avg,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nvl,
    posexplode,
    size,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    trim,
    when,
)

from tallystar.functions.names import (
    Names,
    as_list,
    column,
    columns,
    alias_expressions,
    quote,
    quote_names,
    string_array_literal,
)
from tallystar.functions.text import INTEGER, NUMBER, is_blank
from tallystar.operators.columns import columns_of_type, select_columns
from tallystar.operators.filters import filter_nulls
from tallystar.operators.quantiles import (
    QUARTILES,
    quantiles,
    quartiles_iqr,
    approx_quantile_aggs,
)
from tallystar.operators.reshape import melt, melt_numbers
from tallystar.operators.sequence import add_row_numbers


def merge_summaries(
    first: DataFrame, *others: DataFrame, by: Names = "column_name"
) -> DataFrame:
    """Merge summaries that have one row per group. Unlike an equi-join, this also matches null group keys."""
    unioned = first
    for other in others:
        unioned = unioned.unionByName(other, allowMissingColumns=True)
    stat_cols = [name for name in unioned.columns if name not in as_list(by)]
    return unioned.groupBy(*columns(by)).agg(
        *[expr(f"max({name}) AS {name}") for name in quote_names(stat_cols)]
    )


def merge_column_summaries(
    cols: Names, *summaries: DataFrame, counts: Sequence[str]
) -> DataFrame:
    """Merge per-column summaries into one row for each of ``cols``, filling missing ``counts`` with 0."""
    single_row = summaries[0].sparkSession.range(1, numPartitions=1)
    names_df = single_row.select(
        explode(string_array_literal(as_list(cols))).alias("column_name")
    )
    return merge_summaries(names_df, *summaries).fillna(0, subset=list(counts))


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's zero-based ``position``, type, ``present`` and ``missing`` counts, plus table totals."""
    non_null_counts = expr(
        f"array({', '.join(f'count({quote(name)})' for name in df.columns)})"
    ).cast("array<bigint>")
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    row_count = col("row_count")
    position = col("position")
    return counts.select("*", posexplode("filled").alias("position", "present")).select(
        *alias_expressions(
            column_name=string_array_literal(df.columns)[position],
            position=position,
            data_type=string_array_literal(data_type for _, data_type in df.dtypes)[
                position
            ],
            row_count=row_count,
            present=col("present"),
            missing=row_count - col("present"),
            total_missing=aggregate(
                "filled", row_count * len(df.columns), lambda acc, count: acc - count
            ),
        )
    )


def null_counts(df: DataFrame, pattern: str | None = None) -> DataFrame:
    """Count nulls per column and in total, optionally only for columns whose name matches ``pattern``."""
    selected = df if pattern is None else select_columns(df, pattern=pattern)
    return profile_table(selected).select(
        "column_name", "row_count", "missing", "total_missing"
    )


def null_counts_by_group(
    df: DataFrame, group_cols: Names, *, blank_is_missing: bool = False
) -> DataFrame:
    """Count rows and missing values across all columns, grouping by each of ``group_cols`` separately."""
    string_cols = columns_of_type(df, "string") if blank_is_missing else []
    missing_flags = [
        nvl(is_blank(name), lit(True)) if name in string_cols else column(name).isNull()
        for name in df.columns
    ]
    missing_count = size(array_remove(array(*missing_flags), False)).alias("_gaps")
    labels = [column(name).cast("string").alias(name) for name in as_list(group_cols)]
    melted = melt(
        df.select(*labels, missing_count),
        "_gaps",
        group_cols,
        "group_by",
        "group_value",
    )
    return melted.groupBy("group_by", "group_value").agg(
        *alias_expressions(row_count=F.count("*"), missing_cells=F.sum("_gaps"))
    )


def distinct_values(df: DataFrame, cols: Names, by: Names = ()) -> DataFrame:
    """Return each column's distinct values per group as strings, including null."""
    # Adding zero normalises -0.0 to 0.0; otherwise they would cast to different strings.
    float_cols = columns_of_type(df, "float", "double")
    string_exprs = [
        f"string({quote(name)}{' + 0' if name in float_cols else ''}) AS {quote(name)}"
        for name in as_list(cols)
    ]
    return melt(df.selectExpr(*quote_names(by), *string_exprs), by, cols).distinct()


def count_distinct(df: DataFrame, cols: Names, by: Names = ()) -> DataFrame:
    """Return the exact number of ``distinct_values`` in each column per group, excluding null."""
    distinct_df = distinct_values(df, cols, by)
    return distinct_df.groupBy(*columns(by), "column_name").agg(
        F.count("value").alias("distinct_values")
    )


def value_counts(df: DataFrame, cols: Names) -> DataFrame:
    """Return the ``frequency`` of each ``value`` per column, including null. The columns must share a common type."""
    return (
        melt(df, (), cols)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("frequency"))
    )


def ranked_value_counts(df: DataFrame, cols: Names) -> DataFrame:
    """Return ``value_counts`` with a per-column ``rank`` by descending frequency, then value. Nulls are unranked."""
    order = [isnull("value"), desc("frequency"), "value"]
    ranked = add_row_numbers(value_counts(df, cols), order, "rank", by="column_name")
    return ranked.withColumn("rank", when(isnotnull("value"), col("rank").cast("int")))


def describe_categorical(df: DataFrame, cols: Names) -> DataFrame:
    """Return ``n``, ``distinct_values``, ``top_value`` (the mode, lowest on a tie) and ``top_frequency`` per column."""
    aggs = alias_expressions(
        n=F.sum("frequency"),
        distinct_values=F.count("*"),
        top_value=F.min(struct(-col("frequency"), "value"))["value"],
        top_frequency=F.max("frequency"),
    )
    summary = (
        filter_nulls(value_counts(df, cols), "value").groupBy("column_name").agg(*aggs)
    )
    return merge_column_summaries(cols, summary, counts=["n", "distinct_values"])


def _aggregate_per_column(
    df: DataFrame, cols: Names, by: Names, **aggs: Column
) -> DataFrame:
    return (
        melt_numbers(df, by, cols)
        .groupBy(*columns(by), "column_name")
        .agg(*alias_expressions(**aggs))
    )


def describe_numeric(df: DataFrame, cols: Names) -> DataFrame:
    """Summarise each column's finite values: count, mean, sample standard deviation, min, max and exact quartiles."""
    value = col("value")
    moments = _aggregate_per_column(
        df,
        cols,
        (),
        n=F.count("*"),
        mean=avg(value),
        std=stddev_samp(value),
        min=F.min(value),
        max=F.max(value),
    )
    summary = merge_column_summaries(
        cols, moments, quantiles(df, cols, QUARTILES), counts=["n"]
    )
    return summary.select("column_name", "n", "mean", "std", "min", *QUARTILES, "max")


def describe_numeric_approx(df: DataFrame, cols: Names, by: Names = ()) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles per group and non-empty column in one pass."""
    return _aggregate_per_column(
        df,
        cols,
        by,
        n=F.count("*"),
        min=F.min("value"),
        **approx_quantile_aggs(QUARTILES),
        max=F.max("value"),
    )


def describe_centre_and_range(df: DataFrame, cols: Names, by: Names = ()) -> DataFrame:
    """Return the mean, exact median, min, max and interquartile range per group and non-empty column."""
    moments = _aggregate_per_column(
        df, cols, by, mean=avg("value"), min=F.min("value"), max=F.max("value")
    )
    summary = merge_summaries(
        moments, quartiles_iqr(df, cols, by), by=[*as_list(by), "column_name"]
    )
    return summary.select(
        *columns(by), "column_name", "mean", "median", "min", "max", "iqr"
    )


def describe_dispersion(df: DataFrame, cols: Names, by: Names = ()) -> DataFrame:
    """Return ``n``, population standard deviation ``std`` and standard error ``sem`` per group and non-empty column.

    The standard error uses the sample standard deviation, so it is null for a single value.
    """
    n = F.count("*")
    return _aggregate_per_column(
        df, cols, by, n=n, std=stddev_pop("value"), sem=stddev_samp("value") / sqrt(n)
    )


def aggregate_by_period(
    df: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Return the non-null count ``n`` and ``mean_value`` per entity and period, for use in a line chart."""
    return df.groupBy(*columns([entity_col, period_col])).agg(
        *alias_expressions(
            n=F.count(column(value_col)), mean_value=avg(column(value_col))
        )
    )


def infer_types(df: DataFrame, missing_marker: str = "?") -> DataFrame:
    """Infer the narrowest type of each string column and count its missing, integer, decimal and text values."""
    string_cols = columns_of_type(df, "string")
    value = col("value")
    count_cols = ["n_missing", "n_integer", "n_decimal", "n_text"]
    missing, integer, decimal, text = range(len(count_cols))
    type_code = (
        when(
            value.rlike(NUMBER), when(value.rlike(INTEGER), integer).otherwise(decimal)
        )
        .when(
            value.isNull() | (trim(value) == missing_marker) | is_blank(value), missing
        )
        .otherwise(text)
    )
    type_counts = (
        melt(df, (), string_cols)
        .groupBy("column_name", type_code.alias("kind"))
        .count()
    )
    count_aggs = [
        F.sum(when(col("kind") == code, col("count"))).alias(name)
        for code, name in enumerate(count_cols)
    ]
    inferred_type = (
        when(col("n_text") > 0, "string")
        .when(col("n_decimal") > 0, "double")
        .when(col("n_integer") > 0, "bigint")
        .otherwise("empty")
    )
    summary = merge_column_summaries(
        string_cols,
        type_counts.groupBy("column_name").agg(*count_aggs),
        counts=count_cols,
    )
    return summary.withColumn("inferred_type", inferred_type)
