"""Correlation coefficients and significance tests, computed from mergeable moments."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)

from tallystar.functions.distributions import student_p_value
from tallystar.functions.names import (
    Names,
    column,
    columns,
    alias_expressions,
    stack_rows,
    string_array_literal,
)
from tallystar.functions.numbers import finite
from tallystar.operators.filters import filter_nulls
from tallystar.operators.reshape import melt
from tallystar.operators.sequence import add_running_totals
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05
# A coefficient this close to 1 or -1 differs from it only by rounding error.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-14


def complete_pairs(df: DataFrame, x: str, y: str, keep: Names = ()) -> DataFrame:
    """Return the rows where both columns are finite, with the columns cast to double and named ``x`` and ``y``."""
    pairs = df.select(
        *columns(keep),
        *alias_expressions(x=column(x).cast("double"), y=column(y).cast("double"))
    )
    return pairs.filter(finite("x").isNotNull() & finite("y").isNotNull())


def pair_moments(pairs: DataFrame, group_by: Names = ()) -> DataFrame:
    """Aggregate ``complete_pairs`` by group into ``n``, the means, the range of x, and the centred sums of products."""
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    # Merging partial sums leaves floating-point error on a constant column, so detect those by comparing min and max.
    return pairs.groupBy(*columns(group_by)).agg(
        *alias_expressions(
            n=count("x"),
            mean_x=avg("x"),
            mean_y=avg("y"),
            min_x=F.min("x"),
            max_x=F.max("x"),
            sxx=when(x_varies, regr_sxx("y", "x")).otherwise(0.0),
            syy=when(y_varies, regr_syy("y", "x")).otherwise(0.0),
            sxy=when(x_varies & y_varies, regr_sxy("y", "x")).otherwise(0.0),
        )
    )


def _pearson_r() -> Column:
    r = try_divide("sxy", sqrt("sxx") * sqrt("syy"))
    return when(F.abs(r) > _PERFECT_CORRELATION_THRESHOLD, signum(r)).otherwise(r)


def _correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``n`` and ``r`` for each column pair in one scan, using pairwise complete observations."""
    double_cols = {name: column(name).cast("double") for name in set().union(*pairs)}
    pair_rows = [(i, double_cols[a], double_cols[b]) for i, (a, b) in enumerate(pairs)]
    observations = complete_pairs(
        df.select(stack_rows(["pair", "x", "y"], pair_rows)), "x", "y", keep="pair"
    )
    # Add one null row per pair so that pairs with no complete observations still appear in the result.
    placeholders = df.sparkSession.range(len(pairs), numPartitions=1).select(
        col("id").cast("int").alias("pair")
    )
    moments = pair_moments(
        observations.unionByName(placeholders, allowMissingColumns=True), "pair"
    )
    a, b = (string_array_literal(names)[col("pair")] for names in zip(*pairs))
    return moments.select(
        *alias_expressions(column_a=a, column_b=b, n=col("n"), r=_pearson_r())
    )


def _with_significance(correlations: DataFrame) -> DataFrame:
    """Add a two-sided Student's t-test of ``r``. The coefficient is null for fewer than three observations."""
    r = col("r")
    dof = col("n") - 2
    p_value = when(F.abs(r) == 1, 0.0).otherwise(
        student_p_value(r * sqrt(try_divide(dof, 1 - r * r)), dof)
    )
    result = correlations.withColumn("r", when(dof >= 1, r)).withColumn(
        "p_value", p_value
    )
    return result.withColumn("significant", col("p_value") <= SIGNIFICANCE_LEVEL)


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return Pearson's ``r`` and ``n`` for every ordered column pair. ``r`` is null if either column is constant."""
    a, b = col("column_a"), col("column_b")
    symmetric_pairs = stack_rows(["a", "b", "mirrored"], [(a, b, False), (b, a, True)])
    upper_triangle = _correlate(df, list(combinations_with_replacement(names, 2)))
    matrix = upper_triangle.select(symmetric_pairs, "n", "r").filter(
        ~col("mirrored") | (col("a") != col("b"))
    )
    return matrix.drop("mirrored").toDF(*upper_triangle.columns)


def pearson_test(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Test each ``feature`` for correlation with the target, returning ``n``, ``r``, ``p_value`` and ``significant``."""
    correlations = _correlate(df, [(target, feature) for feature in features])
    return _with_significance(
        correlations.select(col("column_b").alias("feature"), "n", "r")
    )


def mean_ranks(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace columns of the same type with their one-based ranks. Ties get their mean rank, and nulls stay null."""
    value_counts = (
        filter_nulls(melt(df, (), names), "value")
        .groupBy("column_name", "value")
        .count()
    )
    rank = col("weight_before") + (col("count") + 1) / 2
    cumulative_counts = add_running_totals(
        value_counts, "count", "value", "column_name"
    )
    ranks = materialize(
        cumulative_counts.select("column_name", "value", rank.alias("_rank"))
    )
    result = df
    for name in names:
        col_ranks = ranks.filter(col("column_name") == name).select(
            col("value").alias(name), "_rank"
        )
        result = (
            lookup_join(result, col_ranks, name, "left", origin=df)
            .withColumn(name, col("_rank"))
            .drop("_rank")
        )
    return result


def spearman_test(df: DataFrame, x: str, y: str, key: Names) -> DataFrame:
    """Run Spearman's rank correlation test: Pearson's test on the ranks of the complete pairs.

    ``key`` identifies each row, so that tied values can be spread across partitions to avoid skew.
    """
    ranked = mean_ranks(complete_pairs(df, x, y, keep=key), ["x", "y"])
    return _with_significance(pair_moments(ranked).select("n", _pearson_r().alias("r")))
