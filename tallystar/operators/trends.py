"""Trend lines for scatter plots: ``fitted`` values and a confidence band over a grid of x values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from tallystar.functions.distributions import poisson_count
from tallystar.functions.names import column, alias_expressions
from tallystar.functions.numbers import figure
from tallystar.operators.correlation import complete_pairs, pair_moments
from tallystar.operators.regression import (
    ZERO_TOLERANCE,
    predict_with_std_error,
    fit_simple_regression,
)
from tallystar.operators.skew import get_shuffle_partitions

# Fewer draws than this do not justify the overhead of a separate task.
_DRAWS_PER_TASK = 2_000_000


def _expand_x_grid(fits: DataFrame, num_points: int) -> DataFrame:
    """Repeat each row for ``num_points`` evenly spaced ``x`` values from its ``min_x`` to its ``max_x``."""
    if num_points < 2:
        raise ValueError(f"a line needs at least two points, got {num_points}")
    min_x, max_x = col("min_x"), col("max_x")
    grid = fits.filter(min_x < max_x).withColumn(
        "point", explode(sequence(lit(1), lit(num_points)))
    )
    return grid.withColumn(
        "x", min_x + (max_x - min_x) * (col("point") - 1) / (num_points - 1)
    )


def fit_trend_line(
    df: DataFrame, y: str, x: str, num_points: int = 100, confidence: float = 0.95
) -> DataFrame:
    """Fit a line with the classical confidence band for the mean response. Empty if n < 3 or ``x`` is constant."""
    fitted, std_error = predict_with_std_error(col("x"))
    margin = col("critical") * std_error
    grid = _expand_x_grid(
        fit_simple_regression(df, y, x, confidence).filter(col("n") >= 3), num_points
    )
    return grid.select(
        "point",
        "x",
        *alias_expressions(
            fitted=fitted, band_lower=fitted - margin, band_upper=fitted + margin
        ),
    )


def _fit_bootstrap_resamples(
    pairs: DataFrame, key: str, resamples: int, seed: int
) -> DataFrame:
    """Fit each resample's ``slope`` and ``level`` (its value at the overall mean x). Resample 0 is the original data."""
    moments = pair_moments(pairs).first()
    overall_stats = {
        name: figure(moments[name]) for name in ("mean_x", "mean_y", "min_x", "max_x")
    }
    centred = pairs.select(
        xxhash64(lit(seed), column(key)).alias("row"),
        *alias_expressions(
            dx=col("x") - overall_stats["mean_x"], dy=col("y") - overall_stats["mean_y"]
        ),
    )
    weight = when(col("resample") == 0, 1).otherwise(poisson_count(col("bits")))
    # Each row explodes into one row per resample, so file splits are too coarse a unit of work.
    num_partitions = min(
        moments.n * resamples // _DRAWS_PER_TASK + 1,
        get_shuffle_partitions(pairs.sparkSession),
    )
    draws = (
        centred.repartition(num_partitions, "row")
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("bits", xxhash64("row", "resample"))
        .withColumn("times", weight.cast("double"))
    )

    def weighted_avg(value: Column) -> Column:
        return try_divide(F.sum(col("times") * value), F.sum("times"))

    dx, dy = col("dx"), col("dy")
    var_x = weighted_avg(dx * dx) - weighted_avg(dx) * weighted_avg(dx)
    slope = when(
        var_x > ZERO_TOLERANCE * weighted_avg(dx * dx),
        try_divide(weighted_avg(dx * dy) - weighted_avg(dx) * weighted_avg(dy), var_x),
    )
    centred_intercept = (
        overall_stats["mean_y"] + weighted_avg(dy) - slope * weighted_avg(dx)
    )
    return draws.groupBy("resample").agg(
        *alias_expressions(slope=slope, level=centred_intercept, **overall_stats)
    )


def bootstrap_trend_line(
    df: DataFrame,
    y: str,
    x: str,
    key: str,
    *,
    resamples: int = 1000,
    points: int = 100,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Fit a line with a bootstrap percentile confidence band, which is robust to heteroscedasticity.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, derived from a hash of its
    unique ``key``. All resamples are fitted in one scan, with each task keeping five sums per resample.
    """
    fits = _fit_bootstrap_resamples(
        complete_pairs(df, x, y, keep=key), key, resamples, seed
    )
    fitted = col("level") + col("slope") * (col("x") - col("mean_x"))
    is_resample = col("resample") > 0
    # Each point has just one value per resample, so the built-in exact percentile is safe here.
    band = percentile(
        when(is_resample, fitted), [(1 - confidence) / 2, (1 + confidence) / 2]
    )
    aggs = alias_expressions(
        fitted=F.max(when(~is_resample, fitted)), band_lower=band[0], band_upper=band[1]
    )
    return _expand_x_grid(fits, points).groupBy("point", "x").agg(*aggs)
