"""Ordinary least squares (OLS) with an intercept. Each fit takes one aggregation; undefined statistics are null."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from tallystar.functions.distributions import student_critical_value, student_p_value
from tallystar.functions.names import (
    Names,
    as_list,
    column,
    alias_expressions,
    stack_rows,
)
from tallystar.functions.numbers import figure, percent_difference
from tallystar.operators.correlation import complete_pairs, pair_moments
from tallystar.operators.filters import filter_nulls

# A fraction of variance below this is treated as rounding error. The error grows with a column's |mean| / stddev.
ZERO_TOLERANCE = 1e-14
# Predictors count as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A linear model fitted on ``n`` rows. Intercept and coefficients are ``None`` if there is no unique solution."""

    n: int
    intercept: float | None
    coefficients: Mapping[str, float | None]
    r_squared: float | None

    def predict(self, **overrides: float) -> Column:
        """Return each row's fitted value. Keyword arguments override predictor columns with constants."""
        inputs = {
            name: lit(overrides[name]) if name in overrides else column(name)
            for name in self.coefficients
        }
        return sum(
            (value * figure(self.coefficients[name]) for name, value in inputs.items()),
            figure(self.intercept),
        )


def ols_fit(df: DataFrame, y: str, x: Names) -> LinearFit:
    """Regress ``y`` on one or more predictors, excluding rows with a null in any of these columns."""
    predictors = as_list(x)
    variables = [column(name).cast("double") for name in (*predictors, y)]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    n, means, has_variance, covariances = (
        filter_nulls(df, [*predictors, y])
        .agg(
            count("*"),
            array(*map(avg, variables)),
            array(*[F.min(variable) < F.max(variable) for variable in variables]),
            array(*[covar_pop(variables[i], variables[j]) for i, j in index_pairs]),
        )
        .first()
    )
    cov_matrix = np.zeros((len(variables), len(variables)))
    for (i, j), covariance in zip(index_pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = (
            covariance if has_variance[i] and has_variance[j] else 0.0
        )
    weights = _solve_normal_equations(cov_matrix[:-1, :-1], cov_matrix[:-1, -1])
    if weights is None:
        return LinearFit(n, None, dict.fromkeys(predictors), None)
    r_squared = (
        _r_squared(weights, means, cov_matrix) if cov_matrix[-1, -1] > 0 else None
    )
    return LinearFit(
        n,
        float(means[-1] - weights @ means[:-1]),
        dict(zip(predictors, weights.tolist())),
        r_squared,
    )


def _r_squared(
    weights: np.ndarray, means: list[float], cov_matrix: np.ndarray
) -> float:
    """Return R-squared for the target (the last column), or exactly 1 if only rounding error is unexplained."""
    r_squared = float(weights @ cov_matrix[:-1, -1] / cov_matrix[-1, -1])
    tolerance = ZERO_TOLERANCE * (
        1 + np.sum(np.abs(means) / np.sqrt(np.diag(cov_matrix)))
    )
    return 1.0 if r_squared > 1 - tolerance else r_squared


def _solve_normal_equations(
    cov_matrix: np.ndarray, target_cov: np.ndarray
) -> np.ndarray | None:
    """Solve the centred normal equations on standardised predictors, so that their scale does not matter."""
    std = np.sqrt(np.diag(cov_matrix))
    if not np.isfinite(cov_matrix).all() or not std.all():
        return None
    corr_matrix = cov_matrix / np.outer(std, std)
    if np.linalg.eigvalsh(corr_matrix)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(corr_matrix, target_cov / std) / std


def ols_predict(
    df: DataFrame, fit: LinearFit, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column from a fitted model, matching predictors to columns by name."""
    return df.withColumn(output_col, fit.predict())


def rmse_gap(
    predictions: DataFrame, y: str, prediction_col: str, split_col: str = "split"
) -> DataFrame:
    """Return a one-row overfitting summary: row count and RMSE of each split, and test minus train RMSE."""
    squared_error = F.pow(column(y) - column(prediction_col), 2)
    is_train = column(split_col) == "train"
    is_test = column(split_col) == "test"
    train_rmse, test_rmse = (
        sqrt(avg(when(in_split, squared_error))) for in_split in (is_train, is_test)
    )
    return predictions.agg(
        *alias_expressions(
            n_train=count_if(is_train),
            n_test=count_if(is_test),
            train_rmse=train_rmse,
            test_rmse=test_rmse,
            rmse_gap=test_rmse - train_rmse,
            gap_percent=percent_difference(test_rmse, train_rmse),
        )
    )


def fit_simple_regression(
    df: DataFrame, y: str, x: str, confidence: float
) -> DataFrame:
    """Fit a simple regression and return one row with its ``pair_moments``, slope, residual variance and critical t."""
    slope = try_divide("sxy", "sxx")
    syy = col("syy")
    dof = col("n") - 2
    raw_sse = syy - slope * col("sxy")
    scaled_means = [
        F.abs(f"mean_{axis}") * sqrt(try_divide("n", f"s{axis}{axis}")) for axis in "xy"
    ]
    sse = when(
        raw_sse < ZERO_TOLERANCE * sum(scaled_means, lit(1)) * syy, 0.0
    ).otherwise(raw_sse)
    t_critical = student_critical_value(confidence, dof)
    fit_stats = alias_expressions(
        slope=slope, sse=sse, variance=try_divide(sse, dof), critical=t_critical
    )
    return pair_moments(complete_pairs(df, x, y)).select("*", *fit_stats)


def predict_with_std_error(x: Column) -> tuple[Column, Column]:
    """Return the fitted value at ``x`` and its standard error from the output of ``fit_simple_regression``."""
    centred_x = x - col("mean_x")
    leverage = try_divide(lit(1.0), "n") + try_divide(centred_x * centred_x, "sxx")
    return col("mean_y") + col("slope") * centred_x, sqrt(col("variance") * leverage)


def ols_summary(df: DataFrame, y: str, x: str, confidence: float = 0.95) -> DataFrame:
    """Return a simple regression's coefficient table: one row each for ``const`` and the slope, with fit statistics."""
    terms = [
        ("const", *predict_with_std_error(lit(0.0))),
        (x, col("slope"), sqrt(try_divide("variance", "sxx"))),
    ]
    n = col("n")
    coefficient = col("coefficient")
    std_error = col("std_error")
    t_value = try_divide(coefficient, std_error)
    margin = col("critical") * std_error
    log_likelihood = -n / 2 * (log(try_divide(2 * math.pi * col("sse"), n)) + 1)
    inference_stats = alias_expressions(
        t_value=t_value,
        p_value=student_p_value(t_value, n - 2),
        ci_lower=coefficient - margin,
        ci_upper=coefficient + margin,
        n=n,
        r_squared=1 - try_divide("sse", "syy"),
        adj_r_squared=1 - try_divide(col("variance") * (n - 1), "syy"),
        f_statistic=try_divide(col("slope") * col("sxy"), "variance"),
        log_likelihood=log_likelihood,
        aic=4 - 2 * log_likelihood,
        bic=2 * log(n) - 2 * log_likelihood,
    )
    estimates = fit_simple_regression(df, y, x, confidence).select(
        "*", stack_rows(["term", "coefficient", "std_error"], terms)
    )
    return estimates.select("term", coefficient, std_error, *inference_stats)
