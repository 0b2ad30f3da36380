"""Residual diagnostics for checking the assumptions of a simple linear regression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    cbrt,
    count,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallystar.functions.distributions import chi_square_2_p_value
from tallystar.functions.names import Names, column, columns, alias_expressions
from tallystar.functions.numbers import figure
from tallystar.operators.filters import filter_nulls
from tallystar.operators.regression import ZERO_TOLERANCE, LinearFit
from tallystar.operators.sequence import add_lag_column

# The omnibus test's normal approximations require at least this many residuals.
_OMNIBUS_MIN_SAMPLES = 20


def _skewness_z(skewness: Column, n: Column) -> Column:
    """Compute D'Agostino's (1970) z-score for sample skewness, in a form that is numerically stable for large n."""
    scaled_skewness = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess_kurtosis = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = excess_kurtosis / (1 + sqrt(1 + excess_kurtosis / 2))
    return asinh(scaled_skewness * sqrt(w2_minus_1 / 2)) / sqrt(log1p(w2_minus_1) / 2)


def _kurtosis_z(kurtosis: Column, n: Column, dof: Column) -> Column:
    """Compute the Anscombe-Glynn (1983) z-score for sample kurtosis, given the approximation's degrees of freedom."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    cube_root = cbrt(try_divide(1 - 2 / dof, 1 + standardised * sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) / sqrt(2 / (9 * dof))


def _kurtosis_dof(n: Column) -> Column:
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    return 6 + 8 / skew * (2 / skew + sqrt(1 + 4 / F.pow(skew, 2)))


def ols_residual_diagnostics(
    df: DataFrame, fit: LinearFit, y: str, order_by: Names
) -> DataFrame:
    """Return one row with residual normality tests, autocorrelation along ``order_by``, and the condition number."""
    (x,) = fit.coefficients
    has_residuals = fit.r_squared is not None and fit.r_squared < 1 - ZERO_TOLERANCE
    residual = column(y) - fit.predict() if has_residuals else figure(None)
    residuals_df = filter_nulls(df, [x, y]).select(
        *columns(order_by),
        *alias_expressions(_x=column(x).cast("double"), _residual=residual),
    )

    residual_diff = F.col("_residual") - F.col("_previous")
    # The design matrix's squared singular values, divided by n, are the roots of s^2 - trace * s + var(x).
    trace = 1 + avg(F.pow("_x", 2))
    variance = when(F.min("_x") < F.max("_x"), var_pop("_x"))
    omnibus_n = when(count("*") >= _OMNIBUS_MIN_SAMPLES, count("*").cast("double"))
    moments = add_lag_column(residuals_df, "_residual", order_by, "_previous").agg(
        *alias_expressions(
            n=count("*"),
            enough=omnibus_n,
            skewness=F.skewness("_residual"),
            kurtosis=F.kurtosis("_residual") + 3,
            durbin_watson=try_divide(
                F.sum(residual_diff * residual_diff), F.sum(F.pow("_residual", 2))
            ),
            condition_number=try_divide(
                trace + sqrt(F.abs(trace * trace - 4 * variance)), 2 * sqrt(variance)
            ),
        )
    )

    skewness = F.col("skewness")
    kurtosis = F.col("kurtosis")
    n = F.col("enough")
    test_stats = {
        "jarque_bera": F.col("n")
        / 6
        * (F.pow(skewness, 2) + F.pow(kurtosis - 3, 2) / 4),
        "omnibus": F.pow(_skewness_z(skewness, n), 2)
        + F.pow(_kurtosis_z(kurtosis, n, F.col("dof")), 2),
    }
    diagnostics = moments.withColumn("dof", _kurtosis_dof(n)).withColumns(test_stats)
    test_cols = [
        col
        for test in test_stats
        for col in (test, chi_square_2_p_value(F.col(test)).alias(f"{test}_p"))
    ]
    return diagnostics.select(
        "n", skewness, kurtosis, *test_cols, "durbin_watson", "condition_number"
    )
