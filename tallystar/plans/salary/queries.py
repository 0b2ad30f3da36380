"""Salary jobs that take a Spark session and the raw data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallystar.functions.names import alias_expressions, stack_rows
from tallystar.functions.numbers import figure, finite
from tallystar.operators.correlation import correlation_matrix, pearson_test
from tallystar.operators.features import held_out_rows, training_rows
from tallystar.operators.filters import filter_nulls
from tallystar.operators.histograms import histogram_auto
from tallystar.operators.outliers import (
    count_iqr_outliers,
    flag_iqr_outliers,
    get_iqr_bounds,
)
from tallystar.operators.profile import describe_categorical
from tallystar.operators.quantiles import quartiles_iqr
from tallystar.operators.regression import ols_fit, ols_predict, ols_summary, rmse_gap
from tallystar.operators.residuals import ols_residual_diagnostics
from tallystar.operators.trends import bootstrap_trend_line, fit_trend_line
from tallystar.plans.salary import study
from tallystar.plans.salary.study import (
    CODED,
    CONTINUOUS_COLUMNS,
    OUTLIER_COLUMNS,
    SALARY,
    STAFF,
    YEARS,
)
from tallystar.scratch import new_scratch_path


def _read_split_records(spark: SparkSession, folder: str) -> DataFrame:
    return study.split_records(study.without_outliers(STAFF.read(spark, folder)))


def salary_regression_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Regress salary on years worked, check for overfitting, and predict salaries at 12 and 80 years."""
    return study.build_regression_report(
        STAFF.read(spark, folder), output or new_scratch_path(spark, "salaries")
    )


def staff_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the raw staff records: data type and counts of present and missing values."""
    return study.column_profile(STAFF.read(spark, folder))


def staff_categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, distinct count and mode of each categorical staff attribute."""
    return describe_categorical(STAFF.read(spark, folder), CODED)


def salary_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's salary after imputation, with IQR outlier flags for salary and years worked."""
    records = STAFF.read(spark, folder).withColumn(
        "was_missing", finite(SALARY).isNull()
    )
    flagged = flag_iqr_outliers(*study.impute_and_compute_bounds(records))
    is_salary_outlier = col(f"{SALARY}_outlier")
    is_years_outlier = col(f"{YEARS}_outlier")
    return flagged.select(
        "person_id",
        SALARY,
        (col("was_missing") & isnotnull(SALARY)).alias("salary_imputed"),
        YEARS,
        *alias_expressions(
            salary_outlier=is_salary_outlier,
            years_outlier=is_years_outlier,
            kept=~is_salary_outlier & ~is_years_outlier,
        ),
    )


def approx_salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate IQR bounds and exact counts of values outside them, using two scans and no sort."""
    records = STAFF.read(spark, folder)
    return count_iqr_outliers(
        records,
        get_iqr_bounds(
            quartiles_iqr(records, OUTLIER_COLUMNS, approximate=True), OUTLIER_COLUMNS
        ),
    )


def salary_auto_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Build histograms of salary (after imputation) and years worked, choosing the number of bins from the data."""
    records = study.impute_salaries(STAFF.read(spark, folder))
    return histogram_auto(records, [SALARY, YEARS]).withColumnRenamed("count", "people")


def salary_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson correlations between all continuous attributes after removing outliers."""
    return correlation_matrix(
        study.without_outliers(STAFF.read(spark, folder)), CONTINUOUS_COLUMNS
    )


def salary_correlation_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test continuous attributes other than years worked for significant correlation with salary."""
    feature_cols = [name for name in CONTINUOUS_COLUMNS if name not in (SALARY, YEARS)]
    return pearson_test(
        study.without_outliers(STAFF.read(spark, folder)), SALARY, feature_cols
    )


def salary_ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return OLS coefficients, standard errors, significance tests, confidence intervals and fit statistics."""
    return ols_summary(training_rows(_read_split_records(spark, folder)), SALARY, YEARS)


def salary_residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Check the normality and independence of the training residuals and the conditioning of the design matrix."""
    train = training_rows(_read_split_records(spark, folder))
    return ols_residual_diagnostics(
        train, ols_fit(train, SALARY, YEARS), SALARY, "person_id"
    )


def salary_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the salary of every cleaned record in the training and test sets."""
    split = _read_split_records(spark, folder).select(
        "person_id", "split", YEARS, SALARY
    )
    return ols_predict(
        split, ols_fit(training_rows(split), SALARY, YEARS), "predicted_salary"
    )


def salary_predicted_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend line of predicted against actual salary on the test set, with its 95% confidence band.

    Predictions vary less than actual salaries, so even a well-calibrated model has a slope near its R-squared, not 1.
    """
    held_out = held_out_rows(salary_predictions(spark, folder))
    return fit_trend_line(held_out, "predicted_salary", SALARY).withColumnRenamed(
        "x", SALARY
    )


def salary_multiple_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress salary on all five continuous predictors and return coefficients, training R-squared and test RMSE."""
    predictors = [name for name in CONTINUOUS_COLUMNS if name != SALARY]
    split = filter_nulls(_read_split_records(spark, folder), predictors)
    model = ols_fit(training_rows(split), SALARY, predictors)
    terms = [
        (term, figure(value))
        for term, value in {"const": model.intercept, **model.coefficients}.items()
    ]
    return rmse_gap(ols_predict(split, model), SALARY, "prediction").select(
        stack_rows(["term", "coefficient"], terms),
        "n_train",
        figure(model.r_squared).alias("r_squared"),
        "test_rmse",
    )


def salary_bootstrap_band(spark: SparkSession, folder: str) -> DataFrame:
    """Regress salary on years worked, outliers included, with a 95% confidence band from 1,000 bootstrap resamples."""
    records = study.impute_salaries(STAFF.read(spark, folder))
    return bootstrap_trend_line(
        records, SALARY, YEARS, key="person_id"
    ).withColumnRenamed("x", "years")
