"""Define and clean the staff records, and regress salary on years worked."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallystar.functions.names import alias_expressions
from tallystar.functions.numbers import figure
from tallystar.operators.cleaning import fill_missing, impute_median, non_finite_to_null
from tallystar.operators.features import train_test_split, training_rows
from tallystar.operators.filters import filter_nulls
from tallystar.operators.outliers import IqrBounds, get_iqr_bounds, remove_iqr_outliers
from tallystar.operators.profile import profile_table
from tallystar.operators.quantiles import quartiles_after_imputation
from tallystar.operators.regression import ols_fit, ols_predict, rmse_gap
from tallystar.plans.reporting import report_summary
from tallystar.session import run_in_parallel
from tallystar.sources.csv import scan_csv
from tallystar.sources.literals import create_inline_table
from tallystar.sources.raw import Source

STAFF = Source(
    "staff_records",
    {
        "person_id": "bigint",
        "department": "string",
        "salary": "double",
        "exprior": "int",
        "yearsworked": "int",
        "yearsrank": "int",
        "market": "double",
        "degree": "int",
        "otherqual": "int",
        "job_position": "int",
        "male": "int",
        "work_field": "int",
        "yearsabs": "int",
    },
    partial(
        scan_csv,
        position="person_id",
        aliases={"position": "job_position", "field": "work_field"},
    ),
)

SALARY, YEARS = "salary", "yearsworked"
OUTLIER_COLUMNS = [SALARY, YEARS]
CONTINUOUS_COLUMNS = [SALARY, "exprior", YEARS, "yearsrank", "market", "yearsabs"]
CODED = ["degree", "otherqual", "job_position", "male", "work_field"]
TEST_SIZE, SPLIT_SEED = 0.3, 101
# One typical career length, and one far outside the observed range to show the limits of linear extrapolation.
WHAT_IF_YEARS = (12, 80)


def impute_salaries(raw: DataFrame) -> DataFrame:
    """Replace non-finite numbers with null and impute missing salaries with the median."""
    return impute_median(non_finite_to_null(raw), SALARY)


def impute_and_compute_bounds(raw: DataFrame) -> tuple[DataFrame, dict[str, IqrBounds]]:
    """Return the records imputed as in ``impute_salaries``, and their IQR bounds for salary and years worked."""
    bounds = get_iqr_bounds(
        quartiles_after_imputation(raw, OUTLIER_COLUMNS, filled=SALARY), OUTLIER_COLUMNS
    )
    return (
        fill_missing(non_finite_to_null(raw), {SALARY: bounds[SALARY].median}),
        bounds,
    )


def without_outliers(raw: DataFrame) -> DataFrame:
    """Impute salaries, then drop records whose salary or years worked fall outside the IQR bounds."""
    return remove_iqr_outliers(*impute_and_compute_bounds(raw))


def split_records(cleaned: DataFrame) -> DataFrame:
    """Drop records with null years worked and label the rest ``train`` or ``test`` in the ``split`` column."""
    return train_test_split(
        filter_nulls(cleaned, YEARS), "person_id", TEST_SIZE, SPLIT_SEED
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Return each raw column's position, type, and present and missing counts. NaN and infinity count as missing."""
    return profile_table(non_finite_to_null(raw)).drop("total_missing")


def build_regression_report(raw: DataFrame, output: str) -> DataFrame:
    """Build a one-row report from raw records: the regression fit, train and test RMSE, and what-if predictions.

    Also writes the ``column_profile`` table and the ``outlier_removal`` table of before and after row counts.
    """
    spark = raw.sparkSession
    report_profile = partial(
        report_summary, column_profile(raw), output, "column_profile"
    )
    cleaned, input_count, _ = run_in_parallel(
        spark, [partial(without_outliers, raw), raw.count, report_profile]
    )
    split = split_records(cleaned)
    model, cleaned_count = run_in_parallel(
        spark, [partial(ols_fit, training_rows(split), SALARY, YEARS), cleaned.count]
    )
    row_counts = create_inline_table(
        spark,
        [(input_count, cleaned_count)],
        {"rows_before": "bigint", "rows_after": "bigint"},
    )
    report_summary(row_counts, output, "outlier_removal")

    error_metrics = rmse_gap(ols_predict(split, model), SALARY, "prediction")
    return error_metrics.select(
        lit(input_count).cast("bigint").alias("rows_in"),
        "n_train",
        "n_test",
        *alias_expressions(
            intercept=figure(model.intercept),
            slope=figure(model.coefficients[YEARS]),
            r_squared=figure(model.r_squared),
        ),
        *error_metrics.drop("n_train", "n_test").columns,
        *[
            model.predict(yearsworked=years).alias(f"salary_at_{years}")
            for years in WHAT_IF_YEARS
        ],
    )
