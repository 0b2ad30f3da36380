"""Check jobs with no SQL equivalent against brute-force references or their documented error bounds."""

import math

import numpy as np
import pytest

from tallystar.plans.catalog import JOBS
from tallystar.plans.credit.applications import FEATURES
from tallystar.plans.credit.sql import APPLICATION_FEATURE_VECTORS
from tallystar.plans.indicators.sql import FOREST_AND_PROTECTED_SHARES, REPORTED_VALUES
from tallystar.plans.salary.sql import (
    IMPUTED_RECORDS,
    RECORDS_WITHOUT_OUTLIERS,
    SPLIT_RECORDS,
)
from tallystar.plans.warehouse.sql import EXACT_ORDERS_BY_STATE
from tests import brute_force
from tests.brute_force import run_query, fit_least_squares, reported, with_intercept
from tests.comparison import assert_rows_equal, connect


@pytest.fixture(params=["ordinary", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, spread, awkward, folder):
    return lambda job_name: JOBS[job_name](
        spread if folder == awkward else spark, folder
    )


def _numbers(pdf, *columns):
    return [pdf[column].to_numpy(float) for column in columns]


def _assert_near_rank(values, estimate, quantile):
    n = len(values)
    assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_salary_correlation_tests(run, folder):
    inliers_pdf = run_query(folder, RECORDS_WITHOUT_OUTLIERS)
    expected = [
        (
            column,
            *brute_force.correlation_test(
                *_numbers(inliers_pdf.dropna(subset=column), "salary", column)
            ),
        )
        for column in ("exprior", "yearsrank", "market", "yearsabs")
    ]
    assert_rows_equal(run("salary_correlation_tests"), expected)


def test_salary_ols_summary(run, folder):
    x, y = _numbers(
        run_query(folder, SPLIT_RECORDS).query("split == 'train'"),
        "yearsworked",
        "salary",
    )
    coefficients, residuals, covariance = fit_least_squares(x, y)
    n, sse = len(y), float(residuals @ residuals)
    r_squared = 1 - sse / float(n * y.var())
    log_likelihood = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    fit_stats = (
        n,
        r_squared,
        1 - (1 - r_squared) * (n - 1) / (n - 2),
        r_squared / (1 - r_squared) * (n - 2),
    )
    criteria = (
        log_likelihood,
        4 - 2 * log_likelihood,
        2 * math.log(n) - 2 * log_likelihood,
    )
    critical_value = brute_force.student_t_critical_value(0.95, n - 2)
    expected = []
    for term, coef, std_error in zip(
        ("const", "yearsworked"), coefficients.tolist(), np.sqrt(np.diag(covariance))
    ):
        p_value = reported(brute_force.student_t_p_value(coef / std_error, n - 2))
        interval = (
            coef - critical_value * std_error,
            coef + critical_value * std_error,
        )
        expected.append(
            (
                term,
                coef,
                std_error,
                coef / std_error,
                p_value,
                *interval,
                *fit_stats,
                *criteria,
            )
        )
    assert_rows_equal(run("salary_ols_summary"), expected)


def _dagostino_k_squared(n, skewness, kurtosis):
    """Compute the K-squared normality statistic as defined by D'Agostino, Belanger and D'Agostino (1990)."""
    y = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(math.sqrt(2 * (beta - 1)) - 1)
    z_skewness = math.asinh(y / math.sqrt(2 / (w * w - 1))) / math.sqrt(math.log(w))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    sqrt_beta1 = (
        6
        * (n**2 - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    z_kurtosis = (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) / math.sqrt(2 / (9 * a))
    return z_skewness**2 + z_kurtosis**2


def test_salary_residual_diagnostics(run, folder):
    x, y = _numbers(
        run_query(folder, SPLIT_RECORDS).query("split == 'train'"),
        "yearsworked",
        "salary",
    )
    residuals = fit_least_squares(x, y)[1]
    n, (skewness, kurtosis) = len(y), (
        float(((residuals / residuals.std()) ** power).mean()) for power in (3, 4)
    )
    statistics = (
        n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4),
        _dagostino_k_squared(n, skewness, kurtosis),
    )
    normality_tests = [
        value
        for statistic in statistics
        for value in (statistic, reported(math.exp(-statistic / 2)))
    ]
    durbin_watson = (np.diff(residuals) ** 2).sum() / (residuals @ residuals)
    expected = (
        n,
        skewness,
        kurtosis,
        *normality_tests,
        durbin_watson,
        np.linalg.cond(with_intercept(x)),
    )
    assert_rows_equal(run("salary_residual_diagnostics"), [expected])


def test_salary_multiple_regression(run, folder):
    predictors = ["exprior", "yearsworked", "yearsrank", "market", "yearsabs"]
    records_pdf = run_query(folder, SPLIT_RECORDS).dropna(subset=predictors)
    x, y = _numbers(records_pdf.query("split == 'train'"), predictors, "salary")
    test_x, test_y = _numbers(
        records_pdf.query("split == 'test'"), predictors, "salary"
    )
    coefficients, residuals, _ = fit_least_squares(x, y)
    rmse = math.sqrt(((test_y - with_intercept(test_x) @ coefficients) ** 2).mean())
    fit_stats = (len(y), 1 - residuals.var() / y.var(), rmse)
    terms = zip(["const", *predictors], coefficients)
    assert_rows_equal(
        run("salary_multiple_regression"), [(*term, *fit_stats) for term in terms]
    )


def test_salary_predicted_vs_actual(run, folder):
    test_pdf = run_query(folder, SPLIT_RECORDS).query("split == 'test'")
    assert_rows_equal(
        run("salary_predicted_vs_actual"),
        brute_force.compute_trend_line(
            *_numbers(test_pdf, "salary", "predicted_salary")
        ),
    )


def test_bootstrap_band_is_deterministic_and_width_matches_robust_standard_errors(
    spark, spread, ordinary
):
    folder = ordinary
    x, y = _numbers(
        run_query(folder, IMPUTED_RECORDS).dropna(subset="yearsworked"),
        "yearsworked",
        "salary",
    )
    coefficients, residuals, _ = fit_least_squares(x, y)
    grid = with_intercept(np.linspace(x.min(), x.max(), 100))
    robust_std_error = np.linalg.norm(
        grid @ np.linalg.pinv(with_intercept(x)) * residuals, axis=1
    )

    rows = sorted(JOBS["salary_bootstrap_band"](spark, folder).collect())
    points, years, fitted, lower, upper = np.array(rows).T
    assert points.tolist() == list(range(1, 101))
    np.testing.assert_allclose(
        [years, fitted], [grid[:, 1], grid @ coefficients], rtol=1e-9
    )
    assert ((lower < fitted) & (fitted < upper)).all()
    np.testing.assert_allclose(upper - lower, 3.92 * robust_std_error, rtol=0.15)
    assert_rows_equal(JOBS["salary_bootstrap_band"](spread, folder), rows)


def test_approx_salary_outliers(run, folder):
    staff_pdf = run_query(
        folder, "SELECT salary, yearsworked::DOUBLE AS yearsworked FROM staff_records"
    )
    rows = run("approx_salary_outliers").collect()
    assert [row.column_name for row in rows] == ["salary", "yearsworked"]
    for row in rows:
        values = staff_pdf[row.column_name][np.isfinite(staff_pdf[row.column_name])]
        _assert_near_rank(values, row.q1, 0.25)
        _assert_near_rank(values, row.q3, 0.75)
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        outlier_counts = (
            (values < row.lower_fence).sum(),
            (values > row.upper_fence).sum(),
        )
        assert (row.n, row.low_outliers, row.high_outliers) == (
            len(values),
            *outlier_counts,
        )


def test_approx_indicator_quartiles(run, folder):
    values_by_series = dict(
        list(run_query(folder, REPORTED_VALUES).groupby("series_code")["value"])
    )
    rows = run("approx_indicator_quartiles").collect()
    assert sorted(row.series_code for row in rows) == sorted(values_by_series)
    for row in rows:
        values = values_by_series[row.series_code]
        assert (row.n, row["min"], row["max"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            _assert_near_rank(values, estimate, quantile)


def test_approx_orders_by_state(run, folder):
    with connect(folder) as connection:
        exact = {
            row[:2]: row[2:] for row in connection.sql(EXACT_ORDERS_BY_STATE).fetchall()
        }
    estimates = {row[:2]: row[2:] for row in run("approx_orders_by_state").collect()}
    assert estimates.keys() == exact.keys()
    for group, (item_count, *distinct_counts) in estimates.items():
        assert item_count == exact[group][0]
        assert distinct_counts == pytest.approx(exact[group][1:], rel=0.04)


def test_forest_protection_study(run, folder):
    log_shares_pdf = np.log(
        run_query(folder, FOREST_AND_PROTECTED_SHARES).query(
            "year == 1990 and x > 0 and y > 0"
        )[["x", "y"]]
    )
    expected = [
        ("pearson", *brute_force.correlation_test(*_numbers(log_shares_pdf, "x", "y"))),
        (
            "spearman",
            *brute_force.correlation_test(*_numbers(log_shares_pdf.rank(), "x", "y")),
        ),
    ]
    assert_rows_equal(run("forest_protection_study"), expected)


def test_forest_protection_trend(run, folder):
    shares_pdf = run_query(folder, FOREST_AND_PROTECTED_SHARES).query("year == 2000")
    assert_rows_equal(
        run("forest_protection_trend"),
        brute_force.compute_trend_line(*_numbers(shares_pdf, "x", "y")),
    )


def _load_split(folder, split):
    """Return the line numbers, feature matrix and approval labels of the train or test split."""
    split_pdf = (
        run_query(folder, APPLICATION_FEATURE_VECTORS)
        .query(f"split == '{split}'")
        .sort_values("line_no")
    )
    return (
        split_pdf.line_no.tolist(),
        np.stack(split_pdf.features),
        (split_pdf.label == 0).to_numpy(),
    )


def test_approval_probabilities_and_confusion_matrix_match_reference(run, folder):
    optimal_weights = brute_force.fit_logistic_regression(
        *_load_split(folder, "train")[1:]
    )
    line_numbers, features, approved = _load_split(folder, "test")
    rows = sorted(run("credit_approval_model").collect())
    assert [(row.line_no, row.approval_status == "+") for row in rows] == list(
        zip(line_numbers, approved)
    )
    probabilities = brute_force.predict_probabilities(optimal_weights, features)
    np.testing.assert_allclose(
        [row.p_approved for row in rows], probabilities, atol=1e-3
    )
    assert all((row.predicted == "+") == (row.p_approved > 0.5) for row in rows)

    actual = np.where(approved, "+", "-")
    predicted = np.array([row.predicted for row in rows])
    accuracy = (actual == predicted).mean()
    expected_matrix = [
        (
            label,
            prediction,
            int(((actual == label) & (predicted == prediction)).sum()),
            int((actual == label).sum()),
            accuracy,
        )
        for label in "+-"
        for prediction in "+-"
    ]
    assert_rows_equal(run("credit_confusion_matrix"), expected_matrix)


def test_logistic_weights_minimize_objective(run, folder):
    _, features, approved = _load_split(folder, "train")
    rows = run("credit_logistic_weights").collect()
    assert [(row.term, row.n_train) for row in rows] == [
        (term, len(approved)) for term in ("intercept", *FEATURES)
    ]
    loss = brute_force.logistic_objective(
        np.array([row.weight for row in rows]), features, approved
    )
    min_loss = brute_force.logistic_objective(
        brute_force.fit_logistic_regression(features, approved), features, approved
    )
    assert rows[0].objective == pytest.approx(loss, rel=1e-9)
    assert loss == pytest.approx(min_loss, rel=1e-6)


def test_grid_search_best_params_match_reference_accuracy(spark, ordinary):
    folder = ordinary
    splits = [_load_split(folder, split) for split in ("train", "test")]
    features, approved = (
        np.concatenate([split_data[i] for split_data in splits]) for i in (1, 2)
    )
    probabilities = brute_force.predict_probabilities(
        brute_force.fit_logistic_regression(features, approved), features
    )

    rows = JOBS["credit_grid_search"](spark, folder).collect()
    assert len({(row.tol, row.max_iter) for row in rows}) == 9
    assert {row.n_rows for row in rows} == {len(approved)}
    best = max(rows, key=lambda row: (row.mean_accuracy, -row.max_iter, row.tol))
    assert [row for row in rows if row.is_best] == [best]
    assert best.mean_accuracy == pytest.approx(
        ((probabilities > 0.5) == approved).mean(), abs=0.02
    )
    assert best.mean_accuracy > max(approved.mean(), 1 - approved.mean()) + 0.1


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("approx_orders_by_state", 1),
        ("approx_indicator_quartiles", 0),
        ("approx_salary_outliers", 2),
        ("credit_approval_model", 0),
        ("credit_confusion_matrix", 4),
        ("credit_logistic_weights", 14),
        ("credit_grid_search", 9),
        ("salary_correlation_tests", 4),
        ("salary_ols_summary", 2),
        ("salary_residual_diagnostics", 1),
        ("salary_multiple_regression", 6),
        ("salary_predicted_vs_actual", 0),
        ("salary_bootstrap_band", 0),
        ("forest_protection_study", 2),
        ("forest_protection_trend", 0),
    ],
)
def test_empty_input_returns_fixed_row_count_without_nans(spark, empty, name, rows):
    result = JOBS[name](spark, empty).collect()
    assert len(result) == rows
    assert not any(
        isinstance(value, float) and math.isnan(value)
        for row in result
        for value in row
    )
