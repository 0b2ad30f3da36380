"""Tests for profiling, cleaning, model fitting and preprocessing on data small enough to verify by hand."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallystar.operators import cleaning, features
from tallystar.operators.classification import (
    logistic_fit,
    logistic_predict,
    assign_stratified_folds,
)
from tallystar.operators.constraints import ConstraintError
from tallystar.operators.correlation import correlation_matrix, mean_ranks, pearson_test
from tallystar.operators.domains import CodeRange, drop_invalid_rows, validate_domains
from tallystar.operators.geo import points_in_boundary
from tallystar.operators.histograms import histogram, histogram_auto
from tallystar.operators.outliers import (
    flag_iqr_outliers,
    get_iqr_bounds,
    remove_iqr_outliers,
)
from tallystar.operators.profile import (
    count_distinct,
    describe_numeric,
    describe_dispersion,
)
from tallystar.operators.quantiles import (
    quantiles,
    quartiles_after_imputation,
    quartiles_iqr,
)
from tallystar.operators.questionnaire import classify_risk, score_subscales
from tallystar.operators.regression import ols_fit, ols_summary
from tallystar.operators.residuals import ols_residual_diagnostics
from tallystar.operators.trends import bootstrap_trend_line, fit_trend_line
from tests import brute_force
from tests.comparison import assert_rows_equal


def test_summary_statistics_ignore_null_and_nan(table):
    df = table("x double", 1.0, 2.0, 3.0, 10.0, None, math.nan)
    assert_rows_equal(
        describe_numeric(df, "x"),
        [("x", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0)],
    )
    assert_rows_equal(
        describe_dispersion(df, "x"), [("x", 4, math.sqrt(50 / 4), math.sqrt(50 / 12))]
    )


def test_quantiles_of_large_small_and_null_groups(table):
    rng = random.Random(3)
    probabilities = {"low": 0, "odd": 0.137, "middle": 0.5, "high": 1}
    sizes = {"hot": 400, None: 31, "pair": 2, "single": 1}
    groups = {
        name: [rng.choice([0.0, rng.gauss(0, 9)]) for _ in range(size)]
        for name, size in sizes.items()
    }
    df = table(
        "g string, x double",
        *[(name, x) for name, values in groups.items() for x in values],
    )
    expected = [
        (name, "x", *np.quantile(values, list(probabilities.values())))
        for name, values in groups.items()
    ]
    assert_rows_equal(quantiles(df, "x", probabilities, by="g"), expected)


def test_quartiles_after_imputation_match_median_imputed_columns(table):
    rng, size = random.Random(5), 14
    columns = {
        f"c{num_values}": [rng.uniform(-9, 9) for _ in range(num_values)]
        for num_values in range(1, size + 1)
    }
    rows = zip(*[values + [None] * (size - len(values)) for values in columns.values()])
    incomplete_df = table(", ".join(f"{name} double" for name in columns), *rows)
    imputed = {
        name: values + [np.median(values)] * (size - len(values))
        for name, values in columns.items()
    }
    expected = [
        (name, *np.quantile(values, [0.25, 0.5, 0.75]))
        for name, values in imputed.items()
    ]
    assert_rows_equal(
        quartiles_after_imputation(incomplete_df, list(columns), filled=list(columns)),
        expected,
    )


def test_count_distinct_treats_signed_zeros_as_equal(table):
    assert_rows_equal(
        count_distinct(table("x double", 0.0, -0.0, None), "x"), [("x", 1)]
    )


def test_columns_are_imputed_independently(table):
    df = table(
        "n int, t string, e double", (1, "b", None), (2, "a", None), (None, None, None)
    )
    assert_rows_equal(
        cleaning.impute_mode(cleaning.impute_mean(df, ["n", "e"]), "t").filter(
            "n = 1.5"
        ),
        [(1.5, "a", None)],
    )
    assert_rows_equal(
        cleaning.impute_median(df, ["n", "e"]).filter("t IS NULL"), [(1.5, None, None)]
    )
    groups_df = table(
        "g string, x double", (None, 1.0), (None, 2.0), (None, None), ("a", None)
    )
    imputed_df = cleaning.impute_group_median(groups_df, "x", "g")
    assert_rows_equal(
        imputed_df,
        [(None, 1.0, False), (None, 2.0, False), (None, 1.5, True), ("a", None, False)],
    )


def test_drops_empty_and_incomplete_columns(table):
    df = table("full int, gappy int, empty int", (1, 1, None), (2, None, None))
    assert cleaning.drop_empty_columns(df).columns == ["full", "gappy"]
    assert cleaning.drop_incomplete_columns(df).columns == ["full"]
    assert cleaning.drop_empty_columns(df.limit(0)).columns == df.columns


def test_value_on_iqr_bound_is_not_an_outlier(table):
    df = table("x double", -3.0, 0.0, 1.0, 2.0, 5.5, None)
    bounds = get_iqr_bounds(quartiles_iqr(df, "x"), "x")
    assert (bounds["x"].lower, bounds["x"].upper) == (-3, 5)
    assert_rows_equal(flag_iqr_outliers(df, bounds).filter("x_outlier"), [(5.5, True)])
    assert remove_iqr_outliers(df, bounds).count() == 5


def test_histogram_edges(table):
    df = table("x double, flat double", (0.0, 7.0), (0.5, 7.0), (3.0, None))
    bins_df = histogram(df, ["x", "flat"], bins=3).select("column_name", "bin", "count")
    assert_rows_equal(
        bins_df,
        [
            ("x", 1, 2),
            ("x", 2, 0),
            ("x", 3, 1),
            ("flat", 1, 0),
            ("flat", 2, 2),
            ("flat", 3, 0),
        ],
    )
    assert_rows_equal(histogram_auto(df, "flat"), [("flat", 1, 1, 6.5, 7.5, 2)])
    # Eight values with an IQR of zero give exactly log2(8) + 1 bins (Sturges' rule).
    assert_rows_equal(
        histogram_auto(table("x int", *[0] * 7, 4), "x").select("bin", "bins", "count"),
        [(1, 4, 7), (4, 4, 1)],
    )


def test_reports_all_domain_violations_and_drops_invalid_rows(table):
    rules = {"a": CodeRange(1, 2), "b": CodeRange(-1, 3, allow_zero=False)}
    df = table("id int, a int, b int", (1, 0, 0), (2, 1, 4), (3, None, -1))
    assert_rows_equal(
        validate_domains(df, rules, "id"),
        [(1, "a", 0, "range"), (1, "b", 0, "zero"), (2, "b", 4, "range")],
    )
    assert_rows_equal(drop_invalid_rows(df, rules), [(3, None, -1)])


def test_high_risk_requires_all_scores_strictly_below_threshold(table):
    scores_df = table("a int, b int", (29, 29), (29, 30), (None, 29))
    assert [row.risk for row in classify_risk(scores_df, ["a", "b"]).collect()] == [
        "high_risk",
        "low_risk",
        "low_risk",
    ]
    assert score_subscales(table("id int", 1), [], {1: "total"}).collect() == [(1, 0)]


def test_correlation_of_constant_collinear_and_sparse_columns(table):
    df = table(
        "x double, down double, flat double, few double",
        *[(x / 10, -0.3 * x, 0.1, None) for x in range(50)],
    )
    df = df.union(
        table(
            "x double, down double, flat double, few int",
            (6.0, None, 0.1, 1),
            (7.0, None, 0.1, 2),
        )
    )
    expected = [
        ("down", 50, -1.0, 0.0, True),
        ("flat", 52, None, None, None),
        ("few", 2, None, None, None),
    ]
    assert_rows_equal(pearson_test(df, "x", ["down", "flat", "few"]), expected)
    assert_rows_equal(
        correlation_matrix(df, ["x", "few"])
        .filter("column_a <> column_b")
        .select("n", "r"),
        [(2, 1.0)] * 2,
    )


def test_ties_share_their_mean_rank(table):
    ranked_df = mean_ranks(
        table("id int, x double", *enumerate([5.0, 0.0, -0.0, 9.0, None])), ["x"]
    )
    assert_rows_equal(ranked_df, list(enumerate([3.0, 1.5, 1.5, 4.0, None])))


def test_rank_deficient_fits_return_no_estimates(table):
    schema = "id int, x double, twice double, flat double, y double"
    df = table(schema, *[(i, i / 3, i / 1.5, 0.1, i % 4 * 1.0) for i in range(30)])
    assert ols_fit(df, "y", ["x", "twice"]).coefficients == {"x": None, "twice": None}
    assert ols_fit(df, "y", "flat").intercept is None
    assert {row.coefficient for row in ols_summary(df, "y", "flat").collect()} == {None}
    assert fit_trend_line(df, "y", "flat").isEmpty()
    assert bootstrap_trend_line(df, "y", "flat", "id", resamples=5).isEmpty()


def test_perfect_fit_has_zero_standard_errors_and_null_test_statistics(table):
    df = table("x double, y double", *[(1e6 + x / 7, 3 + 0.1 * x) for x in range(30)])
    fit = ols_fit(df, "y", "x")
    assert (fit.coefficients["x"], fit.r_squared) == pytest.approx((0.7, 1))
    assert {
        (row.std_error, row.t_value, row.aic)
        for row in ols_summary(df, "y", "x").collect()
    } == {(0, None, None)}
    assert ols_residual_diagnostics(df, fit, "y", "x").select(
        "n", "skewness", "omnibus"
    ).first() == (30, None, None)


def test_split_assignment_is_stable_across_size_and_partitioning(spread):
    dfs = spread.range(2000), spread.range(4000, numPartitions=7)
    small_df, large_df = (features.train_test_split(df, "id", 0.3, 101) for df in dfs)
    assert small_df.subtract(large_df).isEmpty()
    assert features.held_out_rows(large_df).count() == pytest.approx(1200, rel=0.1)


@pytest.mark.parametrize("labels", [3, features.MAX_INLINE_LABELS + 1])
def test_preparation_applies_training_statistics_after_save_and_load(
    table, spread, tmp_path, labels
):
    schema = "id int, t string, n int, flat int, none double"
    train_df = table(
        schema,
        (-1, "v0001", 30, 5, None),
        *[(i, f"v{i:04d}", 10, 5, None) for i in range(labels)],
    )
    features.Preparation.fit(train_df, ["t", "n", "flat", "none"]).save(
        spread, str(tmp_path)
    )
    test_df = table(
        schema,
        (1, "unseen", 50, 7, 1.0),
        (2, None, None, None, None),
        (3, "v0002", 10, 5, None),
    )
    max_index = labels - 1
    expected = [
        (1, [labels / max_index, 2.0, 2.0, 0.0]),
        (2, [1 / max_index, 1 / (labels + 1), 0.0, 0.0]),
        (3, [2 / max_index, 0.0, 0.0, 0.0]),
    ]
    assert_rows_equal(
        features.Preparation.load(spread, str(tmp_path)).transform(test_df), expected
    )


def test_logistic_fit_applies_requested_regularization_strength(table):
    points = np.random.default_rng(1).random((60, 2))
    is_positive = points[:, 0] > 0.4
    train_df = table(
        "features array<double>, yes boolean",
        *zip(points.tolist(), is_positive.tolist()),
    )
    model = logistic_fit(train_df, col("yes"), c=5.0)
    expected = brute_force.fit_logistic_regression(points, is_positive, c=5.0)
    assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-3)


def test_logistic_fit_handles_single_class_and_rejects_missing_features(table):
    train_df = table(
        "features array<double>, yes boolean", ([0.0], True), ([1.0], True)
    )
    scored_df = logistic_predict(train_df, logistic_fit(train_df, col("yes")), "+", "-")
    assert {row.predicted for row in scored_df.collect()} == {"+"}
    for invalid in (None, math.nan, -math.inf):
        with pytest.raises(ConstraintError, match="missing"):
            logistic_fit(
                table(
                    "features array<double>, yes boolean", ([1.0, invalid], True)
                ).repartition(2),
                col("yes"),
            )


def test_folds_are_stratified(spread):
    folds_df = assign_stratified_folds(
        spread.range(103).withColumn("rare", col("id") % 9 == 0), "rare", "id", 5
    )
    sizes = Counter((row.rare, row.fold) for row in folds_df.collect())
    assert {sizes[True, fold] for fold in range(5)} == {2, 3}
    assert {sizes[False, fold] for fold in range(5)} == {18, 19}


def test_points_in_boundary_handles_multipolygon_with_hole(table):
    def build_diamond(x, size):
        return (
            [
                {"lon": x + dx * size, "lat": dy * size}
                for dx, dy in ((1, 0), (0, 1), (-1, 0), (0, -1))
            ],
        )

    rings_df = table(
        "ring array<struct<lon:double,lat:double>>",
        build_diamond(0, 4),
        build_diamond(0, 1),
        build_diamond(8, 2),
    )
    # Integer latitudes cover the ray-casting edge case where a ray passes through a vertex.
    points = [(x + 0.25, y / 2) for x in range(-6, 12) for y in range(-10, 11)]
    expected = [
        (x, y, 1 < abs(x) + abs(y) < 4 or abs(x - 8) + abs(y) < 2) for x, y in points
    ]
    expected += [(None, 1.0, None), (1.0, 1e300, False)]
    points_df = table("x double, y double", *[row[:2] for row in expected])
    assert_rows_equal(points_in_boundary(points_df, "x", "y", rings_df), expected)
