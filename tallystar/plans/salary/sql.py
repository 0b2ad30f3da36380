"""DuckDB reference queries for the salary jobs. Tests run them on a view of the raw table to verify job output."""

from itertools import product

from tallystar.plans.salary.study import CODED, CONTINUOUS_COLUMNS, STAFF


def _is_outlier(column: str) -> str:
    q1, q3 = (
        f"quantile_cont({column}, {probability}) OVER ()"
        for probability in (0.25, 0.75)
    )
    return f"coalesce({column} < {q1} - 1.5 * ({q3} - {q1}) OR {column} > {q3} + 1.5 * ({q3} - {q1}), false)"


_STAFF_CTE = f"""
WITH staff AS (
    SELECT * REPLACE (if(isfinite(salary), salary, NULL) AS salary, if(isfinite(market), market, NULL) AS market)
    FROM staff_records),
filled AS (
    SELECT * REPLACE (coalesce(salary, median(salary) OVER ()) AS salary), staff.salary IS NULL AS was_missing
    FROM staff),
flagged AS (
    SELECT *, {_is_outlier("salary")} AS salary_outlier, {_is_outlier("yearsworked")} AS years_outlier FROM filled),
kept AS (SELECT * FROM flagged WHERE NOT salary_outlier AND NOT years_outlier),
records AS (
    SELECT *, if(('0x' || left(md5('101:' || person_id), 8))::BIGINT / 4294967296 < 0.3, 'test', 'train') AS split
    FROM kept WHERE yearsworked IS NOT NULL),
line AS (
    SELECT if(min(yearsworked) < max(yearsworked), regr_slope(salary, yearsworked), NULL) AS slope,
        avg(salary) - slope * avg(yearsworked) AS intercept,
        if(slope IS NOT NULL AND min(salary) < max(salary), regr_r2(salary, yearsworked), NULL) AS r_squared
    FROM records WHERE split = 'train'),
scored AS (
    SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * yearsworked AS predicted_salary FROM records)
"""

# Input rows for the correlations and regressions.
IMPUTED_RECORDS = f"{_STAFF_CTE} SELECT * FROM filled"
RECORDS_WITHOUT_OUTLIERS = f"{_STAFF_CTE} SELECT * FROM kept"
SPLIT_RECORDS = f"{_STAFF_CTE} SELECT * FROM scored ORDER BY person_id"

STAFF_CATEGORICAL_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sum(people), 0)::BIGINT AS n, count(*) AS distinct_values,
        first(code ORDER BY people DESC, code) AS top_value, max(people) AS top_frequency
    FROM (SELECT {name} AS code, count(*) AS people FROM staff_records WHERE code IS NOT NULL GROUP BY code)"""
    for name in CODED
)

SALARY_OUTLIER_FLAGS = f"""{_STAFF_CTE}
SELECT person_id, salary, was_missing AND salary IS NOT NULL AS salary_imputed, yearsworked, salary_outlier,
    years_outlier, NOT salary_outlier AND NOT years_outlier AS kept
FROM flagged"""

SALARY_AUTO_HISTOGRAMS = f"""{_STAFF_CTE},
cells AS (
    SELECT 'salary' AS column_name, salary AS x FROM filled WHERE x IS NOT NULL
    UNION ALL SELECT 'yearsworked', yearsworked FROM filled WHERE yearsworked IS NOT NULL),
shapes AS (
    SELECT column_name, min(x) = max(x) AS flat, min(x) - if(flat, 0.5, 0) AS low, max(x) + if(flat, 0.5, 0) AS high,
        nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0) AS iqr,
        (high - low) / (2 * iqr * pow(count(*), -1 / 3)) AS freedman_diaconis,
        if(flat, 1, ceil(greatest(log2(count(*)) + 1, freedman_diaconis)))::BIGINT AS bins
    FROM cells GROUP BY column_name),
binned AS (
    SELECT *, least(floor(bins * (x - low) / (high - low)) + 1, bins)::BIGINT AS bin
    FROM cells JOIN shapes USING (column_name))
SELECT column_name, bin, bins, low + (high - low) * (bin - 1) / bins AS lower_edge,
    low + (high - low) * bin / bins AS upper_edge, count(*) AS people
FROM binned GROUP BY ALL"""

SALARY_CORRELATION_MATRIX = _STAFF_CTE + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS r
    FROM kept WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(CONTINUOUS_COLUMNS, repeat=2)
)

SALARY_PREDICTIONS = f"{_STAFF_CTE} SELECT person_id, split, yearsworked, salary, predicted_salary FROM scored"

SALARY_REGRESSION_REPORT = f"""{_STAFF_CTE},
errors AS (
    SELECT count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
        sqrt(avg((salary - predicted_salary) ^ 2) FILTER (split = 'train')) AS train_rmse,
        sqrt(avg((salary - predicted_salary) ^ 2) FILTER (split = 'test')) AS test_rmse
    FROM scored)
SELECT (SELECT count(*) FROM staff) AS rows_in, n_train, n_test, intercept, slope, r_squared, train_rmse, test_rmse,
    test_rmse - train_rmse AS rmse_gap, round_even(abs(rmse_gap) / nullif(test_rmse, 0) * 100, 1) AS gap_percent,
    intercept + 12 * slope AS salary_at_12, intercept + 80 * slope AS salary_at_80
FROM errors POSITIONAL JOIN line"""

STAFF_COLUMN_PROFILE = _STAFF_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, count(*) AS row_count,
        count({name}) AS present, count(*) - count({name}) AS missing FROM staff"""
    for position, (name, data_type) in enumerate(STAFF.schema.items())
)
