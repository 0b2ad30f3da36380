"""DuckDB reference queries over a view of the raw table, used by tests to verify the survey jobs."""

# Defined independently of the codebook so that tests catch a mistake in either.
_VALID_CODES = {
    **dict.fromkeys(["q2", "q6", "q7", "q12", "q14"], (1, 2)),
    "q3": (1, 2, 3, 4),
    "q4": (1, 2, 3, 4, 5, 6, 7),
    "q5": (1, 2, 3, 4, 5, 6),
    **dict.fromkeys(["q18", "q19"], (1, 2, 3, 4, 5)),
    **{f"q8_{option}": (0, 1) for option in range(1, 12)},
    **dict.fromkeys(["mobile_money", "savings", "borrowing", "insurance"], (0, 1)),
    "mobile_money_classification": (0, 1, 2, 3),
    **{
        name: (-1, *range(1, max_code + 1))
        for name, max_code in dict(
            q9=7, q10=10, q11=12, q13=6, q15=6, q16=5, q17=5
        ).items()
    },
}

# CTEs shared by the queries below.
INTERVIEWS_CTE = f"""
WITH checked AS (
    SELECT *, {" + ".join(f"coalesce({name} NOT IN {codes}, false)::INT" for name, codes in _VALID_CODES.items())} AS breaches
    FROM finance_survey),
valid AS (
    SELECT *, CASE WHEN q1 BETWEEN 1 AND 100
        THEN '(' || (q1 - 1) // 20 * 20 || ', ' || ((q1 - 1) // 20 * 20 + 20) || ']' END AS age_range
    FROM checked WHERE breaches = 0),
ticks AS (
    SELECT * FROM (
        SELECT *, unnest([q8_1, q8_2, q8_3, q8_4, q8_5, q8_6, q8_7, q8_8, q8_9, q8_10, q8_11]) AS ticked,
            unnest(['Salaries', 'Trading', 'Service', 'Piece Work', 'Rental', 'Interest', 'Pension', 'Welfare',
                'Reliance', 'No Income', 'Other']) AS income_source
        FROM valid)
    WHERE ticked = 1)
"""
_MEASURES = """unnest(['service_class', 'usage_frequency']) AS measure,
    unnest([mobile_money_classification, q16]) AS response"""

SURVEY_CLEAN_LOAD = f"""{INTERVIEWS_CTE}
SELECT respondent_id, q1 AS age, age_range, q2 AS gender, q3 AS marital_status, q5 AS land_ownership,
    ['No_financial_services', 'financial_service_only', 'mobile_money_only', 'mobile_money_plus']
        [mobile_money_classification + 1] AS service_class,
    if(q16 = -1, 'not applicable', ['Never', 'Daily', 'Weekly', 'Monthly', 'Less than monthly'][q16])
        AS usage_frequency,
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude
FROM valid"""

SURVEY_ACCESS_REPORT = f"""{INTERVIEWS_CTE},
by_dimension AS (
    SELECT *, unnest(['age_range', 'gender', 'marital_status', 'land_ownership']) AS dimension,
        unnest([age_range, q2::VARCHAR, q3::VARCHAR, q5::VARCHAR]) AS category
    FROM valid)
SELECT *, count(*) AS people FROM (SELECT dimension, category, {_MEASURES} FROM by_dimension) GROUP BY ALL"""

SURVEY_DOMAIN_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT respondent_id, '{name}' AS column_name, {name} AS value,
        if({name} = 0 AND {-1 in codes}, 'zero', 'range') AS rule, count(*) AS occurrences
    FROM finance_survey WHERE {name} NOT IN {codes} GROUP BY respondent_id, {name}"""
    for name, codes in _VALID_CODES.items()
)

SURVEY_NUMERIC_SUMMARY = INTERVIEWS_CTE + " UNION ALL ".join(
    f"""SELECT '{label}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
        count(*) - count(x) AS out_of_range
    FROM (SELECT {name}::DOUBLE AS given, if(given BETWEEN {low} AND {high}, given, NULL) AS x FROM valid)
    WHERE isfinite(given)"""
    for label, name, low, high in (
        ("age", "q1", 0, 120),
        ("latitude", "latitude", -90, 90),
        ("longitude", "longitude", -180, 180),
    )
)

SURVEY_CATEGORICAL_SUMMARY = INTERVIEWS_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sum(people), 0)::BIGINT AS n, count(*) AS distinct_codes,
        first(code ORDER BY people DESC, code) AS top_code, max(people) AS top_frequency
    FROM (SELECT {name} AS code, count(*) AS people FROM valid WHERE code IS NOT NULL GROUP BY code)"""
    for name in _VALID_CODES
)

SURVEY_USAGE_SEGMENTS = f"""{INTERVIEWS_CTE},
segments AS (
    SELECT (2 * mobile_money + sign(savings + borrowing + insurance))::INT AS derived_segment,
        mobile_money_classification AS recorded_segment, count(*) AS people
    FROM valid GROUP BY ALL)
SELECT *, derived_segment = recorded_segment AS agrees FROM segments"""

INCOME_SOURCES_BY_USAGE = f"""{INTERVIEWS_CTE}
SELECT *, count(*) AS people FROM (SELECT income_source, {_MEASURES} FROM ticks) GROUP BY ALL"""

INCOME_MAP_GRID = f"""{INTERVIEWS_CTE}
SELECT floor(longitude / 0.25)::INT AS cell_x, floor(latitude / 0.25)::INT AS cell_y, income_source,
    count(*) AS people, count(*) FILTER (mobile_money = 1) AS mobile_money_users
FROM ticks WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL"""
