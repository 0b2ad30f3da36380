"""DuckDB reference queries over a view of the raw table, used by tests to verify the credit application jobs."""

from tallystar.plans.credit.applications import (
    APPLICATIONS,
    CATEGORICAL_COLUMNS,
    FEATURES,
    FIELDS,
    NUMERIC_COLUMNS,
    STATUS,
)

_STRING_COLUMNS = [*CATEGORICAL_COLUMNS, STATUS]
_AGE_SQL = "CASE WHEN regexp_full_match(trim(age, ' '), '-?[0-9]+([.][0-9]+)?') THEN trim(age, ' ')::DOUBLE END"


def _clean_column_sql(name: str) -> str:
    if name in _STRING_COLUMNS:
        return f"nullif({name}, '?') AS {name}"
    value = _AGE_SQL if name == "age" else name
    return f"CASE WHEN isfinite({value}) THEN {value} END AS {name}"


def _mode_sql(name: str, table: str) -> str:
    return f"(SELECT {name} FROM {table} WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _distinct_labels_sql(name: str, table: str) -> str:
    return f"(SELECT list(DISTINCT {name} ORDER BY {name}) FROM {table} WHERE {name} IS NOT NULL)"


def _impute_sql(name: str, table: str) -> str:
    if name in NUMERIC_COLUMNS:
        return f"coalesce({name}::DOUBLE, (SELECT avg({name}) FROM {table}))"
    return name if name == STATUS else f"coalesce({name}, {_mode_sql(name, table)})"


def _min_max_scale_sql(name: str) -> str:
    if name in NUMERIC_COLUMNS:
        low, high = (
            f"(SELECT {agg_func}({name})::DOUBLE FROM train)"
            for agg_func in ("min", "max")
        )
        value = _impute_sql(name, "train")
    else:
        labels = _distinct_labels_sql(name, "train")
        low = "0"
        high = f"len({labels}) - 1"
        value = f"coalesce(list_position({labels}, {_impute_sql(name, 'train')}) - 1, len({labels}))"
    return f"coalesce(({value} - {low}) / coalesce(nullif({high} - {low}, 0), 1), 0)"


CLEAN_APPLICATIONS = f"SELECT line_no, {', '.join(map(_clean_column_sql, FIELDS))} FROM card_applications"
_CLEAN_CTE = f"WITH clean AS ({CLEAN_APPLICATIONS})\n"

_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, count(*) AS row_count,
        count(cell) AS present, count(*) - count(cell) AS missing, count(DISTINCT cell) AS distinct_values
    FROM (SELECT if({f"{name} = '?'" if data_type == "string" else f"isnan({name})"}, NULL, {name}) AS cell
          FROM card_applications)"""
    for position, (name, data_type) in enumerate(list(APPLICATIONS.schema.items())[1:])
)
APPLICATION_COLUMN_PROFILE = (
    f"SELECT *, (sum(missing) OVER ())::BIGINT AS total_missing FROM ({_PROFILES})"
)

APPLICATION_NUMERIC_SUMMARY = _CLEAN_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
    FROM (SELECT {name}::DOUBLE AS x FROM clean)"""
    for name in NUMERIC_COLUMNS
)

APPLICATION_VALUE_COUNTS = _CLEAN_CTE + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS frequency,
        CASE WHEN {name} IS NOT NULL THEN row_number() OVER (ORDER BY {name} IS NULL, count(*) DESC, {name}) END::INT
            AS rank
    FROM clean GROUP BY {name}""" for name in _STRING_COLUMNS
)

APPLICATION_HEAD_TAIL = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, (row_number() OVER (ORDER BY line_no))::INT AS position, line_no, gender, age, income,
        approval_status
    FROM (SELECT * FROM card_applications ORDER BY line_no {direction} LIMIT {limit})"""
    for side, direction, limit in (("head", "ASC", 5), ("tail", "DESC", 17))
)

IMPUTE_APPLICATIONS = f"""{_CLEAN_CTE}
SELECT line_no, {", ".join(f"{_impute_sql(name, 'clean')} AS {name}" for name in FIELDS)} FROM clean"""

_ENCODED_COLUMNS = [
    f"(list_position({_distinct_labels_sql(name, 'clean')}, {_impute_sql(name, 'clean')}) - 1)::INT AS {name}"
    for name in _STRING_COLUMNS
]
ENCODE_APPLICATION_LABELS = (
    f"{_CLEAN_CTE} SELECT line_no, {', '.join(_ENCODED_COLUMNS)} FROM clean"
)

APPLICATION_FEATURE_VECTORS = f"""{_CLEAN_CTE},
labelled AS (
    SELECT *, if(('0x' || left(md5('42:' || line_no), 8))::BIGINT / 4294967296 < 0.33, 'test', 'train') AS split
    FROM clean WHERE approval_status IN ('+', '-')),
train AS (SELECT * FROM labelled WHERE split = 'train')
SELECT line_no, split, (approval_status = '-')::INT AS label, [{", ".join(map(_min_max_scale_sql, FEATURES))}] AS features
FROM labelled"""
