"""DuckDB reference queries for the indicator jobs. Tests run them on a view of the raw table to verify job output."""

from tallystar.plans.indicators.panel import EXPORTED_YEARS, PANEL, YEARS


def is_missing(column: str) -> str:
    """Return a SQL predicate that is true when ``column`` is null, empty or only ASCII whitespace."""
    return rf"coalesce(regexp_full_match({column}::VARCHAR, '[ \t\n\r\f\v]*'), true)"


_PANEL_CTE = f"""
WITH cells AS (
    SELECT country_code, country, series_code, mdg, series, heading[2:]::INT AS year,
        if(regexp_full_match(trim(cell, ' '), '-?[0-9]+([.][0-9]+)?'), TRY_CAST(cell AS DOUBLE), NULL) AS reported
    FROM (SELECT DISTINCT * FROM indicator_panel)
        UNPIVOT INCLUDE NULLS (cell FOR heading IN ({", ".join(f"y{year}" for year in YEARS)}))),
filled AS (
    SELECT * EXCLUDE (reported), coalesce(reported, median(reported) OVER (PARTITION BY series_code)) AS value,
        reported IS NULL AS imputed
    FROM cells),
panel AS (SELECT * FROM filled WHERE value IS NOT NULL AND NOT (series_code = 749 AND value < 0))
"""

# Input rows for the quantile sketches, correlation tests and trend line.
REPORTED_VALUES = f"{_PANEL_CTE} SELECT series_code, reported AS value FROM cells WHERE reported IS NOT NULL"
FOREST_AND_PROTECTED_SHARES = f"""{_PANEL_CTE}
SELECT year, forest.value AS x, protected.value AS y
FROM panel forest JOIN panel protected USING (country_code, year)
WHERE forest.series_code = 567 AND protected.series_code = 616"""

INDICATOR_PANEL_CLEAN = f"{_PANEL_CTE} SELECT * FROM panel"

INDICATOR_MISSING_BY_GROUP = " UNION ALL ".join(
    f"""SELECT '{group}' AS group_by, {group} AS group_value, count(*) AS row_count,
        sum({" + ".join(f"{is_missing(name)}::INT" for name in PANEL.schema)})::BIGINT AS missing_cells
    FROM indicator_panel GROUP BY {group}""" for group in ("country", "series")
)

_MISSING_COUNTS_BY_YEAR = " UNION ALL ".join(
    f"""SELECT 'y{year}' AS column_name, count(*) AS row_count, count(*) FILTER ({is_missing(f"y{year}")}) AS missing
    FROM indicator_panel"""
    for year in EXPORTED_YEARS
)
INDICATOR_MISSING_BY_YEAR = f"SELECT *, (sum(missing) OVER ())::BIGINT AS total_missing FROM ({_MISSING_COUNTS_BY_YEAR})"

INDICATOR_SUMMARY_STATS = f"""{_PANEL_CTE}
SELECT series_code, year, count(*) AS n, avg(value) AS mean, median(value) AS median, min(value) AS min,
    max(value) AS max, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, stddev_pop(value) AS std,
    stddev_samp(value) / sqrt(count(*)) AS sem
FROM panel GROUP BY ALL"""

INDICATOR_HISTOGRAMS = f"""{_PANEL_CTE},
points AS (
    SELECT series_code, 'raw' AS scale, value AS x FROM panel WHERE year = 1990 AND series_code IN (749, 567, 616)
    UNION ALL SELECT series_code, 'log', ln(value) FROM panel WHERE year = 1990 AND series_code IN (567, 616)
        AND value > 0),
bins AS (
    SELECT series_code, scale, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high,
        unnest(range(1, 11))::INT AS bin
    FROM points GROUP BY series_code, scale)
SELECT series_code, scale, bin, low + (high - low) * (bin - 1) / 10 AS lower_edge,
    low + (high - low) * bin / 10 AS upper_edge,
    count(*) FILTER (least(floor(10 * (x - low) / (high - low)) + 1, 10) = bin) AS countries
FROM bins JOIN points USING (series_code, scale) GROUP BY ALL"""

INDICATOR_RANKINGS = _PANEL_CTE + " UNION ALL ".join(
    f"""SELECT series_code, year, '{direction}' AS direction,
        (row_number() OVER (ORDER BY value {order}, country_code))::INT AS rank, country_code, country, value
    FROM panel WHERE series_code = {series} AND year = {year} QUALIFY rank <= {rank_limit}"""
    for series, year, rank_limit in ((749, 1990, 5), (749, 2011, 5), (567, 1990, 3))
    for direction, order in (("highest", "DESC"), ("lowest", "ASC"))
)

EMISSIONS_BY_YEAR_WIDE = f"""{_PANEL_CTE}
SELECT country_code, country, {", ".join(f"first(value) FILTER (year = {year}) AS y{year}" for year in YEARS)}
FROM panel WHERE series_code = 749 GROUP BY ALL"""

EMISSION_TRENDS = f"""{_PANEL_CTE}
SELECT country, year, count(*) AS n, avg(value) AS mean_value FROM panel
WHERE series_code = 749 AND country IN ('Belmarra', 'Dravenia', 'Kestovar', 'Lunareth', 'Orvantia', 'Tirquand')
GROUP BY ALL"""

PROTECTED_AREA_EXTREMES = f"""{_PANEL_CTE}
SELECT country_code, country, value AS protected_share,
    (SELECT value FROM panel WHERE series_code = 567 AND year = 2000 AND country_code = p.country_code) AS forest_share
FROM panel p WHERE series_code = 616 AND year = 2000 AND value >= 30"""

FOREST_LOG_TRIMMED = f"""{_PANEL_CTE}
SELECT country_code, country, ln(value) AS log_value FROM panel WHERE series_code = 567 AND year = 1990 AND value > 0
QUALIFY row_number() OVER (ORDER BY country DESC, country_code DESC) > 15"""
