"""Clean the sparse, wide export and unpivot it into a long table of country, series, year and value."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallystar.functions.numbers import figure
from tallystar.functions.text import parse_number
from tallystar.operators.cleaning import (
    blank_to_null,
    column_gaps,
    drop_empty_columns,
    impute_group_median,
)
from tallystar.operators.filters import filter_isin, filter_nulls
from tallystar.operators.reshape import melt
from tallystar.plans.reporting import report_summary
from tallystar.scratch import materialize
from tallystar.session import run_in_parallel
from tallystar.sources.csv import scan_csv
from tallystar.sources.parquet import publish
from tallystar.sources.raw import Source

log = logging.getLogger(__name__)

# Series codes: CO2 emissions, share of land under forest, share of area protected.
CO2, FOREST, PROTECTED = 749, 567, 616
EXPORTED_YEARS = range(1990, 2016)
# Later years are too sparse to be useful.
YEARS = range(1990, 2012)
YEAR_COLUMN_PATTERN = r"y[0-9]{4}"
# The medians and the result both use the parsed values. Up to this many years, reparsing is cheaper than materializing.
_FEW_YEARS_THRESHOLD = 3

_ID_SCHEMA = {
    "country_code": "bigint",
    "country": "string",
    "series_code": "int",
    "mdg": "string",
    "series": "string",
}
_CSV_HEADERS = {
    "CountryCode": "country_code",
    "SeriesCode": "series_code",
    **{str(year): f"y{year}" for year in EXPORTED_YEARS},
}

PANEL = Source(
    "indicator_panel",
    {
        **_ID_SCHEMA,
        **{f"y{year}": "string" for year in EXPORTED_YEARS},
        "footnotes": "string",
        "source_note": "string",
    },
    partial(scan_csv, aliases=_CSV_HEADERS),
)


def _parse_panel(raw_df: DataFrame) -> DataFrame:
    """Parse each of ``YEARS`` to a number or null and deduplicate by country and series (duplicates are identical)."""
    existing_columns = set(raw_df.columns)
    year_columns = [
        (
            parse_number(f"y{year}") if f"y{year}" in existing_columns else figure(None)
        ).alias(str(year))
        for year in YEARS
    ]
    return raw_df.select(*_ID_SCHEMA, *year_columns).dropDuplicates(list(_ID_SCHEMA))


def _unpivot_years(wide_df: DataFrame, years: Sequence[int]) -> DataFrame:
    long_df = melt(wide_df, list(_ID_SCHEMA), [str(year) for year in years], "year")
    return long_df.withColumn("year", col("year").cast("int"))


def get_reported_values(raw_df: DataFrame) -> DataFrame:
    """Return one row per country, series and year with a parseable ``value``, without imputation or range checks."""
    return filter_nulls(_unpivot_years(_parse_panel(raw_df), YEARS), "value")


def clean_panel(
    raw_df: DataFrame, series: Sequence[int] | None = None, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return one row per country, series and year, with ``value`` and an ``imputed`` flag.

    Blank or unparseable values are imputed with the series median over all countries and all of ``YEARS``. Negative
    CO2 values are invalid: they are included in the median as reported, then dropped. Filtering by ``series``
    or ``years`` only reduces computation and does not change any value.
    """
    return _filter_valid_values(_impute_panel(raw_df, series, years))


def _impute_panel(
    raw_df: DataFrame, series: Sequence[int] | None, years: Sequence[int]
) -> DataFrame:
    wide_df = _parse_panel(
        raw_df if series is None else filter_isin(raw_df, "series_code", series)
    )
    if len(years) > _FEW_YEARS_THRESHOLD:
        wide_df = materialize(wide_df)
    return impute_group_median(
        _unpivot_years(wide_df, years),
        "value",
        "series_code",
        learn_from=_unpivot_years(wide_df, YEARS),
    )


def _filter_valid_values(imputed_df: DataFrame) -> DataFrame:
    return filter_nulls(imputed_df, "value").filter(
        (col("series_code") != CO2) | (col("value") >= 0)
    )


def publish_panel(raw_df: DataFrame, output: str) -> DataFrame:
    """Write the cleaned long table as ``indicators`` and return the published DataFrame.

    Also write ``column_gaps``, the missing counts used to drop empty columns, and ``unfilled_cells``, the null count
    of each series with no values to compute a median from. Rows that remain null are excluded from ``indicators``.
    """
    missing_counts_df = report_summary(
        column_gaps(blank_to_null(raw_df.drop(*_ID_SCHEMA))), output, "column_gaps"
    )
    imputed_df = _impute_panel(
        drop_empty_columns(raw_df, missing_counts_df), None, YEARS
    )
    unfilled_counts_df = (
        filter_nulls(imputed_df, "value", keep_null=True)
        .groupBy("series_code")
        .agg(count("*").alias("cells"))
    )
    tables = {
        "indicators": _filter_valid_values(imputed_df),
        "unfilled_cells": unfilled_counts_df,
    }
    write_tasks = [
        partial(publish, df, f"{output}/{name}") for name, df in tables.items()
    ]
    published_df, unfilled_counts_df = run_in_parallel(raw_df.sparkSession, write_tasks)
    if total_unfilled := unfilled_counts_df.agg(F.sum("cells")).first()[0]:
        log.warning(
            "%d cells are still missing after filling and were left out; see %s/unfilled_cells",
            total_unfilled,
            output,
        )
    return published_df
