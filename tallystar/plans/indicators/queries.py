"""Indicator jobs that take a Spark session and the raw data folder. Imputed values are treated as reported values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallystar.functions.names import stack_rows
from tallystar.operators.cleaning import blank_to_null, log_finite
from tallystar.operators.correlation import pearson_test, spearman_test
from tallystar.operators.filters import filter_compare, filter_isin
from tallystar.operators.histograms import histogram
from tallystar.operators.joins import pair_series
from tallystar.operators.ordering import drop_last_rows, top_k
from tallystar.operators.profile import (
    describe_centre_and_range,
    describe_dispersion,
    null_counts,
    null_counts_by_group,
    aggregate_by_period,
    merge_summaries,
    describe_numeric_approx,
)
from tallystar.operators.reshape import pivot_values
from tallystar.operators.trends import fit_trend_line
from tallystar.plans.indicators.panel import (
    CO2,
    FOREST,
    PANEL,
    PROTECTED,
    YEAR_COLUMN_PATTERN,
    YEARS,
    clean_panel,
    publish_panel,
    get_reported_values,
)
from tallystar.scratch import materialize, new_scratch_path

LARGE_EMITTERS = (
    "Belmarra",
    "Dravenia",
    "Kestovar",
    "Lunareth",
    "Orvantia",
    "Tirquand",
)
# Top-k limit for each (series, year) ranking.
RANKINGS = {(CO2, 1990): 5, (CO2, 2011): 5, (FOREST, 1990): 3}


def indicator_panel_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the export and publish it in long format, by default to a scratch folder."""
    return publish_panel(
        PANEL.read(spark, folder), output or new_scratch_path(spark, "indicators")
    )


def indicator_missing_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and blank or null values in the raw export, per country and per series."""
    return null_counts_by_group(
        PANEL.read(spark, folder), ["country", "series"], blank_is_missing=True
    )


def indicator_missing_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count blank or null values per year column of the raw export to show which years have enough data."""
    return null_counts(blank_to_null(PANEL.read(spark, folder)), YEAR_COLUMN_PATTERN)


def indicator_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute central tendency, range, dispersion and standard error per series and year."""
    panel = clean_panel(PANEL.read(spark, folder))
    group_cols = ["series_code", "year"]
    summaries = describe_centre_and_range(
        panel, "value", group_cols
    ), describe_dispersion(panel, "value", group_cols)
    summary = merge_summaries(*summaries, by=[*group_cols, "column_name"])
    return summary.select(
        *group_cols, "n", "mean", "median", "min", "max", "iqr", "std", "sem"
    )


def approx_indicator_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' exact count and range and approximate quartiles over all reported (non-imputed) values."""
    return describe_numeric_approx(
        get_reported_values(PANEL.read(spark, folder)), "value", "series_code"
    ).drop("column_name")


def indicator_histograms(
    spark: SparkSession, folder: str, year: int = 1990
) -> DataFrame:
    """Build ten-bin histograms for one year: raw scale for all three series, log scale for the two share series."""
    cleaned = clean_panel(PANEL.read(spark, folder), [CO2, FOREST, PROTECTED], [year])
    values = materialize(cleaned.select("series_code", "value"))
    log_values = log_finite(filter_compare(values, ("series_code", "!=", CO2)), "value")
    scaled = values.withColumn("scale", lit("raw")).union(
        log_values.withColumn("scale", lit("log"))
    )
    bins = histogram(scaled, "value", by=["series_code", "scale"]).withColumnRenamed(
        "count", "countries"
    )
    return bins.select(
        "series_code",
        "scale",
        col("bin").cast("int"),
        "lower_edge",
        "upper_edge",
        "countries",
    )


def indicator_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top and bottom countries by CO2 emissions in 1990 and 2011, and by forest share in 1990."""
    series, years = (sorted(set(key_values)) for key_values in zip(*RANKINGS))
    rank_limit = coalesce(
        *[
            when((col("series_code") == code) & (col("year") == year), k)
            for (code, year), k in RANKINGS.items()
        ]
    )
    directions = stack_rows(
        ["direction", "merit"], [("highest", col("value")), ("lowest", -col("value"))]
    )
    candidates = (
        clean_panel(PANEL.read(spark, folder), series, years)
        .filter(rank_limit.isNotNull())
        .select("*", directions)
    )
    group_cols = ["series_code", "year", "direction"]
    ranked = top_k(
        candidates, "merit", max(RANKINGS.values()), ties="country_code", by=group_cols
    )
    return ranked.filter(col("rank") <= rank_limit).select(
        *group_cols, "rank", "country_code", "country", "value"
    )


def emissions_by_year_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the cleaned CO2 values to one row per country and one column per year."""
    emissions = clean_panel(PANEL.read(spark, folder), [CO2])
    return pivot_values(
        emissions,
        ["country_code", "country"],
        "year",
        "value",
        {year: f"y{year}" for year in YEARS},
    )


def emission_trends(
    spark: SparkSession, folder: str, countries: Sequence[str] = LARGE_EMITTERS
) -> DataFrame:
    """Return the yearly CO2 time series for the given countries, for plotting as a line chart."""
    emissions = filter_isin(
        clean_panel(PANEL.read(spark, folder), [CO2]), "country", countries
    )
    return aggregate_by_period(emissions, "country", "year", "value")


def protected_area_extremes(
    spark: SparkSession, folder: str, year: int = 2000, at_least: float = 30
) -> DataFrame:
    """Return countries with a protected-area share of ``at_least`` or more, joined to their forest share."""
    shares = clean_panel(PANEL.read(spark, folder), [FOREST, PROTECTED], [year])
    protected = filter_compare(
        shares, ("series_code", "=", PROTECTED), ("value", ">=", at_least)
    )
    forest = filter_compare(shares, ("series_code", "=", FOREST)).selectExpr(
        "country_code", "value AS forest_share"
    )
    return protected.selectExpr(
        "country_code", "country", "value AS protected_share"
    ).join(forest, "country_code", "left")


def _pair_forest_and_protected_shares(shares: DataFrame) -> DataFrame:
    return pair_series(
        shares, "country_code", "series_code", "value", x=FOREST, y=PROTECTED
    )


def forest_protection_trend(
    spark: SparkSession, folder: str, year: int = 2000
) -> DataFrame:
    """Fit the regression line of protected share on forest share, with its 95% confidence band."""
    shares = clean_panel(PANEL.read(spark, folder), [FOREST, PROTECTED], [year])
    return fit_trend_line(_pair_forest_and_protected_shares(shares), "y", "x")


def forest_protection_study(
    spark: SparkSession, folder: str, year: int = 1990
) -> DataFrame:
    """Run Pearson and Spearman correlation tests on countries' log-transformed forest and protected shares."""
    log_shares = log_finite(
        clean_panel(PANEL.read(spark, folder), [FOREST, PROTECTED], [year]), "value"
    )
    pairs = materialize(_pair_forest_and_protected_shares(log_shares))
    pearson = (
        pearson_test(pairs, "x", ["y"])
        .drop("feature")
        .select(lit("pearson").alias("method"), "*")
    )
    spearman = spearman_test(pairs, "x", "y", key="country_code").select(
        lit("spearman").alias("method"), "*"
    )
    return pearson.unionByName(spearman).withColumnRenamed("r", "coefficient")


def forest_log_trimmed(
    spark: SparkSession, folder: str, year: int = 1990, trim: int = 15
) -> DataFrame:
    """Log-transform the positive forest shares and drop the last ``trim`` countries in alphabetical order."""
    log_shares = log_finite(
        clean_panel(PANEL.read(spark, folder), [FOREST], [year]), "value"
    )
    series = log_shares.selectExpr("country_code", "country", "value AS log_value")
    return drop_last_rows(series, trim, ["country", "country_code"])
