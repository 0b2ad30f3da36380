"""Build the continuous calendar for the date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    make_date,
    when,
)

from tallystar.functions.dates import date_key, date_parts, easter_sunday
from tallystar.functions.names import ColumnOrName, column, alias_expressions
from tallystar.sources.literals import build_date_spine

# Date range of the shop's calendar. Purchases outside this range are excluded from sales.
FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2019, 12, 31)

# Brazil's fixed-date national holidays, as (month, day, first year observed).
FIXED_HOLIDAYS = (
    (1, 1, 0),
    (4, 21, 0),
    (5, 1, 0),
    (9, 7, 0),
    (10, 12, 1980),
    (11, 2, 0),
    (11, 15, 0),
    (11, 20, 2024),
    (12, 25, 0),
)


def in_calendar(
    date_column: ColumnOrName, start: date = FIRST_DAY, end: date = LAST_DAY
) -> Column:
    """Check whether a date is within the inclusive range, by default the shop's calendar. Returns false for null."""
    return column(date_column).isNotNull() & column(date_column).between(start, end)


def national_holidays(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Return the fixed-date holidays and Good Friday for the given years in a ``holiday`` column."""
    year = col("id").cast("int")
    fixed_dates = [
        when(year >= since, make_date(year, lit(month), lit(day)))
        for month, day, since in FIXED_HOLIDAYS
    ]
    holidays = array_compact(array(*fixed_dates, date_sub(easter_sunday(year), 2)))
    return spark.range(first_year, last_year + 1, numPartitions=1).select(
        explode(holidays).alias("holiday")
    )


def flag_holidays(df: DataFrame, date_column: str, holidays: DataFrame) -> DataFrame:
    """Add an ``is_holiday`` flag (1 or 0). ``holidays`` must have a single column and may contain duplicates."""
    joined = df.join(
        holidays.toDF(date_column).distinct().withColumn("is_holiday", lit(1)),
        date_column,
        "left",
    )
    return joined.select(
        *df.columns, coalesce("is_holiday", lit(0)).alias("is_holiday")
    )


def build_calendar(
    spark: SparkSession,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Build one row per day with its date key and attributes. ``holidays`` defaults to the national holidays."""
    dates = build_date_spine(spark, start, end).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        *alias_expressions(**date_parts("full_date"))
    )
    if holidays is None:
        holidays = national_holidays(spark, start.year, end.year)
    return flag_holidays(dates, "full_date", holidays)
