"""Date expressions that are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    next_day,
    pmod,
    quarter,
    replace,
)

from tallystar.functions.names import ColumnOrName, column


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date, ``timestamp_ntz`` or ISO string to a ``yyyyMMdd`` date key."""
    return replace(column(date_col).try_cast("date").cast("string"), lit("-"), lit(""))


def date_parts(date_col: ColumnOrName) -> dict[str, Column]:
    """Return a date's calendar attributes, keyed by column name. Weekdays run from 1 (Monday) to 7 (Sunday)."""
    date_col = column(date_col)
    weekday = F.weekday(date_col) + 1
    midnight = date_col.cast("timestamp_ntz")
    return {
        "day_of_week": weekday,
        "day_of_week_name": date_format(midnight, "EEEE"),
        "day_of_month": dayofmonth(date_col),
        "month": month(date_col),
        "month_name": date_format(midnight, "MMMM"),
        "quarter": quarter(date_col),
        "fiscal_year": F.year(date_col),
        "is_weekend": (weekday >= 6).cast("int"),
    }


def easter_sunday(year: ColumnOrName) -> Column:
    """Compute Gregorian Easter Sunday for a year using Lichtenberg's (1997) form of Gauss's algorithm."""
    year = column(year)
    century = floor(year / 100)
    metonic_year = year % 19
    skipped_leap_days = floor((3 * century + 3) / 4)
    moon_age = pmod(
        19 * metonic_year + 15 + skipped_leap_days - floor((8 * century + 13) / 25), 30
    )
    days_to_full_moon = moon_age - floor((moon_age + floor(metonic_year / 11)) / 29)
    full_moon = date_add(
        make_date(year, lit(3), lit(21)), days_to_full_moon.cast("int")
    )
    return next_day(full_moon, "Sunday")


def is_since_days_ago(key: ColumnOrName, days: int, as_of: date) -> Column:
    """Check whether a date key is on or after ``as_of`` minus ``days``. Supports predicate pushdown."""
    return column(key) >= f"{as_of - timedelta(days=days):%Y%m%d}"
