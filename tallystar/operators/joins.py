"""Join operators for loads and studies, with skew handling for hot keys. Null keys never match."""

from collections.abc import Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from tallystar.functions.names import ColumnOrName, Names, column, columns
from tallystar.operators.filters import filter_isin, filter_nulls
from tallystar.operators.ordering import dedup_keep_first
from tallystar.operators.reshape import pivot_values
from tallystar.operators.skew import HotKeys, hot_key_shares, lookup_join


def enrich_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    order_by: Names,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Left join the first lookup row for each key. Rows of ``df`` are never dropped or duplicated."""
    deduplicated = dedup_keep_first(filter_nulls(lookup, right_on), right_on, order_by)
    attributes = deduplicated.drop(*columns(order_by)).withColumnRenamed(
        right_on, left_on
    )
    return lookup_join(df, attributes, left_on, "left", origin=origin)


def join_translations(
    df: DataFrame, translations: DataFrame, on: str, origin: DataFrame | None = None
) -> DataFrame:
    """Add each term's translation, or null if it has none. If it has several, use the one that sorts first."""
    return enrich_from_lookup(df, translations, on, on, (), origin)


def lookup_keys(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    spread_by: Names | None = None,
    origin: DataFrame | None = None,
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Join the fact table to each dimension in turn on its natural key.

    Unmatched facts are dropped or, with ``how="left"``, kept with null dimension columns. Unless ``hot`` is given,
    hot keys for all joins are detected from a single sample of the facts, or of their ``origin``.
    """
    origin = fact if origin is None else origin
    get_all_hot_keys = cache(
        lambda: hot or dict(zip(dimensions, hot_key_shares(origin, *dimensions)))
    )

    def get_hot_keys(key: str) -> HotKeys:
        return get_all_hot_keys()[key]

    for key, dimension in dimensions.items():
        fact = lookup_join(
            fact,
            dimension,
            key,
            how,
            spread_by=spread_by,
            origin=origin,
            find_hot=partial(get_hot_keys, key),
        )
    return fact


def semi_join(
    df: DataFrame, other: DataFrame, on: Names, origin: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose join key, single or composite, exists in ``other``."""
    return lookup_join(
        df, other.select(*columns(on)).distinct(), on, "left_semi", origin=origin
    )


def anti_join(
    df: DataFrame, other: DataFrame, on: Names, origin: DataFrame | None = None
) -> DataFrame:
    """Keep rows whose join key, single or composite, is not in ``other``. Rows with null keys are always kept."""
    return lookup_join(
        df, other.select(*columns(on)).distinct(), on, "left_anti", origin=origin
    )


def full_outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two tables with one row per key, keeping unmatched rows from both sides."""
    return left.join(right, key, "full")


def pair_series(
    df: DataFrame, keys: Names, series: str, value: str, x: object, y: object
) -> DataFrame:
    """Pivot two series of a long-format table into ``x`` and ``y`` columns. Keys missing either are dropped."""
    pivoted = pivot_values(
        filter_isin(df, series, [x, y]), keys, series, value, {x: "x", y: "y"}
    )
    return filter_nulls(pivoted, ["x", "y"])


def is_valid_on(as_of_date: ColumnOrName) -> Column:
    """Check whether a version is valid on a date. Both bounds are inclusive, and a null ``end_date`` is open-ended."""
    as_of_date = column(as_of_date)
    end_date = col("end_date")
    return (col("start_date") <= as_of_date) & (
        end_date.isNull() | (as_of_date <= end_date)
    )


def get_versions_as_of(versions: DataFrame, *days: date) -> DataFrame:
    """Return the versions valid on each given date, adding that date as ``as_of_date``."""
    exploded = versions.select(explode(array(*map(lit, days))).alias("as_of_date"), "*")
    return exploded.filter(is_valid_on("as_of_date"))


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    date_col: str,
    *,
    spread_by: Names | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Left join each row to the version of its key that was valid on the row's ``date_col``.

    Set ``balanced`` to skip hot key detection when the join key is known not to be skewed.
    """
    find_hot = dict if balanced else None
    return lookup_join(
        df,
        versions,
        on,
        "left",
        where=is_valid_on(date_col),
        spread_by=spread_by,
        find_hot=find_hot,
    )
