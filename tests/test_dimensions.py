"""Tests for dimension merges: comparison with a row-by-row reference, and small batches against large tables."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystar.operators.dimensions import (
    assign_surrogate_keys,
    get_new_rows,
    scd1_merge,
    scd2_backfill,
    scd2_merge,
    apply_upsert,
)
from tallystar.operators.skew import lookup_join, prefilter_by_keys
from tallystar.sources.literals import create_inline_table
from tests.comparison import assert_rows_equal, get_physical_plan

HISTORY_SCHEMA = "sk bigint, id int, city string, zip int, start_date date, end_date date, is_current int"
DAY = date(2020, 7, 1)


def _merge_row_by_row(versions, rows):
    for id, city, zip, day in sorted(rows, key=lambda row: (row[3], row[0])):
        current = next(
            (version for version in versions if version[1] == id and version[6]), None
        )
        if current and current[2] == city:
            continue
        if current and current[4] == day:
            current[2:4] = city, zip
            continue
        if current:
            current[5:] = day - timedelta(days=1), 0
        versions.append([len(versions) + 1, id, city, zip, day, None, 1])


def test_scd2_merge_with_overlapping_dates_matches_row_by_row_reference(table):
    rng = random.Random(11)
    target_df = table(HISTORY_SCHEMA)
    expected = []
    for offsets in ([0], [0], [0, 1, 5], [5, 6], [9]):
        days = [DAY + timedelta(days=offset) for offset in offsets]
        rows = [
            (id, rng.choice(["a", "b", None]), rng.randrange(9), day)
            for day in days
            for id in range(25)
        ]
        rows = rng.sample(rows, len(rows) * 2 // 3)
        changes_df = scd2_merge(
            target_df,
            table("id int, city string, zip int, start_date date", *rows),
            "id",
            "sk",
            "city",
        )
        keyed_df, _ = assign_surrogate_keys(
            changes_df, "sk", len(expected), ["start_date", "id"]
        )
        _merge_row_by_row(expected, rows)
        target_df = table(
            HISTORY_SCHEMA, *apply_upsert(target_df, keyed_df, "sk").collect()
        )
        assert_rows_equal(target_df, expected)


def test_surrogate_keys_are_consecutive_and_skip_keyed_or_excluded_rows(table):
    df = table(
        "sk bigint, n int, ok boolean",
        (None, 4, True),
        (2, 3, True),
        (None, 2, None),
        (None, 1, True),
    )
    keyed_df, totals = assign_surrogate_keys(
        df, "sk", 10, "n", where=col("ok"), totals={"top": F.max("n")}
    )
    assert_rows_equal(keyed_df.select("n", "sk"), [(1, 11), (2, None), (3, 2), (4, 12)])
    assert totals == {"assigned": 2, "top": 4}


@pytest.fixture
def large_and_small(spark):
    """Return a target dimension above the session's broadcast threshold and a batch below it."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    validity_exprs = [
        "DATE '2020-01-01' AS start_date",
        "date(NULL) AS end_date",
        "1 AS is_current",
    ]
    target_df = session.range(1000).selectExpr(
        "id + 1 AS sk", "id", "'a' AS city", *validity_exprs
    )
    rows = [(1, "a", DAY), (2, None, DAY), (5000, "c", DAY)]
    return target_df, create_inline_table(
        session, rows, {"id": "bigint", "city": "string", "start_date": "date"}
    )


def test_small_batch_prefilters_large_table_with_broadcast_semi_join(large_and_small):
    target_df, batch_df = large_and_small
    undated_df = batch_df.drop("start_date")
    cases = [
        (get_new_rows(target_df, batch_df, "id", "city").select("id"), [(5000,)]),
        (
            lookup_join(batch_df, target_df.select("id", "sk"), "id", "left").select(
                "sk"
            ),
            [(2,), (3,), (None,)],
        ),
        (
            scd1_merge(target_df, undated_df, "id", "sk").select("sk", "change"),
            [(3, "overwritten"), (None, "inserted")],
        ),
        (
            scd2_merge(target_df, batch_df, "id", "sk", "city").select("id", "sk"),
            [(2, 3), (2, None), (5000, None)],
        ),
    ]
    for result_df, expected in cases:
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(result_df)
        assert_rows_equal(result_df, expected)


def test_scd2_backfill_extends_or_splits_versions_and_preserves_surrogate_keys(table):
    jan, feb, mar = (date(2020, month, 1) for month in (1, 2, 3))
    target_df = table(
        HISTORY_SCHEMA,
        (1, 1, "a", 0, mar, None, 1),
        (2, 2, "a", 0, jan, None, 1),
        (3, 3, "a", 0, jan, None, 1),
    )
    late_rows = [
        (1, "a", 9, feb),
        (2, "b", 9, feb),
        (3, "a", 9, feb),
        (4, None, 9, feb),
    ]
    batch_df = table(
        "id int, city string, zip int, start_date date",
        *late_rows,
        *((id, "a", 0, mar) for id in (1, 2, 3)),
    )
    expected = [
        (1, 1, "a", 9, feb, None, 1, "overwritten"),
        (2, 2, "a", 0, jan, date(2020, 1, 31), 0, "closed"),
        (None, 2, "b", 9, feb, date(2020, 2, 29), 0, "inserted"),
        (None, 2, "a", 0, mar, None, 1, "inserted"),
        (None, 4, None, 9, feb, None, 1, "inserted"),
    ]
    assert_rows_equal(scd2_backfill(target_df, batch_df, "id", "sk", "city"), expected)


def test_prefilter_by_keys_keeps_all_matches_with_few_false_positives(spark):
    target_df = spark.range(5_000_000)
    batch_df = spark.range(0, 5_000_000, 100).selectExpr("int(id) AS id")
    filtered_df = prefilter_by_keys(target_df, batch_df, "id")
    assert filtered_df.filter("id % 100 = 0").count() == 50_000
    assert filtered_df.count() < 51_000
