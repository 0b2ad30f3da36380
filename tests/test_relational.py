"""Tests for projections, filters, ordering, reshaping and joins."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, spark_partition_id, when

from tallystar.operators import joins
from tallystar.operators.columns import (
    cast_columns,
    clean_headers,
    drop_columns,
    rename_columns,
    select_columns,
)
from tallystar.operators.filters import (
    filter_compare,
    filter_isin,
    filter_nulls,
    add_binary_label,
)
from tallystar.operators.ordering import (
    dedup_keep_first,
    drop_last_rows,
    head_rows,
    sort_rows,
    tail_rows,
    top_k,
)
from tallystar.operators.reshape import melt, pivot_counts, pivot_values
from tallystar.operators.sequence import (
    add_row_numbers,
    add_running_totals,
    add_lag_column,
)
from tallystar.operators.skew import can_broadcast, hot_key_shares, lookup_join
from tests.comparison import assert_rows_equal


def test_select_drop_and_rename_columns(table):
    df = table("a int, b int, `1990` int, `note.` int", (1, 2, 3, 4))
    assert select_columns(df, "note.", first_n=1, pattern=r"\d+").columns == [
        "a",
        "note.",
        "1990",
    ]
    assert drop_columns(df, ["note.", "a"]).columns == ["b", "1990"]
    assert rename_columns(df, {"a": "b", "b": "a"}).first().a == 2
    with pytest.raises(ValueError, match="no such columns"):
        drop_columns(df, "c")


def test_clean_headers_rejects_name_collisions(table):
    assert clean_headers(table("`Q [I am.]` int"), ["Q [", "]"]).columns == ["I am."]
    with pytest.raises(ValueError, match="collide"):
        clean_headers(table("`Q [x]` int, X int"), ["Q [", "]"])


def test_casts_round_half_up_and_fail_on_overflow_unless_lenient(table):
    df = table("x double", 1.005, -1.005, 99.995, float("nan"))
    lenient_df = cast_columns(df, {"x": "decimal(4,2)"}, lenient=True)
    assert [row.x for row in lenient_df.collect()] == [
        Decimal("1.01"),
        Decimal("-1.01"),
        None,
        None,
    ]
    with pytest.raises(PySparkException):
        cast_columns(df, {"x": "decimal(4,2)"}).collect()


def test_filter_null_handling(table):
    df = table("x int", 1, 2, None)
    assert_rows_equal(filter_compare(df, ("x", "!=", 1)), [(2,), (None,)])
    assert_rows_equal(filter_compare(df, ("x", ">=", 1), ("x", "<", 2)), [(1,)])
    assert_rows_equal(filter_isin(df, "x", [2, 3]), [(2,)])
    assert_rows_equal(filter_nulls(df, "x", keep_null=True), [(None,)])
    assert_rows_equal(
        add_binary_label(df, "y", col("x") > 1, "yes", "no"),
        [(1, "no"), (2, "yes"), (None, "no")],
    )


def test_dedup_keeps_entire_first_row_per_key(table):
    df = table(
        "k string, at int, v string",
        ("a", 2, "late"),
        ("a", 1, None),
        (None, 4, "y"),
        (None, 3, "x"),
    )
    assert_rows_equal(
        dedup_keep_first(df, "k", "at", copies=count("*")),
        [("a", 1, None, 2), (None, 3, "x", 2)],
    )


def test_head_tail_and_drop_last_rows(table):
    df = table("x int", 3, 1, 4, 2)
    assert head_rows(df, 2, "x").collect() == [(1,), (2,)]
    assert tail_rows(df, 2, "x").collect() == [(3,), (4,)]
    for n in (0, 1, 4, 9):
        assert_rows_equal(drop_last_rows(df, n, "x"), [(x,) for x in range(1, 5 - n)])


def test_nulls_rank_last_and_ties_break_by_lowest_key(table):
    df = table("k string, v int", ("b", 5), ("a", 5), ("c", None), ("d", 1))
    assert_rows_equal(top_k(df, "v", 2, ties="k"), [("a", 5, 1), ("b", 5, 2)])
    assert_rows_equal(
        top_k(df, "v", 2, ties="k", ascending=True), [("d", 1, 1), ("a", 5, 2)]
    )
    assert [row.k for row in sort_rows(df, {"v": True, "k": False}).collect()] == [
        "d",
        "b",
        "a",
        "c",
    ]


def test_row_numbers_running_totals_and_lag_span_partitions(table):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + [None, "a", "z"]), position, rng.randrange(9))
        for position in range(300)
    ]
    unordered_df = table("g string, at int, w int", *rng.sample(rows, len(rows)))
    assert_rows_equal(
        add_row_numbers(unordered_df, "at", "n", start=10),
        [(*row, row[1] + 10) for row in rows],
    )
    lag_values = [None, *[w for _, _, w in rows]]
    assert_rows_equal(
        add_lag_column(unordered_df, "w", "at", "p"),
        [(*row, p) for row, p in zip(rows, lag_values)],
    )

    def sum_weights_before(group, end):
        return sum(w for g, position, w in rows if g == group and position < end)

    expected = [
        (g, position, w, sum_weights_before(g, position), sum_weights_before(g, 300))
        for g, position, w in rows
    ]
    assert_rows_equal(add_running_totals(unordered_df, "w", "at", "g"), expected)


def test_melt_and_pivot_round_trip(table):
    wide_df = table(
        "k int, `1990` double, `1991` double", (1, 0.5, None), (None, 2.0, 3.0)
    )
    long_df = melt(wide_df, "k", ["1990", "1991"], "year")
    assert long_df.count() == 4
    assert_rows_equal(
        pivot_values(long_df, "k", "year", "value", {"1990": "1990", "1991": "1991"}),
        wide_df.collect(),
    )
    with pytest.raises(PySparkException, match="more than one value"):
        pivot_values(
            long_df.union(long_df), "k", "year", "value", {"1990": "1990"}
        ).count()


def test_pivot_counts_fills_missing_combinations_with_zero(table):
    df = table("r string, c string", ("x", "a"), ("x", None), ("x", "A"))
    counts_df = pivot_counts(df, "r", ["x", "y"], "c", {"a": "a", "b": "b"}, "rest")
    assert_rows_equal(counts_df, [("x", 1, 0, 2), ("y", 0, 0, 0)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(table, how):
    fact_df = table(
        "k int, id int", *[([7, None, id % 20][id % 3], id) for id in range(240)]
    )
    lookup_df = table(
        "k bigint, v string",
        (7, "hot"),
        (7, "twice"),
        (3, "cold"),
        (None, "never"),
        (2**40, "far"),
    )
    assert_rows_equal(
        lookup_join(fact_df, lookup_df, "k", how),
        fact_df.join(lookup_df, "k", how).collect(),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spread):
    fact_df = spread.range(9000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k"), "id"
    )
    joined_df = lookup_join(fact_df, spread.range(9000).toDF("k"), "k")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 4
    assert max(partition_sizes.values()) < 9000 * 0.35


def test_hot_key_detection_samples_once_for_all_join_keys(spread, monkeypatch):
    fact_df = spread.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS a", "id AS b", "id % 2 AS c"
    )
    assert [len(shares) for shares in hot_key_shares(fact_df, "a", "b", "c")] == [
        1,
        0,
        2,
    ]
    monkeypatch.setattr(joins, "hot_key_shares", Mock(wraps=hot_key_shares))
    assert (
        joins.lookup_keys(
            fact_df, {key: spread.range(9000).toDF(key) for key in "abc"}
        ).count()
        == 9000
    )
    assert joins.hot_key_shares.call_count == 1


def test_can_broadcast_requires_known_size_within_threshold(spark, spread):
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(spark.range(10**9).groupBy(col("id") % 7).count())
    assert not can_broadcast(spread.range(1000))


def test_enrichment_and_translation_joins_do_not_drop_or_duplicate_rows(table):
    df = table("zip string", "01", "1", None)
    lookup_df = table(
        "at int, code string, city string",
        (2, "01", "later"),
        (1, "01", "first"),
        (3, None, "none"),
    )
    assert_rows_equal(
        joins.enrich_from_lookup(df, lookup_df, "zip", "code", "at"),
        [("01", "first"), ("1", None), (None, None)],
    )
    translations_df = table("zip string, word string", ("1", "one"), ("1", "uno"))
    assert_rows_equal(
        joins.join_translations(df, translations_df, "zip"),
        [("01", None), ("1", "one"), (None, None)],
    )


def test_null_join_keys_never_match(table):
    left_df = table("a int, b int", (1, 1), (1, 2), (None, 1))
    right_df = table("a int, b int", (1, 1), (1, 1), (None, 1))
    assert_rows_equal(joins.semi_join(left_df, right_df, ["a", "b"]), [(1, 1)])
    assert_rows_equal(
        joins.anti_join(left_df, right_df, ["a", "b"]), [(1, 2), (None, 1)]
    )
    input_dfs = table("k int, x int", (1, 1), (None, 2)), table(
        "k int, y int", (1, 3), (None, 4)
    )
    joined_df = joins.full_outer_join(*input_dfs, "k")
    assert_rows_equal(joined_df, [(1, 1, 3), (None, 2, None), (None, None, 4)])


def test_series_are_paired_by_key(table):
    long_df = table(
        "k int, s string, v double",
        (2, "b", 4.0),
        (1, "a", 1.0),
        (2, "a", 3.0),
        (3, "b", 9.0),
        (2, "c", 0.0),
    )
    assert_rows_equal(
        joins.pair_series(long_df, "k", "s", "v", "a", "b"), [(2, 3.0, 4.0)]
    )


def test_as_of_lookups_treat_start_and_end_dates_as_inclusive(table):
    days = [date(2020, 6, day) for day in (1, 2, 3, 4)]
    schema = "k int, v string, start_date date, end_date date"
    versions_df = table(schema, (1, "old", *days[1:3]), (1, "new", days[3], None))
    assert_rows_equal(
        joins.get_versions_as_of(versions_df, *days).select("as_of_date", "v"),
        list(zip(days[1:], ["old", "old", "new"])),
    )
    joined_df = joins.as_of_join(
        table("k int, day date", *[(1, day) for day in days]), versions_df, "k", "day"
    )
    assert_rows_equal(
        joined_df.select("day", "v"), list(zip(days, [None, "old", "old", "new"]))
    )
