"""Tests that streaming results match batch results, even when a query fails between any two commits."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar.plans.access import sql as access_sql
from tallystar.plans.access.codebook import INTERVIEWS
from tallystar.plans.credit.applications import APPLICATIONS, clean_applications
from tallystar.plans.credit.model import ApprovalModel, train_and_save
from tallystar.plans.warehouse.schema import CUSTOMER_HISTORY
from tallystar.plans.warehouse.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, REVIEWS, Shop
from tallystar.plans.warehouse.sql import SHOP_CTES
from tallystar.sources.tables import ParquetTable
from tallystar.streaming import applications, interviews
from tallystar.streaming import shop as streams
from tallystar.streaming.feed import StreamContext
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.made_up import write_table


@pytest.fixture
def folder(awkward):
    return awkward


@pytest.fixture
def feed(spark, tmp_path):
    return StreamContext(spark, f"{tmp_path}/inbox", f"{tmp_path}/tables")


@pytest.fixture
def stream(feed, folder, monkeypatch):
    """Return a runner that streams sources in two batches, failing and restarting after each commit of the second."""
    original_commit = ParquetTable._commit

    def commit_and_fail(table, *args):
        original_commit(table, *args)
        raise RuntimeError("made-up failure")

    def write_batch(source, first):
        rows = pq.read_table(f"{folder}/{source.name}.parquet").to_pylist()
        first_batch_mask = [
            row["extract_date"].year == 2017 if "extract_date" in row else n < 99
            for n, row in enumerate(rows)
        ]
        batch_rows = [
            row
            for row, in_first_batch in zip(rows, first_batch_mask)
            if in_first_batch == first
        ]
        write_table(Path(feed.inbox, source.name, f"first-{first}"), source, batch_rows)

    def run(start_query, *sources):
        for source in sources:
            write_batch(source, first=True)
        start_query(feed).awaitTermination()
        for source in sources:
            write_batch(source, first=False)
        monkeypatch.setattr(ParquetTable, "_commit", commit_and_fail)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            start_query(feed).awaitTermination()
        for _ in range(5):
            with suppress(StreamingQueryException):
                start_query(feed).awaitTermination()
                return feed.store
        raise AssertionError("the stream never got through its batch")

    return run


def test_orders(stream, folder):
    stored_df = stream(streams.follow_orders, ORDERS).table(streams.NEW_ORDERS).read()
    columns = (
        "order_id, order_status, order_purchase_timestamp, extract_date AS first_seen"
    )
    assert_matches_sql(stored_df, folder, f"{SHOP_CTES} SELECT {columns} FROM orders")


def test_addresses(stream, folder):
    stored_df = (
        stream(streams.follow_addresses, CUSTOMERS).table(CUSTOMER_HISTORY).read()
    )
    assert_matches_sql(
        stored_df.drop("customer_key"), folder, f"{SHOP_CTES} SELECT * FROM versions"
    )


def test_sales_items_stay_pending_until_order_arrives(spark, stream, folder):
    store = stream(
        partial(streams.follow_sales, shop=Shop.open(spark, folder)),
        ORDER_ITEMS,
        ORDERS,
    )
    sales_sql = f"{SHOP_CTES} SELECT {', '.join(streams.SALES.schema)} FROM sales"
    assert_matches_sql(store.table(streams.SALES).read(), folder, sales_sql)
    pending_sql = f"{SHOP_CTES} SELECT {', '.join(streams.PENDING_ITEMS.schema)} FROM items ANTI JOIN orders USING (order_id)"
    assert_matches_sql(store.table(streams.PENDING_ITEMS).read(), folder, pending_sql)


def test_daily_sales(spark, stream, folder):
    store = stream(
        partial(streams.follow_daily_sales, shop=Shop.open(spark, folder)), ORDER_ITEMS
    )
    columns = "sale_date, count(*) AS items, coalesce(sum(payment), 0)::DECIMAL(20,2) AS revenue"
    stored_df = store.table(streams.DAILY_SALES).read()
    assert_matches_sql(
        stored_df, folder, f"{SHOP_CTES} SELECT {columns} FROM sales GROUP BY 1"
    )


def test_ratings(spark, stream, folder):
    store = stream(
        partial(streams.follow_ratings, shop=Shop.open(spark, folder)), REVIEWS
    )
    columns = "order_id, count(*) AS reviews, avg(review_score) AS avg_rating, max(review_creation_date) last_review_at"
    stored_df = store.table(streams.ORDER_RATINGS).read().drop("scored", "points")
    assert_matches_sql(
        stored_df,
        folder,
        f"{SHOP_CTES} SELECT {columns} FROM loaded_reviews GROUP BY 1",
    )


def test_daily_sales_respect_custom_date_range(spark, stream, folder):
    date_range = {"start": date(2019, 1, 1), "end": date(2020, 12, 31)}
    store = stream(
        partial(
            streams.follow_daily_sales, shop=Shop.open(spark, folder), **date_range
        ),
        ORDER_ITEMS,
    )
    counts_sql = "SELECT sale_date, count(*) items FROM arrivals WHERE last_step >= 5 AND year(sale_date) IN (2019, 2020)"
    assert_matches_sql(
        store.table(streams.DAILY_SALES).read().drop("revenue"),
        folder,
        f"{SHOP_CTES} {counts_sql} GROUP BY 1",
    )


def test_long_running_stream_avoids_history_scans_and_bounds_file_count(
    feed, tmp_path, monkeypatch
):
    query = streams.follow_orders(replace(feed, interval="50 milliseconds"))
    with monkeypatch.context() as patch:
        patch.setattr(
            ParquetTable,
            "read",
            Mock(side_effect=AssertionError("a batch read the stored orders")),
        )
        for day_offset in range(24):
            extract_date = date(2018, 1, 1) + timedelta(days=day_offset)
            rows = [
                {"line_no": n, "extract_date": extract_date, "order_id": f"o{n}"}
                for n in (0, day_offset + 1)
            ]
            write_table(tmp_path / "outbox", ORDERS, rows)
            (tmp_path / "outbox").rename(
                Path(feed.inbox, ORDERS.name, str(extract_date))
            )
            query.processAllAvailable()
    query.stop()
    (state,) = [progress for progress in query.recentProgress if progress.numInputRows][
        -1
    ].stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (25, 1)
    stored_df = feed.store.table(streams.NEW_ORDERS).read()
    assert stored_df.count() == 25
    assert len(stored_df.inputFiles()) <= 20


def test_interviews(stream, folder):
    summary_df = interviews.summarize_validation(
        stream(interviews.follow_interviews, INTERVIEWS)
    )
    columns = "if(breaches = 0, 'accepted', 'quarantine') AS destination, breaches, count(*) AS interviews"
    assert_matches_sql(
        summary_df,
        folder,
        f"{access_sql.INTERVIEWS_CTE} SELECT {columns} FROM checked GROUP BY ALL",
    )


def test_applications(spark, stream, folder, tmp_path):
    raw_df = APPLICATIONS.read(spark, folder)
    model_dir = f"{tmp_path}/model"
    train_and_save(raw_df, model_dir)
    store = stream(
        partial(applications.follow_applications, model_folder=model_dir), APPLICATIONS
    )
    expected_df = (
        ApprovalModel.load(spark, model_dir)
        .score(clean_applications(raw_df))
        .select(*applications.DECISIONS.schema)
    )
    assert_rows_equal(store.table(applications.DECISIONS).read(), expected_df.collect())
