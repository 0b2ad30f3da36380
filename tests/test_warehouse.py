"""Tests for invariants across loads and for query parity between a stored star schema and its source extracts."""

import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from tallystar.plans.warehouse import dimensions, marts, queries, reports, schema
from tallystar.plans.warehouse import shop as sources
from tallystar.plans.warehouse.calendar import build_calendar
from tallystar.plans.warehouse.shop import Shop
from tallystar.plans.warehouse.star import SourceStarSchema
from tests.comparison import assert_rows_equal
from tests.made_up import write_table

JUNE, JULY = date(2019, 6, 1), date(2019, 7, 1)


@pytest.fixture(scope="module")
def shop(spark, awkward):
    return Shop.open(spark, awkward)


def test_only_recent_order_items_are_deduplicated(spread, awkward):
    report_df = reports.top_cities_recent(
        SourceStarSchema(Shop.open(spread, awkward)), date(2018, 12, 31)
    )
    optimized_plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    below_aggregate = re.split(
        r"Aggregate \[order_id#\d+, order_item_id", optimized_plan
    )[1]
    assert "Join LeftSemi" in below_aggregate.partition("Relation")[0]


@pytest.fixture
def small_shop(spark, tmp_path):
    """Build a shop with one two-item order. The second product arrives a month late, along with an address change."""
    item = {
        "order_id": "o",
        "seller_id": "s",
        "price": Decimal(10),
        "freight_value": Decimal(1),
    }
    purchased_at = datetime(2019, 5, 5)
    tables = [
        (
            sources.CUSTOMERS,
            [
                (day, {"customer_id": "c", "customer_city": str(day)})
                for day in (JUNE, JULY)
            ],
        ),
        (sources.SELLERS, [(JUNE, {"seller_id": "s"})]),
        (sources.GEOLOCATION, []),
        (
            sources.PRODUCTS,
            [
                (JUNE, {"product_id": "p1"}),
                (JULY, {"product_id": "p2", "product_category_name": "x"}),
            ],
        ),
        (
            sources.ORDERS,
            [
                (
                    JUNE,
                    {
                        "order_id": "o",
                        "customer_id": "c",
                        "order_purchase_timestamp": purchased_at,
                    },
                )
            ],
        ),
        (
            sources.ORDER_ITEMS,
            [
                (JUNE, {**item, "order_item_id": n, "product_id": f"p{n}"})
                for n in (1, 2)
            ],
        ),
        (
            sources.REVIEWS,
            [
                (JUNE, {"review_id": f"r{n}", "order_id": "o", "review_score": n})
                for n in (4, 5)
            ],
        ),
        (
            sources.TRANSLATION,
            [
                (
                    JUNE,
                    {
                        "product_category_name": "x",
                        "product_category_name_english": "own list",
                    },
                )
            ],
        ),
    ]
    for source, rows in tables:
        numbered_rows = [
            {"line_no": n, "extract_date": day, **row}
            for n, (day, row) in enumerate(rows)
        ]
        write_table(tmp_path / "raw", source, numbered_rows)
    return Shop.open(spark, f"{tmp_path}/raw")


def test_month_filter_prunes_other_quarter_partitions(shop, tmp_path):
    clustered_df = marts.write_clustered_sales(
        SourceStarSchema(shop), f"{tmp_path}/sales"
    )
    expected = clustered_df.filter("date_key LIKE '201812%'").collect()
    other_files = [
        path
        for path in tmp_path.glob("sales/*/*/*.parquet")
        if "year=2018/quarter=4" not in path.as_posix()
    ]
    assert expected and other_files
    for path in other_files:
        path.write_text("made-up damage that fails any read of this file")
    assert_rows_equal(marts.filter_sales_by_month(clustered_df, 2018, 12), expected)


def test_calendar_uses_year_specific_or_custom_holidays(spark, table):
    def get_november_holidays(year, holidays_df=None):
        calendar_df = build_calendar(
            spark, date(year, 11, 1), date(year, 11, 30), holidays_df
        )
        return sorted(
            row.day_of_month for row in calendar_df.filter("is_holiday = 1").collect()
        )

    assert (get_november_holidays(2023), get_november_holidays(2024)) == (
        [2, 15],
        [2, 15, 20],
    )
    assert get_november_holidays(
        2024, table("day date", date(2024, 11, 3), date(2024, 11, 3))
    ) == [3]
