"""Sales data marts that speed up period reports: a daily summary and a date-clustered copy."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    quarter,
    trunc,
)

from tallystar.functions.names import alias_expressions
from tallystar.plans.warehouse.reports import sum_money, sum_money_or_zero
from tallystar.plans.warehouse.schema import (
    FACT_ORDER_ITEMS,
    MONEY_TOTAL_TYPE,
    Warehouse,
)
from tallystar.plans.warehouse.star import StarSchema, StoredStarSchema
from tallystar.sources.parquet import write_clustered
from tallystar.sources.tables import Table, TableSpec

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    {
        "sale_date": "date",
        "items": "bigint",
        "orders": "bigint",
        "revenue": MONEY_TOTAL_TYPE,
        "refreshes": "bigint",
        "last_refreshed": "date",
        "counted_up_to": "bigint",
    },
    key=("sale_date",),
)


def refresh_daily_summary(
    summary: Table,
    sales: DataFrame,
    load_sequence: Column,
    high_watermark: int,
    load_date: date,
) -> None:
    """Incrementally add unprocessed sales to the summary, upserting only the affected sale dates.

    ``load_sequence`` increases with each load, and ``high_watermark`` is its value after the latest load. The
    summary stores the watermark, which makes refreshes idempotent. Each order is counted in the refresh that
    processes its first item.
    """
    last_watermark = summary.highest("counted_up_to")
    if last_watermark is not None and last_watermark >= high_watermark:
        return
    is_processed = (
        lit(False) if last_watermark is None else load_sequence <= last_watermark
    )
    new_sales = sales.filter(~is_processed & (load_sequence <= high_watermark))
    orders = new_sales.groupBy("sale_date", "order_key").agg(
        *alias_expressions(items=count("*"), revenue=sum_money("payment"))
    )
    # An order has a single purchase date, so its previously processed items can only be on the affected dates.
    affected_date_keys = (
        []
        if last_watermark is None
        else [key for (key,) in new_sales.select("date_key").distinct().collect()]
    )
    processed_sales = sales.filter(
        is_processed & col("date_key").isin(affected_date_keys)
    )
    processed_orders = processed_sales.selectExpr(
        "order_key", "true AS was_counted"
    ).distinct()
    by_day = orders.join(processed_orders, "order_key", "left").groupBy("sale_date")
    increments = by_day.agg(
        *alias_expressions(
            items=F.sum("items"),
            orders=count_if(isnull("was_counted")),
            revenue=sum_money_or_zero("revenue"),
            refreshes=lit(1),
        )
    )
    joined = increments.alias("added").join(
        summary.read().alias("stored"), "sale_date", "left"
    )
    totals = [
        expr(f"added.{name} + coalesce(stored.{name}, 0) AS {name}")
        for name in increments.columns[1:]
    ]
    audit_columns = alias_expressions(
        last_refreshed=lit(load_date), counted_up_to=lit(high_watermark)
    )
    summary.upsert(
        joined.select("sale_date", *totals, *audit_columns),
        {"counted_up_to": high_watermark},
    )


def summarise_warehouse(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Refresh the warehouse's daily summary, using the sales fact table's increasing key as the watermark."""
    summary = warehouse[DAILY_SUMMARY]
    (key,) = FACT_ORDER_ITEMS.key
    summary.create()
    if high_watermark := warehouse[FACT_ORDER_ITEMS].highest(key):
        refresh_daily_summary(
            summary,
            StoredStarSchema(warehouse).sales(key),
            col(key),
            high_watermark,
            load_date,
        )
    return summary.read().drop("counted_up_to")


def write_clustered_sales(star: StarSchema, path: str) -> DataFrame:
    """Write sales partitioned by year and quarter and sorted by date and product, then return the written data."""
    sales = star.sales("product_id").withColumns(
        {"year": F.year("sale_date"), "quarter": quarter("sale_date")}
    )
    return write_clustered(
        sales,
        path,
        ["year", "quarter"],
        ["sale_date", "product_id", "order_key", "order_item_id"],
    )


def filter_sales_by_month(
    clustered_sales: DataFrame, year: int, month: int
) -> DataFrame:
    """Filter clustered sales to one month, using partition pruning and row group skipping."""
    start = date(year, month, 1)
    end_exclusive = date(year + month // 12, month % 12 + 1, 1)
    partition_filter = (col("year") == year) & (col("quarter") == (month + 2) // 3)
    return clustered_sales.filter(
        partition_filter
        & (col("sale_date") >= start)
        & (col("sale_date") < end_exclusive)
    )


def monthly_product_sales(sales: DataFrame) -> DataFrame:
    """Aggregate item count and revenue, excluding freight, by purchase month and product."""
    grouped = sales.groupBy(
        trunc("sale_date", "month").alias("month_start"), "product_id"
    )
    return grouped.agg(*alias_expressions(items=count("*"), revenue=sum_money("price")))
