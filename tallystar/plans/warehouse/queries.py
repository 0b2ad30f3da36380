"""Warehouse jobs that take a Spark session and a directory of raw tables.

Load jobs replay the source extracts into a temporary warehouse in the shared scratch directory and return the
resulting table. Reports query the extracts directly. For a persistent warehouse, use ``loads`` and ``reports``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_date

from tallystar.operators.dimensions import deduplicate_by_key
from tallystar.operators.skew import lookup_join
from tallystar.plans.warehouse import audits, dimensions, marts, reports, schema
from tallystar.plans.warehouse.schema import Warehouse
from tallystar.plans.warehouse.shop import (
    CUSTOMERS,
    INCREMENTAL_SOURCES,
    DELIVERY_ORDER,
    ITEM_KEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Shop,
)
from tallystar.plans.warehouse.star import (
    SourceStarSchema,
    StoredStarSchema,
    select_order_headers,
)
from tallystar.scratch import materialize, new_scratch_path
from tallystar.session import run_in_parallel
from tallystar.sources.database import configured_database
from tallystar.sources.literals import create_inline_table
from tallystar.sources.raw import Source

_LOAD_LOG = {
    "load_date": "date",
    "table_name": "string",
    "inserted": "bigint",
    "closed": "bigint",
    "total_rows": "bigint",
}


def _create_temp_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.in_folder(spark, new_scratch_path(spark, "warehouse"))


def _list_extracts(
    spark: SparkSession, folder: str, source: Source
) -> list[tuple[Shop, date]]:
    """Return a source's ``(extract, extract_date)`` pairs in chronological order."""
    shop = Shop.open(spark, folder)
    return [
        (shop.delivered_on(extract_date), extract_date)
        for extract_date in shop.extract_dates(source)
    ]


def _open_source_star(spark: SparkSession, folder: str) -> SourceStarSchema:
    return SourceStarSchema(Shop.open(spark, folder))


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension twice to exercise idempotency and return it with daily order counts."""
    warehouse = _create_temp_warehouse(spark)
    dimensions.load_dim_date(warehouse)
    dimensions.load_dim_date(warehouse)
    orders = deduplicate_by_key(
        select_order_headers(ORDERS.read(spark, folder)).drop("customer_id"),
        "order_id",
        DELIVERY_ORDER,
    )
    daily_counts = orders.groupBy(col("sale_date").alias("full_date")).count()
    dates = warehouse[schema.DIM_DATE].read().join(daily_counts, "full_date", "left")
    return dates.select(
        *schema.DIM_DATE.schema, coalesce("count", lit(0)).alias("orders")
    )


def load_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from all extracts, with one geocoded row per address version."""
    warehouse = _create_temp_warehouse(spark)
    for extract, extract_date in _list_extracts(spark, folder, CUSTOMERS):
        dimensions.load_dim_customer(warehouse, extract, extract_date)
    return warehouse[schema.DIM_CUSTOMER].read()


def customer_same_day_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Build the address history and validate its keys. A customer's last row in an extract corrects their first."""
    warehouse = _create_temp_warehouse(spark)
    for extract, extract_date in _list_extracts(spark, folder, CUSTOMERS):
        dimensions.load_corrected_addresses(warehouse, extract, extract_date)
    history = warehouse[schema.CUSTOMER_HISTORY].read()
    warehouse.require_valid(schema.CUSTOMER_HISTORY, history)
    return history


def load_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from all extracts, keeping each product's first record with its English category."""
    warehouse = _create_temp_warehouse(spark)
    for extract, _ in _list_extracts(spark, folder, PRODUCTS):
        dimensions.load_dim_products(warehouse, extract)
    return warehouse[schema.DIM_PRODUCTS].read()


def load_dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension from all extracts, keeping each seller's first record and adding coordinates."""
    warehouse = _create_temp_warehouse(spark)
    for extract, _ in _list_extracts(spark, folder, SELLERS):
        dimensions.load_dim_sellers(warehouse, extract)
    return warehouse[schema.DIM_SELLERS].read()


def load_dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order dimension from all extracts, keeping each order's first record."""
    warehouse = _create_temp_warehouse(spark)
    for extract, _ in _list_extracts(spark, folder, ORDERS):
        dimensions.load_dim_orders(warehouse, extract)
    return warehouse[schema.DIM_ORDERS].read().drop("customer_id")


def merge_products_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all extracts into the catalogue, keeping each product's latest attributes and original surrogate key."""
    warehouse = _create_temp_warehouse(spark)
    for extract, extract_date in _list_extracts(spark, folder, PRODUCTS):
        dimensions.upsert_products(warehouse, extract, extract_date)
    return warehouse[schema.PRODUCT_CATALOGUE].read()


def daily_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily summary with one refresh per load. Late-arriving sales update their purchase date's totals."""
    loaded_sales = _open_source_star(spark, folder).sales("load_date")
    sales = materialize(
        loaded_sales.select(
            "load_date", "date_key", "sale_date", "order_key", "payment"
        )
    )
    summary = _create_temp_warehouse(spark)[marts.DAILY_SUMMARY]
    load_sequence = unix_date("load_date")
    for load_date, high_watermark in sorted(
        sales.select("load_date", load_sequence).distinct().collect()
    ):
        marts.refresh_daily_summary(
            summary, sales, load_sequence, high_watermark, load_date
        )
    return summary.read().drop("counted_up_to")


def sales_clustered_layout(
    spark: SparkSession, folder: str, month: tuple[int, int] | None = None
) -> DataFrame:
    """Return product sales for all months or one ``(year, month)``, from a copy partitioned by year and quarter."""
    clustered = marts.write_clustered_sales(
        _open_source_star(spark, folder), new_scratch_path(spark, "sales")
    )
    return marts.monthly_product_sales(
        clustered if month is None else marts.filter_sales_by_month(clustered, *month)
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate natural keys in each source."""
    return audits.find_duplicate_keys(Shop.open(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows for the six foreign keys that the fact tables depend on."""
    return audits.count_orphan_rows(Shop.open(spark, folder))


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Count null IDs, strings over the length limit and decimal overflows."""
    return audits.count_column_limit_violations(Shop.open(spark, folder))


def fact_join_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order items remaining after each dimension lookup in the fact load."""
    return audits.build_item_funnel(Shop.open(spark, folder))


def delayed_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items that could not load on arrival, with the reason and the delay in days."""
    return audits.find_delayed_items(Shop.open(spark, folder))


def customer_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each extract's customers as new, changed or unchanged."""
    return audits.classify_customer_changes(Shop.open(spark, folder))


def geolocation_first_per_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first geolocation point for each zip prefix."""
    return audits.build_zip_lookup(Shop.open(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sum payments by city for sales that reference a current customer version."""
    return reports.revenue_by_city(_open_source_star(spark, folder))


def revenue_by_city_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Sum payments by city for all sales, including those that reference historical customer versions."""
    return reports.revenue_by_city(_open_source_star(spark, folder), current_only=False)


def top_cities_recent(
    spark: SparkSession, folder: str, now: date = date(2018, 12, 31)
) -> DataFrame:
    """Return the top ten cities by revenue since 30 days before ``now``."""
    return reports.top_cities_recent(_open_source_star(spark, folder), now)


def category_by_quarter(
    spark: SparkSession, folder: str, year: int = 2018
) -> DataFrame:
    """Aggregate item count and revenue by English category name and quarter for one year."""
    return reports.category_by_quarter(_open_source_star(spark, folder), year)


def satisfaction_vs_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compare satisfied and unsatisfied purchases, counting each (sale, review) pair."""
    return reports.satisfaction_vs_value(_open_source_star(spark, folder))


def satisfaction_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compare satisfied and unsatisfied purchases, counting each order once."""
    return reports.satisfaction_by_order(_open_source_star(spark, folder))


def order_spend_and_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return total spend and average rating for each order."""
    return reports.order_spend_and_rating(_open_source_star(spark, folder))


def sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, weekly, monthly and quarterly sales, including periods with no sales."""
    return reports.sales_by_period(_open_source_star(spark, folder))


def sales_calendar_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue from months to the grand total, with weekend and holiday subtotals."""
    return reports.sales_calendar_drilldown(_open_source_star(spark, folder))


def customers_as_of_date(
    spark: SparkSession,
    folder: str,
    days: tuple[date, ...] = (date(2017, 12, 31), date(2018, 1, 1)),
) -> DataFrame:
    """Return each customer's address as of each date in ``days``."""
    return reports.customers_as_of(_open_source_star(spark, folder), *days)


def revenue_by_state_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by the customer's state as of the purchase date."""
    return reports.revenue_by_state_at_purchase(_open_source_star(spark, folder))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales, distinct customer counts and ratings per seller."""
    return reports.seller_scorecard(_open_source_star(spark, folder))


def approx_orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct order and customer counts per seller state and overall."""
    return reports.approx_orders_by_state(_open_source_star(spark, folder))
