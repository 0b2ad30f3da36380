"""Reporting interface to the star schema, backed by stored tables or raw extracts. Both return the same results."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    greatest,
    lit,
    min_by,
    struct,
    to_timestamp_ntz,
)

from tallystar.functions.dates import date_key, is_since_days_ago
from tallystar.functions.names import alias_expressions
from tallystar.operators.dimensions import deduplicate_by_key, version_history
from tallystar.operators.filters import filter_nulls
from tallystar.operators.joins import (
    as_of_join,
    lookup_keys,
    semi_join,
    join_translations,
    is_valid_on,
)
from tallystar.operators.skew import lookup_join
from tallystar.plans.warehouse import schema
from tallystar.plans.warehouse.calendar import build_calendar, in_calendar
from tallystar.plans.warehouse.dimensions import (
    TRACKED_ADDRESS_COLUMNS,
    get_address_snapshots,
)
from tallystar.plans.warehouse.schema import Warehouse
from tallystar.plans.warehouse.shop import (
    CUSTOMERS,
    DELIVERY_ORDER,
    ITEM_KEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Shop,
)
from tallystar.scratch import materialize

# Attributes of the customer version that was in effect when a sale was loaded.
VERSION_ATTRIBUTES = ("customer_city", "customer_state", "start_date", "is_current")
# First extract date of each of an item's four dimension records; null if the record never arrived.
DIMENSION_ARRIVAL_COLUMNS = (
    "order_since",
    "product_since",
    "seller_since",
    "customer_since",
)

_SALE_COLUMNS = (
    "order_key",
    "order_item_id",
    "date_key",
    "sale_date",
    "price",
    "freight_value",
)


def payment() -> Column:
    """Return an item's price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


class StarSchema(ABC):
    """Facts with dimension attributes. ``order_key`` joins sales to reviews; its type varies by implementation."""

    @abstractmethod
    def sales(
        self, *attributes: str, current_only: bool = False, since: date | None = None
    ) -> DataFrame:
        """Return one row per sale with its order key, item number, date, amounts, ``payment`` and ``attributes``.

        Supported attributes are the four natural keys, ``product_category_name_english``, ``seller_state`` and
        ``VERSION_ATTRIBUTES``. Only the required dimensions are joined. ``current_only`` excludes sales whose
        customer has moved since they were loaded. ``since`` excludes purchases before that date, prior to any
        shuffle of sales.
        """

    @abstractmethod
    def item_orders(self) -> DataFrame:
        """Return roughly one ``order_key`` row per sale, without joins, for cheap detection of skewed orders."""

    @abstractmethod
    def reviews(self) -> DataFrame:
        """Return ``order_key`` and ``review_score`` for at least every review whose order has a sale."""

    @abstractmethod
    def customer_history(self) -> DataFrame:
        """Return one row per customer address version (SCD Type 2)."""

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension, with one row per day."""


class StoredStarSchema(StarSchema):
    """Star schema backed by the tables of a loaded warehouse."""

    # Join the largest dimensions first: they shuffle the sales, which is cheaper before other attributes are added.
    _ATTRIBUTES = (
        (schema.DIM_ORDERS, ("order_id",)),
        (schema.DIM_CUSTOMER, ("customer_id", *VERSION_ATTRIBUTES)),
        (schema.DIM_PRODUCTS, ("product_id", "product_category_name_english")),
        (schema.DIM_SELLERS, ("seller_id", "seller_state")),
    )

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def sales(
        self, *attributes: str, current_only: bool = False, since: date | None = None
    ) -> DataFrame:
        table = self._warehouse[schema.FACT_ORDER_ITEMS]
        if since is None:
            fact_df = table.read()
        else:
            fact_df = table.read_where(
                expr(f"sale_month >= {since:%Y%m}")
                & is_since_days_ago("date_key", 0, since)
            )
        dimensions = {
            spec.key[0]: self._warehouse[spec]
            .read()
            .select(*spec.key, *dimension_columns)
            for spec, dimension_columns in self._ATTRIBUTES
            if set(dimension_columns) & set(attributes)
            or (current_only and spec is schema.DIM_CUSTOMER)
        }
        if current_only:
            dimensions["customer_key"] = dimensions["customer_key"].filter(
                "is_current = 1"
            )
        sales = lookup_keys(
            fact_df, dimensions, spread_by="order_item_key", origin=fact_df
        )
        sales_with_date = sales.withColumn(
            "sale_date", to_timestamp_ntz("date_key", lit("yyyyMMdd")).cast("date")
        )
        return sales_with_date.select(
            *_SALE_COLUMNS, payment().alias("payment"), *attributes
        )

    def item_orders(self) -> DataFrame:
        return self._warehouse[schema.FACT_ORDER_ITEMS].read().select("order_key")

    def reviews(self) -> DataFrame:
        return (
            self._warehouse[schema.FACT_REVIEWS]
            .read()
            .select("order_key", "review_score")
        )

    def customer_history(self) -> DataFrame:
        return (
            self._warehouse[schema.DIM_CUSTOMER]
            .read()
            .select(*schema.CUSTOMER_ADDRESS, *schema.VALIDITY_COLUMNS)
        )

    def calendar(self) -> DataFrame:
        return self._warehouse[schema.DIM_DATE].read()


class SourceStarSchema(StarSchema):
    """Star schema equivalent to loading every extract in date order, computed without writing warehouse tables.

    Sales also expose ``load_date``, the earliest date by which an item and its four dimension records had arrived.
    """

    def __init__(self, shop: Shop):
        self._shop = shop

    def sales(
        self, *attributes: str, current_only: bool = False, since: date | None = None
    ) -> DataFrame:
        customers = self._current_versions() if current_only else self._customers()
        items = self._items_with_members(customers, attributes, since)
        sales = (
            filter_nulls(items, DIMENSION_ARRIVAL_COLUMNS)
            .filter(in_calendar("sale_date"))
            .withColumns(
                {
                    "load_date": greatest("extract_date", *DIMENSION_ARRIVAL_COLUMNS),
                    "order_key": col("order_id"),
                    "date_key": date_key("sale_date"),
                }
            )
        )
        if current_only:
            sales = sales.filter(is_valid_on("load_date"))
        elif set(VERSION_ATTRIBUTES) & set(attributes):
            required_columns = {
                *_SALE_COLUMNS,
                *attributes,
                "customer_id",
                "load_date",
                "line_no",
            }
            # Materialize first so that detecting skewed customer keys does not recompute the joins above.
            sales = materialize(
                sales.select(
                    *[name for name in sales.columns if name in required_columns]
                )
            )
            sales = as_of_join(
                sales,
                self.customer_history(),
                "customer_id",
                "load_date",
                spread_by="line_no",
            )
        return sales.select(*_SALE_COLUMNS, payment().alias("payment"), *attributes)

    def item_arrivals(self) -> DataFrame:
        """Return all items, loadable or not, with ``extract_date``, ``sale_date`` and ``DIMENSION_ARRIVAL_COLUMNS``."""
        return self._items_with_members(self._customers(), (), None)

    def item_orders(self) -> DataFrame:
        return self._shop[ORDER_ITEMS].selectExpr("order_id AS order_key")

    def reviews(self) -> DataFrame:
        scores = self._shop[REVIEWS].select(
            "review_id", *DELIVERY_ORDER, "order_id", "review_score"
        )
        return deduplicate_by_key(scores, "review_id", DELIVERY_ORDER).selectExpr(
            "order_id AS order_key", "review_score"
        )

    def customer_history(self) -> DataFrame:
        return version_history(
            get_address_snapshots(self._shop[CUSTOMERS]),
            "customer_id",
            TRACKED_ADDRESS_COLUMNS,
        )

    def calendar(self) -> DataFrame:
        return build_calendar(self._shop.spark)

    def _customers(self) -> DataFrame:
        return _build_dimension(self._shop[CUSTOMERS], "customer_id", "customer_since")

    def _current_versions(self) -> DataFrame:
        first_start_date = first("start_date").over(
            Window.partitionBy("customer_id").orderBy("start_date")
        )
        return (
            self.customer_history()
            .withColumn("customer_since", first_start_date)
            .filter("is_current = 1")
        )

    def _items_with_members(
        self, customers: DataFrame, attributes: Collection[str], since: date | None
    ) -> DataFrame:
        shop = self._shop
        raw_orders = select_order_headers(shop[ORDERS])
        orders = deduplicate_by_key(
            raw_orders, "order_id", DELIVERY_ORDER
        ).withColumnRenamed("extract_date", "order_since")
        raw_items = shop[ORDER_ITEMS]
        if since is not None:
            # Materialize the filtered orders so that both joins below have accurate size statistics.
            orders = raw_orders = materialize(orders.filter(col("sale_date") >= since))
            raw_items = semi_join(raw_items, orders, "order_id")
        orders = lookup_join(
            orders.drop("line_no"), customers, "customer_id", "left", origin=raw_orders
        )
        products = _build_dimension(
            shop[PRODUCTS], "product_id", "product_since", "product_category_name"
        )
        if "product_category_name_english" in attributes:
            products = join_translations(
                products,
                shop.translation(),
                "product_category_name",
                origin=shop[PRODUCTS],
            )
        dimensions = {
            "order_id": orders,
            "product_id": products,
            "seller_id": _build_dimension(
                shop[SELLERS], "seller_id", "seller_since", "seller_state"
            ),
        }
        items = deduplicate_by_key(raw_items, ITEM_KEY, DELIVERY_ORDER)
        return lookup_keys(
            items, dimensions, "left", spread_by="line_no", origin=shop[ORDER_ITEMS]
        )


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select each order row's ID, deduplication sort columns, ``customer_id`` and ``sale_date``."""
    sale_date = col("order_purchase_timestamp").cast("date").alias("sale_date")
    return orders.select("order_id", *DELIVERY_ORDER, "customer_id", sale_date)


def _build_dimension(
    raw_df: DataFrame, key: str, since: str, *attributes: str
) -> DataFrame:
    """Return one row per non-null key with its first extract date and its earliest attribute values.

    Each attribute is aggregated separately so Spark can prune the columns a report does not use.
    """
    first_values = {name: min_by(name, struct(*DELIVERY_ORDER)) for name in attributes}
    return (
        filter_nulls(raw_df, key)
        .groupBy(key)
        .agg(F.min("extract_date").alias(since), *alias_expressions(**first_values))
    )
