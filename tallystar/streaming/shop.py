"""Streaming queries that incrementally update the shop's tables from extracts.

Batch replays are idempotent: the same keys are identified as new, and tables that already contain the batch's rows
skip the write.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import date_key
from tallystar.functions.names import Names, alias_expressions
from tallystar.operators.dimensions import deduplicate_by_key
from tallystar.operators.filters import filter_nulls
from tallystar.operators.joins import lookup_keys
from tallystar.operators.reshape import union_labelled
from tallystar.operators.skew import can_broadcast, lookup_join, prefilter_by_keys
from tallystar.plans.warehouse.calendar import FIRST_DAY, LAST_DAY, in_calendar
from tallystar.plans.warehouse.dimensions import get_address_snapshots, merge_addresses
from tallystar.plans.warehouse.reports import sum_money_or_zero
from tallystar.plans.warehouse.schema import (
    CUSTOMER_HISTORY,
    MONEY_TOTAL_TYPE,
    ORDER_ATTRIBUTES,
    Warehouse,
)
from tallystar.plans.warehouse.shop import (
    CUSTOMERS,
    DELIVERY_ORDER,
    ITEM_KEY,
    NATURAL_KEYS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Shop,
)
from tallystar.plans.warehouse.star import select_order_headers, payment
from tallystar.scratch import materialize
from tallystar.session import run_in_parallel
from tallystar.sources.raw import Source
from tallystar.sources.tables import TableSpec
from tallystar.streaming.feed import ApplyBatch, StreamContext, StreamStore
from tallystar.streaming.firsts import add_new_key_markers, get_first_rows_for_new_keys

_ITEM_SCHEMA = {
    name: data_type
    for name, data_type in ORDER_ITEMS.schema.items()
    if name not in DELIVERY_ORDER
}

NEW_ORDERS = TableSpec(
    "orders", {**ORDER_ATTRIBUTES, "first_seen": "date"}, key=("order_id",)
)
SALES = TableSpec(
    "sales",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "customer_id": "string",
        "date_key": "string",
        "price": "decimal(10,2)",
        "freight_value": "decimal(10,2)",
    },
    key=ITEM_KEY,
)
DAILY_SALES = TableSpec(
    "daily_sales",
    {"sale_date": "date", "items": "bigint", "revenue": MONEY_TOTAL_TYPE},
    ("sale_date",),
)
ORDER_RATINGS = TableSpec(
    "order_ratings",
    {
        "order_id": "string",
        "reviews": "bigint",
        "scored": "bigint",
        "points": "bigint",
        "avg_rating": "double",
        "last_review_at": "timestamp_ntz",
    },
    key=("order_id",),
)

# State tables that the sales stream persists between batches.
KNOWN_ORDERS = TableSpec(
    "sales_known_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "sale_date": "date",
        "qualifies": "boolean",
    },
)
PENDING_ITEMS = TableSpec("sales_waiting_items", _ITEM_SCHEMA)


def _start_deduplicated_query(
    feed: StreamContext,
    name: str,
    stream: DataFrame,
    keys: Names,
    apply_batch: ApplyBatch,
) -> StreamingQuery:
    """Start a query that passes only the first delivered row for each key to ``apply_batch``."""

    def apply_deduplicated(store: StreamStore, batch: DataFrame) -> None:
        apply_batch(store, get_first_rows_for_new_keys(batch, keys, DELIVERY_ORDER))

    return feed.start(name, add_new_key_markers(stream, keys), apply_deduplicated)


def _read_non_null_key_stream(feed: StreamContext, source: Source) -> DataFrame:
    return filter_nulls(feed.arriving(source), NATURAL_KEYS[source.name])


def apply_orders(store: StreamStore, new: DataFrame) -> None:
    """Append the new orders."""
    store.table(NEW_ORDERS).append(new.withColumnRenamed("extract_date", "first_seen"))


def follow_orders(feed: StreamContext) -> StreamingQuery:
    """Stream the first delivered row of each order to ``NEW_ORDERS``, dropping duplicates however late they arrive."""
    return _start_deduplicated_query(
        feed,
        NEW_ORDERS.name,
        _read_non_null_key_stream(feed, ORDERS),
        "order_id",
        apply_orders,
    )


def apply_addresses(store: StreamStore, batch: DataFrame) -> None:
    """Merge one or more extracts into ``CUSTOMER_HISTORY`` in a single commit."""
    if store.table(CUSTOMER_HISTORY).holds_batch():
        return
    (min_extract_date,) = batch.agg(F.min("extract_date")).first()
    if min_extract_date is not None:
        merge_addresses(
            Warehouse(store.spark, store.table),
            CUSTOMER_HISTORY,
            get_address_snapshots(batch),
            min_extract_date,
        )


def follow_addresses(feed: StreamContext) -> StreamingQuery:
    """Start a query that maintains ``CUSTOMER_HISTORY`` with one row per version of a customer's address."""
    return feed.start(CUSTOMER_HISTORY.name, feed.arriving(CUSTOMERS), apply_addresses)


@dataclass(frozen=True)
class Members:
    """Dimension keys from the shop's static sources, computed once at stream start, and the valid sale date range."""

    products: DataFrame
    sellers: DataFrame
    customers: DataFrame
    start: date
    end: date

    @classmethod
    def of(cls, shop: Shop, start: date, end: date) -> "Members":
        """Materialize the distinct product, seller and customer ids."""
        source_keys = (
            (PRODUCTS, "product_id"),
            (SELLERS, "seller_id"),
            (CUSTOMERS, "customer_id"),
        )
        ids = run_in_parallel(
            shop.spark,
            [
                partial(_materialize_distinct_ids, shop[source], key)
                for source, key in source_keys
            ],
        )
        return cls(*ids, start, end)

    def qualify(self, orders: DataFrame, origin: DataFrame) -> DataFrame:
        """Add a ``qualifies`` flag that is true if the order's customer exists and its sale date is in range."""
        unmatched_ids = _find_unmatched_ids(
            origin, self.customers, "customer_id"
        ).withColumn("_unknown", lit(True))
        joined = lookup_join(
            orders,
            unmatched_ids,
            "customer_id",
            "left",
            spread_by="order_id",
            origin=origin,
        )
        qualifies = (
            isnotnull("customer_id")
            & isnull("_unknown")
            & in_calendar("sale_date", self.start, self.end)
        )
        return joined.withColumn("qualifies", qualifies).drop("_unknown")

    def admit(self, items: DataFrame) -> DataFrame:
        """Keep the items whose product and seller exist."""
        dimension_ids = {"product_id": self.products, "seller_id": self.sellers}
        broadcastable_ids = {
            key: known_ids
            for key, known_ids in dimension_ids.items()
            if can_broadcast(known_ids)
        }
        unmatched_ids = {
            key: _find_unmatched_ids(items, known_ids, key)
            for key, known_ids in dimension_ids.items()
            if key not in broadcastable_ids
        }
        join_lookups = partial(lookup_keys, spread_by=ITEM_KEY, origin=items)
        return join_lookups(
            join_lookups(
                filter_nulls(items, list(dimension_ids)), broadcastable_ids, "left_semi"
            ),
            unmatched_ids,
            "left_anti",
        )


def _find_unmatched_ids(rows: DataFrame, known_ids: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null ids in ``rows`` that are missing from ``known_ids``.

    The result is usually small enough to broadcast, which avoids shuffling ``rows``.
    """
    ids = filter_nulls(rows, key).select(key).distinct()
    return materialize(
        ids.join(prefilter_by_keys(known_ids, rows, key), key, "left_anti")
    )


def _materialize_distinct_ids(rows: DataFrame, key: str) -> DataFrame:
    return materialize(rows.select(key).distinct())


def apply_items_and_orders(
    members: Members, store: StreamStore, new: DataFrame
) -> None:
    """Join new and pending items to known orders, append the valid sales, and keep unmatched items pending."""
    orders_table, pending_table = map(store.table, (KNOWN_ORDERS, PENDING_ITEMS))
    headers = select_order_headers(filter_nulls(new, "order_item_id", keep_null=True))
    orders_table.append(members.qualify(headers, origin=headers))

    items = (
        filter_nulls(new, "order_item_id")
        .select(*_ITEM_SCHEMA)
        .union(pending_table.read())
    )
    joined = materialize(
        lookup_join(items, orders_table.read(), "order_id", "left", spread_by=ITEM_KEY)
    )
    # Write the sales first: once the pending items are overwritten, a replay could no longer recompute them.
    store.table(SALES).append(
        members.admit(joined.filter("qualifies")).withColumn(
            "date_key", date_key("sale_date")
        )
    )
    pending_table.replace(filter_nulls(joined, "qualifies", keep_null=True))


def follow_sales(
    feed: StreamContext, shop: Shop, start: date = FIRST_DAY, end: date = LAST_DAY
) -> StreamingQuery:
    """Build ``SALES`` by joining the item and order streams. Either side may arrive first, with no lateness limit.

    Only purchases from ``start`` to ``end`` count as sales. Products, sellers and customers are read from ``shop``
    once, when the stream starts.
    """
    # In the unioned stream, order rows are identified by a null order_item_id.
    items_and_orders = _read_non_null_key_stream(feed, ORDER_ITEMS).unionByName(
        _read_non_null_key_stream(feed, ORDERS), allowMissingColumns=True
    )
    apply_batch = partial(apply_items_and_orders, Members.of(shop, start, end))
    return _start_deduplicated_query(
        feed, SALES.name, items_and_orders, ITEM_KEY, apply_batch
    )


def _merge_totals(
    batch_totals: DataFrame, stored: DataFrame, key: str, **merge_aggs: Column
) -> DataFrame:
    """Combine batch and stored totals using ``merge_aggs``, returning only the keys present in ``batch_totals``."""
    combined = union_labelled(
        "_touched", {True: batch_totals, False: stored.select(*batch_totals.columns)}
    )
    return (
        combined.groupBy(key)
        .agg(*alias_expressions(_touched=F.max("_touched"), **merge_aggs))
        .filter("_touched")
    )


def apply_daily_sales(
    members: Members, sale_dates: DataFrame, store: StreamStore, new: DataFrame
) -> None:
    """Aggregate the new items that count as sales by purchase date and upsert the updated daily totals."""
    daily_sales_table = store.table(DAILY_SALES)
    sales = lookup_join(
        members.admit(new), sale_dates, "order_id", spread_by=ITEM_KEY, origin=new
    )
    batch_totals = sales.groupBy("sale_date").agg(
        *alias_expressions(items=count("*"), revenue=sum_money_or_zero(payment()))
    )
    daily_sales_table.upsert(
        _merge_totals(
            batch_totals,
            daily_sales_table.read(),
            "sale_date",
            items=F.sum("items"),
            revenue=sum_money_or_zero("revenue"),
        )
    )


def follow_daily_sales(
    feed: StreamContext, shop: Shop, start: date = FIRST_DAY, end: date = LAST_DAY
) -> StreamingQuery:
    """Update ``DAILY_SALES`` from the item stream. Late items count on their purchase date; duplicates are dropped.

    Only purchases from ``start`` to ``end`` count as sales. Orders, products, sellers and customers are read from
    ``shop`` once, when the stream starts.
    """
    members = Members.of(shop, start, end)
    headers = select_order_headers(shop[ORDERS])
    orders = members.qualify(
        deduplicate_by_key(headers, "order_id", DELIVERY_ORDER), origin=headers
    )
    apply_batch = partial(
        apply_daily_sales,
        members,
        materialize(orders.filter("qualifies").select("order_id", "sale_date")),
    )
    return _start_deduplicated_query(
        feed,
        DAILY_SALES.name,
        _read_non_null_key_stream(feed, ORDER_ITEMS),
        ITEM_KEY,
        apply_batch,
    )


def apply_reviews(order_ids: DataFrame, store: StreamStore, new: DataFrame) -> None:
    """Aggregate the new reviews of known orders and upsert those orders' updated ratings."""
    ratings_table = store.table(ORDER_RATINGS)
    review_aggs = alias_expressions(
        reviews=count("*"),
        scored=count("review_score"),
        points=F.sum("review_score"),
        last_review_at=F.max("review_creation_date"),
    )
    batch_totals = (
        lookup_join(new, order_ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(*review_aggs)
    )
    merge_aggs = {name: F.sum(name) for name in ("reviews", "scored", "points")}
    merge_aggs.update(
        avg_rating=try_divide(merge_aggs["points"], merge_aggs["scored"]),
        last_review_at=F.max("last_review_at"),
    )
    stored = prefilter_by_keys(ratings_table.read_for(new, "order_id"), new, "order_id")
    ratings_table.upsert(_merge_totals(batch_totals, stored, "order_id", **merge_aggs))


def follow_ratings(feed: StreamContext, shop: Shop) -> StreamingQuery:
    """Update ``ORDER_RATINGS`` from the review stream, for the orders that exist in ``shop`` at stream start."""
    reviews = _read_non_null_key_stream(feed, REVIEWS).drop("review_comment_message")
    apply_batch = partial(
        apply_reviews, _materialize_distinct_ids(shop[ORDERS], "order_id")
    )
    return _start_deduplicated_query(
        feed, ORDER_RATINGS.name, reviews, "review_id", apply_batch
    )
