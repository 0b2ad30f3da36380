"""Data quality audits: rows a load would reject, drop or delay, and table changes across load runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallystar.functions.names import all_of, alias_expressions, stack_rows
from tallystar.operators.cleaning import nan_to_null
from tallystar.operators.constraints import (
    ColumnRule,
    check_columns,
    check_foreign_key,
    check_unique,
    decimal_range,
    join_funnel,
    max_length,
    not_null,
)
from tallystar.operators.dimensions import detect_changes
from tallystar.operators.filters import filter_nulls
from tallystar.operators.ordering import dedup_keep_first
from tallystar.operators.reshape import union_all, union_labelled
from tallystar.plans.warehouse.calendar import FIRST_DAY, LAST_DAY, in_calendar
from tallystar.plans.warehouse.dimensions import (
    TRACKED_ADDRESS_COLUMNS,
    get_address_snapshots,
)
from tallystar.plans.warehouse.schema import (
    COORDINATES,
    MEASURE_SCHEMA,
    STAR_TABLES,
    MAX_TEXT_LENGTH,
)
from tallystar.plans.warehouse.shop import (
    CUSTOMERS,
    GEOLOCATION,
    ITEM_KEY,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCES,
    Shop,
)
from tallystar.plans.warehouse.star import (
    DIMENSION_ARRIVAL_COLUMNS,
    SourceStarSchema,
    select_order_headers,
)
from tallystar.sources.literals import build_date_spine
from tallystar.sources.raw import Source
from tallystar.sources.tables import TableSpec

_ZIP = "geolocation_zip_code_prefix"
# Entity ID columns for each source. Geolocation rows have no ID.
_ID_COLUMNS = {
    CUSTOMERS.name: ("customer_id",),
    SELLERS.name: ("seller_id",),
    PRODUCTS.name: ("product_id",),
    ORDERS.name: ("order_id",),
    ORDER_ITEMS.name: ITEM_KEY,
    REVIEWS.name: ("review_id",),
}
# Keys that a load expects to be unique. Customers are only unique within an extract.
_NATURAL_KEYS = {
    **_ID_COLUMNS,
    CUSTOMERS.name: ("customer_id", "extract_date"),
    GEOLOCATION.name: (_ZIP,),
}


def find_duplicate_keys(shop: Shop) -> DataFrame:
    """Return the duplicate natural keys in each source, with their first and last line numbers."""

    def find_duplicates(source: Source) -> DataFrame:
        first_key, *other_keys = keys = _NATURAL_KEYS[source.name]
        duplicates = check_unique(
            shop[source],
            keys,
            first_line_no=F.min("line_no"),
            last_line_no=F.max("line_no"),
        )
        key_2 = (col(*other_keys) if other_keys else lit(None)).cast("string")
        return duplicates.select(
            *alias_expressions(key_1=col(first_key), key_2=key_2), "*"
        ).drop(*keys)

    return union_labelled(
        "table_name", {source.name: find_duplicates(source) for source in SOURCES}
    )


def count_orphan_rows(shop: Shop) -> DataFrame:
    """Count orphan rows for each of the six foreign keys that the fact tables depend on."""
    items = shop[ORDER_ITEMS]
    orders = select_order_headers(shop[ORDERS])
    foreign_keys = {
        "item_order": (items, orders, "order_id"),
        "item_product": (items, shop[PRODUCTS], "product_id"),
        "item_seller": (items, shop[SELLERS], "seller_id"),
        "order_customer": (orders, shop[CUSTOMERS], "customer_id"),
        "order_date": (
            orders,
            build_date_spine(shop.spark, FIRST_DAY, LAST_DAY, "sale_date"),
            "sale_date",
        ),
        "review_order": (shop[REVIEWS], orders, "order_id"),
    }
    return union_labelled(
        "reference", {name: check_foreign_key(*fk) for name, fk in foreign_keys.items()}
    )


def _column_rules(source: Source) -> list[ColumnRule]:
    string_columns = [
        name for name, data_type in source.schema.items() if data_type == "string"
    ]
    return [
        *map(not_null, _ID_COLUMNS.get(source.name, ())),
        *[
            max_length(name, MAX_TEXT_LENGTH)
            for name in string_columns
            if name != "review_comment_message"
        ],
        *[
            decimal_range(name, dtype)
            for name, dtype in (COORDINATES | MEASURE_SCHEMA).items()
            if name in source.schema
        ],
    ]


def count_column_limit_violations(shop: Shop) -> DataFrame:
    """Count not-null, maximum length and decimal range violations per source column and rule."""
    violations = {
        source.name: check_columns(shop[source], _column_rules(source), "line_no")
        for source in SOURCES
    }
    return union_labelled("table_name", violations)


def build_item_funnel(shop: Shop) -> DataFrame:
    """Count the order items remaining after each dimension lookup in the fact load."""
    lookups = dict(
        zip(
            ("orders", "products", "sellers", "customers"),
            map(isnotnull, DIMENSION_ARRIVAL_COLUMNS),
        )
    )
    raw_count = shop[ORDER_ITEMS].groupBy().count().scalar()
    return join_funnel(
        SourceStarSchema(shop).item_arrivals(),
        {**lookups, "dates": in_calendar("sale_date")},
        raw_count,
    )


def find_delayed_items(shop: Shop) -> DataFrame:
    """Return items that could not load on arrival, with the first failed lookup and the eventual load date, if any."""
    arrived = col("extract_date")
    in_date_range = in_calendar("sale_date")
    missing_dims = {
        name.removesuffix("_since"): isnull(name) | (col(name) > arrived)
        for name in DIMENSION_ARRIVAL_COLUMNS
    }
    reason = coalesce(
        *[
            when(is_missing, name)
            for name, is_missing in {**missing_dims, "date": ~in_date_range}.items()
        ]
    )
    load_date = when(
        all_of(map(isnotnull, DIMENSION_ARRIVAL_COLUMNS)) & in_date_range,
        greatest(arrived, *DIMENSION_ARRIVAL_COLUMNS),
    )
    delay_columns = alias_expressions(
        arrived=arrived,
        reason=reason,
        load_date=load_date,
        days_waited=datediff(load_date, arrived),
    )
    return filter_nulls(
        SourceStarSchema(shop).item_arrivals().select(*ITEM_KEY, *delay_columns),
        "reason",
    )


def classify_customer_changes(shop: Shop) -> DataFrame:
    """Classify each extract's customers as new, changed or unchanged, with their old and new city and state."""
    changes = detect_changes(
        get_address_snapshots(shop[CUSTOMERS]),
        "customer_id",
        TRACKED_ADDRESS_COLUMNS,
        "start_date",
    )
    return changes.selectExpr(
        "customer_id",
        "start_date AS extract_date",
        "change_type",
        "old_customer_city AS old_city",
        "old_customer_state AS old_state",
        "customer_city AS new_city",
        "customer_state AS new_state",
    )


def build_zip_lookup(shop: Shop) -> DataFrame:
    """Return the first point per zip prefix, used to geocode customers and sellers, and the prefix's point count."""
    deduped = dedup_keep_first(
        filter_nulls(shop[GEOLOCATION], _ZIP), _ZIP, "line_no", points=count("*")
    )
    return nan_to_null(
        deduped.select(_ZIP, *[name for name in deduped.columns if name != _ZIP])
    )


def _union_snapshots(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Union the snapshots, tagging each row with its 1-based ``run`` number.

    Consecutive snapshots with the same plan and input files share one scan. This keeps copies of a row adjacent, so
    partial aggregation can combine them before the shuffle.
    """
    scans: list[tuple[DataFrame, list[int]]] = []
    for run, df in enumerate(snapshots, 1):
        if not (
            scans
            and df.sameSemantics(prev_df := scans[-1][0])
            and {*df.inputFiles()} == {*prev_df.inputFiles()}
        ):
            scans.append((df, []))
        scans[-1][1].append(run)
    return union_all(
        df.select(explode(lit(runs)).alias("run"), "*") for df, runs in scans
    )


def compare_run_snapshots(snapshots: Sequence[Mapping[str, DataFrame]]) -> DataFrame:
    """Compare star schema snapshots taken after successive runs, each keyed by table name.

    For each ``run_no`` and table, return ``row_count``, the rows ``inserted`` by that run, and ``changed_keys``,
    the number of rows from the previous run whose primary key has changed or disappeared.
    """
    runs = range(1, len(snapshots) + 1)

    def compute_table_metrics(spec: TableSpec) -> DataFrame:
        # Match SCD2 versions on start_date, because closing a version changes its end_date.
        match_keys = [
            "start_date" if name == "end_date" else name for name in spec.unique
        ]
        unioned = _union_snapshots([tables[spec.name] for tables in snapshots])
        # Run 0 has no rows and represents the empty warehouse.
        in_run = [col("run") == run for run in (0, *runs)]
        key_stats = unioned.groupBy(*match_keys).agg(
            array(*map(count_if, in_run)).alias("rows"),
            array(
                *[F.max(when(condition, col(*spec.key))) for condition in in_run]
            ).alias("keys"),
        )

        def count_rows(run: int) -> Column:
            return coalesce(F.sum(col("rows")[run]), lit(0))

        def count_changed_keys(run: int) -> Column:
            previous_key = col("keys")[run - 1]
            current_key = col("keys")[run]
            return count_if(
                previous_key.isNotNull() & ~previous_key.eqNullSafe(current_key)
            )

        metrics = [
            (
                run,
                spec.name,
                count_rows(run),
                count_rows(run) - count_rows(run - 1),
                count_changed_keys(run),
            )
            for run in runs
        ]
        return key_stats.agg(
            stack_rows(
                ["run_no", "table_name", "row_count", "inserted", "changed_keys"],
                metrics,
            )
        )

    return union_all(map(compute_table_metrics, STAR_TABLES))
