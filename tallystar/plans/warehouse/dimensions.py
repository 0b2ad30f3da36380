"""Dimension loaders. Each compares incoming rows with its target table and commits the changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tallystar.functions.names import alias_expressions
from tallystar.operators.columns import cast_columns
from tallystar.operators.constraints import ConstraintError
from tallystar.operators.dimensions import (
    CLOSED,
    deduplicate_by_key,
    get_new_rows_by_hash,
    get_pending_rows,
    scd1_merge,
    scd2_backfill,
    scd2_merge,
)
from tallystar.operators.joins import join_translations
from tallystar.operators.ordering import dedup_keep_last
from tallystar.operators.skew import lookup_join
from tallystar.plans.warehouse import schema
from tallystar.plans.warehouse.calendar import FIRST_DAY, LAST_DAY, build_calendar
from tallystar.plans.warehouse.publishing import (
    LoadReport,
    publish_changes,
    publish_dimension_rows,
)
from tallystar.plans.warehouse.schema import Warehouse
from tallystar.plans.warehouse.shop import (
    CUSTOMERS,
    DELIVERY_ORDER,
    GEOLOCATION,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Shop,
)
from tallystar.sources.tables import TableSpec, scan_table

# A change to one of these columns creates a new SCD2 customer version. A zip code change alone does not.
TRACKED_ADDRESS_COLUMNS = ("customer_city", "customer_state")
_VERSION_ORDER = ("start_date", "customer_id")


def _with_geolocation(
    df: DataFrame, spec: TableSpec, zip_column: str, shop: Shop, raw: DataFrame
) -> DataFrame:
    """Enrich rows with geolocation by zip prefix. Versions that are only being closed keep their existing values."""
    geo_fields = [name for name in spec.schema if name in GEOLOCATION.schema]
    points = cast_columns(shop.places(), schema.COORDINATES, lenient=True)
    zip_lookup = points.select(
        col("geolocation_zip_code_prefix").alias(zip_column),
        struct(*geo_fields).alias("_place"),
    )
    geo_columns = {name: col("_place")[name] for name in geo_fields}
    if "change" in df.columns:
        geo_columns = {
            name: when(col("change") == CLOSED, col(name)).otherwise(expr)
            for name, expr in geo_columns.items()
        }
    return (
        lookup_join(df, zip_lookup, zip_column, "left", origin=raw)
        .withColumns(geo_columns)
        .drop("_place")
    )


def _missing_geolocation_metric(is_new: Column) -> dict[str, Column]:
    return {"without_geolocation": count_if(is_new & col("geolocation_lat").isNull())}


def load_dim_date(
    warehouse: Warehouse,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    holidays: DataFrame | None = None,
) -> LoadReport:
    """Insert the dates from ``start`` to ``end`` that are missing from the date dimension."""
    spec = schema.DIM_DATE
    dates = build_calendar(warehouse.spark, start, end, holidays)
    new_dates = dates.join(
        scan_table(warehouse[spec], "date_key"), "date_key", "left_anti"
    )
    return publish_changes(
        warehouse, spec, new_dates, LoadReport(spec.name, new_dates.count())
    )


def _predates_history(
    warehouse: Warehouse, spec: TableSpec, effective_date: date | None
) -> bool:
    max_start_date = warehouse[spec].highest("start_date")
    return (
        effective_date is not None
        and max_start_date is not None
        and effective_date < max_start_date
    )


def _validate_load_date(warehouse: Warehouse, spec: TableSpec, load_date: date) -> None:
    if _predates_history(warehouse, spec, load_date):
        max_start_date = warehouse[spec].highest("start_date")
        raise ConstraintError(
            f"cannot load {spec.name} as of {load_date}: its history already reaches {max_start_date}"
        )


def _compute_scd2_changes(
    warehouse: Warehouse,
    spec: TableSpec,
    addresses: DataFrame,
    min_start_date: date | None,
) -> DataFrame:
    merge_fn = (
        scd2_backfill
        if _predates_history(warehouse, spec, min_start_date)
        else scd2_merge
    )
    existing = warehouse[spec].read_for(addresses, "customer_id")
    return merge_fn(
        existing, addresses, "customer_id", "customer_key", TRACKED_ADDRESS_COLUMNS
    )


def merge_addresses(
    warehouse: Warehouse, spec: TableSpec, addresses: DataFrame, min_start_date: date
) -> LoadReport:
    """Merge addresses, unique per customer and ``start_date``, into an SCD Type 2 table.

    No address may start before ``min_start_date``. Raises ``ConstraintError`` if that date precedes the table's
    latest ``start_date``.
    """
    _validate_load_date(warehouse, spec, min_start_date)
    return publish_dimension_rows(
        warehouse,
        spec,
        _compute_scd2_changes(warehouse, spec, addresses, min_start_date),
        _VERSION_ORDER,
    )


def get_addresses_for_load(customers: DataFrame, load_date: date) -> DataFrame:
    """Return the first address received for each customer, effective from ``load_date``."""
    deduped = deduplicate_by_key(customers, "customer_id", DELIVERY_ORDER)
    return deduped.select(*schema.CUSTOMER_ADDRESS, lit(load_date).alias("start_date"))


def get_address_snapshots(customers: DataFrame) -> DataFrame:
    """Return each customer's first address in each extract, effective from the extract date."""
    deduped = deduplicate_by_key(customers, ["customer_id", "extract_date"], "line_no")
    return deduped.selectExpr(*schema.CUSTOMER_ADDRESS, "extract_date AS start_date")


def load_dim_customer(
    warehouse: Warehouse, shop: Shop, load_date: date | None = None
) -> LoadReport:
    """Insert a version for each new or changed customer and close the previous version (SCD Type 2).

    With ``load_date``, all rows form one batch effective on that date, which must not precede the latest stored
    ``start_date``. Otherwise, each extract is effective from its extract date, and older extracts are backfilled
    into the history. When backfilling, also pass all subsequent extracts, as a scheduled load does.
    """
    spec = schema.DIM_CUSTOMER
    raw = shop[CUSTOMERS]
    if load_date is None:
        addresses, (min_start_date,) = (
            get_address_snapshots(raw),
            raw.agg(F.min("extract_date")).first(),
        )
    else:
        _validate_load_date(warehouse, spec, load_date)
        current = warehouse[spec].read_for(raw, "customer_id").filter("is_current = 1")
        raw = get_pending_rows(current, raw, "customer_id", TRACKED_ADDRESS_COLUMNS)
        addresses = get_addresses_for_load(raw, load_date)
        min_start_date = load_date
    null_geo_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in spec.schema.items()
        if name in GEOLOCATION.schema
    }
    changes = _compute_scd2_changes(
        warehouse, spec, addresses.withColumns(null_geo_columns), min_start_date
    )
    geocoded = _with_geolocation(changes, spec, "customer_zip_code_prefix", shop, raw)
    return publish_dimension_rows(
        warehouse,
        spec,
        geocoded,
        _VERSION_ORDER,
        _missing_geolocation_metric(col("change") != CLOSED),
    )


def load_corrected_addresses(
    warehouse: Warehouse, shop: Shop, load_date: date
) -> list[LoadReport]:
    """Merge each customer's first address in an extract, then apply their last as a same-day correction."""
    extract = shop[CUSTOMERS]
    corrections = dedup_keep_last(extract, "customer_id", DELIVERY_ORDER)
    return [
        merge_addresses(
            warehouse,
            schema.CUSTOMER_HISTORY,
            get_addresses_for_load(df, load_date),
            load_date,
        )
        for df in (extract, corrections)
    ]


def load_dim_products(
    warehouse: Warehouse, shop: Shop, translation: DataFrame | None = None
) -> LoadReport:
    """Insert new products with their English category name. Updates to existing products are ignored."""
    spec = schema.DIM_PRODUCTS
    raw = get_pending_rows(warehouse[spec].read(), shop[PRODUCTS], "product_id")
    new_products = get_new_rows_by_hash(
        warehouse[spec].read(), raw, "product_id", DELIVERY_ORDER
    )
    category_lookup = shop.translation() if translation is None else translation
    translated = join_translations(
        new_products, category_lookup, "product_category_name", origin=raw
    )
    return publish_dimension_rows(
        warehouse,
        spec,
        cast_columns(translated, schema.MEASURE_SCHEMA, lenient=True),
        "product_id",
    )


def upsert_products(warehouse: Warehouse, shop: Shop, load_date: date) -> LoadReport:
    """Upsert one extract's products into the catalogue, preserving surrogate keys (SCD Type 1)."""
    spec = schema.PRODUCT_CATALOGUE
    products = cast_columns(
        deduplicate_by_key(shop[PRODUCTS], "product_id", DELIVERY_ORDER),
        schema.MEASURE_SCHEMA,
        lenient=True,
    )
    loaded_on = lit(load_date)
    updates = products.select(
        *schema.PRODUCT_ATTRIBUTES,
        *alias_expressions(first_loaded=loaded_on, last_loaded=loaded_on),
    )
    existing = warehouse[spec].read_for(shop[PRODUCTS], "product_id")
    changes = scd1_merge(
        existing, updates, "product_id", "product_key", keep="first_loaded"
    )
    return publish_dimension_rows(warehouse, spec, changes, "product_id")


def load_dim_sellers(warehouse: Warehouse, shop: Shop) -> LoadReport:
    """Insert new sellers with the coordinates of their zip prefix."""
    spec = schema.DIM_SELLERS
    raw = get_pending_rows(warehouse[spec].read(), shop[SELLERS], "seller_id")
    new_sellers = get_new_rows_by_hash(
        warehouse[spec].read(), raw, "seller_id", DELIVERY_ORDER
    )
    geocoded = _with_geolocation(new_sellers, spec, "seller_zip_code_prefix", shop, raw)
    return publish_dimension_rows(
        warehouse,
        spec,
        geocoded,
        "seller_id",
        notes=_missing_geolocation_metric(lit(True)),
    )


def load_dim_orders(warehouse: Warehouse, shop: Shop) -> LoadReport:
    """Insert new orders. Existing orders are never updated, even if the source resends them."""
    existing = warehouse[schema.DIM_ORDERS].read()
    new_orders = get_new_rows_by_hash(
        existing,
        get_pending_rows(existing, shop[ORDERS], "order_id"),
        "order_id",
        DELIVERY_ORDER,
    )
    return publish_dimension_rows(warehouse, schema.DIM_ORDERS, new_orders, "order_id")
