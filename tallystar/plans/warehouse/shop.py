"""Definitions and readers for the shop's seven raw sources and their extracts."""

import threading
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallystar.operators.columns import select_columns
from tallystar.operators.dimensions import deduplicate_by_key
from tallystar.operators.reshape import union_all
from tallystar.scratch import materialize
from tallystar.session import run_in_parallel
from tallystar.sources.csv import scan_csv
from tallystar.sources.literals import create_inline_table
from tallystar.sources.raw import Source

# Sort order for deduplication: the first row per key is kept.
DELIVERY_ORDER = ("extract_date", "line_no")
ITEM_KEY = ("order_id", "order_item_id")
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Fallback English names for common product categories, used when the source folder has no translation table.
CATEGORY_TRANSLATIONS = {
    "casa": "home",
    "beleza": "beauty",
    "esporte": "sports",
    "moveis": "furniture",
    "livros": "books",
    "jardim": "garden",
    "roupas": "clothing",
    "jogos": "games",
    "cozinha": "kitchen",
    "panelas": "kitchen",
    "musica": "music",
    "ferramentas": "tools",
}


def _csv_source(name: str, **schema: str) -> Source:
    return Source(
        name, {"line_no": "bigint", **schema}, partial(scan_csv, position="line_no")
    )


CUSTOMERS = _csv_source(
    "shop_customers",
    extract_date="date",
    customer_id="string",
    customer_zip_code_prefix="string",
    customer_city="string",
    customer_state="string",
)
SELLERS = _csv_source(
    "shop_sellers",
    extract_date="date",
    seller_id="string",
    seller_zip_code_prefix="string",
    seller_city="string",
    seller_state="string",
)
GEOLOCATION = _csv_source(
    "shop_geolocation",
    geolocation_zip_code_prefix="string",
    geolocation_lat="double",
    geolocation_lng="double",
    geolocation_city="string",
    geolocation_state="string",
)
PRODUCTS = _csv_source(
    "shop_products",
    extract_date="date",
    product_id="string",
    product_category_name="string",
    product_name_lenght="int",
    product_description_lenght="int",
    product_photos_qty="int",
    **dict.fromkeys(PRODUCT_MEASURES, "double"),
)
ORDERS = _csv_source(
    "shop_orders",
    extract_date="date",
    order_id="string",
    customer_id="string",
    order_status="string",
    order_purchase_timestamp="timestamp_ntz",
)
ORDER_ITEMS = _csv_source(
    "shop_order_items",
    extract_date="date",
    order_id="string",
    order_item_id="int",
    product_id="string",
    seller_id="string",
    price="decimal(10,2)",
    freight_value="decimal(10,2)",
)
REVIEWS = _csv_source(
    "shop_reviews",
    extract_date="date",
    review_id="string",
    order_id="string",
    review_score="int",
    review_comment_message="string",
    review_creation_date="timestamp_ntz",
)
TRANSLATION = Source(
    "shop_category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
    scan_csv,
)

SOURCES = (CUSTOMERS, SELLERS, GEOLOCATION, PRODUCTS, ORDERS, ORDER_ITEMS, REVIEWS)
INCREMENTAL_SOURCES = tuple(
    source for source in SOURCES if "extract_date" in source.schema
)
# Natural key columns by source name.
NATURAL_KEYS = {
    CUSTOMERS.name: ("customer_id",),
    SELLERS.name: ("seller_id",),
    PRODUCTS.name: ("product_id",),
    ORDERS.name: ("order_id",),
    ORDER_ITEMS.name: ITEM_KEY,
    REVIEWS.name: ("review_id",),
}


class Shop:
    """A view of the raw sources for one load. ``shop[ORDERS]`` returns that source's DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        reader: Callable[[Source], DataFrame],
        parent: "Shop | None" = None,
    ):
        self.spark = spark
        self._read = reader
        self._whole = parent
        self._places: DataFrame | None = None
        self._places_lock = threading.Lock()

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, default_extract_date: date | None = None
    ) -> "Shop":
        """Open the sources in ``folder``. CSV files without an ``extract_date`` use ``default_extract_date``."""
        sources = {source.name: source for source in (*SOURCES, TRANSLATION)}

        @cache
        def read_source(name: str) -> DataFrame:
            df = sources[name].read(spark, folder)
            if default_extract_date is not None and "extract_date" not in df.columns:
                df = df.withColumn("extract_date", lit(default_extract_date))
            schema_columns = list(sources[name].schema)
            return (
                df
                if df.columns == schema_columns
                else select_columns(df, schema_columns)
            )

        return cls(spark, lambda source: read_source(source.name))

    def __getitem__(self, source: Source) -> DataFrame:
        return self._read(source)

    def translation(self) -> DataFrame:
        """Return the English category name lookup table, falling back to ``CATEGORY_TRANSLATIONS``."""
        try:
            return self[TRANSLATION]
        except FileNotFoundError:
            return create_inline_table(
                self.spark, CATEGORY_TRANSLATIONS.items(), TRANSLATION.schema
            )

    def places(self) -> DataFrame:
        """Return the first geolocation row per zip prefix, materialized once for all loads from these sources."""
        if self._whole is not None:
            return self._whole.places()
        with self._places_lock:
            if self._places is None:
                self._places = materialize(
                    deduplicate_by_key(
                        self[GEOLOCATION], "geolocation_zip_code_prefix", "line_no"
                    )
                )
            return self._places

    def extract_dates(self, *sources: Source) -> list[date]:
        """Return the sorted, distinct extract dates across ``sources``."""
        dates_df = union_all(
            [self[source].select("extract_date") for source in sources]
        ).distinct()
        return sorted(row.extract_date for row in dates_df.collect())

    def delivered_on(self, extract_date: date) -> "Shop":
        """Filter incremental sources to a single extract date. Other sources are unfiltered."""
        return self.restricted(lambda _: col("extract_date") == extract_date)

    def delivered_by(self, cutoff_date: date) -> "Shop":
        """Filter incremental sources to extracts on or before ``cutoff_date``. Other sources are unfiltered."""
        return self.restricted(lambda _: col("extract_date") <= cutoff_date)

    def deliveries(self, dates_by_source: Mapping[str, Collection[date]]) -> "Shop":
        """Filter each incremental source to the extract dates listed under its name. Other sources are unfiltered."""
        return self.restricted(
            lambda source: col("extract_date").isin(
                sorted(dates_by_source.get(source.name, ()))
            )
        )

    def restricted(self, condition: Callable[[Source], Column]) -> "Shop":
        """Return a view that filters each incremental source by ``condition(source)``."""

        def read_filtered(source: Source) -> DataFrame:
            return (
                self[source].filter(condition(source))
                if source in INCREMENTAL_SOURCES
                else self[source]
            )

        return Shop(self.spark, read_filtered, self)

    def landed(self, sources: Collection[Source] = INCREMENTAL_SOURCES) -> "Shop":
        """Stage ``sources`` as Parquet to avoid reparsing them and to give joins accurate size statistics."""
        staged_dfs = run_in_parallel(
            self.spark,
            [lambda source=source: materialize(self[source]) for source in sources],
        )
        staged = {source.name: df for source, df in zip(sources, staged_dfs)}
        return Shop(
            self.spark,
            lambda source: (
                staged[source.name] if source.name in staged else self[source]
            ),
            self,
        )
