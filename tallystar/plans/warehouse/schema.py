"""Table specs and constraints for the seven-table star schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit

from tallystar.functions.names import alias_expressions
from tallystar.operators.constraints import (
    ConstraintError,
    check_foreign_key,
    check_unique,
)
from tallystar.operators.filters import filter_nulls
from tallystar.operators.reshape import union_labelled
from tallystar.plans.warehouse.shop import ORDER_ITEMS, PRODUCT_MEASURES, REVIEWS
from tallystar.sources.tables import ParquetTable, Table, TableSpec

COORDINATES = {"geolocation_lat": "decimal(10,8)", "geolocation_lng": "decimal(11,8)"}
MEASURE_SCHEMA = dict.fromkeys(PRODUCT_MEASURES, "decimal(10,2)")
MONEY_TOTAL_TYPE = "decimal(20,2)"
# Maximum expected length of a string column, excluding review comments.
MAX_TEXT_LENGTH = 255

CUSTOMER_ADDRESS = {
    "customer_id": "string",
    "customer_zip_code_prefix": "string",
    "customer_city": "string",
    "customer_state": "string",
}
VALIDITY_COLUMNS = {"start_date": "date", "end_date": "date", "is_current": "int"}
PRODUCT_ATTRIBUTES = {
    "product_id": "string",
    "product_category_name": "string",
    "product_name_lenght": "int",
    "product_description_lenght": "int",
    "product_photos_qty": "int",
    **MEASURE_SCHEMA,
}
ORDER_ATTRIBUTES = {
    "order_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "timestamp_ntz",
}

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": "string",
        "full_date": "date",
        "day_of_week": "int",
        "day_of_week_name": "string",
        "day_of_month": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "fiscal_year": "int",
        "is_weekend": "int",
        "is_holiday": "int",
    },
    key=("date_key",),
    unique=("full_date",),
    required=("full_date",),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    {
        "customer_key": "bigint",
        **CUSTOMER_ADDRESS,
        **COORDINATES,
        "geolocation_city": "string",
        "geolocation_state": "string",
        **VALIDITY_COLUMNS,
    },
    key=("customer_key",),
    # Nulls compare as equal in this constraint, so each customer has at most one open version.
    unique=("customer_id", "end_date"),
    required=("customer_id", "start_date", "is_current"),
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    {
        "product_key": "bigint",
        **PRODUCT_ATTRIBUTES,
        "product_category_name_english": "string",
    },
    key=("product_key",),
    unique=("product_id",),
    required=("product_id",),
)
DIM_SELLERS = TableSpec(
    "dim_sellers",
    {
        "seller_key": "bigint",
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
        **COORDINATES,
    },
    key=("seller_key",),
    unique=("seller_id",),
    required=("seller_id",),
)
DIM_ORDERS = TableSpec(
    "dim_orders",
    # Store customer_id so late-arriving items can resolve their customer key without rereading old extracts.
    {"order_key": "bigint", **ORDER_ATTRIBUTES, "customer_id": "string"},
    key=("order_key",),
    unique=("order_id",),
    required=("order_id",),
)
FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    {
        "order_item_key": "bigint",
        "order_key": "bigint",
        "order_item_id": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "seller_key": "bigint",
        "date_key": "string",
        "price": "decimal(10,2)",
        "freight_value": "decimal(10,2)",
    },
    key=("order_item_key",),
    unique=("order_key", "order_item_id"),
    required=("order_item_id",),
    parents={
        "order_key": DIM_ORDERS,
        "customer_key": DIM_CUSTOMER,
        "product_key": DIM_PRODUCTS,
        "seller_key": DIM_SELLERS,
        "date_key": DIM_DATE,
    },
    partitions={"sale_month": "int(left(date_key, 6))"},
    sort_by=("date_key", "product_key"),
)
FACT_REVIEWS = TableSpec(
    "fact_reviews",
    {
        "review_key": "bigint",
        "review_id": "string",
        "order_key": "bigint",
        "review_score": "int",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
    },
    key=("review_key",),
    unique=("review_id",),
    required=("review_id",),
    parents={"order_key": DIM_ORDERS},
    long_text=("review_comment_message",),
    sort_by=("order_key",),
)

# In dependency order: parent tables precede the tables that reference them.
STAR_TABLES = (
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_PRODUCTS,
    DIM_SELLERS,
    DIM_ORDERS,
    FACT_ORDER_ITEMS,
    FACT_REVIEWS,
)

# Raw fact rows that cannot be loaded yet.
PENDING_ITEMS = TableSpec("waiting_order_items", ORDER_ITEMS.schema)
PENDING_REVIEWS = TableSpec(
    "waiting_reviews", REVIEWS.schema, long_text=FACT_REVIEWS.long_text
)
# Permanently rejected raw fact rows, plus rows from any source with a missing natural key (stored as JSON).
REJECTED_ITEMS = TableSpec(
    "rejected_order_items", {**ORDER_ITEMS.schema, "reason": "string"}
)
REJECTED_REVIEWS = TableSpec(
    "rejected_reviews",
    {**REVIEWS.schema, "reason": "string"},
    long_text=FACT_REVIEWS.long_text,
)
REJECTED_ROWS = TableSpec(
    "rejected_rows",
    {
        "source": "string",
        "extract_date": "date",
        "line_no": "bigint",
        "reason": "string",
        "content": "string",
    },
    long_text=("content",),
)
# Logs each extract's load date and effective date. An extract that later gains rows is reloaded and logged again.
DELIVERIES = TableSpec(
    "deliveries",
    {
        "source": "string",
        "extract_date": "date",
        "rows_read": "bigint",
        "loaded_on": "date",
        "holds_from": "date",
    },
)
LOAD_CONTROL_TABLES = (
    PENDING_ITEMS,
    PENDING_REVIEWS,
    REJECTED_ITEMS,
    REJECTED_REVIEWS,
    REJECTED_ROWS,
    DELIVERIES,
)

# Tables outside the star schema: address history without geolocation, the updated catalogue and a surrogate key map.
CUSTOMER_HISTORY = TableSpec(
    "customer_history",
    {"customer_key": "bigint", **CUSTOMER_ADDRESS, **VALIDITY_COLUMNS},
    DIM_CUSTOMER.key,
    DIM_CUSTOMER.unique,
    DIM_CUSTOMER.required,
)
PRODUCT_CATALOGUE = TableSpec(
    "product_catalogue",
    {
        "product_key": "bigint",
        **PRODUCT_ATTRIBUTES,
        "first_loaded": "date",
        "last_loaded": "date",
    },
    DIM_PRODUCTS.key,
    DIM_PRODUCTS.unique,
    DIM_PRODUCTS.required,
)
ITEM_KEY_MAP = TableSpec(
    "item_key_map",
    {
        "order_id": "string",
        "order_item_id": "int",
        "load_date": "date",
        "order_item_key": "bigint",
    },
    key=("order_item_key",),
    unique=("order_id", "order_item_id"),
)

# The column summed for each fact table's control total.
_CONTROL_TOTALS = {FACT_ORDER_ITEMS.name: "price", FACT_REVIEWS.name: "review_score"}


class Warehouse:
    """Provides access to stored tables by spec, e.g. ``warehouse[DIM_ORDERS]``.

    If ``checked`` is set, loads validate a table's constraints before publishing to it. Validation scans all of the
    table's keys, so it is better suited to full loads than to small incremental loads into very large tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[TableSpec], Table],
        *,
        checked: bool = False,
    ):
        self.spark = spark
        self._open_table = open_table
        self.checked = checked
        self._tables: dict[str, Table] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, *, checked: bool = False
    ) -> "Warehouse":
        """Return a warehouse backed by Parquet tables under ``root``."""
        return cls(spark, partial(ParquetTable, spark, root), checked=checked)

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables[spec.name] = self._open_table(spec)
        return self._tables[spec.name]

    def violations(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Return one row per table constraint with the number of ``violations`` in ``df``."""
        counts = {
            "not null": filter_nulls(df, spec.never_null, keep_null=True)
            .groupBy()
            .count()
        }
        for keys in filter(None, (spec.key, spec.unique)):
            counts[f"unique ({', '.join(keys)})"] = (
                check_unique(df, keys).groupBy().count()
            )
        for key, parent in spec.parents.items():
            counts[f"foreign key ({key})"] = check_foreign_key(
                df, self[parent].read(), key
            ).select("orphan_rows")
        return union_labelled(
            "constraint",
            {name: count_df.toDF("violations") for name, count_df in counts.items()},
        )

    def require_valid(self, spec: TableSpec, df: DataFrame) -> None:
        """Raise ``ConstraintError`` if ``df`` violates any of the table's constraints."""
        if violation_counts := {
            name: count for name, count in self.violations(spec, df).collect() if count
        }:
            raise ConstraintError(
                f"{spec.name} would break its constraints: {violation_counts}"
            )


def create_star_schema(warehouse: Warehouse, *, replace: bool = False) -> None:
    """Create any missing star schema and load control tables. If ``replace`` is set, drop them all first."""
    specs = (*STAR_TABLES, *LOAD_CONTROL_TABLES)
    if replace:
        for spec in reversed(specs):
            warehouse[spec].drop()
    for spec in specs:
        warehouse[spec].create()


def constraint_report(warehouse: Warehouse) -> DataFrame:
    """Return the violation count for every constraint in the stored star schema."""
    violations_by_table = {
        spec.name: warehouse.violations(spec, warehouse[spec].read())
        for spec in STAR_TABLES
    }
    return union_labelled("table_name", violations_by_table)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, distinct primary key count and, for fact tables, the sum of the main measure."""

    def compute_totals(spec: TableSpec) -> DataFrame:
        measure_column = _CONTROL_TOTALS.get(spec.name)
        total = coalesce(F.sum(measure_column), lit(0)) if measure_column else lit(None)
        agg_exprs = alias_expressions(
            row_count=F.count("*"),
            distinct_keys=count_distinct(*spec.key),
            total=total.cast(MONEY_TOTAL_TYPE),
        )
        return warehouse[spec].read().agg(*agg_exprs)

    return union_labelled(
        "table_name", {spec.name: compute_totals(spec) for spec in STAR_TABLES}
    )
