"""Star schema reports. Fact tables are pre-aggregated by order before being joined, to avoid fan-out."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    quarter,
    trunc,
    try_divide,
    xxhash64,
)

from tallystar.functions.names import (
    ColumnOrName,
    column,
    alias_expressions,
    stack_rows,
)
from tallystar.operators.filters import add_binary_label
from tallystar.operators.joins import get_versions_as_of, as_of_join
from tallystar.operators.ordering import sort_rows, top_k
from tallystar.operators.skew import lookup_join
from tallystar.plans.warehouse.schema import MONEY_TOTAL_TYPE
from tallystar.plans.warehouse.star import StarSchema

MIN_SATISFIED_SCORE = 4
GRAINS = ("day", "week", "month", "quarter")
# HyperLogLog sketches use 2^14 buckets, for a standard error of about 0.8%.
_SKETCH_BITS = 14


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of non-null amounts, or null if there are none."""
    return F.sum(column(amount)).cast(MONEY_TOTAL_TYPE)


def sum_money_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact sum of non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(column(amount)), lit(0)).cast(MONEY_TOTAL_TYPE)


def _sum_counts(count_column: str) -> Column:
    return coalesce(F.sum(count_column), lit(0))


def revenue_by_city(star: StarSchema, *, current_only: bool = True) -> DataFrame:
    """Sum payments by the city of the customer version that each sale references.

    By default, sales that reference a historical version are excluded. With ``current_only=False``, they are
    attributed to the city recorded at load time.
    """
    sales = star.sales("customer_city", current_only=current_only)
    return sales.groupBy("customer_city").agg(sum_money("payment").alias("revenue"))


def top_cities_recent(
    star: StarSchema, now: date, days: int = 30, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cities by revenue since ``days`` before ``now``, for current customer versions only."""
    recent_sales = star.sales(
        "customer_city", current_only=True, since=now - timedelta(days=days)
    )
    city_totals = recent_sales.groupBy("customer_city").agg(
        *alias_expressions(
            orders=count_distinct("order_key"), revenue=sum_money("payment")
        )
    )
    return top_k(city_totals, "revenue", k, ties="customer_city").select(
        "rank", *city_totals.columns
    )


def category_by_quarter(star: StarSchema, year: int) -> DataFrame:
    """Aggregate item count and revenue, excluding freight, by quarter and English category name.

    Results are sorted by descending revenue within each quarter.
    """
    category = "product_category_name_english"
    totals = (
        star.sales(category)
        .filter(col("date_key").between(f"{year}0101", f"{year}1231"))
        .groupBy(
            *alias_expressions(
                fiscal_year=F.year("sale_date"), quarter=quarter("sale_date")
            ),
            category,
        )
        .agg(*alias_expressions(items_sold=count("*"), revenue=sum_money("price")))
    )
    ranked = sort_rows(
        totals,
        {"quarter": True, "revenue": False, category: True},
        position="sort_position",
    )
    return ranked.withColumn("sort_position", col("sort_position").cast("int"))


def _spend_per_order(star: StarSchema, *attributes: str) -> DataFrame:
    aggregations = alias_expressions(
        items=count("*"), paid_items=count("payment"), total_spent=sum_money("payment")
    )
    return star.sales(*attributes).groupBy("order_key", *attributes).agg(*aggregations)


def _rating_per_order(star: StarSchema) -> DataFrame:
    return (
        star.reviews()
        .groupBy("order_key")
        .agg(*alias_expressions(reviews=count("*"), avg_rating=avg("review_score")))
    )


def _label_satisfaction(df: DataFrame, is_satisfied: Column) -> DataFrame:
    return add_binary_label(
        df, "satisfaction", is_satisfied, "Satisfied", "Unsatisfied"
    )


def satisfaction_vs_value(star: StarSchema) -> DataFrame:
    """Compute count, average payment and average score by satisfaction over each order's (sale, review) pairs.

    A sale without a review counts once, as unsatisfied. To avoid a many-to-many join, an order's item totals
    are weighted by its review count, and its score totals by its item count.
    """
    is_satisfied = (col("review_score") >= MIN_SATISFIED_SCORE).alias("satisfied")
    review_totals = (
        star.reviews()
        .groupBy("order_key", is_satisfied)
        .agg(
            *alias_expressions(
                reviews=count("*"),
                scored=count("review_score"),
                points=F.sum("review_score"),
            )
        )
    )
    orders = _label_satisfaction(
        _spend_per_order(star).join(review_totals, "order_key", "left"),
        col("satisfied"),
    )
    item_count = col("items")
    review_count = coalesce("reviews", lit(1))

    def weighted_mean(sum_column: str, count_column: str, weight: Column) -> Column:
        return try_divide(
            *[
                F.sum(col(name).cast("double") * weight)
                for name in (sum_column, count_column)
            ]
        )

    return orders.groupBy("satisfaction").agg(
        *alias_expressions(
            orders=F.sum(item_count * review_count),
            avg_order_value=weighted_mean("total_spent", "paid_items", review_count),
            avg_rating=weighted_mean("points", "scored", item_count),
        )
    )


def satisfaction_by_order(star: StarSchema) -> DataFrame:
    """Like ``satisfaction_vs_value``, but count each order once, using its total spend and average rating."""
    orders = _spend_per_order(star).join(_rating_per_order(star), "order_key", "left")
    return (
        _label_satisfaction(orders, col("avg_rating") >= MIN_SATISFIED_SCORE)
        .groupBy("satisfaction")
        .agg(
            *alias_expressions(
                orders=count("*"),
                avg_order_value=avg(col("total_spent").cast("double")),
                avg_rating=avg("avg_rating"),
            )
        )
    )


def order_spend_and_rating(star: StarSchema) -> DataFrame:
    """Return total spend and average rating per order, aggregating before the join to avoid double counting."""
    orders = _spend_per_order(star, "order_id").join(
        _rating_per_order(star), "order_key", "left"
    )
    return orders.select(
        "order_id", "items", "total_spent", "reviews", "avg_rating"
    ).fillna({"reviews": 0})


def _daily_totals(star: StarSchema, **aggregations: Column) -> DataFrame:
    """Left join daily sales aggregates onto the calendar. Aggregates are null for dates with no sales."""
    daily_sales = (
        star.sales()
        .groupBy(col("sale_date").alias("full_date"))
        .agg(*alias_expressions(**aggregations))
    )
    return star.calendar().join(daily_sales, "full_date", "left")


def sales_by_period(star: StarSchema, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Return a zero-filled sales time series at each grain. Weeks start on Monday.

    An order has a single purchase date, so daily distinct order counts are additive over longer periods.
    """
    if unknown_grains := set(grains) - {*GRAINS, "year"}:
        raise ValueError(f"unknown grains: {sorted(unknown_grains)}")
    daily_sales = _daily_totals(
        star,
        items=count("*"),
        orders=count_distinct("order_key"),
        revenue=sum_money("payment"),
    )
    periods = [
        (grain, col("full_date") if grain == "day" else trunc("full_date", grain))
        for grain in grains
    ]
    return (
        daily_sales.select(
            stack_rows(["grain", "period_start"], periods), "items", "orders", "revenue"
        )
        .groupBy("grain", "period_start")
        .agg(
            *alias_expressions(
                items=_sum_counts("items"),
                orders=_sum_counts("orders"),
                revenue=sum_money_or_zero("revenue"),
            )
        )
    )


def sales_calendar_drilldown(star: StarSchema) -> DataFrame:
    """Roll up revenue overall and for each year, quarter and month with sales, with weekend and holiday subtotals."""
    periods = [
        ("total", "all"),
        ("year", col("fiscal_year").cast("string")),
        ("quarter", format_string("%d-Q%d", "fiscal_year", "quarter")),
        ("month", format_string("%d-%02d", "fiscal_year", "month")),
    ]
    revenue = col("revenue")
    return (
        _daily_totals(star, items=count("*"), revenue=sum_money("payment"))
        .select("*", stack_rows(["level", "period"], periods))
        .groupBy("level", "period")
        .agg(
            *alias_expressions(
                items=_sum_counts("items"),
                revenue=sum_money_or_zero(revenue),
                weekend_revenue=sum_money_or_zero(revenue * col("is_weekend")),
                holiday_revenue=sum_money_or_zero(revenue * col("is_holiday")),
            )
        )
        .filter((col("items") > 0) | (col("level") == "total"))
    )


def customers_as_of(star: StarSchema, *days: date) -> DataFrame:
    """Return each customer's address as of each date, omitting customers first seen after that date."""
    return get_versions_as_of(star.customer_history(), *days).drop("is_current")


def revenue_by_state_at_purchase(star: StarSchema) -> DataFrame:
    """Aggregate sales by customer state as of the purchase date, regardless of the version each sale references."""
    # Pre-aggregate to limit join skew: each customer contributes at most one row per day.
    purchases = (
        star.sales("customer_id")
        .groupBy("customer_id", "sale_date")
        .agg(*alias_expressions(items=count("*"), revenue=sum_money("payment")))
    )
    history = star.customer_history()
    return (
        as_of_join(purchases, history, "customer_id", "sale_date", balanced=True)
        .groupBy(isnotnull("start_date").alias("has_version"), "customer_state")
        .agg(
            *alias_expressions(
                items=_sum_counts("items"), revenue=sum_money_or_zero("revenue")
            )
        )
    )


def seller_scorecard(star: StarSchema) -> DataFrame:
    """Return sales, distinct customers and ratings per seller. An order's rating counts once for each of its sellers."""
    seller_orders = (
        star.sales("seller_id", "customer_id")
        .groupBy("seller_id", "order_key", "customer_id")
        .agg(*alias_expressions(items=count("*"), revenue=sum_money("payment")))
    )
    ratings = _rating_per_order(star)
    joined = lookup_join(
        seller_orders,
        ratings,
        "order_key",
        "left",
        spread_by="seller_id",
        origin=star.item_orders(),
    )
    return joined.groupBy("seller_id").agg(
        *alias_expressions(
            items=_sum_counts("items"),
            orders=count("*"),
            customers=count_distinct("customer_id"),
            revenue=sum_money_or_zero("revenue"),
            rated_orders=count("avg_rating"),
            avg_rating=avg("avg_rating"),
        )
    )


def approx_orders_by_state(star: StarSchema) -> DataFrame:
    """Estimate distinct order and customer counts per seller state and overall.

    Only fixed-size HyperLogLog sketches are shuffled, not the IDs. The total is the union of the per-state sketches.
    """
    id_columns = {"approx_orders": "order_key", "approx_customers": "customer_id"}
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(xxhash64(key), _SKETCH_BITS).alias(name)
        for name, key in id_columns.items()
    ]
    sales = star.sales("seller_state", "customer_id")
    state_sketches = sales.groupBy("seller_state").agg(
        count("*").alias("items"), *sketches
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in id_columns]
    state_totals = state_sketches.select(
        lit(False).alias("is_total"), "seller_state", "items", *estimates
    )
    grand_total = state_sketches.agg(
        *alias_expressions(is_total=lit(True), items=_sum_counts("items")),
        *[
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in id_columns
        ],
    )
    return state_totals.unionByName(grand_total, allowMissingColumns=True)
