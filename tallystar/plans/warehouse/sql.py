"""DuckDB reference queries over views of the raw tables. Tests compare warehouse job output against them."""


def _deduplicate_sql(table: str, *keys: str) -> str:
    return f"""SELECT * FROM {table} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY extract_date, line_no) = 1"""


def _cast_decimal_sql(column: str, precision_scale: str) -> str:
    """Build a decimal cast via VARCHAR so that the value's printed representation is rounded half up."""
    return f"TRY_CAST({column}::VARCHAR AS DECIMAL({precision_scale})) AS {column}"


_MEASURE_NAMES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
_PRODUCT_COLUMNS = f"""product_id, product_category_name, product_name_lenght, product_description_lenght,
    product_photos_qty, {", ".join(_cast_decimal_sql(column, "10,2") for column in _MEASURE_NAMES)}"""

# CTEs shared by the queries below.
SHOP_CTES = f"""
WITH orders AS ({_deduplicate_sql("shop_orders", "order_id")}),
items AS ({_deduplicate_sql("shop_order_items", "order_id", "order_item_id")}),
products AS ({_deduplicate_sql("shop_products", "product_id")}),
sellers AS ({_deduplicate_sql("shop_sellers", "seller_id")}),
reviews AS ({_deduplicate_sql("shop_reviews", "review_id")}),
customers AS ({_deduplicate_sql("shop_customers", "customer_id")}),
snapshots AS ({_deduplicate_sql("shop_customers", "customer_id", "extract_date")}),
changes AS (
    SELECT *, lag(customer_city) OVER timeline AS old_city, lag(customer_state) OVER timeline AS old_state,
        CASE WHEN row_number() OVER timeline = 1 THEN 'new'
             WHEN customer_city IS DISTINCT FROM old_city OR customer_state IS DISTINCT FROM old_state THEN 'changed'
             ELSE 'unchanged' END AS change_type
    FROM snapshots WINDOW timeline AS (PARTITION BY customer_id ORDER BY extract_date)),
versions AS (
    SELECT customer_id, customer_zip_code_prefix, customer_city, customer_state, extract_date AS start_date,
        lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) - 1 AS end_date,
        (end_date IS NULL)::INT AS is_current
    FROM changes WHERE change_type <> 'unchanged'),
places AS (
    SELECT geolocation_zip_code_prefix AS zip, {_cast_decimal_sql("geolocation_lat", "10,8")},
        {_cast_decimal_sql("geolocation_lng", "11,8")}, geolocation_city, geolocation_state
    FROM shop_geolocation QUALIFY row_number() OVER (PARTITION BY zip ORDER BY line_no) = 1),
translation (product_category_name, product_category_name_english) AS (
    VALUES ('casa', 'home'), ('beleza', 'beauty'), ('esporte', 'sports'), ('moveis', 'furniture'), ('livros', 'books'),
        ('jardim', 'garden'), ('roupas', 'clothing'), ('jogos', 'games'), ('cozinha', 'kitchen'),
        ('panelas', 'kitchen'), ('musica', 'music'), ('ferramentas', 'tools')),
calendar AS (
    SELECT moment::DATE AS full_date, isodow(full_date) >= 6 AS is_weekend,
        strftime(full_date, '%m-%d') IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')
            OR full_date IN ('2016-03-25', '2017-04-14', '2018-03-30', '2019-04-19') AS is_holiday
    FROM generate_series(DATE '2016-01-01', DATE '2019-12-31', INTERVAL 1 DAY) AS days (moment)),
arrivals AS (
    SELECT i.*, o.customer_id, o.order_purchase_timestamp::DATE AS sale_date, p.product_category_name, s.seller_state,
        o.extract_date AS order_day, p.extract_date AS product_day, s.extract_date AS seller_day,
        c.extract_date AS customer_day, coalesce(year(sale_date) BETWEEN 2016 AND 2019, false) AS covered,
        CASE WHEN order_day IS NULL THEN 1 WHEN product_day IS NULL THEN 2 WHEN seller_day IS NULL THEN 3
             WHEN customer_day IS NULL THEN 4 WHEN NOT covered THEN 5 ELSE 6 END AS last_step,
        CASE WHEN last_step = 6
             THEN greatest(i.extract_date, order_day, product_day, seller_day, customer_day) END AS load_date
    FROM items i LEFT JOIN orders o USING (order_id) LEFT JOIN products p USING (product_id)
        LEFT JOIN sellers s USING (seller_id) LEFT JOIN customers c ON c.customer_id = o.customer_id),
sales AS (
    SELECT *, price + freight_value AS payment, strftime(sale_date, '%Y%m%d') AS date_key
    FROM arrivals WHERE load_date IS NOT NULL),
bound_sales AS (
    SELECT s.*, v.customer_city, v.start_date, v.is_current
    FROM sales s JOIN versions v
        ON v.customer_id = s.customer_id AND load_date BETWEEN v.start_date AND coalesce(v.end_date, load_date)),
loaded_reviews AS (
    SELECT r.*, o.extract_date AS order_day, greatest(r.extract_date, o.extract_date) AS load_date
    FROM reviews r JOIN orders o USING (order_id)),
ratings AS (SELECT order_id, count(*) AS reviews, avg(review_score) AS avg_rating FROM reviews GROUP BY ALL),
spend AS (SELECT order_id, count(*) AS items, sum(payment)::DECIMAL(20,2) AS total_spent FROM sales GROUP BY ALL)
"""

WAREHOUSE_INCREMENTAL_LOADS = f"""{SHOP_CTES},
runs AS (
    SELECT extract_date AS load_date FROM shop_customers UNION SELECT extract_date FROM shop_sellers
    UNION SELECT extract_date FROM shop_products UNION SELECT extract_date FROM shop_orders
    UNION SELECT extract_date FROM shop_order_items UNION SELECT extract_date FROM shop_reviews),
names AS (
    SELECT load_date, unnest(['dim_customer', 'dim_products', 'dim_sellers', 'dim_orders', 'fact_order_items',
        'fact_reviews']) AS table_name FROM runs),
stored AS (
    SELECT 'dim_customer' AS table_name, start_date AS inserted_on, end_date + 1 AS closed_on FROM versions
    UNION ALL SELECT 'dim_products', extract_date, NULL FROM products
    UNION ALL SELECT 'dim_sellers', extract_date, NULL FROM sellers
    UNION ALL SELECT 'dim_orders', extract_date, NULL FROM orders
    UNION ALL SELECT 'fact_order_items', load_date, NULL FROM sales
    UNION ALL SELECT 'fact_reviews', load_date, NULL FROM loaded_reviews)
SELECT load_date, table_name, count(*) FILTER (inserted_on = load_date) AS inserted,
    count(*) FILTER (closed_on = load_date) AS closed, count(*) FILTER (inserted_on <= load_date) AS total_rows
FROM names LEFT JOIN stored USING (table_name) GROUP BY ALL"""

WAREHOUSE_DATABASE_SYNC = f"""{SHOP_CTES}
SELECT table_name, row_count, row_count AS distinct_keys, total::DECIMAL(20,2) AS total FROM (
    SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL AS total FROM calendar
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM versions
    UNION ALL SELECT 'dim_products', count(*), NULL FROM products
    UNION ALL SELECT 'dim_sellers', count(*), NULL FROM sellers
    UNION ALL SELECT 'dim_orders', count(*), NULL FROM orders
    UNION ALL SELECT 'fact_order_items', count(*), coalesce(sum(price), 0) FROM sales
    UNION ALL SELECT 'fact_reviews', count(*), coalesce(sum(review_score), 0)::BIGINT FROM loaded_reviews)"""

LOAD_DIM_DATE = f"""{SHOP_CTES}
SELECT strftime(full_date, '%Y%m%d') AS date_key, full_date, isodow(full_date)::INT AS day_of_week,
    dayname(full_date) AS day_of_week_name, day(full_date)::INT AS day_of_month, month(full_date)::INT AS month,
    monthname(full_date) AS month_name, quarter(full_date)::INT AS quarter, year(full_date)::INT AS fiscal_year,
    is_weekend::INT AS is_weekend, is_holiday::INT AS is_holiday, count(order_id) AS orders
FROM calendar LEFT JOIN orders ON order_purchase_timestamp::DATE = full_date GROUP BY ALL"""

LOAD_DIM_CUSTOMER = f"""{SHOP_CTES}
SELECT row_number() OVER (ORDER BY start_date, customer_id) AS customer_key, customer_id, customer_zip_code_prefix,
    customer_city, customer_state, places.* EXCLUDE (zip), start_date, end_date, is_current
FROM versions LEFT JOIN places ON zip = customer_zip_code_prefix"""

CUSTOMER_SAME_DAY_CORRECTIONS = """
WITH loads AS (
    SELECT * FROM shop_customers WHERE customer_id IS NOT NULL
    WINDOW delivery AS (PARTITION BY customer_id, extract_date)
    QUALIFY line_no IN (min(line_no) OVER delivery, max(line_no) OVER delivery)),
moves AS (
    SELECT * FROM loads WINDOW timeline AS (PARTITION BY customer_id ORDER BY extract_date, line_no)
    QUALIFY row_number() OVER timeline = 1 OR customer_city IS DISTINCT FROM lag(customer_city) OVER timeline
        OR customer_state IS DISTINCT FROM lag(customer_state) OVER timeline),
lasting AS (SELECT * FROM moves QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id, extract_date))
SELECT row_number() OVER (ORDER BY extract_date, opened_by_correction, customer_id) AS customer_key, customer_id,
    customer_zip_code_prefix, customer_city, customer_state, extract_date AS start_date,
    lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) - 1 AS end_date,
    (end_date IS NULL)::INT AS is_current
FROM lasting JOIN (
    SELECT customer_id, extract_date, min(moves.line_no) > min(loads.line_no) AS opened_by_correction
    FROM moves JOIN loads USING (customer_id, extract_date) GROUP BY ALL) USING (customer_id, extract_date)"""

LOAD_DIM_PRODUCTS = f"""{SHOP_CTES}
SELECT row_number() OVER (ORDER BY extract_date, product_id) AS product_key, {_PRODUCT_COLUMNS},
    product_category_name_english
FROM products LEFT JOIN translation USING (product_category_name)"""

LOAD_DIM_SELLERS = f"""{SHOP_CTES}
SELECT row_number() OVER (ORDER BY extract_date, seller_id) AS seller_key, seller_id, seller_zip_code_prefix,
    seller_city, seller_state, geolocation_lat, geolocation_lng
FROM sellers LEFT JOIN places ON zip = seller_zip_code_prefix"""

LOAD_DIM_ORDERS = f"""{SHOP_CTES}
SELECT row_number() OVER (ORDER BY extract_date, order_id) AS order_key, order_id, order_status,
    order_purchase_timestamp
FROM orders"""

LOAD_FACT_ORDER_ITEMS = f"""{SHOP_CTES}
SELECT row_number() OVER (ORDER BY load_date, date_key, product_day, product_id, line_no) AS order_item_key, order_id,
    order_item_id, product_id, seller_id, customer_id, start_date AS customer_start_date, date_key, price, freight_value
FROM bound_sales"""

LOAD_FACT_REVIEWS = f"""{SHOP_CTES}
SELECT row_number() OVER (ORDER BY load_date, order_day, order_id, review_id) AS review_key, review_id, order_id,
    review_score, review_comment_message, review_creation_date
FROM loaded_reviews"""

MERGE_PRODUCTS_OVERWRITE = f"""
WITH latest AS (
    SELECT *, min(extract_date) OVER (PARTITION BY product_id) AS first_loaded
    FROM shop_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extract_date DESC, line_no) = 1)
SELECT row_number() OVER (ORDER BY first_loaded, product_id) AS product_key, {_PRODUCT_COLUMNS}, first_loaded,
    extract_date AS last_loaded
FROM latest"""

ASSIGN_SURROGATE_KEYS = f"""{SHOP_CTES}
SELECT order_id, order_item_id, extract_date AS load_date,
    row_number() OVER (ORDER BY extract_date, line_no) AS order_item_key
FROM items"""

DAILY_SUMMARY_REFRESH = f"""{SHOP_CTES}
SELECT sale_date, count(*) AS items, count(DISTINCT order_id) AS orders,
    coalesce(sum(payment), 0)::DECIMAL(20,2) AS revenue, count(DISTINCT load_date) AS refreshes,
    max(load_date) AS last_refreshed
FROM sales GROUP BY ALL"""

SALES_CLUSTERED_LAYOUT = f"""{SHOP_CTES}
SELECT date_trunc('month', sale_date)::DATE AS month_start, product_id, count(*) AS items,
    sum(price)::DECIMAL(20,2) AS revenue
FROM sales GROUP BY ALL"""

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {first_key} AS key_1, {second_key}::VARCHAR AS key_2, count(*) AS row_count,
        min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM {table} GROUP BY key_1, key_2 HAVING count(*) > 1"""
    for table, first_key, second_key in (
        ("shop_customers", "customer_id", "extract_date"),
        ("shop_sellers", "seller_id", "NULL"),
        ("shop_geolocation", "geolocation_zip_code_prefix", "NULL"),
        ("shop_products", "product_id", "NULL"),
        ("shop_orders", "order_id", "NULL"),
        ("shop_order_items", "order_id", "order_item_id"),
        ("shop_reviews", "review_id", "NULL"),
    )
)

CHECK_FOREIGN_KEYS = SHOP_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS reference, count(*) AS child_rows, count(*) FILTER (id IS NULL) AS null_rows,
        count(id) FILTER (known IS NULL) AS orphan_rows, count(DISTINCT id) FILTER (known IS NULL) AS orphan_keys
    FROM (SELECT {key} AS id FROM {child}) LEFT JOIN (SELECT {parent_key} AS known FROM {parent}) ON id = known"""
    for name, child, key, parent, parent_key in (
        ("item_order", "shop_order_items", "order_id", "orders", "order_id"),
        ("item_product", "shop_order_items", "product_id", "products", "product_id"),
        ("item_seller", "shop_order_items", "seller_id", "sellers", "seller_id"),
        ("order_customer", "shop_orders", "customer_id", "customers", "customer_id"),
        (
            "order_date",
            "shop_orders",
            "order_purchase_timestamp::DATE",
            "calendar",
            "full_date",
        ),
        ("review_order", "shop_reviews", "order_id", "orders", "order_id"),
    )
)

_REQUIRED_COLUMNS = {
    "shop_customers": "customer_id",
    "shop_sellers": "seller_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "shop_order_items": "order_id order_item_id",
    "shop_reviews": "review_id",
}
_LENGTH_LIMITED_COLUMNS = {
    "shop_customers": "customer_id customer_zip_code_prefix customer_city customer_state",
    "shop_sellers": "seller_id seller_zip_code_prefix seller_city seller_state",
    "shop_geolocation": "geolocation_zip_code_prefix geolocation_city geolocation_state",
    "shop_products": "product_id product_category_name",
    "shop_orders": "order_id customer_id order_status",
    "shop_order_items": "order_id product_id seller_id",
    "shop_reviews": "review_id order_id",
}
_DECIMAL_COLUMNS = [
    ("shop_geolocation", "geolocation_lat", "10,8"),
    ("shop_geolocation", "geolocation_lng", "11,8"),
    *[("shop_products", column, "10,2") for column in _MEASURE_NAMES],
]


def _count_violations_sql(
    table: str, column: str, rule: str, violation_condition: str
) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked,
        count(*) FILTER ({violation_condition}) AS violations, min(line_no) FILTER ({violation_condition}) AS first_line_no
    FROM (SELECT line_no, {column} AS cell FROM {table})"""


CHECK_COLUMN_LIMITS = " UNION ALL ".join(
    [
        _count_violations_sql(table, column, rule, violation_condition)
        for rule, violation_condition, columns_by_table in (
            ("not_null", "cell IS NULL", _REQUIRED_COLUMNS),
            ("max_length", "length(cell) > 255", _LENGTH_LIMITED_COLUMNS),
        )
        for table, columns in columns_by_table.items()
        for column in columns.split()
    ]
    + [
        _count_violations_sql(
            table,
            column,
            "decimal_range",
            f"NOT isnan(cell) AND TRY_CAST(cell::TEXT AS DECIMAL({precision_scale})) IS NULL",
        )
        for table, column, precision_scale in _DECIMAL_COLUMNS
    ]
)

FACT_JOIN_FUNNEL = f"""{SHOP_CTES},
steps AS (
    SELECT step_no::INT AS step_no,
        ['raw', 'start', 'orders', 'products', 'sellers', 'customers', 'dates'][step_no + 1] AS step,
        CASE WHEN step_no = 0 THEN (SELECT count(*) FROM shop_order_items)
             ELSE (SELECT count(*) FROM arrivals WHERE last_step >= step_no) END AS rows_left
    FROM range(7) AS numbers (step_no))
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_lost FROM steps"""

DELAYED_ORDER_ITEMS = f"""{SHOP_CTES}
SELECT order_id, order_item_id, extract_date AS arrived,
    CASE WHEN coalesce(order_day > arrived, true) THEN 'order' WHEN coalesce(product_day > arrived, true) THEN 'product'
         WHEN coalesce(seller_day > arrived, true) THEN 'seller'
         WHEN coalesce(customer_day > arrived, true) THEN 'customer' ELSE 'date' END AS reason,
    load_date, (load_date - arrived)::INT AS days_waited
FROM arrivals WHERE load_date IS DISTINCT FROM extract_date"""

CUSTOMER_CHANGE_REPORT = f"""{SHOP_CTES}
SELECT customer_id, extract_date, change_type, old_city, old_state, customer_city AS new_city,
    customer_state AS new_state
FROM changes"""

GEOLOCATION_FIRST_PER_ZIP = """
SELECT geolocation_zip_code_prefix, line_no, if(isnan(geolocation_lat), NULL, geolocation_lat) AS geolocation_lat,
    if(isnan(geolocation_lng), NULL, geolocation_lng) AS geolocation_lng, geolocation_city, geolocation_state,
    count(*) OVER zip AS points
FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
WINDOW zip AS (PARTITION BY geolocation_zip_code_prefix) QUALIFY line_no = min(line_no) OVER zip"""

REVENUE_BY_CITY = f"""{SHOP_CTES}
SELECT customer_city, sum(payment)::DECIMAL(20,2) AS revenue FROM bound_sales WHERE is_current = 1 GROUP BY ALL"""

REVENUE_BY_CITY_ALL_VERSIONS = f"""{SHOP_CTES}
SELECT customer_city, sum(payment)::DECIMAL(20,2) AS revenue FROM bound_sales GROUP BY ALL"""

TOP_CITIES_RECENT = f"""{SHOP_CTES},
cities AS (
    SELECT customer_city, count(DISTINCT order_id) AS orders, sum(payment)::DECIMAL(20,2) AS revenue
    FROM bound_sales WHERE is_current = 1 AND sale_date >= '2018-12-01' GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_city NULLS LAST))::INT AS rank, *
FROM cities QUALIFY rank <= 10"""

CATEGORY_BY_QUARTER = f"""{SHOP_CTES},
totals AS (
    SELECT 2018 AS fiscal_year, quarter(sale_date)::INT AS quarter, product_category_name_english,
        count(*) AS items_sold, sum(price)::DECIMAL(20,2) AS revenue
    FROM sales LEFT JOIN translation USING (product_category_name) WHERE year(sale_date) = 2018 GROUP BY ALL)
SELECT *, (row_number() OVER (ORDER BY quarter, revenue DESC NULLS LAST, product_category_name_english NULLS LAST))::INT
    AS sort_position
FROM totals"""

SATISFACTION_VS_VALUE = f"""{SHOP_CTES}
SELECT CASE WHEN review_score >= 4 THEN 'Satisfied' ELSE 'Unsatisfied' END AS satisfaction, count(*) AS orders,
    avg(payment) AS avg_order_value, avg(review_score) AS avg_rating
FROM sales LEFT JOIN reviews USING (order_id) GROUP BY ALL"""

SATISFACTION_BY_ORDER = f"""{SHOP_CTES}
SELECT CASE WHEN ratings.avg_rating >= 4 THEN 'Satisfied' ELSE 'Unsatisfied' END AS satisfaction, count(*) AS orders,
    avg(total_spent) AS avg_order_value, avg(ratings.avg_rating) AS avg_rating
FROM spend LEFT JOIN ratings USING (order_id) GROUP BY ALL"""

ORDER_SPEND_AND_RATING = f"""{SHOP_CTES}
SELECT spend.*, coalesce(reviews, 0) AS reviews, avg_rating FROM spend LEFT JOIN ratings USING (order_id)"""

SALES_BY_PERIOD = SHOP_CTES + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, date_trunc('{grain}', full_date)::DATE AS period_start, count(order_id) AS items,
        count(DISTINCT order_id) AS orders, coalesce(sum(payment), 0)::DECIMAL(20,2) AS revenue
    FROM calendar LEFT JOIN sales ON sale_date = full_date GROUP BY period_start"""
    for grain in ("day", "week", "month", "quarter")
)

SALES_CALENDAR_DRILLDOWN = f"""{SHOP_CTES}
SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    coalesce(m, q, y, 'all') AS period, count(*) AS items, coalesce(sum(payment), 0)::DECIMAL(20,2) AS revenue,
    coalesce(sum(payment) FILTER (is_weekend), 0)::DECIMAL(20,2) AS weekend_revenue,
    coalesce(sum(payment) FILTER (is_holiday), 0)::DECIMAL(20,2) AS holiday_revenue
FROM (
    SELECT *, strftime(sale_date, '%Y') AS y, y || '-Q' || quarter(sale_date) AS q, strftime(sale_date, '%Y-%m') AS m
    FROM sales JOIN calendar ON sale_date = full_date)
GROUP BY ROLLUP (y, q, m)"""

CUSTOMERS_AS_OF_DATE = f"""{SHOP_CTES}
SELECT as_of_date, versions.* EXCLUDE (is_current)
FROM (VALUES (DATE '2017-12-31'), (DATE '2018-01-01')) AS days (as_of_date)
    JOIN versions ON as_of_date BETWEEN start_date AND coalesce(end_date, as_of_date)"""

REVENUE_BY_STATE_AT_PURCHASE = f"""{SHOP_CTES}
SELECT start_date IS NOT NULL AS has_version, customer_state, count(*) AS items,
    coalesce(sum(payment), 0)::DECIMAL(20,2) AS revenue
FROM sales s ASOF LEFT JOIN versions v ON s.customer_id = v.customer_id AND sale_date >= start_date GROUP BY ALL"""

SELLER_SCORECARD = f"""{SHOP_CTES},
rated AS (
    SELECT seller_id, count(avg_rating) AS rated_orders, avg(avg_rating) AS avg_rating
    FROM (SELECT DISTINCT seller_id, order_id FROM sales) LEFT JOIN ratings USING (order_id) GROUP BY ALL)
SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    coalesce(sum(payment), 0)::DECIMAL(20,2) AS revenue, rated_orders, avg_rating
FROM sales JOIN rated USING (seller_id) GROUP BY ALL"""

# The exact counts that ``approx_orders_by_state`` estimates.
EXACT_ORDERS_BY_STATE = f"""{SHOP_CTES}
SELECT grouping(seller_state) = 1 AS is_total, seller_state, count(*) AS items, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers
FROM sales GROUP BY ROLLUP (seller_state)"""
