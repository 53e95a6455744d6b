"""Sales trend reports over completed orders.

Every report here starts from :func:`completed_orders`: lines of current
completed orders collapsed to one row per order. That collapse reuses the
partitioning of the order/line join, so "distinct orders" becomes a plain
count and all later shuffles carry one row per order (or less, after partial
aggregation) instead of one per line. Windows without a partition key only
ever run over calendar-bounded tables (months, years, weekdays), never over
customers or orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, weekday_name, year_quarter_label
from tillroll.functions.exact import growth_percent, percent, rounded_ratio
from tillroll.operators.orders import completed_lines, completed_orders
from tillroll.plans.common_sql import WITH_LINES, ratio_sql
from tillroll.sources.tables import Tables, as_tables


def monthly_from_orders(orders: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly revenue, orders, average order value and trailing mean.

    ``orders`` has one row per completed order with ``order_date`` and
    ``revenue``. The trailing mean covers this month and up to
    ``periods - 1`` earlier months that have sales (gaps are not filled).
    """
    monthly = orders.groupBy(month_label("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    trailing = Window.orderBy("month").rowsBetween(-(periods - 1), 0)
    return monthly.select(
        "month",
        "revenue",
        "orders",
        rounded_ratio("revenue", "orders").alias("avg_order_value"),
        rounded_ratio(F.sum("revenue").over(trailing), F.count("revenue").over(trailing)).alias(
            "revenue_3mo_moving_avg"
        ),
    )


def monthly_revenue(spark: SparkSession, source: "str | Tables", periods: int = 3) -> DataFrame:
    """Per calendar month with completed sales: revenue, orders, average
    order value and the trailing three-row mean of revenue."""
    t = as_tables(spark, source)
    return monthly_from_orders(completed_orders(t.shop_orders, t.order_items, keys=("order_date",)), periods)


MONTHLY_REVENUE_SQL = f"""{WITH_LINES},
m AS (
    SELECT strftime(order_date, '%Y-%m') AS month, sum(line_revenue) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM done_lines GROUP BY 1
)
SELECT month, revenue, orders, {ratio_sql('revenue', 'orders')} AS avg_order_value,
       {ratio_sql('sum(revenue) OVER w', 'count(*) OVER w')} AS revenue_3mo_moving_avg
FROM m
WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def monthly_yoy(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed revenue per (year, month) against the same month of the
    latest earlier year that has sales in that month."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("order_date",))
    per_month = orders.groupBy(
        F.year("order_date").alias("yr"), F.month("order_date").alias("mo")
    ).agg(F.sum("revenue").alias("revenue"))
    same_month = Window.partitionBy("mo").orderBy("yr")
    prior = F.lag("revenue").over(same_month)
    return per_month.select(
        "yr",
        "mo",
        "revenue",
        prior.alias("revenue_same_month_prior_year"),
    ).withColumn("yoy_growth_pct", growth_percent("revenue", "revenue_same_month_prior_year"))


MONTHLY_YOY_SQL = f"""{WITH_LINES},
m AS (
    SELECT CAST(year(order_date) AS BIGINT) AS yr, CAST(month(order_date) AS BIGINT) AS mo,
           sum(line_revenue) AS revenue
    FROM done_lines GROUP BY 1, 2
),
p AS (
    SELECT *, lag(revenue) OVER (PARTITION BY mo ORDER BY yr) AS prior FROM m
)
SELECT yr, mo, revenue, prior AS revenue_same_month_prior_year,
       {ratio_sql('revenue - prior', 'prior', times=100)} AS yoy_growth_pct
FROM p
"""


def annual_summary(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per year: completed revenue, orders, active customers, average order
    value and growth on the previous year with sales."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date"))
    yearly = orders.groupBy(F.year("order_date").alias("yr")).agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
    previous = F.lag("revenue").over(Window.orderBy("yr"))
    return yearly.select(
        "yr",
        "revenue",
        "orders",
        "active_customers",
        rounded_ratio("revenue", "orders").alias("avg_order_value"),
        growth_percent(F.col("revenue"), previous).alias("yoy_growth_pct"),
    )


ANNUAL_SUMMARY_SQL = f"""{WITH_LINES},
y AS (
    SELECT CAST(year(order_date) AS BIGINT) AS yr, sum(line_revenue) AS revenue,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers
    FROM done_lines GROUP BY 1
),
p AS (SELECT *, lag(revenue) OVER (ORDER BY yr) AS prior FROM y)
SELECT yr, revenue, orders, active_customers, {ratio_sql('revenue', 'orders')} AS avg_order_value,
       {ratio_sql('revenue - prior', 'prior', times=100)} AS yoy_growth_pct
FROM p
"""


def region_quarter_revenue(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed revenue and orders by the customer's region and quarter.

    Orders are first summed per (customer, quarter), so the join with
    customers sees at most one row per customer and quarter: the guest
    account's many orders do not pile onto one join task.
    """
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date"))
    per_customer = orders.groupBy("customer_id", year_quarter_label("order_date").alias("year_quarter")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    regions = t.customers.select("customer_id", "region")
    joined = per_customer.join(regions, "customer_id", "inner")
    return joined.groupBy("region", "year_quarter").agg(
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"), F.sum("orders").alias("orders")
    )


REGION_QUARTER_REVENUE_SQL = f"""{WITH_LINES}
SELECT c.region, CAST(year(l.order_date) AS VARCHAR) || '-Q' || CAST(quarter(l.order_date) AS VARCHAR) AS year_quarter,
       sum(l.line_revenue) AS revenue, count(DISTINCT l.order_id) AS orders
FROM done_lines l JOIN customers c ON c.customer_id = l.customer_id
GROUP BY 1, 2
"""


def day_of_week_sales(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed revenue, orders and average order value by weekday name."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("order_date",))
    daily = orders.groupBy(weekday_name("order_date").alias("day_of_week")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    return daily.withColumn("avg_order_value", rounded_ratio("revenue", "orders"))


DAY_OF_WEEK_SALES_SQL = f"""{WITH_LINES},
d AS (
    SELECT dayname(order_date) AS day_of_week, sum(line_revenue) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM done_lines GROUP BY 1
)
SELECT day_of_week, revenue, orders, {ratio_sql('revenue', 'orders')} AS avg_order_value FROM d
"""


def hour_of_day_sales(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed revenue and orders by the hour of the stored order time."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("order_date",))
    return orders.groupBy(F.hour("order_date").alias("hour")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


HOUR_OF_DAY_SALES_SQL = f"""{WITH_LINES}
SELECT CAST(hour(order_date) AS BIGINT) AS hour, sum(line_revenue) AS revenue, count(DISTINCT order_id) AS orders
FROM done_lines GROUP BY 1
"""


def store_monthly_revenue(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed revenue, orders and average order value per store and month,
    unknown store ids included (with a null name)."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("store_id", "order_date"))
    per_store = orders.groupBy("store_id", month_label("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    named = per_store.join(t.stores.select("store_id", "store_name"), "store_id", "left")
    return named.select(
        "store_id",
        "month",
        "store_name",
        "revenue",
        "orders",
        rounded_ratio("revenue", "orders").alias("avg_order_value"),
    )


STORE_MONTHLY_REVENUE_SQL = f"""{WITH_LINES},
s AS (
    SELECT store_id, strftime(order_date, '%Y-%m') AS month, sum(line_revenue) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM done_lines GROUP BY 1, 2
)
SELECT s.store_id, s.month, st.store_name, s.revenue, s.orders,
       {ratio_sql('s.revenue', 's.orders')} AS avg_order_value
FROM s LEFT JOIN stores st ON st.store_id = s.store_id
"""


def category_monthly_revenue(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed units, revenue and orders per product category and month."""
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=("order_date",))
    # Sum per (product, order, month) before the product lookup: the hot
    # product's lines collapse map-side, and the distinct-order count below
    # needs one row per order anyway.
    per_product = lines.groupBy("product_id", "order_id", month_label("order_date").alias("month")).agg(
        F.sum("quantity").alias("units"), F.sum("line_revenue").alias("revenue")
    )
    cats = t.products.select("product_id", "category_id")
    joined = per_product.join(cats, "product_id", "inner")
    totals = joined.groupBy("category_id", "month").agg(
        F.sum("units").alias("units_sold"),
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    # Names are attached after the aggregate (one row per category and month).
    named = totals.join(t.categories.select("category_id", "category_name"), "category_id", "inner")
    return named.select("category_id", "month", "category_name", "units_sold", "revenue", "orders")


CATEGORY_MONTHLY_REVENUE_SQL = f"""{WITH_LINES}
SELECT p.category_id, strftime(l.order_date, '%Y-%m') AS month, c.category_name,
       sum(l.quantity) AS units_sold, sum(l.line_revenue) AS revenue, count(DISTINCT l.order_id) AS orders
FROM done_lines l JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
GROUP BY 1, 2, 3
"""


def payment_method_mix(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per year and payment method: completed orders, revenue and share of
    that year's revenue."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("order_date", "payment_method"))
    mix = orders.groupBy(F.year("order_date").alias("yr"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    year_total = F.sum("revenue").over(Window.partitionBy("yr"))
    return mix.withColumn("pct_of_year_revenue", percent(F.col("revenue"), year_total))


PAYMENT_METHOD_MIX_SQL = f"""{WITH_LINES},
p AS (
    SELECT CAST(year(order_date) AS BIGINT) AS yr, payment_method, count(DISTINCT order_id) AS orders,
           sum(line_revenue) AS revenue
    FROM done_lines GROUP BY 1, 2
)
SELECT yr, payment_method, orders, revenue,
       {ratio_sql('revenue', 'sum(revenue) OVER (PARTITION BY yr)', times=100)} AS pct_of_year_revenue
FROM p
"""


def _month_index(ts: str = "order_date"):
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_text(index: str):
    y = F.floor(F.col(index) / 12).cast("int")
    m = (F.col(index) % 12 + 1).cast("int")
    return F.format_string("%04d-%02d", y, m)


def customer_months(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One row per (customer, month) with completed sales: the month index,
    the customer's first such month and the month's revenue."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date"))
    active = orders.groupBy("customer_id", _month_index().alias("m")).agg(F.sum("revenue").alias("revenue"))
    # At most one row per calendar month per customer reaches this window.
    return active.withColumn("first_m", F.min("m").over(Window.partitionBy("customer_id")))


def cohort_retention(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Customers of each first-purchase month still buying N months later."""
    active = customer_months(spark, source)
    counts = active.groupBy(
        F.col("first_m"), (F.col("m") - F.col("first_m")).cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every cohort member buys in its cohort month, so month 0 is its size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("first_m")
    )
    return counts.select(
        _month_text("first_m").alias("cohort"),
        "months_since",
        "active_customers",
        size.alias("cohort_size"),
    ).withColumn("retention_pct", percent("active_customers", "cohort_size", scale=0))


COHORT_RETENTION_SQL = f"""{WITH_LINES},
firsts AS (
    SELECT customer_id, min(date_trunc('month', order_date)) AS cohort_month FROM done_lines GROUP BY 1
),
act AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM done_lines
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1),
r AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.m) AS BIGINT) AS months_since,
           count(*) AS active_customers
    FROM act a JOIN firsts f USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(r.cohort_month, '%Y-%m') AS cohort, r.months_since, r.active_customers, s.cohort_size,
       {ratio_sql('r.active_customers', 's.cohort_size', times=100)} AS retention_pct
FROM r JOIN sizes s USING (cohort_month)
"""


def new_vs_returning_monthly(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per month: first-time and returning buyers and the revenue of each."""
    active = customer_months(spark, source)
    is_new = F.col("m") == F.col("first_m")
    zero = F.lit(0).cast("decimal(31,2)")
    grouped = active.groupBy("m").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), zero).alias("returning_revenue"),
    )
    return grouped.select(
        _month_text("m").alias("month"),
        "new_customers",
        "returning_customers",
        F.col("new_revenue").cast("decimal(31,2)").alias("new_revenue"),
        F.col("returning_revenue").cast("decimal(31,2)").alias("returning_revenue"),
    )


NEW_VS_RETURNING_MONTHLY_SQL = f"""{WITH_LINES},
firsts AS (SELECT customer_id, min(strftime(order_date, '%Y-%m')) AS first_month FROM done_lines GROUP BY 1),
cm AS (
    SELECT customer_id, strftime(order_date, '%Y-%m') AS month, sum(line_revenue) AS revenue
    FROM done_lines GROUP BY 1, 2
)
SELECT cm.month,
       count(*) FILTER (WHERE cm.month = f.first_month) AS new_customers,
       count(*) FILTER (WHERE cm.month <> f.first_month) AS returning_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE cm.month = f.first_month), 0) AS DECIMAL(31,2)) AS new_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE cm.month <> f.first_month), 0) AS DECIMAL(31,2)) AS returning_revenue
FROM cm JOIN firsts f USING (customer_id)
GROUP BY 1
"""


def store_region_mismatch_sales(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed revenue and orders by store region against customer region.

    Orders are summed per (store, customer) first; each order belongs to
    exactly one pair, so summing the pair counts gives distinct orders.
    """
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "store_id"))
    pairs = orders.groupBy("store_id", "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    stores = t.stores.select("store_id", F.col("region").alias("store_region"))
    customers = t.customers.select("customer_id", F.col("region").alias("customer_region"))
    joined = pairs.join(stores, "store_id", "inner").join(customers, "customer_id", "inner")
    return joined.groupBy("store_region", "customer_region").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(31,2)").alias("revenue")
    )


STORE_REGION_MISMATCH_SALES_SQL = f"""{WITH_LINES}
SELECT s.region AS store_region, c.region AS customer_region, count(DISTINCT l.order_id) AS orders,
       sum(l.line_revenue) AS revenue
FROM done_lines l JOIN stores s ON s.store_id = l.store_id JOIN customers c ON c.customer_id = l.customer_id
GROUP BY 1, 2
"""


def store_weekday_heatmap(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed revenue and orders per store, weekday and hour of the order
    time, for staffing plans. Unknown store ids are kept with a null name.

    Orders are counted per (store, weekday, hour) cell, at most 168 cells a
    store, so the store-name join runs after aggregation on a small table.
    """
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("store_id", "order_date"))
    cells = orders.groupBy(
        "store_id",
        weekday_name("order_date").alias("day_of_week"),
        F.hour("order_date").alias("hour"),
    ).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    named = cells.join(t.stores.select("store_id", "store_name"), "store_id", "left")
    return named.select("store_id", "store_name", "day_of_week", "hour", "revenue", "orders")


STORE_WEEKDAY_HEATMAP_SQL = f"""{WITH_LINES},
h AS (
    SELECT store_id, dayname(order_date) AS day_of_week, CAST(hour(order_date) AS INTEGER) AS hour,
           sum(line_revenue) AS revenue, count(DISTINCT order_id) AS orders
    FROM done_lines GROUP BY 1, 2, 3
)
SELECT h.store_id, s.store_name, h.day_of_week, h.hour, h.revenue, h.orders
FROM h LEFT JOIN stores s ON s.store_id = h.store_id
"""


def category_price_elasticity(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per category and month with completed sales, against the category's
    previous month with sales: the change in units, the change in the mean
    charged price (revenue / units) and their ratio, the price elasticity
    ``units change / price change`` between the two months.

    ``units_change_pct`` and ``price_change_pct`` are exact percentages
    rounded to two places. The price change is taken on exact quotients:
    ``(revenue * prev_units - units * prev_revenue) / (units * prev_revenue)``.
    ``elasticity`` is a double, null when the mean price did not move or
    there is no previous month. The window runs per category over at most
    one row per month.
    """
    monthly = category_monthly_revenue(spark, source).select(
        "category_id", "category_name", "month", F.col("units_sold").cast("long").alias("units"), "revenue"
    ).where(F.col("units") > 0)
    by_month = Window.partitionBy("category_id").orderBy("month")
    paired = monthly.select(
        "*",
        F.lag("month").over(by_month).alias("prev_month"),
        F.lag("units").over(by_month).alias("prev_units"),
        F.lag("revenue").over(by_month).alias("prev_revenue"),
    )
    price_diff = F.col("revenue") * F.col("prev_units") - F.col("units") * F.col("prev_revenue")
    price_base = F.col("units") * F.col("prev_revenue")
    units_term = (F.col("units") - F.col("prev_units")).cast("double") * price_base.cast("double")
    elasticity = F.try_divide(
        units_term, F.col("prev_units").cast("double") * F.nullif(price_diff, F.lit(0)).cast("double")
    )
    return paired.select(
        "category_id",
        "category_name",
        "month",
        "prev_month",
        F.col("units").alias("units_sold"),
        "revenue",
        rounded_ratio("revenue", "units").alias("avg_price"),
        growth_percent("units", "prev_units").alias("units_change_pct"),
        percent(price_diff, price_base).alias("price_change_pct"),
        elasticity.alias("elasticity"),
    )


CATEGORY_PRICE_ELASTICITY_SQL = f"""{WITH_LINES},
m AS (
    SELECT p.category_id, c.category_name, strftime(l.order_date, '%Y-%m') AS month,
           CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.line_revenue) AS revenue
    FROM done_lines l JOIN products p ON p.product_id = l.product_id
    JOIN categories c ON c.category_id = p.category_id
    GROUP BY 1, 2, 3 HAVING sum(l.quantity) > 0
),
w AS (
    SELECT *, lag(month) OVER (PARTITION BY category_id ORDER BY month) AS prev_month,
           lag(units) OVER (PARTITION BY category_id ORDER BY month) AS prev_units,
           lag(revenue) OVER (PARTITION BY category_id ORDER BY month) AS prev_revenue
    FROM m
),
d AS (
    SELECT *, revenue * prev_units - units * prev_revenue AS price_diff, units * prev_revenue AS price_base FROM w
)
SELECT category_id, category_name, month, prev_month, units AS units_sold, revenue,
       {ratio_sql('revenue', 'units')} AS avg_price,
       {ratio_sql('units - prev_units', 'prev_units', times=100)} AS units_change_pct,
       {ratio_sql('price_diff', 'price_base', times=100)} AS price_change_pct,
       CAST(units - prev_units AS DOUBLE) * CAST(price_base AS DOUBLE)
           / (CAST(prev_units AS DOUBLE) * CAST(nullif(price_diff, 0) AS DOUBLE)) AS elasticity
FROM d
"""
