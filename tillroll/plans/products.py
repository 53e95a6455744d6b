"""Product, category and store performance reports.

Lines are summed per product (or per product and order) before any product
lookup, so the hot product's lines collapse in map-side partial aggregation
and the lookup joins see at most one row per product. The product and
category tables are joined by key; Spark broadcasts them when their size is
under the broadcast threshold and uses a sort-merge join beyond it (with
adaptive skew splitting for the hot product).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.exact import growth_percent, percent, rounded_ratio
from tillroll.operators.orders import anchor_time, by_order, completed_lines, completed_orders, is_status, order_lines, order_partitions
from tillroll.operators.pairs import co_occurrence_counts
from tillroll.plans.common_sql import WITH_LINES, ratio_sql
from tillroll.schema import RETURNED
from tillroll.sources.tables import Tables, as_tables


def _product_categories(t: Tables) -> DataFrame:
    """Products whose category exists, with the category name."""
    return t.products.select("product_id", "product_name", "category_id", "unit_cost").join(
        t.categories.select("category_id", "category_name"), "category_id", "inner"
    )


def product_sales(t: Tables) -> DataFrame:
    """Completed units, revenue and profit per product found in products and
    categories."""
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=())
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("line_revenue").alias("revenue")
    )
    joined = per_product.join(_product_categories(t), "product_id", "inner")
    # sum(q * (price - cost)) = sum(q * price) - cost * sum(q): cost is fixed per product.
    profit = (F.col("revenue") - F.col("unit_cost") * F.col("units_sold")).cast("decimal(32,2)")
    return joined.withColumn("profit", profit)


def top_products(spark: SparkSession, source: "str | Tables", n: int = 15) -> DataFrame:
    """The ``n`` products with the most completed revenue, with units, profit,
    revenue rank and share of all product revenue.

    The share's denominator is taken before the cut. Ranks are computed
    after it: any product with more revenue than a kept one is kept too, so
    the ranks of the survivors equal their global ranks.
    """
    t = as_tables(spark, source)
    # One row per product (bounded by the catalog), so the grand total is a
    # window over that table and the line pipeline runs once.
    sales = product_sales(t).withColumn("_total", F.sum("revenue").over(Window.partitionBy()))
    top = sales.orderBy(F.desc("revenue"), F.asc("product_id")).limit(n)
    total = F.col("_total")
    # At most n rows reach this window.
    rank = F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int")
    return top.select(
        "product_id",
        "product_name",
        "category_name",
        "units_sold",
        "revenue",
        "profit",
        rank.alias("revenue_rank"),
        percent(F.col("revenue"), total).alias("pct_of_total_revenue"),
    )


TOP_PRODUCTS_SQL = f"""{WITH_LINES},
s AS (
    SELECT p.product_id, p.product_name, c.category_name, sum(l.quantity) AS units_sold,
           sum(l.line_revenue) AS revenue, sum(l.quantity * (l.unit_price - p.unit_cost)) AS profit
    FROM done_lines l JOIN products p ON p.product_id = l.product_id
    JOIN categories c ON c.category_id = p.category_id
    GROUP BY 1, 2, 3
),
r AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
           {ratio_sql('revenue', 'sum(revenue) OVER ()', times=100)} AS pct_of_total_revenue
    FROM s
)
SELECT * FROM r ORDER BY revenue DESC, product_id LIMIT 15
"""


def category_performance(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per category: completed units, revenue, profit, margin, orders
    containing it and share of all category revenue."""
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=())
    # Lines arrive partitioned by order_id, so both per-order groupings below
    # run inside those partitions; after them an order counts once per
    # category and the distinct-order count is a plain count.
    per_order = lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_revenue").alias("revenue")
    )
    costs = t.products.select("product_id", "category_id", "unit_cost")
    joined = per_order.join(costs, "product_id", "inner")
    per_order_category = joined.groupBy("order_id", "category_id").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") - F.col("unit_cost") * F.col("units")).alias("profit"),
    )
    totals = per_order_category.groupBy("category_id").agg(
        F.sum("units").alias("units_sold"),
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
        F.sum("profit").cast("decimal(32,2)").alias("profit"),
        F.count(F.lit(1)).alias("orders_containing_category"),
    )
    # Names are attached last, so every aggregate above is a hash aggregate
    # over numbers only.
    per_category = totals.join(t.categories.select("category_id", "category_name"), "category_id", "inner")
    # One row per category: a bounded table.
    everything = F.sum("revenue").over(Window.partitionBy())
    return per_category.select(
        "category_id",
        "category_name",
        "units_sold",
        "revenue",
        "profit",
        percent("profit", "revenue").alias("margin_pct"),
        "orders_containing_category",
        percent(F.col("revenue"), everything).alias("pct_of_total_revenue"),
    )


CATEGORY_PERFORMANCE_SQL = f"""{WITH_LINES},
s AS (
    SELECT c.category_id, c.category_name, sum(l.quantity) AS units_sold, sum(l.line_revenue) AS revenue,
           sum(l.quantity * (l.unit_price - p.unit_cost)) AS profit,
           count(DISTINCT l.order_id) AS orders_containing_category
    FROM done_lines l JOIN products p ON p.product_id = l.product_id
    JOIN categories c ON c.category_id = p.category_id
    GROUP BY 1, 2
)
SELECT category_id, category_name, units_sold, revenue, profit,
       {ratio_sql('profit', 'revenue', times=100)} AS margin_pct, orders_containing_category,
       {ratio_sql('revenue', 'sum(revenue) OVER ()', times=100)} AS pct_of_total_revenue
FROM s
"""


def store_rank_in_region(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Stores ranked by completed revenue within the store's own region."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("store_id",))
    per_store = orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    named = per_store.join(t.stores.select("store_id", "store_name", "region"), "store_id", "inner")
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc("revenue"))).cast("int")
    return named.select("store_id", "store_name", "region", "orders", "revenue", rank.alias("rank_within_region"))


STORE_RANK_IN_REGION_SQL = f"""{WITH_LINES},
s AS (
    SELECT st.store_id, st.store_name, st.region, count(DISTINCT l.order_id) AS orders, sum(l.line_revenue) AS revenue
    FROM done_lines l JOIN stores st ON st.store_id = l.store_id
    GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS rank_within_region FROM s
"""


def _returned_line_counts(t: Tables, keys: tuple[str, ...]) -> DataFrame:
    lines = order_lines(t.shop_orders, t.order_items, order_columns=())
    returned = is_status(RETURNED)
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_line_items"),
        F.count_if(returned).alias("returned_items"),
        F.coalesce(F.sum(F.when(returned, F.col("quantity"))), F.lit(0)).cast("long").alias("returned_units"),
    )


def category_return_rate(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per category name: the percent of order lines of any status that
    belong to returned orders (cancelled lines count only in the total)."""
    t = as_tables(spark, source)
    per_product = _returned_line_counts(t, ("product_id",))
    joined = per_product.join(_product_categories(t), "product_id", "inner")
    per_category = joined.groupBy("category_name").agg(
        F.sum("total_line_items").alias("total_line_items"), F.sum("returned_items").alias("returned_items")
    )
    return per_category.withColumn("return_rate_pct", percent("returned_items", "total_line_items", scale=0))


CATEGORY_RETURN_RATE_SQL = f"""{WITH_LINES},
s AS (
    SELECT c.category_name, count(*) AS total_line_items,
           count(*) FILTER (WHERE l.order_status = 'Returned') AS returned_items
    FROM all_lines l JOIN products p ON p.product_id = l.product_id
    JOIN categories c ON c.category_id = p.category_id
    GROUP BY 1
)
SELECT *, {ratio_sql('returned_items', 'total_line_items', times=100)} AS return_rate_pct FROM s
"""


def product_return_rate(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per product: lines and units in returned orders against all its lines."""
    t = as_tables(spark, source)
    per_product = _returned_line_counts(t, ("product_id",))
    joined = per_product.join(t.products.select("product_id", "product_name"), "product_id", "inner")
    return joined.select(
        "product_id",
        "product_name",
        "total_line_items",
        "returned_items",
        "returned_units",
        percent("returned_items", "total_line_items", scale=0).alias("return_rate_pct"),
    )


PRODUCT_RETURN_RATE_SQL = f"""{WITH_LINES},
s AS (
    SELECT p.product_id, p.product_name, count(*) AS total_line_items,
           count(*) FILTER (WHERE l.order_status = 'Returned') AS returned_items,
           coalesce(sum(l.quantity) FILTER (WHERE l.order_status = 'Returned'), 0) AS returned_units
    FROM all_lines l JOIN products p ON p.product_id = l.product_id
    GROUP BY 1, 2
)
SELECT *, {ratio_sql('returned_items', 'total_line_items', times=100)} AS return_rate_pct FROM s
"""


def slow_moving_products(spark: SparkSession, source: "str | Tables", days: int = 90) -> DataFrame:
    """Products without any order line (any status) in the ``days`` before
    the latest order, never-sold products included.

    All versions of an order share its ``order_date``, so recent orders are
    found by a filter on the raw feed; no version selection is needed.
    """
    t = as_tables(spark, source)
    cutoff = anchor_time(t.shop_orders) - F.expr(f"INTERVAL {int(days)} DAYS")
    recent_orders = t.shop_orders.where(F.col("order_date") >= cutoff).select("order_id")
    recent_products = t.order_items.select("order_id", "product_id").join(
        recent_orders, "order_id", "left_semi"
    ).select("product_id").distinct()
    listed = t.products.select("product_id", "product_name", "category_id", "launch_date").join(
        t.categories.select("category_id", "category_name"), "category_id", "inner"
    )
    return listed.join(recent_products, "product_id", "left_anti").select(
        "product_id", "product_name", "category_name", "launch_date"
    )


SLOW_MOVING_PRODUCTS_SQL = f"""{WITH_LINES},
recent AS (
    SELECT DISTINCT product_id FROM all_lines
    WHERE order_date >= (SELECT max(order_date) FROM cur_orders) - INTERVAL 90 DAY
)
SELECT p.product_id, p.product_name, c.category_name, p.launch_date
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.product_id NOT IN (SELECT product_id FROM recent)
"""


def store_yoy_growth(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per store and year: completed revenue and growth on the store's
    previous year with sales (unknown store ids included)."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("store_id", "order_date"))
    yearly = orders.groupBy("store_id", F.year("order_date").alias("yr")).agg(F.sum("revenue").alias("revenue"))
    prior = F.lag("revenue").over(Window.partitionBy("store_id").orderBy("yr"))
    return yearly.select("store_id", "yr", "revenue", prior.alias("prior_revenue")).withColumn(
        "yoy_growth_pct", growth_percent("revenue", "prior_revenue")
    )


STORE_YOY_GROWTH_SQL = f"""{WITH_LINES},
y AS (SELECT store_id, CAST(year(order_date) AS BIGINT) AS yr, sum(line_revenue) AS revenue FROM done_lines GROUP BY 1, 2),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY yr) AS prior_revenue FROM y)
SELECT store_id, yr, revenue, prior_revenue,
       {ratio_sql('revenue - prior_revenue', 'prior_revenue', times=100)} AS yoy_growth_pct
FROM p
"""


def product_pair_counts(
    spark: SparkSession, source: "str | Tables", min_orders: int = 5, split_above: int = 1000
) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` completed
    orders, with each product's order count and the pair's lift.

    A-priori pruning: a pair can only reach ``min_orders`` if both products
    do, so products below it are dropped before the per-order self-join.
    Pairs are counted by :func:`co_occurrence_counts`: ordinary baskets are
    joined with themselves inside the order partitioning, and an order with
    more than ``split_above`` distinct frequent products is cut into slices
    spread over many tasks, so no task emits all pairs of a huge order.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=())
    baskets = lines.select("order_id", "product_id").distinct()
    product_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    total_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    frequent = product_orders.where(F.col("n_orders") >= min_orders)
    # Finding the frequent products may have dealt the baskets by product.
    kept = by_order(baskets.join(frequent.select("product_id"), "product_id", "left_semi"), order_partitions(t.order_items))
    together = co_occurrence_counts(kept, "order_id", "product_id", min_orders, split_above).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("orders_together"),
    )
    counts_a = frequent.select(F.col("product_id").alias("product_a"), F.col("n_orders").alias("orders_a"))
    counts_b = frequent.select(F.col("product_id").alias("product_b"), F.col("n_orders").alias("orders_b"))
    joined = together.join(counts_a, "product_a", "inner").join(counts_b, "product_b", "inner")
    lift = (F.col("orders_together").cast("double") * total_orders.cast("double")) / (
        F.col("orders_a").cast("double") * F.col("orders_b").cast("double")
    )
    return joined.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


PRODUCT_PAIR_COUNTS_SQL = f"""{WITH_LINES},
b AS (SELECT DISTINCT order_id, product_id FROM done_lines),
n AS (SELECT count(DISTINCT order_id) AS total FROM b),
pc AS (SELECT product_id, count(*) AS cnt FROM b GROUP BY 1),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, p.orders_together, a.cnt AS orders_a, c.cnt AS orders_b,
       p.orders_together * (SELECT total FROM n) * 1.0 / (a.cnt * c.cnt) AS lift
FROM pairs p JOIN pc a ON a.product_id = p.product_a JOIN pc c ON c.product_id = p.product_b
"""


def category_share_by_region(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed revenue per customer region and category name, with the
    category's share of the region.

    Lines are summed per (customer, product) first, so the customer join
    sees at most one row per product for the busiest account.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=("customer_id",))
    per_pair = lines.groupBy("customer_id", "product_id").agg(F.sum("line_revenue").alias("revenue"))
    with_category = per_pair.join(
        _product_categories(t).select("product_id", "category_name"), "product_id", "inner"
    )
    per_customer = with_category.groupBy("customer_id", "category_name").agg(F.sum("revenue").alias("revenue"))
    with_region = per_customer.join(t.customers.select("customer_id", "region"), "customer_id", "inner")
    grouped = with_region.groupBy("region", "category_name").agg(F.sum("revenue").alias("revenue"))
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    return grouped.select(
        "region",
        "category_name",
        F.col("revenue").cast("decimal(31,2)").alias("revenue"),
        percent(F.col("revenue"), region_total).alias("pct_of_region"),
    )


CATEGORY_SHARE_BY_REGION_SQL = f"""{WITH_LINES},
s AS (
    SELECT cu.region, c.category_name, sum(l.line_revenue) AS revenue
    FROM done_lines l JOIN products p ON p.product_id = l.product_id
    JOIN categories c ON c.category_id = p.category_id
    JOIN customers cu ON cu.customer_id = l.customer_id
    GROUP BY 1, 2
)
SELECT region, category_name, revenue,
       {ratio_sql('revenue', 'sum(revenue) OVER (PARTITION BY region)', times=100)} AS pct_of_region
FROM s
"""


def negative_margin_products(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Products whose unit cost exceeds their list price."""
    t = as_tables(spark, source)
    return t.products.where(F.col("unit_cost") > F.col("unit_price")).select(
        "product_id",
        "product_name",
        "unit_price",
        "unit_cost",
        (F.col("unit_price") - F.col("unit_cost")).alias("margin"),
    )


NEGATIVE_MARGIN_PRODUCTS_SQL = """
SELECT product_id, product_name, unit_price, unit_cost, unit_price - unit_cost AS margin
FROM products WHERE unit_cost > unit_price
"""


def database_overview(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """One row: customers, products and stores rows, distinct orders and
    order lines, and gross revenue over all unique lines of any status."""
    t = as_tables(spark, source)
    lines = t.order_items.select("order_item_id", "quantity", "unit_price").dropDuplicates(["order_item_id"])
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("order_items"),
        F.sum((F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(21,2)")).alias(
            "gross_revenue"
        ),
    )
    return line_stats.select(
        t.customers.agg(F.count(F.lit(1))).scalar().alias("customers"),
        t.products.agg(F.count(F.lit(1))).scalar().alias("products"),
        t.stores.agg(F.count(F.lit(1))).scalar().alias("stores"),
        t.shop_orders.agg(F.count_distinct("order_id")).scalar().alias("orders"),
        "order_items",
        "gross_revenue",
    )


DATABASE_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM customers) AS customers, (SELECT count(*) FROM products) AS products,
       (SELECT count(*) FROM stores) AS stores, (SELECT count(DISTINCT order_id) FROM shop_orders) AS orders,
       (SELECT count(DISTINCT order_item_id) FROM order_items) AS order_items,
       (SELECT sum(quantity * unit_price) FROM (SELECT DISTINCT * FROM order_items)) AS gross_revenue
"""


def discount_effect_audit(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per product and month of completed sales: lines, units and revenue of
    discounted lines (``discount_pct`` above 0) against undiscounted ones.

    ``discounted`` is null for lines whose discount is not recorded, so
    those lines form their own group rather than being guessed. Revenue is
    the charged ``quantity * unit_price``. Orphan product ids are kept. One
    grouped aggregate with map-side partial sums; the hot product collapses
    to a few rows per task before the shuffle.
    """
    t = as_tables(spark, source)
    lines = completed_lines(
        t.shop_orders,
        t.order_items,
        order_columns=("order_date",),
        line_columns=("order_item_id", "product_id", "quantity", "unit_price", "discount_pct"),
    )
    return lines.groupBy(
        "product_id",
        month_label("order_date").alias("month"),
        (F.col("discount_pct") > F.lit(0)).alias("discounted"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_revenue").alias("revenue"),
    )


DISCOUNT_EFFECT_AUDIT_SQL = f"""{WITH_LINES}
SELECT product_id, strftime(order_date, '%Y-%m') AS month, discount_pct > 0 AS discounted,
       count(*) AS lines, sum(quantity) AS units, sum(line_revenue) AS revenue
FROM done_lines GROUP BY 1, 2, 3
"""


def basket_size_distribution(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Completed orders by basket size (distinct products in the order):
    orders, units, revenue, average order value and share of all orders.

    The per-order collapse reuses the order partitioning of the lines; the
    final table has one row per basket size, so its share window is small.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=())
    per_order = lines.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("basket_size"),
        F.sum("quantity").alias("units"),
        F.sum("line_revenue").alias("revenue"),
    )
    sizes = per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    return sizes.select(
        "basket_size",
        "orders",
        "units",
        "revenue",
        rounded_ratio("revenue", "orders").alias("avg_order_value"),
        percent("orders", F.sum("orders").over(Window.partitionBy())).alias("pct_of_orders"),
    )


BASKET_SIZE_DISTRIBUTION_SQL = f"""{WITH_LINES},
o AS (
    SELECT order_id, count(DISTINCT product_id) AS basket_size, sum(quantity) AS units,
           sum(line_revenue) AS revenue
    FROM done_lines GROUP BY 1
),
s AS (
    SELECT basket_size, count(*) AS orders, sum(units) AS units, sum(revenue) AS revenue FROM o GROUP BY 1
)
SELECT basket_size, orders, units, revenue, {ratio_sql('revenue', 'orders')} AS avg_order_value,
       {ratio_sql('orders', 'sum(orders) OVER ()', times=100)} AS pct_of_orders
FROM s
"""


def repeat_purchase_products(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per product with completed sales: customers who bought it, customers
    who bought it in two or more distinct completed orders, and the percent
    of buyers who came back for it. Orphan product ids are kept with a null
    name.

    Lines are reduced to distinct (order, product, customer) inside the
    order partitioning, then counted per (product, customer) with map-side
    partial sums, so the busiest customer and the busiest product each
    collapse before their shuffle.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=("customer_id",))
    bought = lines.select("order_id", "product_id", "customer_id").distinct()
    per_buyer = bought.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    per_product = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_orders") >= F.lit(2)).alias("repeat_buyers"),
    )
    named = per_product.join(t.products.select("product_id", "product_name"), "product_id", "left")
    return named.select(
        "product_id",
        "product_name",
        "buyers",
        "repeat_buyers",
        percent("repeat_buyers", "buyers").alias("repeat_rate_pct"),
    )


REPEAT_PURCHASE_PRODUCTS_SQL = f"""{WITH_LINES},
pc AS (SELECT product_id, customer_id, count(DISTINCT order_id) AS n FROM done_lines GROUP BY 1, 2),
p AS (
    SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers FROM pc GROUP BY 1
)
SELECT p.product_id, pr.product_name, p.buyers, p.repeat_buyers,
       {ratio_sql('p.repeat_buyers', 'p.buyers', times=100)} AS repeat_rate_pct
FROM p LEFT JOIN products pr ON pr.product_id = p.product_id
"""
