"""What customers may buy next: recommendations, sign-up conversion, forecasts, stock levels."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, month_label
from tillroll.functions.exact import percent
from tillroll.jobs.storage import frozen, union_all
from tillroll.operators.orders import anchor_time, by_order, completed_lines, completed_orders, order_history, order_partitions, orders_as_of
from tillroll.operators.pairs import co_occurrence_counts
from tillroll.plans import rfm
from tillroll.plans.common_sql import WITH_LINES, ratio_sql
from tillroll.sources.tables import Tables, as_tables


#: Likenesses of one piece of the range, and purchases of one block of customers.
PIECE, BLOCK = 4_000_000, 200_000
#: Numbers that a task adds up at once.
SCORES_AT_ONCE = 4_000_000


def product_likeness(baskets: DataFrame) -> DataFrame:
    """``(product_id, other_id, likeness)`` in both directions: the orders that
    hold both products over the geometric mean of the orders that hold each."""
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = co_occurrence_counts(by_order(baskets, order_partitions(baskets)), "order_id", "product_id")
    for side in ("item_a", "item_b"):
        pairs = pairs.join(holding.select(F.col("product_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    likeness = F.col("together") / F.sqrt(F.col("n_item_a") * F.col("n_item_b"))
    both = F.array(
        F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("other_id")),
        F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("other_id")),
    )
    return pairs.select(F.explode(both).alias("pair"), likeness.alias("likeness")).select("pair.*", "likeness")


def _piece_scores(bought: pd.DataFrame, likeness: pd.DataFrame, n: int) -> pd.DataFrame:
    """Best products of one piece of the range for one block of customers.

    ``likeness`` has one row per product, with the other products of the piece in
    ``others`` and their likeness in ``values``. Together they are a matrix, and a
    customer's scores are the sum of its rows for the products bought. Products
    whose rounded score may tie with the ``n``-th stay in.
    """
    likeness = likeness.sort_values("product_id")
    own = likeness["product_id"].to_numpy()
    others = np.unique(np.concatenate([np.empty(0, "int64"), *likeness["others"]]))
    # The last row stays zero, for products that are like none of the piece.
    matrix = np.zeros((len(own) + 1, len(others)))
    for row, ids, values in zip(matrix, likeness["others"], likeness["values"]):
        row[np.searchsorted(others, ids)] = values
    bought = bought.sort_values(["customer_id", "product_id"])
    customers, products = bought["customer_id"].to_numpy(), bought["product_id"].to_numpy()
    found = [(customers[:0], products[:0], np.empty(0))]
    step = max(1, SCORES_AT_ONCE // max(1, len(others)))
    starts = np.flatnonzero(np.diff(customers, prepend=customers[:1] - 1)) if len(customers) else []
    at = 0
    while at < len(starts) and len(others):
        # Whole customers, about ``step`` purchases at once.
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + step)))
        last = starts[end] if end < len(starts) else len(customers)
        part, first = slice(starts[at], last), starts[at:end] - starts[at]
        place = np.minimum(np.searchsorted(own, products[part]), len(own) - 1)
        place = np.where(own[place] == products[part], place, len(own))
        # One customer at a time: their few rows fit the processor's cache.
        scores = np.stack([matrix[rows].sum(axis=0) for rows in np.split(place, first[1:])])
        buyer = np.repeat(np.arange(end - at), np.diff(first, append=last - starts[at]))
        column = np.minimum(np.searchsorted(others, products[part]), len(others) - 1)
        owned = others[column] == products[part]
        scores[buyer[owned], column[owned]] = 0
        least = np.partition(scores, -n, axis=1)[:, -n] if len(others) > n else np.zeros(end - at)
        i, j = np.nonzero((scores > 0) & (scores >= least[:, None] - 2e-6))
        found.append((customers[starts[at:end]][i], others[j], scores[i, j]))
        at = end
    return pd.DataFrame({name: np.concatenate(column) for name, column in zip(("customer_id", "product_id", "score"), zip(*found))})


def customer_recommendations(spark: SparkSession, source: "str | Tables", n: int = 5) -> DataFrame:
    """For every buying customer, the ``n`` products not yet bought that go best
    with those bought.

    A product's score is the sum of its likeness to each product the customer
    has bought. Blocks of customers meet pieces of the range, each small enough
    for one task, and only a customer's best products of each piece are shuffled.
    A piece is copied to every block, so it travels as one row per product. There
    are as many partitions as meetings, so more customers don't make larger tasks.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=("customer_id",))
    known = lines.join(t.products.select("product_id"), "product_id", "left_semi")
    baskets = frozen(known.select("order_id", "customer_id", "product_id").distinct())
    bought = frozen(baskets.select("customer_id", "product_id").distinct())
    likeness = frozen(product_likeness(baskets))

    # A row of the matrix may hold every product of the range.
    products = likeness.select("product_id").distinct().count()
    pieces, blocks = max(1, -(-products * products // PIECE)), max(1, -(-bought.count() // BLOCK))
    each_block, each_piece = (F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in (blocks, pieces))
    left = bought.select("*", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).cast("int").alias("block"), each_piece.alias("piece"))
    packed = likeness.groupBy("product_id", F.pmod(F.xxhash64("other_id"), F.lit(pieces)).cast("int").alias("piece")).agg(F.collect_list(F.struct("other_id", "likeness")).alias("row"))
    right = packed.select("product_id", F.col("row.other_id").alias("others"), F.col("row.likeness").alias("values"), "piece", each_block.alias("block"))
    left, right = (side.repartition(blocks * pieces, "block", "piece").groupBy("block", "piece") for side in (left, right))
    scores = left.cogroup(right).applyInPandas(
        lambda own, alike: _piece_scores(own, alike, n), "customer_id long, product_id long, score double"
    )
    scores = scores.withColumn("score", F.round("score", 6)).where("score > 0")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return scores.withColumn("rank", place).where(F.col("rank") <= n).select("customer_id", "rank", "product_id", "score")


CUSTOMER_RECOMMENDATIONS_SQL = f"""{WITH_LINES},
baskets AS (
    SELECT DISTINCT order_id, customer_id, product_id FROM done_lines
    WHERE product_id IN (SELECT product_id FROM products)
),
holding AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
likeness AS (
    SELECT a, b, p.n / sqrt(CAST(x.n AS DOUBLE) * y.n) AS value
    FROM pairs p JOIN holding x ON x.product_id = a JOIN holding y ON y.product_id = b
),
bought AS (SELECT DISTINCT customer_id, product_id FROM baskets),
scores AS (
    SELECT customer_id, b AS product_id, round(sum(value), 6) AS score
    FROM bought JOIN likeness ON a = product_id GROUP BY 1, 2
),
places AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS place
    FROM scores s ANTI JOIN bought o ON o.customer_id = s.customer_id AND o.product_id = s.product_id WHERE score > 0
)
SELECT customer_id, place, product_id, score FROM places WHERE place <= 5
"""


def signup_conversion(spark: SparkSession, source: "str | Tables", days: int = 90) -> DataFrame:
    """Per sign-up month: how many customers bought before they signed up, within
    ``days`` days after it, later or never, and the share that went on to buy."""
    t = as_tables(spark, source)
    orders = completed_orders(t.shop_orders, t.order_items, keys=("customer_id", "order_date"))
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order"))
    wait = F.date_diff(day_of("first_order"), "signup_date")
    people = t.customers.select("customer_id", "signup_date").join(first, "customer_id", "left").withColumn("wait", wait)
    groups = {
        "bought_before": F.col("wait") < 0,
        f"bought_within_{days}_days": F.col("wait").between(0, days),
        "bought_later": F.col("wait") > days,
        "never_bought": F.col("wait").isNull(),
    }
    monthly = people.groupBy(month_label("signup_date").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("signups"), *(F.count(F.when(rule, 1)).alias(name) for name, rule in groups.items())
    )
    converted = F.col(f"bought_within_{days}_days") + F.col("bought_later")
    return monthly.withColumn("conversion_pct", percent(converted, F.col("signups") - F.col("bought_before"), scale=0))


SIGNUP_CONVERSION_SQL = f"""{WITH_LINES},
firsts AS (SELECT customer_id, CAST(min(order_date) AS DATE) AS bought_on FROM done_lines GROUP BY 1),
waits AS (
    SELECT strftime(c.signup_date, '%Y-%m') AS signup_month, f.bought_on - c.signup_date AS wait
    FROM customers c LEFT JOIN firsts f ON f.customer_id = c.customer_id
),
sums AS (
    SELECT signup_month, count(*) AS signups, count(*) FILTER (wait < 0) AS before,
           count(*) FILTER (wait BETWEEN 0 AND 90) AS soon, count(*) FILTER (wait > 90) AS later,
           count(*) FILTER (wait IS NULL) AS never
    FROM waits GROUP BY 1
)
SELECT *, {ratio_sql('soon + later', 'signups - before', times=100, scale=0)} FROM sums
"""


def order_forecast(known: DataFrame, order_items: DataFrame, cutoff: "F.Column", days: int) -> DataFrame:
    """``(customer_id, past_orders, expected_orders)`` for the ``days`` days after
    ``cutoff``, from the feed rows ``known`` by then; see :func:`customer_order_forecast`."""
    orders = completed_orders(known, order_items, keys=("customer_id", "order_date"))
    # Days before the cutoff; an order dated ahead of its arrival counts as 0.
    age = F.greatest(F.date_diff(day_of(cutoff), day_of("order_date")), F.lit(0))

    def between(low: int, high: int) -> "F.Column":
        return F.count(F.when((F.col("age") >= low) & (F.col("age") < high), 1))

    customers = frozen(
        orders.withColumn("age", age).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("past_orders"),
            between(0, days).alias("recent"),
            between(365 - days, 365).alias("season"),
            between(0, 365).alias("year"),
            between(365, 730).alias("year_before"),
            F.max("age").alias("oldest"),
        )
    )
    sums = customers.agg(*((F.max if c == "oldest" else F.sum)(c).alias(c) for c in customers.columns[1:]))
    # Two whole years of history tell how fast sales grow.
    growth = F.when(F.col("oldest") < 729, F.lit(1.0)).otherwise(F.coalesce(F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.col("year") / F.nullif("year_before", F.lit(0)))), F.lit(1.0)))
    expected = F.when(F.col("season") > 0, F.col("season") * growth).otherwise(F.col("recent"))
    rate = sums.select((expected / F.col("past_orders")).alias("rate")).scalar()
    return customers.select("customer_id", "past_orders", (F.col("past_orders") * rate).cast("double").alias("expected_orders"))


def customer_order_forecast(spark: SparkSession, source: "str | Tables", days: int = 180) -> DataFrame:
    """Completed orders to expect of each customer in the last ``days`` days of
    the feed, told only from what the feed held before them.

    All customers together are expected to order as much as in the same season
    a year earlier, times the growth of the last year on the one before (held
    between a half and two). Without that season, the latest ``days`` days
    stand in for it. Each customer gets a part in proportion to past orders.
    """
    t = as_tables(spark, source)
    cutoff = anchor_time(t.shop_orders) - F.make_dt_interval(F.lit(days))
    return order_forecast(t.shop_orders.where(F.col("loaded_at") <= cutoff), t.order_items, cutoff, days)


def customer_order_forecast_error(spark: SparkSession, source: "str | Tables", days: int = 180) -> DataFrame:
    """How far off past forecasts were, per run and customer segment.

    The forecast is made again as of every ``days`` days back from its own
    cutoff, as long as a run has two such periods of history, from what the feed
    held then. ``benchmark_error`` is what giving everyone the run's mean would
    have cost: where a segment's error comes near it, the forecast tells little.
    """
    t = as_tables(spark, source)
    first, last = t.shop_orders.agg(F.min("order_date"), F.max("order_date")).first()
    # The lines of an order are the same in every run; only its version differs.
    history = frozen(order_history(t.shop_orders, t.order_items))
    later = completed_orders(t.shop_orders, orders_as_of(history), keys=("customer_id", "order_date")).select("customer_id", "order_date")
    span, runs = dt.timedelta(days=days), []
    cutoff = last - span if last else None
    while cutoff and cutoff >= first + 2 * span:
        now = F.lit(cutoff).cast("timestamp_ntz")
        known = t.shop_orders.where(F.col("loaded_at") <= now)
        orders = orders_as_of(history, now)
        actual = later.where((F.col("order_date") > now) & (F.col("order_date") <= F.lit(cutoff + span).cast("timestamp_ntz")))
        actual = actual.groupBy("customer_id").agg(F.count(F.lit(1)).alias("actual"))
        made = order_forecast(known, orders, now, days).join(rfm.segmented(known, orders).select("customer_id", "segment"), "customer_id")
        made = frozen(made.join(actual, "customer_id", "left").select("segment", "expected_orders", F.coalesce("actual", F.lit(0)).alias("actual")))
        mean = made.agg(F.avg("actual")).scalar()
        runs.append(made.groupBy("segment").agg(
            F.count(F.lit(1)).alias("customers"), F.sum("actual").alias("actual_orders"), F.sum("expected_orders").alias("expected_orders"),
            F.avg(F.abs(F.col("expected_orders") - F.col("actual"))).alias("mean_abs_error"), F.avg(F.abs(F.col("actual") - mean)).alias("benchmark_error"),
        ).select(now.alias("run_cutoff"), "*"))
        cutoff -= span
    if not runs:
        return spark.createDataFrame([], "run_cutoff timestamp_ntz, segment string, customers bigint, actual_orders bigint, expected_orders double, mean_abs_error double, benchmark_error double")
    return union_all(runs)


def product_reorder_levels(spark: SparkSession, source: "str | Tables", days: int = 28, periods: int = 26, missed_pct: int = 5) -> DataFrame:
    """Per product, the stock that covers the next ``days`` days' sales in all
    but ``missed_pct`` of 100 cases, told from the feed up to ``days`` days ago.

    The level is what the product sold in its best past periods, leaving out as
    many as may be missed. Units of over a year ago count by how much all sales
    have grown since. Rare bulk orders thus don't fill the store for good.
    """
    t = as_tables(spark, source)
    cutoff = anchor_time(t.shop_orders) - F.make_dt_interval(F.lit(days))
    known = t.shop_orders.where(F.col("loaded_at") <= cutoff)
    lines = completed_lines(known, t.order_items, order_columns=("order_date",))
    age = F.greatest(F.floor(F.timestamp_diff("SECOND", F.col("order_date"), cutoff) / (days * 86_400)), F.lit(0)).cast("int")
    sold = frozen(lines.groupBy("product_id", age.alias("period")).agg(F.sum("quantity").alias("units")))

    half = periods // 2
    halves = [F.sum(F.when((F.col("period") >= low) & (F.col("period") < low + half), F.col("units"))) for low in (0, half)]
    growth = sold.agg(F.coalesce(F.greatest(F.lit(1.0), F.least(F.lit(1.5), halves[0] / F.nullif(halves[1], F.lit(0)))), F.lit(1.0))).scalar()
    units = F.when(F.col("period") >= half, F.ceil(F.col("units") * growth)).otherwise(F.col("units"))
    # At most one entry a period; those without sales are zero and come last.
    best = sold.groupBy("product_id").agg(F.sort_array(F.collect_list(F.when(F.col("period") < periods, units)), asc=False).alias("best"))
    level = F.get("best", F.lit(periods * missed_pct // 100))
    return best.select("product_id", F.greatest(F.coalesce(level, F.lit(0)), F.lit(0)).cast("long").alias("reorder_level"))
