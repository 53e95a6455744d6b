"""Reports on single stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.orders import anchor_time, completed_orders
from tillroll.plans.common_sql import WITH_LINES
from tillroll.sources.tables import Tables, as_tables


def _median(values: Column, count: int) -> Column:
    """Median of an array of ``count`` numbers."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit((count - 1) // 2)) + F.get(ordered, F.lit(count // 2))) / 2.0


def store_sales_anomalies(spark: SparkSession, source: "str | Tables", weeks: int = 12, factor: float = 5.0) -> DataFrame:
    """Days on which a store took far more or fewer orders than usual.

    The usual number is the median of the ``weeks`` previous same weekdays, and
    the spread the median distance from it (at least 1). Both hardly move when
    some of those days were odd themselves. A day stands out if it is more than
    ``factor`` spreads off. Days without trade count as 0 from the store's first
    sale to the latest order of all.
    """
    t = as_tables(spark, source)
    day = F.to_date("order_date")
    taken = completed_orders(t.shop_orders, t.order_items, keys=("store_id", "order_date")).groupBy("store_id", day.alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    # At most one row per store and calendar day from here on.
    opened = taken.groupBy("store_id").agg(F.min("day").alias("first"))
    all_days = opened.select("store_id", F.explode(F.sequence("first", F.to_date(anchor_time(t.shop_orders)))).alias("day"))
    days = all_days.join(taken, ["store_id", "day"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)))

    weekday = F.pmod(F.unix_date("day"), F.lit(7))
    earlier = Window.partitionBy("store_id", weekday).orderBy("day").rowsBetween(-weeks, -1)
    known = days.withColumn("earlier", F.collect_list("orders").over(earlier)).where(F.size("earlier") == weeks)
    known = known.withColumn("usual_orders", _median(F.col("earlier"), weeks))
    distances = F.transform("earlier", lambda orders: F.abs(orders - F.col("usual_orders")))
    known = known.withColumn("spread", F.greatest(_median(distances, weeks), F.lit(1.0)))
    odd = F.abs(F.col("orders") - F.col("usual_orders")) > F.lit(factor) * F.col("spread")
    return known.where(odd).select("store_id", "day", "orders", "usual_orders", "spread")


STORE_SALES_ANOMALIES_SQL = f"""{WITH_LINES},
taken AS (SELECT store_id, CAST(order_date AS DATE) AS day, count(DISTINCT order_id) AS orders FROM done_lines GROUP BY 1, 2),
days AS (
    SELECT store_id, CAST(unnest(generate_series(min(day), (SELECT CAST(max(order_date) AS DATE) FROM shop_orders), INTERVAL 1 DAY)) AS DATE) AS day
    FROM taken GROUP BY 1
),
filled AS (SELECT d.store_id, d.day, coalesce(t.orders, 0) AS orders FROM days d LEFT JOIN taken t USING (store_id, day)),
known AS (
    SELECT *, list(orders) OVER (PARTITION BY store_id, dayofweek(day) ORDER BY day ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS earlier FROM filled
),
usual AS (SELECT *, CAST(list_median(earlier) AS DOUBLE) AS usual_orders FROM known WHERE len(earlier) = 12),
spreads AS (SELECT *, greatest(CAST(list_median(list_transform(earlier, lambda x: abs(x - usual_orders))) AS DOUBLE), 1.0) AS spread FROM usual)
SELECT store_id, day, orders, usual_orders, spread FROM spreads WHERE abs(orders - usual_orders) > 5 * spread
"""
