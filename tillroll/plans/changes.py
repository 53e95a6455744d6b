"""Why revenue changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import rounded_ratio
from tillroll.operators.orders import completed_lines
from tillroll.plans.common_sql import WITH_LINES, ratio_sql
from tillroll.sources.tables import Tables, as_tables

MONEY = "decimal(31,2)"


def revenue_change_drivers(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each year's change in completed revenue per category, by cause.

    For products sold in both years, ``volume_effect`` is what the change in
    units would have brought at the previous year's average price, and
    ``price_effect`` the rest. Revenue of other products is new or lost. So the
    previous revenue and the effects add up to the revenue exactly.
    """
    t = as_tables(spark, source)
    lines = completed_lines(t.shop_orders, t.order_items, order_columns=("order_date",))
    yearly = lines.groupBy("product_id", F.year("order_date").alias("yr")).agg(F.sum("quantity").alias("units"), F.sum("line_revenue").cast(MONEY).alias("revenue"))
    # A handful of years: what was sold in one is the past of the next.
    years = yearly.select("yr").distinct().select("yr", F.lead("yr").over(Window.orderBy("yr")).alias("next"), F.lag("yr").over(Window.orderBy("yr")).alias("before"))
    dated = yearly.join(years, "yr")
    none, zero = F.lit(0).cast("long"), F.lit(0).cast(MONEY)
    now = dated.where("before is not null").select("product_id", "yr", "units", "revenue", none.alias("past_units"), zero.alias("past"))
    then = dated.where("next is not null").select("product_id", F.col("next").alias("yr"), none.alias("units"), zero.alias("revenue"), F.col("units").alias("past_units"), F.col("revenue").alias("past"))
    both = now.unionByName(then).groupBy("product_id", "yr").agg(*(F.sum(c).alias(c) for c in ("units", "past_units")), *(F.sum(c).cast(MONEY).alias(c) for c in ("revenue", "past")))

    stays = (F.col("units") > 0) & (F.col("past_units") > 0)
    more = (F.col("units") - F.col("past_units")).cast("decimal(18,0)")
    volume = F.when(stays, rounded_ratio((more * F.col("past").cast("decimal(19,2)")).cast("decimal(36,2)"), "past_units")).otherwise(0).cast("decimal(30,2)")
    products = t.products.select("product_id", "category_id")
    causes = both.join(products, "product_id", "left").withColumns({"volume": volume, "stays": stays})

    def total(value: "F.Column", kind: str) -> "F.Column":
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    wide = "decimal(38,2)"
    return causes.groupBy("yr", "category_id").agg(
        total(F.col("past"), MONEY).alias("previous_revenue"), total(F.col("revenue"), MONEY).alias("revenue"),
        total(F.col("volume"), wide).alias("volume_effect"),
        total(F.when(F.col("stays"), F.col("revenue").cast("decimal(27,2)") - F.col("past").cast("decimal(27,2)") - F.col("volume").cast("decimal(27,2)")), wide).alias("price_effect"),
        total(F.when(~F.col("stays"), F.col("revenue")), MONEY).alias("new_revenue"), total(F.when(~F.col("stays"), F.col("past")), MONEY).alias("lost_revenue"),
    )


REVENUE_CHANGE_DRIVERS_SQL = f"""{WITH_LINES},
yearly AS (SELECT product_id, year(order_date) AS yr, sum(quantity) AS units, sum(line_revenue) AS revenue FROM done_lines GROUP BY 1, 2),
years AS (SELECT yr, lag(yr) OVER (ORDER BY yr) AS before FROM (SELECT DISTINCT yr FROM yearly)),
pairs AS (
    SELECT y.yr, p.product_id, coalesce(a.units, 0) AS units, coalesce(a.revenue, 0) AS revenue, coalesce(b.units, 0) AS past_units, coalesce(b.revenue, 0) AS past
    FROM years y CROSS JOIN (SELECT DISTINCT product_id FROM yearly) p
    LEFT JOIN yearly a ON a.yr = y.yr AND a.product_id = p.product_id LEFT JOIN yearly b ON b.yr = y.before AND b.product_id = p.product_id
    WHERE y.before IS NOT NULL AND (a.yr IS NOT NULL OR b.yr IS NOT NULL)
),
causes AS (SELECT *, units > 0 AND past_units > 0 AS stays, {ratio_sql('(units - past_units) * past', 'past_units')} AS volume FROM pairs)
SELECT yr, category_id, sum(past), sum(revenue), coalesce(sum(volume) FILTER (stays), 0), coalesce(sum(revenue - past - volume) FILTER (stays), 0),
       coalesce(sum(revenue) FILTER (NOT stays), 0), coalesce(sum(past) FILTER (NOT stays), 0)
FROM causes LEFT JOIN products USING (product_id) GROUP BY 1, 2
"""
