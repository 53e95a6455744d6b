"""Web events: visits, and the way from viewing to purchasing.

One user, such as a crawler, may hold a large share of all events. So no step
here sorts all events of a user in one task: visits are first built within each
day and then joined across midnight, and the funnel looks at two weeks of a
user's events at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip_blanks
from tillroll.plans.common_sql import trimmed
from tillroll.sources.tables import Tables, reference_table

PAUSE_MINUTES = 30
FUNNEL_DAYS = 7
MICROS = 1_000_000


def _event_type() -> Column:
    return F.lower(strip_blanks("event_type"))


def _merge_visits(parts: DataFrame, within: list[str], pause_minutes: int) -> DataFrame:
    """Join pieces of visits that lie at most a pause apart. Pieces of one user
    don't overlap."""
    in_order = Window.partitionBy("user_id", *within).orderBy("visit_start")
    pause = F.timestamp_diff("MICROSECOND", F.lag("visit_end").over(in_order), F.col("visit_start"))
    starts = F.when(pause <= pause_minutes * 60 * MICROS, 0).otherwise(1)
    numbered = parts.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(in_order))
    return numbered.groupBy("user_id", *within, "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
    ).drop("_visit")


def visits(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Visits of ``events(ts, user_id, event_type, ...)``; see :func:`event_sessions`."""
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).withColumn("_day", F.to_date("ts"))
    # One shuffle serves the removal of copies, equal moments and the day's visits.
    single = known.repartition("user_id", "_day").distinct()
    moments = single.groupBy("user_id", "_day", F.col("ts").cast("timestamp_ntz").alias("visit_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(_event_type() == "purchase").alias("purchases")
    )
    daily = _merge_visits(moments.withColumn("visit_end", F.col("visit_start")), ["_day"], pause_minutes)
    return _merge_visits(daily.drop("_day"), [], pause_minutes).select("user_id", "visit_start", "visit_end", "events", "purchases")


def event_sessions(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Each user's visits: runs of events no more than half an hour apart.

    Visits may cross midnight. Events without a time or user are left out, exact
    copies count once.
    """
    return visits(reference_table(spark, source, "events"))


EVENT_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM e
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       count(*) FILTER (WHERE lower({trimmed('event_type')}) = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""


def funnel(events: DataFrame, days: int = FUNNEL_DAYS) -> DataFrame:
    """How far users came within ``days``; see :func:`event_funnel`."""
    span = days * 86_400 * MICROS
    moment = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts").cast("timestamp_ntz"))
    steps = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", moment.alias("at"), _event_type().alias("step"))
    steps = steps.where(F.col("step").isin("view", "click", "purchase"))
    # What happens in a period began in it or in the one before. Copies of the
    # earlier events let every period be judged by itself.
    period = F.floor(F.col("at") / span)
    dealt = steps.select("*", F.explode(F.array(period, period + 1)).alias("period")).withColumn("own", F.col("period") == period)

    before = Window.partitionBy("user_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    seen = dealt.withColumn("viewed", F.max(F.when(F.col("step") == "view", F.col("at"))).over(before))
    # The latest view that a click has followed by now.
    seen = seen.withColumn("clicked", F.max(F.when(F.col("step") == "click", F.col("viewed"))).over(before))
    reached = (
        F.when(F.col("own") & (F.col("step") == "purchase") & (F.col("at") - F.col("clicked") <= span), 3)
        .when(F.col("own") & (F.col("step") == "click") & (F.col("at") - F.col("viewed") <= span), 2)
        .when(F.col("step") == "view", 1)
    )
    found = seen.withColumn("reached", reached).where("reached is not null").groupBy("user_id").agg(
        F.max("reached").cast("int").alias("steps_reached"), F.min(F.when(F.col("reached") == 3, F.col("at"))).alias("at")
    )
    return found.select("user_id", "steps_reached", F.timestamp_add("MICROSECOND", F.col("at"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("purchased_at"))


def event_funnel(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Per user with a view: 3 if a click and then a purchase followed within a
    week of a view, 2 if a click did, else 1; and when they first got through."""
    return funnel(reference_table(spark, source, "events"))


EVENT_FUNNEL_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, ts, lower({trimmed('event_type')}) AS step FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT * FROM e WHERE step = 'view'),
clicks AS (SELECT v.user_id, v.ts AS viewed, c.ts FROM v JOIN e c ON c.user_id = v.user_id AND c.step = 'click' AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 168 HOUR),
through AS (
    SELECT c.user_id, min(p.ts) AS purchased_at FROM clicks c
    JOIN e p ON p.user_id = c.user_id AND p.step = 'purchase' AND p.ts > c.ts AND p.ts <= c.viewed + INTERVAL 168 HOUR GROUP BY 1
)
SELECT user_id, CASE WHEN purchased_at IS NOT NULL THEN 3 WHEN user_id IN (SELECT user_id FROM clicks) THEN 2 ELSE 1 END AS steps_reached, purchased_at
FROM (SELECT DISTINCT user_id FROM v) LEFT JOIN through USING (user_id)
"""
