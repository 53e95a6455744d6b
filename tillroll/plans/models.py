"""Models trained with Spark ML on the sales tables.

- ``rfm_kmeans_clusters``: k-means on standardised log recency, frequency
  and monetary value, refined until every customer sits at its nearest
  member-mean centroid.
- ``return_risk_model``: logistic regression on order features, trained on
  orders before a holdout period and scoring every order placed in it.
- ``monthly_revenue_forecast``: log-linear trend plus month-of-year effects
  fitted to the monthly completed revenue series.

Training data is built with DataFrame operations and fitted by Spark ML's
distributed estimators; only fitted parameters (a few centroids) ever reach
the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import weekday_name
from tillroll.jobs.storage import frozen
from tillroll.operators.joins import skew_aware_join
from tillroll.operators.orders import completed_orders, order_lines
from tillroll.plans.rfm import metrics_of
from tillroll.plans.trends import _month_text
from tillroll.schema import CANCELLED, RETURNED
from tillroll.sources.tables import Tables, as_tables

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def standardized_rfm(metrics: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary, each scaled to mean 0
    and population standard deviation 1 over all customers."""
    logs = metrics.select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.col("monetary").cast("double")).alias("f_monetary"),
    )
    stats = logs.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"sd_{c}") for c in FEATURES]
    )
    scaled = []
    for c in FEATURES:
        mean = stats.select(f"mean_{c}").scalar()
        sd = stats.select(f"sd_{c}").scalar()
        scaled.append(F.coalesce((F.col(c) - mean) / F.nullif(sd, F.lit(0.0)), F.lit(0.0)).alias(c))
    return logs.select("customer_id", *scaled)


def _squared_distance(center: list[float]) -> Column:
    return sum((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(FEATURES, center))


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest centre (first on ties)."""
    best = F.lit(0)
    best_d = _squared_distance(centers[0])
    for i, center in enumerate(centers[1:], start=1):
        d = _squared_distance(center)
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def _member_means(
    features: DataFrame, before: list[list[float]], centers: list[list[float]]
) -> tuple[int, list[list[float]]]:
    """Customers nearer to another centre than ``before``, and the mean of each
    centre's members; a centre without members stays put."""
    assigned = features.withColumn("cluster", _nearest(centers)).withColumn("before", _nearest(before))
    # k rows of 4 numbers: the only data brought to the driver.
    rows = assigned.groupBy("cluster").agg(
        F.count_if(F.col("before") != F.col("cluster")).alias("moved"), *[F.avg(c).alias(c) for c in FEATURES]
    ).collect()
    means = {r.cluster: [r[c] for c in FEATURES] for r in rows}
    return sum(r.moved for r in rows), [means.get(i, center) for i, center in enumerate(centers)]


def rfm_kmeans_clusters(
    spark: SparkSession, source: "str | Tables", k: int = 4, seed: int = 42, max_refinements: int = 500
) -> DataFrame:
    """Cluster customers by standardised log R, F and M into ``k`` groups.

    Spark ML's k-means gives the starting centres. Lloyd steps then repeat
    (centroid = mean of members, members move to the nearest centroid)
    until no customer moves, so each customer's reported distance is to
    the mean of its own cluster and no other centroid is nearer. Clusters
    that still move after ``max_refinements`` steps are an error.
    """
    t = as_tables(spark, source)
    features = frozen(standardized_rfm(metrics_of(t.shop_orders, t.order_items)))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    _, means = _member_means(features, centers, centers)
    for _ in range(max_refinements):
        before, centers = centers, means
        moved, means = _member_means(features, before, centers)
        if not moved:
            break
    else:
        raise RuntimeError(f"customers still move after {max_refinements} steps; raise max_refinements")
    assigned = features.withColumn("cluster", _nearest(centers))
    distance = F.lit(0.0)
    for i, center in enumerate(means):
        distance = F.when(F.col("cluster") == i, F.sqrt(_squared_distance(center))).otherwise(distance)
    return assigned.select("customer_id", F.col("cluster").cast("int").alias("cluster"), distance.alias("distance"))


# --- return risk ---------------------------------------------------------------


def order_features(t: Tables) -> DataFrame:
    """One row per current order with lines: what is known when it is placed
    (basket size, value, discount, categories, payment, regions of store and customer, time)
    and its outcome (returned, kept or cancelled)."""
    lines = order_lines(
        t.shop_orders,
        t.order_items,
        order_columns=("customer_id", "store_id", "order_date", "payment_method"),
        line_columns=("order_item_id", "product_id", "quantity", "unit_price", "discount_pct"),
    )
    categories = t.products.select("product_id", "category_id")
    basket = lines.join(categories, "product_id", "left").groupBy(
        "order_id", "customer_id", "store_id", "order_date", "payment_method", "order_status"
    ).agg(
        F.sum("line_revenue").cast("double").alias("value"),
        F.sum("quantity").cast("double").alias("units"),
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.coalesce(F.max("discount_pct"), F.lit(0)).cast("double").alias("max_discount"),
        F.count_distinct("category_id").cast("double").alias("categories"),
    )
    regions = t.stores.select("store_id", F.col("region").alias("store_region"))
    homes = t.customers.groupBy("customer_id").agg(F.max("region").alias("customer_region"))
    placed = skew_aware_join(basket.join(regions, "store_id", "left"), homes, "customer_id", detect_from=t.shop_orders)
    return placed.select(
        "order_id",
        "customer_id",
        "store_id",
        "order_date",
        "order_status",
        F.coalesce("payment_method", F.lit("unknown")).alias("payment_method"),
        F.coalesce("store_region", F.lit("unknown")).alias("store_region"),
        F.coalesce("customer_region", F.lit("unknown")).alias("customer_region"),
        weekday_name("order_date").alias("weekday"),
        F.hour("order_date").cast("double").alias("hour"),
        F.log1p("value").alias("log_value"),
        "units",
        "lines",
        "max_discount",
        "categories",
        F.when(F.col("order_status") == RETURNED, 1.0)
        .when(F.col("order_status") == CANCELLED, None)
        .otherwise(0.0)
        .alias("returned"),
    )


def return_risk_model(spark: SparkSession, source: "str | Tables", holdout_months: int = 6) -> DataFrame:
    """Train on orders placed before the last ``holdout_months`` months and
    score every order placed in them with its chance of being returned.

    Cancelled orders are not training examples (they were never kept or
    returned) but are scored like any new order. ``returned`` is the
    observed outcome (null for cancelled), kept for evaluation.
    """
    t = as_tables(spark, source)
    data = frozen(order_features(t))
    anchor = t.shop_orders.agg(F.max("order_date")).scalar()
    cutoff = F.add_months(F.trunc(F.to_date(anchor), "month"), 1 - holdout_months).cast("timestamp_ntz")
    train = data.where((F.col("order_date") < cutoff) & F.col("returned").isNotNull())
    new = data.where(F.col("order_date") >= cutoff)
    categorical = ["payment_method", "store_region", "customer_region", "weekday"]
    numeric = ["hour", "log_value", "units", "lines", "max_discount", "categories"]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_vec" for c in categorical]),
        VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="returned", regParam=0.01, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(new)
    return scored.select(
        "order_id",
        "customer_id",
        "store_id",
        "order_date",
        vector_to_array("probability")[1].alias("return_probability"),
        "returned",
    )


# --- revenue forecast ----------------------------------------------------------


def monthly_series(t: Tables) -> DataFrame:
    """Completed revenue per month as (month index, revenue)."""
    orders = completed_orders(t.shop_orders, t.order_items, keys=("order_date",))
    return orders.groupBy((F.year("order_date") * 12 + F.month("order_date") - 1).alias("m")).agg(
        F.sum("revenue").cast("double").alias("revenue")
    )


def _forecast_features(df: DataFrame) -> DataFrame:
    return df.withColumn("trend", F.col("m").cast("double")).withColumn(
        "month_of_year", (F.col("m") % 12).cast("string")
    )


def monthly_revenue_forecast(spark: SparkSession, source: "str | Tables", horizon: int = 6) -> DataFrame:
    """Forecast completed revenue for the ``horizon`` months after the last
    month with sales: ln(revenue) = trend + month-of-year effect, fitted by
    least squares. Returns month, forecast_revenue and the fitted yearly
    growth rate."""
    t = as_tables(spark, source)
    history = _forecast_features(monthly_series(t)).where(F.col("revenue") > 0).withColumn(
        "log_revenue", F.log("revenue")
    )
    stages = [
        StringIndexer(inputCol="month_of_year", outputCol="moy_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="moy_ix", outputCol="moy_vec"),
        VectorAssembler(inputCols=["trend", "moy_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_revenue", regParam=0.0, solver="normal"),
    ]
    model = Pipeline(stages=stages).fit(history)
    last = history.agg(F.max("m").alias("last"))
    future = last.select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("m"))
    predicted = model.transform(_forecast_features(future))
    slope = float(model.stages[-1].coefficients[0])
    return predicted.select(
        _month_text("m").alias("month"),
        F.exp("prediction").cast("decimal(31,2)").alias("forecast_revenue"),
        F.lit((2.718281828459045 ** (12 * slope) - 1) * 100).alias("yearly_growth_pct"),
    )
