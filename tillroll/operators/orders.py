"""Current orders, unique order lines and completed lines.

The order feed keeps every version of an order; the current one is the row
with the latest ``loaded_at``. Order lines may be re-sent, so a line counts
once per ``order_item_id``. Every sales report starts from the lines of
current orders, and most of them from the lines of *completed* orders.

Partitioning: the current-order aggregate is hash-partitioned on
``order_id``. Lines are joined to it on ``order_id`` and de-duplicated on
``(order_id, order_item_id)``; that de-duplication and any later per-order
aggregate reuse the join's partitioning, so the large line table crosses the
network exactly once. No key of this path is skewed: an order has a bounded
number of lines, whereas the hot customer and hot product are only grouped
later, after partial aggregation. The number of partitions follows the number
of lines, so a task holds no more of them as the tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import round_money
from tillroll.functions.text import canonical_status
from tillroll.schema import COMPLETED, RETURNED, STATUSES

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "store_id",
    "order_date",
    "payment_method",
    "order_status",
    "loaded_at",
]

#: Lines that one task joins, de-duplicates and sums, about. Each of these steps
#: keeps its rows in memory, together over 1 KB a line.
LINES_A_TASK = 500_000


def order_partitions(order_items: DataFrame, growth: int = 1) -> "int | None":
    """Partitions by ``order_id`` that give a task about :data:`LINES_A_TASK`
    lines, or None for tables so small that one task per core has fewer.
    ``growth`` is the number of rows that a step makes of each line.

    Spark sizes partitions by their compressed bytes, which says little about
    the memory that their rows take. Counting a stored table reads only the
    footers of its files.
    """
    wanted = -(-order_items.count() * growth // LINES_A_TASK)
    return wanted if wanted > order_items.sparkSession.sparkContext.defaultParallelism else None


def by_order(rows: DataFrame, partitions: "int | None", key: str = "order_id") -> DataFrame:
    """``rows`` hash-partitioned on ``order_id``, or on another ``key``."""
    return rows.repartition(partitions, key) if partitions else rows.repartition(key)


def current_orders(
    shop_orders: DataFrame, *, keep_payment: bool = True, keep_unknown_status: bool = False, partitions: "int | None" = None
) -> DataFrame:
    """One row per ``order_id``: the version with the latest ``loaded_at``.

    Rows tied on ``(order_id, loaded_at)`` are exact copies, so each column
    can be taken from any latest row independently. ``order_status`` comes
    back in canonical spelling (Completed, Cancelled, Returned); a spelling
    matching none of them becomes null, or stays as stored with
    ``keep_unknown_status``.

    The status is carried through the aggregate as a small integer code and
    every other carried column is fixed-width, so Spark runs a hash
    aggregate with map-side combining; text columns (payment method, raw
    status) are carried only when asked for.

    With ``partitions``, the rows are dealt to as many by ``order_id`` first,
    to be joined to lines that are dealt the same way.
    """
    code = F.lit(0)
    for i, status in reversed(list(enumerate(STATUSES, start=1))):
        code = F.when(canonical_status("order_status") == F.lit(status), F.lit(i)).otherwise(code)
    shop_orders = shop_orders.withColumn("_code", code)
    if partitions:
        shop_orders = by_order(shop_orders, partitions)
    aggs = [F.max_by(c, "loaded_at").alias(c) for c in ("customer_id", "store_id", "order_date")]
    if keep_payment:
        aggs.append(F.max_by("payment_method", "loaded_at").alias("payment_method"))
    aggs.append(F.max_by("_code", "loaded_at").alias("_status_code"))
    if keep_unknown_status:
        aggs.append(F.max_by("order_status", "loaded_at").alias("_raw_status"))
    aggs.append(F.max("loaded_at").alias("loaded_at"))
    latest = shop_orders.groupBy("order_id").agg(*aggs)
    status = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(STATUSES, start=1))):
        status = F.when(F.col("_status_code") == F.lit(i), F.lit(name)).otherwise(status)
    if keep_unknown_status:
        status = F.coalesce(status, F.col("_raw_status"))
    carried = [c for c in ORDER_COLUMNS if keep_payment or c != "payment_method"]
    return latest.withColumn("order_status", status).select(*carried)


def is_status(status: str) -> Column:
    return F.col("order_status") == F.lit(status)


def line_revenue(quantity: "Column | str" = "quantity", price: "Column | str" = "unit_price") -> Column:
    """``quantity * unit_price``, exact; ``decimal(21,2)``."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(10,0)") * p).cast("decimal(21,2)")


def order_lines(
    shop_orders: DataFrame,
    order_items: DataFrame,
    *,
    status: "str | None" = None,
    order_columns: tuple[str, ...] = ("customer_id", "store_id", "order_date"),
    line_columns: tuple[str, ...] = ("order_item_id", "product_id", "quantity", "unit_price"),
    few_orders: bool = False,
) -> DataFrame:
    """Lines of current orders, one per ``order_item_id``.

    With ``status`` set, only lines whose current order has that canonical
    status are kept. Lines of orders that are not in the feed drop out;
    lines naming unknown products or customers stay. Each line carries the
    requested order columns, ``order_status`` and ``line_revenue``.

    ``few_orders`` says that most lines belong to other orders. Lines then look
    up their order in a hash table, so that only those found are sorted.

    ``order_items`` may also be :func:`joined_lines`; then nothing is joined.
    """
    wanted = set(order_columns) | {"order_status"}
    if "in_feed" in order_items.columns:
        lines = order_items.where("in_feed" if status is None else is_status(status))
        money = ["line_revenue"] if {"quantity", "unit_price"} <= set(line_columns) else []
        return lines.select("order_id", *[c for c in line_columns if c != "order_id"], *[c for c in ORDER_COLUMNS if c in wanted and c != "order_id"], *money)
    partitions = order_partitions(order_items)
    orders = current_orders(shop_orders, keep_payment="payment_method" in wanted, partitions=partitions)
    if status is not None:
        orders = orders.where(is_status(status))
    orders = orders.select("order_id", *[c for c in ORDER_COLUMNS if c in wanted and c != "order_id"])
    # Lines are hash-partitioned on order_id once. Whichever join Spark
    # picks (broadcast of a small order side, or sort-merge at scale), the
    # de-duplication and per-order sums below then run without another
    # exchange of the line table.
    items = by_order(order_items.select("order_id", *[c for c in line_columns if c != "order_id"]), partitions)
    joined = items.join(orders.hint("shuffle_hash") if few_orders else orders, "order_id", "inner")
    # Re-sent lines are exact copies; keying on order_id as well keeps the
    # de-duplication inside the join's partitions.
    deduped = joined.dropDuplicates(["order_id", "order_item_id"])
    if "quantity" in line_columns and "unit_price" in line_columns:
        deduped = deduped.withColumn("line_revenue", line_revenue())
    return deduped


def completed_lines(shop_orders: DataFrame, order_items: DataFrame, **kwargs) -> DataFrame:
    """Lines of current orders whose status is Completed."""
    return order_lines(shop_orders, order_items, status=COMPLETED, **kwargs)


def joined_lines(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """All order lines, one per ``order_item_id``, with their current order: the
    join that many reports need, to be stored once and read by each of them.

    Lines of orders missing from the feed stay, with ``in_feed`` false. The
    first line of each order also carries the order's totals, so reports on
    orders need no sum over its lines.
    """
    partitions = order_partitions(order_items)
    orders = current_orders(shop_orders, keep_payment=False, partitions=partitions).withColumn("in_feed", F.lit(True))
    lines = by_order(order_items.select("order_id", "order_item_id", "product_id", "quantity", "unit_price", "discount_pct"), partitions)
    # Before the join a line holds numbers only, which Spark de-duplicates by hash, without a sort.
    lines = lines.dropDuplicates(["order_id", "order_item_id"]).join(orders, "order_id", "left")
    lines = lines.withColumns({"line_revenue": line_revenue(), "in_feed": F.coalesce("in_feed", F.lit(False))})
    # All inside the partitions of the join.
    whole = Window.partitionBy("order_id")
    first = F.row_number().over(whole.orderBy("order_item_id")) == 1
    totals = {"order_revenue": F.sum("line_revenue").over(whole).cast("decimal(21,2)"), "order_units": F.sum("quantity").over(whole), "order_lines": F.count(F.lit(1)).over(whole)}
    return lines.withColumns(totals).withColumn("_first", first).withColumns({name: F.when(F.col("_first"), F.col(name)) for name in totals}).drop("_first")


def order_history(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every version of the orders that have lines, with the order's totals and
    ``known_until``, when the next version was loaded (null for the latest).

    Reports as of many moments join orders and lines once, then take what they
    need from here with :func:`orders_as_of`.
    """
    totals = joined_lines(shop_orders, order_items).where(F.col("in_feed") & F.col("order_lines").isNotNull())
    totals = totals.select("order_id", "in_feed", "order_revenue", "order_units", "order_lines")
    versions = shop_orders.where(F.col("loaded_at").isNotNull()).select(
        "order_id", "customer_id", "store_id", "order_date", canonical_status("order_status").alias("order_status"), "loaded_at"
    )
    following = F.lead("loaded_at").over(Window.partitionBy("order_id").orderBy("loaded_at"))
    versions = by_order(versions, order_partitions(order_items)).withColumn("known_until", following)
    return versions.join(totals, "order_id", "inner")


def orders_as_of(history: DataFrame, moment: "Column | None" = None) -> DataFrame:
    """The orders of :func:`order_history` as the feed told them by ``moment``, or
    tells them now. :func:`completed_orders` takes them in place of order lines."""
    if moment is None:
        return history.where(F.col("known_until").isNull())
    # Of copies with one loaded_at, all but the last are replaced at once.
    return history.where((F.col("loaded_at") <= moment) & (F.col("known_until").isNull() | (F.col("known_until") > moment)))


def order_totals(lines: DataFrame, keys: tuple[str, ...] = ("customer_id", "store_id", "order_date")) -> DataFrame:
    """Collapse lines to one row per order: revenue, units and line count.

    Grouping on ``order_id`` reuses the partitioning of :func:`order_lines`,
    so it adds no shuffle, and turns every later "distinct orders" count
    into a plain count.
    """
    return lines.groupBy("order_id", *keys).agg(
        # Narrow enough that sums over orders stay decimal(31,2).
        F.sum("line_revenue").cast("decimal(21,2)").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def completed_orders(shop_orders: DataFrame, order_items: DataFrame, keys: tuple[str, ...] = ("customer_id", "store_id", "order_date")) -> DataFrame:
    """One row per completed current order that has lines, with its revenue."""
    if "in_feed" in order_items.columns:
        first = order_items.where(is_status(COMPLETED) & F.col("order_lines").isNotNull())
        return first.select("order_id", *keys, F.col("order_revenue").alias("revenue"), F.col("order_units").alias("units"), F.col("order_lines").alias("lines"))
    lines = completed_lines(shop_orders, order_items, order_columns=keys)
    return order_totals(lines, keys)


def anchor_time(shop_orders: DataFrame) -> Column:
    """Latest ``order_date`` over all orders, as a lazy scalar subquery.

    Every version of an order carries the same ``order_date``, so the latest
    over raw rows equals the latest over current orders of any status.
    """
    return shop_orders.agg(F.max("order_date")).scalar()


def returned_flag() -> Column:
    return F.when(is_status(RETURNED), F.lit(1)).otherwise(F.lit(0))


__all__ = [
    "anchor_time",
    "by_order",
    "completed_lines",
    "completed_orders",
    "current_orders",
    "is_status",
    "joined_lines",
    "line_revenue",
    "order_history",
    "order_lines",
    "order_partitions",
    "order_totals",
    "orders_as_of",
    "returned_flag",
    "round_money",
]
