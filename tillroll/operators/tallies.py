"""Tallies from which distinct orders and customers can be added up.

Counting distinct orders and customers anew for every subtotal or campaign
would carry each order line into each of them. Orders need no such count: an
order belongs to one customer, store and day, so it is counted once where it is
whole and summed from there. Only customers remain to be told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_tallies(lines: DataFrame, dims: list[str]) -> DataFrame:
    """One row per customer, ``dims`` and ``category_id``.

    ``dims`` are columns that all lines of an order share. ``orders`` counts
    the orders that hold the category. ``whole_orders`` counts every order in
    just one of its categories, so it can be summed over categories. ``units``
    and ``revenue`` are plain sums.
    """
    per_order = lines.groupBy("order_id", "customer_id", *dims, "category_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_revenue").cast("decimal(21,2)").alias("revenue")
    )
    # Stays inside the partitions of the order join.
    turn = F.row_number().over(Window.partitionBy("order_id").orderBy("category_id"))
    return (
        per_order.withColumn("leads", (turn == 1).cast("int"))
        .groupBy("customer_id", *dims, "category_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("leads").alias("whole_orders"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast("decimal(21,2)").alias("revenue"),
        )
    )
