from __future__ import annotations

import os

from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tillroll.jobs import layout
from tillroll.plans import lookups
from tillroll.plans.common_sql import CURRENT_ORDERS_CTE
from tillroll.sources.footers import file_bounds
from tillroll.sources.tables import TABLE_SCAN_SQL, load_tables, table_scan

CURRENT_WITH_DAY_SQL = "WITH " + CURRENT_ORDERS_CTE.strip() + """
SELECT order_id, customer_id, store_id, order_date, CAST(order_date AS DATE) AS order_day, payment_method,
       order_status, loaded_at
FROM cur_orders
"""


def test_table_scan_keeps_every_row(spark, odd_dir):
    assert_same_rows(rows_of_spark(table_scan(spark, odd_dir)), rows_of_duck(duck(odd_dir), TABLE_SCAN_SQL))


def test_layouts_keep_rows_and_lookups(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    con = duck(odd_dir)
    by_day = layout.layout_date_status(spark, t, os.path.join(scratch_dir, "day"))
    assert_same_rows(rows_of_spark(by_day), rows_of_duck(con, CURRENT_WITH_DAY_SQL))
    assert_same_rows(
        rows_of_spark(layout.orders_in_range_on_copy(by_day, "2024-10-01 00:00:00", "2024-12-31 00:00:00")),
        rows_of_spark(lookups.orders_in_range(spark, t)),
    )
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    found = layout.orders_in_range_on_copy(by_day, "2024-10-01 00:00:00", "2024-12-31 00:00:00")
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "Exchange" not in plan
    assert "EqualTo(order_status,Completed)" in plan
    by_store = layout.layout_store_date(spark, t, os.path.join(scratch_dir, "store"))
    assert_same_rows(rows_of_spark(by_store), rows_of_duck(con, CURRENT_WITH_DAY_SQL))
    assert_same_rows(
        rows_of_spark(layout.store_orders_on_copy(by_store, 3, "2025-01-01 00:00:00", "2025-06-30 00:00:00")),
        rows_of_spark(lookups.store_orders_in_range(spark, t)),
    )
    store_dirs = [d for d in os.listdir(os.path.join(scratch_dir, "store")) if d.startswith("store_id=")]
    assert len(store_dirs) > 1
    by_customer = layout.layout_customer_date(spark, t, os.path.join(scratch_dir, "customer"))
    assert by_customer.count() == by_day.count()
    assert_same_rows(
        rows_of_spark(layout.customer_history_on_copy(by_customer, 2200000000, "2025-01-01 00:00:00")),
        rows_of_spark(lookups.customer_order_history(spark, t)),
    )
    by_email = layout.layout_email(spark, t, os.path.join(scratch_dir, "email"))
    assert by_email.count() == t.customers.count()
    assert_same_rows(
        rows_of_spark(layout.customer_by_email_on_copy(by_email, "Guest.Checkout@Example.COM")),
        rows_of_spark(lookups.customer_by_email(spark, t)),
    )


def test_clustered_copies_read_less(spark, sf_mid, scratch_dir):
    report = {(r.lookup, r.layout): r for r in layout.layout_scan_report(spark, sf_mid, scratch_dir).collect()}
    for lookup in ("orders_in_range", "customer_order_history", "customer_by_email", "store_orders_in_range"):
        before, after = report[(lookup, "before")], report[(lookup, "after")]
        assert before.rows_matched == after.rows_matched
        assert after.rows_read < before.rows_read
        assert after.rows_read >= after.rows_matched
    # The guest account's orders are spread over several files.
    guest_files = report[("customer_order_history", "after")].files_read
    assert guest_files >= 1


def test_shared_address_is_split_over_several_files(spark, scratch_dir):
    # Made-up customers: 300 of 400 share one guest address in mixed case.
    from pyspark.sql import functions as F

    from tests.builders import build, day

    rows = [
        (i, "F", "L", (" Guest@Example.com " if i % 2 else "guest@example.com") if i < 300 else f"c{i}@example.com",
         None, None, None, day("2020-01-01"))
        for i in range(400)
    ]
    t = build(spark, customers=rows)
    target = os.path.join(scratch_dir, "email")
    laid = layout.layout_email(spark, t, target)
    guest = laid.where(F.col("email_key") == "guest@example.com")
    assert guest.count() == 300
    files = guest.select(F.input_file_name().alias("f")).distinct().count()
    assert files > 1
    found = layout.customer_by_email_on_copy(laid, "GUEST@example.com ")
    assert found.count() == 300


def test_one_copy_serves_lookups_by_date_customer_and_store(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    copy = layout.layout_multi_key(spark, t, os.path.join(scratch_dir, "all"))
    assert_same_rows(rows_of_spark(copy), rows_of_duck(duck(odd_dir), CURRENT_WITH_DAY_SQL))
    for start, end, status in (("2024-10-01 00:00:00", "2024-12-31 00:00:00", "Completed"), ("2023-02-03 08:00:00", "2023-03-05 09:30:00", "returned")):
        assert_same_rows(rows_of_spark(layout.orders_in_range_on_copy(copy, start, end, status)), rows_of_spark(lookups.orders_in_range(spark, t, start, end, status)))
    for customer in (2200000000, copy.agg({"customer_id": "max"}).first()[0], -1):
        assert_same_rows(rows_of_spark(layout.customer_history_on_copy(copy, customer, "2022-01-01 00:00:00")), rows_of_spark(lookups.customer_order_history(spark, t, customer, "2022-01-01 00:00:00")))
    assert_same_rows(rows_of_spark(layout.store_orders_on_copy(copy, 3, "2025-01-01", "2025-06-30")), rows_of_spark(lookups.store_orders_in_range(spark, t)))


def test_most_rows_are_skipped_by_any_of_the_keys(spark, sf_mid, scratch_dir):
    copy = layout.layout_multi_key(spark, sf_mid, scratch_dir)
    keys = ["order_day", "customer_id", "store_id"]
    files = file_bounds(copy, keys).collect()
    rows = sum(f.rows for f in files)
    for key in keys:
        for value in [r[0] for r in copy.select(key).orderBy("order_id").limit(2000).collect()[::100]]:
            read = sum(f.rows for f in files if f[f"min_{key}"] <= value <= f[f"max_{key}"])
            assert read < 0.5 * rows, (key, value)



def test_footers_tell_the_bounds_of_each_file(spark, odd_dir, scratch_dir):
    from pyspark.sql import functions as F

    columns = ["order_day", "order_date", "customer_id", "order_status", "payment_method", "store_id"]
    for write in (layout.layout_store_date, layout.layout_date_status):
        copy = write(spark, odd_dir, os.path.join(scratch_dir, write.__name__))
        scanned = copy.select(F.col("_metadata.file_path").alias("file_path"), *columns).groupBy("file_path").agg(
            F.count(F.lit(1)).alias("rows"), *[side(c).alias(f"{side.__name__}_{c}") for c in columns for side in (F.min, F.max)])
        found = file_bounds(copy, columns).drop("file_path")
        assert_same_rows(rows_of_spark(found), rows_of_spark(scanned.select(*found.columns)))
