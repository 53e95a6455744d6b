from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillroll.sources.files import read_csv, read_items_with_defaults, read_json


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


HEADER = "order_item_id,order_id,product_id,quantity,unit_price,discount_pct\n"


def test_csv_reads_declared_types_and_nulls(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "ok", "a.csv"), HEADER + "101,1,7,2,10.50,5\n102,1,8,1,3.00,\n102,1,8,1,3.00,\n")
    rows = sorted(read_csv(spark, os.path.dirname(path)).collect())
    assert len(rows) == 3
    assert rows[0].unit_price == Decimal("10.50") and rows[0].discount_pct == 5
    assert rows[1].discount_pct is None


@pytest.mark.parametrize(
    "bad_row",
    ["103,1,7,2\n", "103,1,seven,2,1.00,0\n", "103,1,7,2,1.00,0,9\n", "103,1,7,2,1.00,999\n"],
    ids=["short", "not_a_number", "long", "tinyint_overflow"],
)
def test_csv_fails_on_malformed_rows(spark, scratch_dir, bad_row):
    path = _write(os.path.join(scratch_dir, "bad", "a.csv"), HEADER + "101,1,7,2,10.50,5\n" + bad_row)
    with pytest.raises(Exception):
        read_csv(spark, os.path.dirname(path)).collect()


def test_json_array_reads_without_zone_shift(spark, scratch_dir):
    # Made-up order rows for the test.
    text = """[
  {"order_id": 1, "customer_id": 2, "store_id": 3, "order_date": "2024-03-10 02:30:00",
   "payment_method": null, "order_status": " completed", "loaded_at": "2024-03-10 02:31:00.123456"},
  {"order_id": 1, "customer_id": 2, "store_id": 3, "order_date": "2024-03-10 02:30:00",
   "payment_method": "Cash", "order_status": "Returned", "loaded_at": "2024-03-12 09:00:00"}
]"""
    path = _write(os.path.join(scratch_dir, "j", "a.json"), text)
    rows = sorted(read_json(spark, os.path.dirname(path)).collect(), key=lambda r: r.loaded_at)
    assert len(rows) == 2
    assert rows[0].order_date == dt.datetime(2024, 3, 10, 2, 30)
    assert rows[0].loaded_at == dt.datetime(2024, 3, 10, 2, 31, 0, 123456)
    assert rows[0].payment_method is None and rows[0].order_status == " completed"


def test_json_fails_on_malformed_file(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "jb", "a.json"), '[{"order_id": 1, "customer_id": 2,\n')
    with pytest.raises(Exception):
        read_json(spark, os.path.dirname(path)).collect()


def test_missing_discount_column_defaults_to_zero(spark, scratch_dir):
    a = os.path.join(scratch_dir, "a")
    b = os.path.join(scratch_dir, "b")
    spark.createDataFrame([(200, 2, 7, 1, Decimal("1.00"))], "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)").write.parquet(a)
    spark.createDataFrame(
        [(301, 3, 7, 1, Decimal("1.00"), None), (303, 3, 8, 2, Decimal("2.00"), 10)],
        "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), discount_pct tinyint",
    ).write.parquet(b)
    rows = {r.order_item_id: r.discount_pct for r in read_items_with_defaults(spark, [a, b]).collect()}
    assert rows == {200: 0, 301: None, 303: 10}
