from __future__ import annotations

import pytest

from tests.builders import build
from tests.oracle import assert_matches_sql
from tillroll.plans import customers, quality

CASES = [
    (quality.primary_key_check, quality.PRIMARY_KEY_CHECK_SQL),
    (quality.foreign_key_check, quality.FOREIGN_KEY_CHECK_SQL),
    (quality.not_null_check, quality.NOT_NULL_CHECK_SQL),
    (quality.type_domain_check, quality.TYPE_DOMAIN_CHECK_SQL),
    (quality.status_spelling_audit, quality.STATUS_SPELLING_AUDIT_SQL),
    (quality.shared_email_audit, quality.SHARED_EMAIL_AUDIT_SQL),
    (quality.shared_email_members, quality.SHARED_EMAIL_MEMBERS_SQL),
    (quality.late_arrival_audit, quality.LATE_ARRIVAL_AUDIT_SQL),
    (quality.line_price_audit, quality.LINE_PRICE_AUDIT_SQL),
    (quality.status_change_audit, quality.STATUS_CHANGE_AUDIT_SQL),
    (customers.customer_lifetime_summary, customers.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (customers.customer_repeat_interval, customers.CUSTOMER_REPEAT_INTERVAL_SQL),
    (customers.customer_churn_flags, customers.CUSTOMER_CHURN_FLAGS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_check_matches_sql(spark, request, folder_name, report, sql):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(report(spark, folder), folder, sql)


def test_schema_profile_describes_every_column(spark, odd_dir):
    rows = quality.schema_profile(spark, odd_dir).collect()
    assert len(rows) == 2 + 6 + 5 + 8 + 7 + 6
    by_key = {(r.table_name, r.column_name): r for r in rows}
    assert by_key[("order_items", "discount_pct")].data_type == "tinyint"
    assert by_key[("shop_orders", "order_date")].data_type == "timestamp_ntz"
    assert by_key[("products", "unit_price")].data_type == "decimal(10,2)"
    assert by_key[("customers", "region")].nullable is True
    assert by_key[("customers", "email")].nullable is False
    assert by_key[("shop_orders", "order_id")].key_role == "primary"
    assert by_key[("order_items", "product_id")].key_role == "foreign"
    assert by_key[("stores", "city")].key_role is None
    assert by_key[("shop_orders", "order_id")].position == 1
    counts = {r.table_name: r.row_count for r in rows}
    import pyarrow.parquet as pq
    for table, n in counts.items():
        assert n == pq.ParquetFile(f"{odd_dir}/{table}.parquet").metadata.num_rows
    nulls = pq.read_table(f"{odd_dir}/customers.parquet").column("region").null_count
    assert by_key[("customers", "region")].null_count == nulls


def test_schema_profile_shows_the_stored_files(spark, scratch_dir):
    for name, table in build(spark).items():
        if name == "stores":
            table = table.selectExpr("store_name", "int(store_id) AS store_id", "city", "state", "region", "1 AS floors")
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = quality.schema_profile(spark, scratch_dir).where("table_name = 'stores'").orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in rows[:2]] == [("store_name", "string"), ("store_id", "int")]
    assert (rows[5].column_name, rows[5].nullable, rows[5].key_role, rows[5].null_count) == ("floors", True, None, 0)
