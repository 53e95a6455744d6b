"""Building blocks of the DuckDB SQL that states what each report returns.

The reports themselves are DataFrame code. Each report module keeps a plain
SQL statement beside it (``*_SQL`` constants) that computes the same result
in DuckDB over views named after the six tables; the test suite runs both
and compares them. The SQL is written for clarity, not speed.
"""

from __future__ import annotations

# Blank characters removed when a value is trimmed: space, tab, line feed,
# carriage return, form feed, vertical tab.
BLANKS_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def trimmed(expr: str) -> str:
    return f"trim({expr}, {BLANKS_SQL})"


def canonical_status_sql(expr: str, other: str = "NULL") -> str:
    key = f"lower({trimmed(expr)})"
    return (
        f"CASE {key} WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' "
        f"WHEN 'returned' THEN 'Returned' ELSE {other} END"
    )


def ratio_sql(num: str, den: str, times: int = 1, scale: int = 2) -> str:
    """Exact ``num * times / den`` rounded half away from zero to 2 places."""
    f = 10**scale
    n = f"(CAST(({num}) * {f} AS HUGEINT) * {times})"
    d = f"CAST(({den}) * {f} AS HUGEINT)"
    return (
        f"(CAST(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)) "
        f"AS DECIMAL(38,0)) * 0.01)"
    )


CURRENT_ORDERS_CTE = f"""
ranked_orders AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) AS version_rank
    FROM shop_orders
),
cur_orders AS (
    SELECT order_id, customer_id, store_id, order_date, payment_method,
           {canonical_status_sql('order_status')} AS order_status, loaded_at
    FROM ranked_orders WHERE version_rank = 1
),
uniq_items AS (
    SELECT DISTINCT * FROM order_items
),
all_lines AS (
    SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.discount_pct,
           o.customer_id, o.store_id, o.order_date, o.payment_method, o.order_status,
           i.quantity * i.unit_price AS line_revenue
    FROM uniq_items i JOIN cur_orders o ON i.order_id = o.order_id
),
done_lines AS (
    SELECT * FROM all_lines WHERE order_status = 'Completed'
)"""

# Prefix giving the CTEs cur_orders, uniq_items, all_lines and done_lines.
WITH_LINES = "WITH " + CURRENT_ORDERS_CTE.strip()
