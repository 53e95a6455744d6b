from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import build, day, line, order
from tillroll.plans import models, trends
from tillroll.sources.tables import load_tables


def test_return_risk_is_calibrated_on_holdout(spark, sf_mid):
    scored = models.return_risk_model(spark, sf_mid).toPandas()
    assert len(scored) > 0 and scored.return_probability.between(0, 1).all()
    judged = scored.dropna(subset=["returned"])
    base = judged.returned.mean()
    # Held-out calibration: mean predicted risk close to the observed rate.
    assert abs(judged.return_probability.mean() - base) < 0.03
    p = judged.return_probability.clip(1e-6, 1 - 1e-6)
    model_loss = -(judged.returned * np.log(p) + (1 - judged.returned) * np.log(1 - p)).mean()
    base_loss = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert model_loss < base_loss * 1.05


def test_return_risk_finds_a_known_pattern(spark):
    # Made-up orders: customers of the north return what they bought at a discount.
    people = [(i, "A", "B", f"{i}@example.com", None, None, "North" if i % 2 else "South", day("2020-01-01")) for i in range(1, 41)]
    orders, lines = [], []
    for n in range(1, 1201):
        customer, discount = n % 40 + 1, 40 if n % 3 == 0 else 0
        status = "Returned" if customer % 2 and discount else "Completed"
        orders.append(order(n, customer, 1, f"2024-{n % 12 + 1:02d}-{n % 28 + 1:02d} 10:00:00", status))
        lines.append(line(n, 1, 10, 1, "10.00", discount))
    scored = models.return_risk_model(spark, build(spark, customers=people, shop_orders=orders, order_items=lines)).toPandas()
    assert len(scored) == 600
    returned, kept = (scored[scored.returned == value].return_probability for value in (1.0, 0.0))
    assert returned.min() > kept.max()


def test_forecast_beats_naive_on_held_out_months(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    cutoff = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    past = t.replace(shop_orders=t.shop_orders.where(F.col("order_date") < cutoff))
    forecast = {r.month: float(r.forecast_revenue) for r in models.monthly_revenue_forecast(spark, past).collect()}
    actual = {r.month: float(r.revenue) for r in trends.monthly_revenue(spark, t).collect()}
    assert sorted(forecast) == ["2025-07", "2025-08", "2025-09", "2025-10", "2025-11", "2025-12"]
    model_error = sum(abs(forecast[m] - actual[m]) / actual[m] for m in forecast) / len(forecast)
    # Seasonal naive forecast: the same month one year earlier.
    naive_error = sum(abs(actual[f"{int(m[:4]) - 1}{m[4:]}"] - actual[m]) / actual[m] for m in forecast) / len(forecast)
    assert model_error < naive_error
