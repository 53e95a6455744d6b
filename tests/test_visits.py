from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_matches_sql
from tillroll.plans import visits

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["event_sessions", "event_funnel"])
def test_event_reports_match_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(visits, name)(spark, path), path, getattr(visits, f"{name.upper()}_SQL"))


def events(spark, *rows):
    """Made-up events: (user, time, type)."""
    return spark.createDataFrame([(i, at and dt.datetime.fromisoformat(at), user, kind, 1.0, None) for i, (user, at, kind) in enumerate(rows)], EVENTS)


def test_visits_cross_midnight_and_end_after_half_an_hour(spark):
    found = visits.visits(events(
        spark, (1, "2024-01-01 23:50:00", "view"), (1, "2024-01-02 00:20:00", " Purchase"), (1, "2024-01-02 00:20:00", None),
        (1, "2024-01-02 00:50:00.000001", "view"), (1, "2024-01-02 23:59:00", "view"), (1, "2024-01-03 00:29:00", "view"), (None, "2024-01-01 00:00:00", "view"), (2, None, "view"),
    ))
    assert sorted((r.visit_start.isoformat(), r.visit_end.isoformat(), r.events, r.purchases) for r in found.collect()) == [
        ("2024-01-01T23:50:00", "2024-01-02T00:20:00", 3, 1), ("2024-01-02T00:50:00.000001", "2024-01-02T00:50:00.000001", 1, 0), ("2024-01-02T23:59:00", "2024-01-03T00:29:00", 2, 0)]


def test_funnel_takes_a_week_from_the_view(spark):
    found = visits.funnel(events(
        spark, (1, "2024-01-01 10:00:00", "view"), (1, "2024-01-07 10:00:00", "click"), (1, "2024-01-08 10:00:00", "PURCHASE"), (1, "2024-01-09 10:00:00", "purchase"),
        (2, "2024-01-01 10:00:00", "view"), (2, "2024-01-01 10:00:00", "click"), (2, "2024-01-08 10:00:00.000001", "click"),
        (3, "2024-01-01 10:00:00", "view"), (3, "2024-01-02 10:00:00", "click"), (3, "2024-01-02 10:00:00", "purchase"), (3, "2024-01-08 10:00:00.000001", "purchase"),
        (4, "2024-01-01 10:00:00", "click"), (4, "2024-01-02 10:00:00", "purchase"),
    ))
    assert {r.user_id: (r.steps_reached, r.purchased_at and r.purchased_at.isoformat()) for r in found.collect()} == {1: (3, "2024-01-08T10:00:00"), 2: (1, None), 3: (2, None)}
