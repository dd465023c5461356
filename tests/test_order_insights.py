"""The last visit before an order, with ties and visits of earlier days; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

from shoplens.plans.order_insights import last_touches


def test_last_touch_of_each_order(spark):
    def day(d: int, hour: int) -> datetime:
        return datetime(2026, 3, d, hour)

    orders = spark.createDataFrame(
        [("same-day", "u1", day(10, 12)), ("earlier", "u2", day(10, 12)), ("too-old", "u3", day(10, 12)),
         ("nobody", " ", day(10, 12)), ("before-visit", "u1", day(10, 8)), ("edge", "u4", day(10, 12))],
        "order_id string, user_id string, order_time timestamp_ntz",
    )
    visits = spark.createDataFrame(
        [("v1", "u1", day(10, 12), "b"), ("v2", " u1", day(10, 12), None), ("v2", "u1", day(10, 12), "c"),
         ("v2", "u1", day(10, 12), "d"), ("v3", "u1", day(10, 13), "e"), ("v4", "u2", day(5, 1), "f"),
         ("v5", "u2", day(7, 1), "g"), ("v6", "u3", day(3, 11), "h"), ("v7", " ", day(10, 11), "i"),
         ("v8", "u4", day(3, 12), "j")],
        "visit_id string, user_id string, visited_at timestamp_ntz, channel string",
    )
    found = {r["order_id"]: r["touch"] and (r["touch"]["visit_id"], r["touch"]["channel"]) for r in last_touches(orders, visits).collect()}
    assert found == {
        "same-day": ("v2", "c"), "earlier": ("v5", "g"), "too-old": None, "nobody": None,
        "before-visit": None, "edge": ("v8", "j"),
    }
