"""Imports into a small made-up store: what is written, what is noticed, and what metrics see afterwards."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from frames import write_store
from shoplens.plans.after_import import sales_metrics_after_import

MEMBERS = ["user_id", "user_name", "age"]
ORDERS = ["order_id", "user_id", "order_time", "channel", "order_amount", "备注", "Extra"]
PAYMENTS = ["payment_id", "order_id", "paid_at", "payment_amount", "payment_status"]
DAY = "2026-03-05"


def orders(*rows):
    return [ORDERS, *([order, user, DAY, "seo", amount, "n", ""] for order, user, amount in rows)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    march = datetime(2026, 3, 2)
    old_order = {"order_id": "old", "user_id": "u1", "order_time": march, "order_amount": Decimal("7.00")}
    files = [
        [MEMBERS, ["u2", "A", "29"], ["u3", "B", "30"], ["u4", "C", "0"]],
        [MEMBERS, ["u3", "again", "40"], ["u5", "D", "41"]],
        orders(*((f"n{i}", "u2", "10") for i in range(8)), ("n8", "u1", "11"), ("n9", "u9", "500"), ("n9", "u9", "1"),
               ("n10", "u5", "-3")),
        [PAYMENTS, ["p1", "n0", DAY, "10", "paid"], ["p2", "n99", DAY, "10", "paid"], ["p3", "old", DAY, "7", "paid"],
         ["p3", "old", "2026-03-06", "7", "paid"]],
        [MEMBERS, ["u9", "late", "50"]],
        orders(("old", "u1", "1"), ("fresh", "u1", "1")),
        orders(("n1", "u1", "1")),
    ]
    write_store(spark, folder, {
        "user_info": [{"user_id": "u1"}], "order_info": [old_order], "order_item": [], "refund_info": [],
        "payment_info": [],
    }, files)
    return folder


def test_metrics_see_imported_batches_once(spark, store, tmp_path):
    first = {r.metric: tuple(r)[1:] for r in sales_metrics_after_import(spark, store, imports=str(tmp_path)).collect()}
    assert first["gmv"] == (Decimal("7.0000"), Decimal("598.0000"))
    assert first["actual_sales"] == (0, Decimal("27.0000"))
    assert first["average_order_value"] == (None, Decimal("9.0000"))
    log = spark.read.parquet(f"{tmp_path}/import_batch.parquet").count()
    again = {r.metric: tuple(r)[1:] for r in sales_metrics_after_import(spark, store, imports=str(tmp_path)).collect()}
    assert again == first
    assert spark.read.parquet(f"{tmp_path}/import_batch.parquet").count() == log
