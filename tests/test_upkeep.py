"""Upkeep of stored batches: what is written once, and how tables read afterwards."""

from __future__ import annotations

import os

from shoplens.plans.upkeep import maintained_rows, store_upkeep
from shoplens.sources.store import Store


def files_below(folder: str) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def test_second_upkeep_writes_nothing(spark, small_store, tmp_path):
    updates = str(tmp_path / "updates")
    first = {tuple(r) for r in store_upkeep(spark, small_store, updates).collect()}
    written = files_below(updates)
    assert {tuple(r) for r in store_upkeep(spark, small_store, updates).collect()} == first
    assert written and files_below(updates) == written
    store = Store(spark, small_store)
    rows = maintained_rows(store, updates, "order_info")
    assert rows.count() == store.raw("order_info").count()
    assert rows.where("is_outlier").count() > 0
    assert rows.agg({"order_amount": "sum"}).first() == store.raw("order_info").agg({"order_amount": "sum"}).first()
