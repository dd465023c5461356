"""Store audits without reference SQL: identity backfill, approximate fences, column profile."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from frames import table_frame
from shoplens.contracts import BUSINESS_KEYS
from shoplens.plans import audits
from shoplens.sources.store import Store, collapse_copies

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_identity_backfill_is_unique_and_idempotent(spark, small_store, tmp_path):
    manifest = Store(spark, small_store).manifest()
    filled = audits.backfill_dataset_ids(manifest)
    rows = {r["batch_id"]: r["dataset_id"] for r in filled.collect()}
    before = {r["batch_id"]: r["dataset_id"] for r in manifest.collect()}
    assert set(rows) == set(before)
    for batch, value in rows.items():
        assert value is not None
        if before[batch] is not None:
            assert value == before[batch]
        else:
            assert UUID.match(value)
    new_ids = [v for b, v in rows.items() if before[b] is None]
    assert len(set(new_ids)) == len(new_ids)
    assert not set(new_ids) & {v for v in before.values() if v}
    audits.write_manifest(filled, str(tmp_path / "manifest"))
    again = audits.backfill_dataset_ids(spark.read.parquet(str(tmp_path / "manifest")))
    assert {r["batch_id"]: r["dataset_id"] for r in again.collect()} == rows


def test_approximate_fences_are_within_one_percent_of_rank(spark, small_store):
    store = Store(spark, small_store)
    fences = audits.amount_outlier_thresholds_approx(spark, small_store).collect()
    assert fences
    frames = {t: store.committed(t).toPandas() for t in audits.APPROX_COLUMNS}
    for f in fences:
        df = frames[f["table_name"]]
        values = np.sort(df.loc[df["import_batch_id"] == f["import_batch_id"], f["column_name"]].dropna().astype(float))
        n = len(values)
        for q, reported in ((0.25, f["q1"]), (0.75, f["q3"])):
            exact_rank = (n - 1) * q
            ranks = np.nonzero(np.isclose(values, float(reported)))[0]
            assert len(ranks) and min(abs(ranks - exact_rank)) <= max(0.01 * n, 1)
        assert f["threshold"] == f["q3"] + 3 * (f["q3"] - f["q1"])


def test_orphans_compare_keys_of_parents_only(spark):
    # Made-up members and orders: a member and an order delivered twice, two rows without a member.
    members = [{"user_id": "a", "user_name": "x"}, {"user_id": "a", "user_name": "y"}, {"user_id": None}]
    orders = [{"order_id": "1", "user_id": "a"}, {"order_id": "1", "user_id": "a", "import_batch_id": 2},
              {"order_id": "2", "user_id": "A"}, {"order_id": "3", "user_id": None}, {"order_id": "4", "user_id": "a"}]
    tables = {"user_info": members, "order_info": orders, "payment_info": [{"order_id": "1"}, {"order_id": "9"}], "refund_info": []}
    found = audits.compute_orphans({t: collapse_copies(table_frame(spark, t, rows)) for t, rows in tables.items()})
    assert sorted(tuple(r) for r in found.collect()) == [
        ("order_info.user_id", 1, 3), ("payment_info.order_id", 1, 2), ("refund_info.order_id", 0, 0)
    ]
    # Members are not compared as whole rows.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "user_name" in line]


def test_column_profile_counts_cells(spark, small_store):
    profile = {(r["table_name"], r["column_name"]): r for r in audits.column_profile(spark, small_store).collect()}
    orders = pd.read_parquet(f"{small_store}/order_info.parquet")
    channel = profile[("order_info", "channel")]
    assert channel["row_count"] == len(orders)
    assert channel["non_empty"] == int(orders["channel"].map(lambda v: isinstance(v, str) and v.strip() != "").sum())
    assert profile[("order_info", "import_batch_id")]["non_empty"] == len(orders)


def test_deduplicated_tables_hold_each_key_once(spark, small_store, tmp_path):
    counts = {r.table_name: r.kept_rows for r in audits.dedup_committed_tables(spark, small_store, str(tmp_path)).collect()}
    for table in ("order_info", "user_info"):
        rows = spark.read.parquet(f"{tmp_path}/{table}.parquet")
        keys = rows.select(*BUSINESS_KEYS[table])
        assert rows.count() == keys.distinct().count() == counts[table]
