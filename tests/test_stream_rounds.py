"""Streams over tables of several files: rounds follow the arrivals, results do not depend on them."""

from __future__ import annotations

import datetime as dt
import glob
import time

import pytest

from shoplens.streaming import store_streams

NOON = dt.datetime(2025, 3, 4, 12)
EVENTS = "event_id string, event_type string, occurred_at timestamp_ntz, user_id string, product_id string, visit_id string, import_batch_id bigint"
ORDERS = "order_id string, user_id string, order_time timestamp_ntz, order_amount decimal(18,2), import_batch_id bigint"
LINES = "upload_id bigint, source_name string, file_hash string, uploaded_at timestamp_ntz, line_no bigint, cells array<string>"


def write_table(spark, root, name, files, schema):
    """One file for each list of rows, in order of arrival."""
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        time.sleep(0.01)


def rounds(folder):
    return len([p for p in glob.glob(f"{folder}/checkpoint/commits/*") if p.rsplit("/", 1)[1].isdigit()])


@pytest.fixture()
def store(spark, scratch_dir):
    spark.createDataFrame(
        [(b, "completed" if b < 9 else "failed") for b in range(1, 10)], "batch_id bigint, status string"
    ).write.parquet(f"{scratch_dir}/import_batch.parquet")
    return scratch_dir


@pytest.mark.parametrize(("files", "expected"), [(None, 1), (1, 3)])
def test_each_event_is_kept_from_its_earliest_batch(spark, store, files, expected):
    def event(name, kind, batch):
        return (name, kind, NOON, "u", None, None, batch)

    write_table(spark, store, "behavior_info", [
        [event("a", "view", 2), event("b", "view", 3), event("z", "view", 9)],
        [event("a", "view", 3), event("b", "click", 1), event("c", "view", 4)],
        [event("b", "view", 2), event("c", "click", 4), event("a", "view", 5)],
    ], EVENTS)
    folder = f"{store}/job"
    for _ in range(2):  # the second run finds nothing new
        store_streams.start_event_dedup(spark, store, folder, max_files_per_trigger=files).awaitTermination()
        kept = store_streams.event_table(spark, folder).select("event_id", "event_type", "import_batch_id").collect()
        assert sorted(tuple(r) for r in kept) == [("a", "view", 2), ("b", "click", 1), ("c", "click", 4)]
        assert rounds(folder) == expected


@pytest.mark.parametrize(("files", "expected"), [(None, 1), (1, 3)])
def test_daily_totals_count_an_order_once(spark, store, files, expected):
    from decimal import Decimal

    def order(name, days, amount, batch):
        return (name, "u", NOON + dt.timedelta(days=days), Decimal(amount), batch)

    write_table(spark, store, "order_info", [
        [order("1", 0, "1.10", 1), order("2", 1, "2.00", 1)],
        [order("1", 0, "1.10", 2), order("3", 0, "5.00", 2)],
        [order("2", 1, "2.50", 3), order("4", 1, "9.00", 9)],
    ], ORDERS)
    folder = f"{store}/job"
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    store_streams.start_daily_gmv(spark, store, folder, max_files_per_trigger=files).awaitTermination()
    totals = sorted((str(r["day"]), str(r["gmv"])) for r in store_streams.daily_gmv_table(spark, folder).collect())
    assert totals == [("2025-03-04", "6.10"), ("2025-03-05", "4.50")]
    assert rounds(folder) == expected
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider
