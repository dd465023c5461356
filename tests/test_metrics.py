"""Metric jobs on small hand-made tables, and window jobs against single-window runs."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators.dedup import greedy_dual_key
from shoplens.plans import adhoc, sales
from shoplens.sources.csv_landing import land_csv_files

NOON = datetime(2031, 5, 4, 12)


def metric_values(rows) -> dict:
    """Value, availability and reason of each metric."""
    return {r["metric"]: (r["value"], r["available"], r["reason"]) for r in rows.collect()}


def test_an_order_without_payments_or_refunds_has_money_of_zero(spark):
    # Made-up order whose only payment and refund rows have blank statuses.
    tables = {
        "order_info": spark.createDataFrame(
            [("o1", NOON, Decimal("42.50"))], "order_id string, order_time timestamp_ntz, order_amount decimal(18,2)"
        ),
        "payment_info": spark.createDataFrame(
            [("o1", NOON, Decimal("42.50"), " ", None, None, None)],
            "order_id string, paid_at timestamp_ntz, payment_amount decimal(18,2), payment_status string, "
            "coupon_discount decimal(18,2), promotion_discount decimal(18,2), shipping_fee decimal(18,2)",
        ),
        "refund_info": spark.createDataFrame(
            [("o1", NOON, Decimal("1.00"), None, 1)],
            "order_id string, refunded_at timestamp_ntz, refund_amount decimal(18,2), refund_status string, "
            "refund_quantity int",
        ),
        "order_item": spark.createDataFrame([("o1", 2)], "order_id string, quantity int"),
    }
    rows = sales.compute_sales_metrics(spark, tables, datetime(2031, 5, 4), datetime(2031, 5, 5)).collect()
    found = {r["metric"]: (r["value"], r["reason"]) for r in rows}
    assert found["gmv"] == (Decimal("42.5"), None)
    for money in ("actual_sales", "refund_amount", "net_sales"):
        assert found[money] == (Decimal(0), None)
    for share in ("average_order_value", "refund_rate"):
        assert found[share] == (None, "zero_denominator")


def test_payments_a_microsecond_apart_are_two_payments(spark):
    rows = [("p1", "o1", NOON.replace(microsecond=m), i) for i, m in enumerate((100, 900, 900))]
    payments = spark.createDataFrame(rows, "payment_id string, order_id string, paid_at timestamp_ntz, line int")
    payments = payments.withColumn("payment_id", F.concat("payment_id", F.col("line").cast("string")))
    kept = greedy_dual_key(payments, "payment_id", ["order_id", "paid_at"], ["line"])
    assert sorted(r["line"] for r in kept.collect()) == [0, 1]


def test_questions_cannot_write(spark, small_store, tmp_path):
    target = tmp_path / "out"
    write = f"WITH t AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{target}' USING parquet SELECT * FROM t"
    with pytest.raises(Exception):
        adhoc.run_read_only(spark, small_store, write).collect()
    with pytest.raises(ValueError):
        adhoc.run_read_only(spark, small_store, "SELECT java_method('java.lang.System', 'lineSeparator')")
    assert not target.exists()
    assert adhoc.run_read_only(spark, small_store, "SELECT 1 AS a -- one").collect()[0]["a"] == 1


def test_a_wide_file_lands_whole(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",".join(f"c{i}" for i in range(700)) + "\n1,\"a\nb\"\n")
    lines = {r["line_no"]: r["cells"] for r in land_csv_files(spark, str(tmp_path)).collect()}
    assert len(lines[1]) == 700 and lines[1][-1] == "c699"
    assert lines[2] == ["1", "a\nb"]
