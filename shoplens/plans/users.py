"""Visitor, conversion, cart and customer metrics of a period.

A visitor is identified by ``user:<trimmed user_id>`` when the visit carries a user id,
else ``device:<trimmed device_id>``; visits with neither count as page views only.
Every metric is computed with grouping on the visitor or user key (partial aggregation
first, so the busiest member costs one row per partition), never by collecting key sets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.contracts import (
    CART_EVENTS,
    PAYMENT_FAILURE,
    PAYMENT_SUCCESS,
    PERIOD_END,
    PERIOD_START,
    REPORT_CHANNELS,
)
from shoplens.functions.columns import (
    identifier,
    in_period,
    label_missing,
    normalize,
    ratio,
    sorted_joined,
    status_in,
    strip,
    visitor_key,
)
from shoplens.functions.metrics import Metric, metric_rows, single_row
from shoplens.operators.windows import check_period, fmt
from shoplens.sources.store import Store, Tables

HISTORY_DAYS = 365


def _bounds(start, end, history_days: int = HISTORY_DAYS) -> tuple[str, str, str]:
    s, e = check_period(start, end)
    return fmt(s - timedelta(days=history_days)), fmt(s), fmt(e)


def _count_metric(name: str, value) -> Metric:
    return Metric(name, value.cast("decimal(38,4)"))


def _ratio_metric(name: str, num, den) -> Metric:
    return Metric(name, ratio(num, den), F.when(den == 0, F.lit("zero_denominator")))


# -- traffic -------------------------------------------------------------------------------


def visitor_counts(visits: DataFrame, start, end, history_days: int = HISTORY_DAYS) -> DataFrame:
    """One row: pv, uv, new and old visitors of the period."""
    h, s, e = _bounds(start, end, history_days)
    scoped = visits.where(in_period("visited_at", h, e)).select(
        visitor_key().alias("key"),
        in_period("visited_at", s, e).alias("in_p"),
    )
    per_key = scoped.groupBy("key").agg(
        F.count_if("in_p").alias("pv"),
        F.max(~F.col("in_p")).alias("seen_before"),
    )
    return per_key.agg(
        F.coalesce(F.sum("pv"), F.lit(0)).alias("pv"),
        F.count_if(F.col("key").isNotNull() & (F.col("pv") > 0)).alias("uv"),
        F.count_if(F.col("key").isNotNull() & (F.col("pv") > 0) & F.col("seen_before")).alias("old_visitors"),
    )


def compute_traffic_metrics(tables: Tables, start, end, history_days: int = HISTORY_DAYS) -> DataFrame:
    counts = visitor_counts(tables["traffic_visit"], start, end, history_days)
    return metric_rows(counts, [
        _count_metric("uv", F.col("uv")),
        _count_metric("pv", F.col("pv")),
        _count_metric("new_visitors", F.col("uv") - F.col("old_visitors")),
        _count_metric("old_visitors", F.col("old_visitors")),
    ])


def period_uv(visits: DataFrame, start, end) -> DataFrame:
    s, e = check_period(start, end)
    return visits.where(in_period("visited_at", fmt(s), fmt(e))).agg(
        F.count_distinct(visitor_key()).alias("uv")
    )


# -- payments reaching users -------------------------------------------------------------


def order_owners(orders: DataFrame, start, end, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Trimmed order id -> trimmed user id of its latest order row in [start − history, end)."""
    h, _, e = _bounds(start, end, history_days)
    scoped = orders.where(in_period("order_time", h, e)).select(
        identifier("order_id").alias("oid"),
        F.struct(F.col("order_time"), identifier("user_id").alias("uid")).alias("latest"),
    )
    return scoped.where(F.col("oid").isNotNull()).groupBy("oid").agg(F.max("latest").alias("latest")).select(
        "oid", F.col("latest.uid").alias("uid")
    )


def paying_users(payments: DataFrame, owners: DataFrame, start, end) -> DataFrame:
    """Distinct users reached from successful payments with paid_at in [start, end)."""
    s, e = check_period(start, end)
    paid = (
        payments.where(in_period("paid_at", fmt(s), fmt(e)) & status_in("payment_status", PAYMENT_SUCCESS))
        .select(identifier("order_id").alias("oid"))
        .where(F.col("oid").isNotNull())
        .distinct()
    )
    return paid.join(owners, "oid").where(F.col("uid").isNotNull()).select("uid").distinct()


def compute_conversion_metrics(tables: Tables, start, end, history_days: int = HISTORY_DAYS) -> DataFrame:
    s, e = check_period(start, end)
    orders = tables["order_info"]
    uv = period_uv(tables["traffic_visit"], start, end)
    ordering = (
        orders.where(in_period("order_time", fmt(s), fmt(e)))
        .select(identifier("user_id").alias("uid"))
        .where(F.col("uid").isNotNull())
        .agg(F.count_distinct("uid").alias("ordering"))
    )
    paying = paying_users(tables["payment_info"], order_owners(orders, start, end, history_days), start, end).agg(
        F.count(F.lit(1)).alias("paying")
    )
    counts = single_row(uv, ordering, paying)
    return metric_rows(counts, [
        _ratio_metric("order_conversion", F.col("ordering"), F.col("uv")),
        _ratio_metric("payment_conversion", F.col("paying"), F.col("ordering")),
        _ratio_metric("overall_conversion", F.col("paying"), F.col("uv")),
    ])




# -- cart ----------------------------------------------------------------------------------


def compute_cart_rate(tables: Tables, start, end) -> DataFrame:
    s, e = check_period(start, end)
    period_visits = tables["traffic_visit"].where(in_period("visited_at", fmt(s), fmt(e))).select(
        identifier("visit_id").alias("vid"), visitor_key().alias("key")
    ).where(F.col("key").isNotNull())
    keys = period_visits.select("key").distinct()
    events = tables["behavior_info"].where(
        in_period("occurred_at", fmt(s), fmt(e)) & normalize("event_type").isin(list(CART_EVENTS))
    ).select(identifier("user_id").alias("uid"), identifier("visit_id").alias("vid"))
    by_user = (
        events.where(F.col("uid").isNotNull())
        .select(F.concat(F.lit("user:"), F.col("uid")).alias("key"))
        .distinct()
        .join(keys, "key", "left_semi")
    )
    by_visit = (
        events.where(F.col("uid").isNull() & F.col("vid").isNotNull())
        .select("vid").distinct()
        .join(period_visits.where(F.col("vid").isNotNull()), "vid")
        .select("key")
    )
    carted = by_user.unionByName(by_visit).agg(F.count_distinct("key").alias("carted"))
    uv = keys.agg(F.count(F.lit(1)).alias("uv"))
    counts = single_row(carted, uv)
    return metric_rows(counts, [_ratio_metric("cart_rate", F.col("carted"), F.col("uv"))])


# -- customers -----------------------------------------------------------------------------


def compute_customer_metrics(tables: Tables, start, end, history_days: int = HISTORY_DAYS) -> DataFrame:
    h, s, e = _bounds(start, end, history_days)
    owners = order_owners(tables["order_info"], start, end, history_days)
    status = normalize("payment_status")
    known = list(PAYMENT_SUCCESS) + list(PAYMENT_FAILURE)
    flagged = tables["payment_info"].where(in_period("paid_at", h, e)).select(
        identifier("order_id").alias("oid"),
        (in_period("paid_at", s, e) & status.isin(list(PAYMENT_SUCCESS))).alias("buyer"),
        (~in_period("paid_at", s, e) & status.isin(list(PAYMENT_SUCCESS))).alias("old"),
        (~in_period("paid_at", s, e) & ~status.isin(known)).alias("uncertain"),
    ).where(F.col("buyer") | F.col("old") | F.col("uncertain"))
    per_order = flagged.where(F.col("oid").isNotNull()).groupBy("oid").agg(
        F.max("buyer").alias("buyer"), F.max("old").alias("old"), F.max("uncertain").alias("uncertain")
    )
    per_user = per_order.join(owners, "oid").where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.max("buyer").alias("buyer"), F.max("old").alias("old"), F.max("uncertain").alias("uncertain")
    )
    counts = per_user.agg(
        F.count_if("buyer").alias("buyers"),
        F.count_if(F.col("buyer") & F.col("old")).alias("repeat"),
        F.count_if(F.col("buyer") & ~F.col("old") & ~F.col("uncertain")).alias("new"),
    )
    return metric_rows(counts, [
        _ratio_metric("repeat_rate", F.col("repeat"), F.col("buyers")),
        _ratio_metric("new_customer_share", F.col("new"), F.col("buyers")),
    ])


def unknown_status_values(payments: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct normalised statuses that are neither success nor failure, '<missing>' for blank."""
    known = list(PAYMENT_SUCCESS) + list(PAYMENT_FAILURE)
    status = normalize("payment_status")
    return (
        payments.where(in_period("paid_at", start, end) & ~status.isin(known))
        .groupBy(label_missing(status).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def history_status_warning(tables: Tables, start, end, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Count and sorted distinct unknown payment statuses in the customer history window."""
    h, s, _ = _bounds(start, end, history_days)
    values = unknown_status_values(tables["payment_info"], h, s)
    return values.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("unknown_rows"),
        F.coalesce(sorted_joined(F.collect_list("value")), F.lit("")).alias("unknown_values"),
    )


# -- payment status classes ----------------------------------------------------------------


def compute_payment_status_quality(tables: Tables, start, end) -> DataFrame:
    s, e = check_period(start, end)
    status = normalize("payment_status")
    label = (
        F.when(status.isin(list(PAYMENT_SUCCESS)), F.lit("success"))
        .when(status.isin(list(PAYMENT_FAILURE)), F.lit("failure"))
        .otherwise(F.lit("unknown"))
    )
    per_value = (
        tables["payment_info"].where(in_period("paid_at", fmt(s), fmt(e)))
        .groupBy(label.alias("label"), label_missing(status).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_label = per_value.groupBy("label").agg(
        F.sum("n").alias("row_count"),
        sorted_joined(F.collect_list("value")).alias("values"),
    )
    labels = per_value.sparkSession.createDataFrame([("success",), ("failure",), ("unknown",)], "label string")
    return F.broadcast(labels).join(per_label, "label", "left").select(
        "label",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("label") == "unknown", F.coalesce(F.col("values"), F.lit(""))).alias("unknown_values"),
    )


# -- channels ------------------------------------------------------------------------------


def compute_channel_traffic(tables: Tables, start, end) -> DataFrame:
    s, e = check_period(start, end)
    visits = tables["traffic_visit"].where(in_period("visited_at", fmt(s), fmt(e)))
    if "channel" not in visits.columns:
        visits = visits.withColumn("channel", F.lit(None).cast("string"))
    channel = normalize("channel")
    per_channel = (
        visits.where(channel.isin(list(REPORT_CHANNELS)))
        .groupBy(channel.alias("channel"))
        .agg(F.count_distinct(visitor_key()).alias("uv"), F.count(F.lit(1)).alias("pv"))
    )
    names = visits.sparkSession.createDataFrame([(c, i) for i, c in enumerate(REPORT_CHANNELS)], "channel string, pos int")
    return (
        F.broadcast(names).join(per_channel, "channel", "left")
        .select("channel", F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv"),
                F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv"), "pos")
        .orderBy("pos").drop("pos")
    )


def compute_unknown_traffic_channels(tables: Tables, start, end) -> DataFrame:
    s, e = check_period(start, end)
    visits = tables["traffic_visit"].where(in_period("visited_at", fmt(s), fmt(e)))
    trimmed = strip("channel")
    value = F.when(F.col("channel").isNull() | (trimmed == ""), F.lit("<missing>")).otherwise(trimmed)
    return (
        visits.where(~normalize("channel").isin(list(REPORT_CHANNELS)))
        .groupBy(value.alias("value"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def compute_visitor_first_seen(visits: DataFrame) -> DataFrame:
    return (
        visits.select(visitor_key().alias("visitor_key"), "visited_at")
        .where(F.col("visitor_key").isNotNull())
        .groupBy("visitor_key")
        .agg(
            F.min("visited_at").alias("first_visit"),
            F.max("visited_at").alias("last_visit"),
            F.count(F.lit(1)).alias("visits"),
        )
    )


# -- jobs over a store folder ------------------------------------------------------------


def traffic_metrics(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Unique visitors, page views, and new versus returning visitors of the period."""
    return compute_traffic_metrics(Store(spark, root).tables(["traffic_visit"]), start, end)


def conversion_metrics(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Order, payment and overall conversion of the period."""
    tables = Store(spark, root).tables_with_copies(["traffic_visit", "order_info", "payment_info"])
    return compute_conversion_metrics(tables, start, end)


def cart_rate(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Share of the period's unique visitors who added something to the cart."""
    return compute_cart_rate(Store(spark, root).tables_with_copies(["traffic_visit", "behavior_info"]), start, end)


def customer_metrics(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Repeat-purchase rate and new-customer share among the period's paying customers."""
    return compute_customer_metrics(Store(spark, root).tables(["order_info", "payment_info"]), start, end)


def payment_status_quality(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Payments of the period classified as success, failure or unknown status."""
    return compute_payment_status_quality(Store(spark, root).tables(["payment_info"]), start, end)


def channel_traffic(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Unique visitors and page views of each reporting channel."""
    return compute_channel_traffic(Store(spark, root).tables(["traffic_visit"]), start, end)


def unknown_traffic_channels(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Visit channel values that are none of the reporting channels."""
    return compute_unknown_traffic_channels(Store(spark, root).tables(["traffic_visit"]), start, end)


def visitor_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last committed visit and visit count per visitor key."""
    return compute_visitor_first_seen(Store(spark, root).committed_once("traffic_visit"))
