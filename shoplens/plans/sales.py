"""Sales metrics: GMV, actual sales, refunds, net sales, order value, unit price, refund and return rates.

All eight metrics of any number of windows come out of one job.  The fact tables are
pre-aggregated to one row per order before they meet (payments per window and order,
good refunds per order and refund time, items per order), so a hot order or a hot
product never reaches a join as many rows.

Definitions (period P = [start, end)):

* gmv: Σ order_amount of orders with order_time in P, any status.
* paid orders: orders with a successful payment (success / paid / 支付成功 / 已支付,
  trimmed and case-folded) whose paid_at is in P.
* fully refunded: a paid order whose successful refunds with refunded_at < end sum to at
  least its successful payments in P.
* actual_sales: Σ (payment − coupon − promotion − shipping) of good payments in P over paid
  orders that are not fully refunded; absent discount cells count 0.
* refund_amount: Σ successful refunds with refunded_at in P, whatever order they belong to.
* net_sales = actual_sales − refund_amount (both rounded first).
* average_order_value = actual_sales ÷ number of paid, not fully refunded orders.
* item_unit_price = actual_sales ÷ Σ quantity of the items of paid orders.
* refund_rate = distinct orders with a successful refund in P ÷ paid orders.
* return_rate = Σ refund_quantity of successful refunds in P ÷ Σ item quantity.

Money rounds HALF_UP to cents, ratios to four places; a zero denominator yields no value and
the reason ``zero_denominator``.  A missing table or column disables exactly the metrics
that depend on it, with a ``missing_*`` reason decided while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.contracts import PAYMENT_SUCCESS, REFUND_SUCCESS
from shoplens.functions.columns import MONEY, is_blank, money, ratio, status_in, ts_literal, zero_if_null
from shoplens.functions.metrics import Metric, metric_rows
from shoplens.operators.windows import WindowSet, fmt
from shoplens.contracts import PERIOD_END, PERIOD_START, SERIES_END, SERIES_START
from shoplens.sources.store import Store, Tables

SALES_METRICS = (
    "gmv", "actual_sales", "refund_amount", "net_sales",
    "average_order_value", "item_unit_price", "refund_rate", "return_rate",
)

SALES_TABLES = ("order_info", "order_item", "payment_info", "refund_info")

DISCOUNTS = ("coupon_discount", "promotion_discount", "shipping_fee")


def _reason_chain(*checks: tuple[bool, str]) -> str | None:
    for failed, reason in checks:
        if failed:
            return reason
    return None


class SalesPlan:
    """Plan-time dependency analysis plus the per-window aggregate job."""

    def __init__(self, tables: Tables, windows: WindowSet):
        self.tables = tables
        self.windows = windows
        orders = tables.get("order_info")
        payments = tables.get("payment_info")
        refunds = tables.get("refund_info")
        items = tables.get("order_item")
        oc = set(orders.columns) if orders is not None else set()
        pc = set(payments.columns) if payments is not None else set()
        rc = set(refunds.columns) if refunds is not None else set()
        ic = set(items.columns) if items is not None else set()

        self.gmv_reason = _reason_chain(
            (orders is None, "missing_order_info"),
            ("order_time" not in oc, "missing_order_time"),
            ("order_amount" not in oc, "missing_order_amount"),
        )
        self.payment_time_reason = _reason_chain(
            (payments is None, "missing_payment_info"), ("paid_at" not in pc, "missing_paid_at"),
        )
        self.payment_status_reason = self.payment_time_reason or _reason_chain(
            ("payment_status" not in pc, "missing_payment_status"),
        )
        self.payment_order_reason = self.payment_status_reason or _reason_chain(
            ("order_id" not in pc, "missing_payment_order_id"),
        )
        self.payment_amount_reason = self.payment_order_reason or _reason_chain(
            ("payment_amount" not in pc, "missing_payment_amount"),
        )
        self.refund_time_reason = _reason_chain(
            (refunds is None, "missing_refund_info"), ("refunded_at" not in rc, "missing_refunded_at"),
        )
        self.refund_status_reason = self.refund_time_reason or _reason_chain(
            ("refund_status" not in rc, "missing_refund_status"),
        )
        self.refund_order_reason = self.refund_status_reason or _reason_chain(
            ("order_id" not in rc, "missing_refund_order_id"),
        )
        self.refund_amount_reason = self.refund_status_reason or _reason_chain(
            ("refund_amount" not in rc, "missing_refund_amount"),
        )
        self.cumulative_refund_reason = self.refund_time_reason or _reason_chain(
            ("refund_status" not in rc, "missing_refund_status"),
            ("order_id" not in rc, "missing_refund_order_id"),
            ("refund_amount" not in rc, "missing_refund_amount"),
        )
        self.item_reason = _reason_chain(
            (items is None, "missing_order_item"),
            ("order_id" not in ic, "missing_item_order_id"),
            ("quantity" not in ic, "missing_item_quantity"),
        )
        self.refund_quantity_missing = "refund_quantity" not in rc

    # -- aggregates ---------------------------------------------------------------------

    def _gmv(self) -> DataFrame | None:
        if self.gmv_reason:
            return None
        orders = self.windows.assign(self.tables["order_info"].select("order_time", "order_amount"), "order_time")
        return orders.groupBy("wid").agg(F.sum("order_amount").alias("gmv"))

    def _paid_orders(self) -> DataFrame | None:
        """One row per window and paid order: paid amount and net of discounts."""
        if self.payment_order_reason:
            return None
        p = self.tables["payment_info"]
        amount = F.col("payment_amount") if "payment_amount" in p.columns else F.lit(None).cast(MONEY)
        net = amount
        for d in DISCOUNTS:
            if d in p.columns:
                net = net - zero_if_null(F.col(d))
        good = self.windows.assign(p, "paid_at").where(status_in("payment_status", PAYMENT_SUCCESS))
        return good.groupBy("wid", "order_id").agg(
            F.sum(amount).alias("paid"), F.sum(net).alias("net")
        )

    def _payment_status_counts(self) -> DataFrame | None:
        if self.payment_status_reason:
            return None
        p = self.windows.assign(self.tables["payment_info"].select("paid_at", "payment_status"), "paid_at")
        return p.groupBy("wid").agg(
            F.count(F.lit(1)).alias("pay_rows"),
            F.count_if(~is_blank("payment_status")).alias("pay_status_rows"),
        )

    def _order_outcomes(self, paid: DataFrame) -> DataFrame:
        """Per window and paid order: refunds before the window end, and whether it still counts."""
        if self.cumulative_refund_reason:
            return paid.select("wid", "order_id", "paid", "net",
                               F.lit(None).cast(MONEY).alias("refunded"),
                               F.lit(0).cast("bigint").alias("rel_rows"),
                               F.lit(0).cast("bigint").alias("rel_status_rows"))
        r = self.tables["refund_info"]
        good = status_in("refund_status", REFUND_SUCCESS)
        # One row per order and refund time; the window-end test needs the time.
        # Refunds of any earlier time count, so only the paid orders bound the scan: keep
        # refunds of paid orders (a semi join) before aggregating them.
        paid_ids = paid.select("order_id").distinct()
        relevant = r.where(F.col("refunded_at") < ts_literal(fmt(self.windows.latest_end()))).join(
            paid_ids, "order_id", "left_semi"
        )
        by_time = relevant.groupBy("order_id", "refunded_at").agg(
            F.sum(F.when(good, F.col("refund_amount"))).alias("good_amount"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~is_blank("refund_status")).alias("status_rows"),
        )
        p = paid.withColumn("wend", self.windows.end_of(F.col("wid")))
        joined = p.join(
            by_time.withColumnRenamed("order_id", "r_order_id"),
            (p["order_id"] == F.col("r_order_id")) & (F.col("refunded_at") < F.col("wend")),
            "left",
        )
        return joined.groupBy("wid", "order_id", "paid", "net").agg(
            F.sum("good_amount").alias("refunded"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rel_rows"),
            F.coalesce(F.sum("status_rows"), F.lit(0)).alias("rel_status_rows"),
        )

    def _order_totals(self) -> tuple[DataFrame, DataFrame] | None:
        """(per-window order totals, per-window paid orders), or None without payments."""
        paid = self._paid_orders()
        if paid is None:
            return None
        outcome = self._order_outcomes(paid)
        effective = F.col("refunded").isNull() | (F.col("refunded") < F.col("paid"))
        return outcome.groupBy("wid").agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.count_if(effective).alias("effective_orders"),
            F.sum(F.when(effective, F.col("net"))).alias("actual"),
            F.sum("rel_rows").alias("rel_rows"),
            F.sum("rel_status_rows").alias("rel_status_rows"),
        ), paid

    def _sold_quantity(self, paid: DataFrame) -> DataFrame | None:
        if self.item_reason or paid is None:
            return None
        paid_ids = paid.select("order_id").distinct()
        per_order = self.tables["order_item"].join(paid_ids, "order_id", "left_semi").groupBy("order_id").agg(
            F.sum("quantity").alias("qty")
        )
        return paid.select("wid", "order_id").join(per_order, "order_id").groupBy("wid").agg(
            F.sum("qty").alias("sold_quantity")
        )

    def _period_refunds(self) -> DataFrame | None:
        if self.refund_status_reason:
            return None
        r = self.tables["refund_info"]
        good = status_in("refund_status", REFUND_SUCCESS)
        assigned = self.windows.assign(r, "refunded_at")
        aggs = [
            F.count(F.lit(1)).alias("refund_rows"),
            F.count_if(~is_blank("refund_status")).alias("refund_status_rows"),
        ]
        if "refund_amount" in r.columns:
            aggs.append(F.sum(F.when(good, F.col("refund_amount"))).alias("refund_amount"))
        if "order_id" in r.columns:
            aggs.append(F.count_distinct(F.when(good, F.col("order_id"))).alias("refunded_orders"))
        if "refund_quantity" in r.columns:
            aggs.append(F.sum(F.when(good, F.col("refund_quantity"))).alias("refund_quantity"))
        return assigned.groupBy("wid").agg(*aggs)

    def aggregates(self, spark: SparkSession) -> DataFrame:
        """One row per window (every window present) with all inputs of the metrics."""
        frame = self.windows.frame(spark)
        parts: list[DataFrame] = []
        gmv = self._gmv()
        if gmv is not None:
            parts.append(gmv)
        status = self._payment_status_counts()
        if status is not None:
            parts.append(status)
        totals = self._order_totals()
        paid = None
        if totals is not None:
            order_totals, paid = totals
            parts.append(order_totals)
        sold = self._sold_quantity(paid)
        if sold is not None:
            parts.append(sold)
        refunds = self._period_refunds()
        if refunds is not None:
            parts.append(refunds)
        for part in parts:
            frame = frame.join(part, "wid", "left")
        return frame

    # -- metrics ------------------------------------------------------------------------

    def metrics(self, agg: DataFrame) -> list[Metric]:
        cols = set(agg.columns)

        def c(name: str, default: Column | None = None) -> Column:
            if name in cols:
                return F.col(name)
            return default if default is not None else F.lit(None)

        def lit_reason(reason: str | None) -> Column:
            return F.lit(reason).cast("string")

        zero = F.lit(0)
        gmv_value = money(zero_if_null(c("gmv")))
        gmv = Metric("gmv", gmv_value, lit_reason(self.gmv_reason))

        pay_reason = lit_reason(self.payment_amount_reason)
        actual_reason = F.coalesce(pay_reason, lit_reason(self.cumulative_refund_reason))
        actual_value = money(zero_if_null(c("actual")))
        actual = Metric("actual_sales", actual_value, actual_reason)

        refund_reason = lit_reason(self.refund_amount_reason)
        refund_value = money(zero_if_null(c("refund_amount")))
        refund = Metric("refund_amount", refund_value, refund_reason)

        net = Metric("net_sales", actual_value - refund_value, F.coalesce(actual_reason, refund_reason))

        effective = zero_if_null(c("effective_orders"))
        aov_value = ratio(actual_value, effective, places=2)
        aov = Metric("average_order_value", aov_value,
                     F.coalesce(actual_reason, F.when(effective == zero, F.lit("zero_denominator"))))

        sold = zero_if_null(c("sold_quantity"))
        unit_value = ratio(actual_value, sold, places=2)
        unit = Metric("item_unit_price", unit_value, F.coalesce(
            actual_reason, lit_reason(self.item_reason), F.when(sold == zero, F.lit("zero_denominator"))
        ))

        paid_orders = zero_if_null(c("paid_orders"))
        pay_order_reason = lit_reason(self.payment_order_reason)
        refund_order_reason = lit_reason(self.refund_order_reason)
        rate_reason = F.coalesce(pay_order_reason, refund_order_reason)
        refund_rate = Metric("refund_rate", ratio(zero_if_null(c("refunded_orders")), paid_orders), F.coalesce(
            rate_reason, F.when(paid_orders == zero, F.lit("zero_denominator"))
        ))

        return_reason = F.coalesce(
            rate_reason, lit_reason(self.item_reason),
            lit_reason("missing_refund_quantity" if self.refund_quantity_missing else None),
            F.when(sold == zero, F.lit("zero_denominator")),
        )
        return_rate = Metric("return_rate", ratio(zero_if_null(c("refund_quantity")), sold), return_reason)
        return [gmv, actual, refund, net, aov, unit, refund_rate, return_rate]


def sales_metric_rows(spark: SparkSession, tables: Tables, windows: WindowSet) -> DataFrame:
    """Metric rows for every window: wid, label, window bounds, metric, value, available, reason."""
    plan = SalesPlan(tables, windows)
    agg = plan.aggregates(spark)
    return metric_rows(agg, plan.metrics(agg), keep=["wid", "label", "window_start", "window_end"])


def compute_sales_metrics(spark: SparkSession, tables: Tables, start, end) -> DataFrame:
    """The eight sales metrics of one period."""
    rows = sales_metric_rows(spark, tables, WindowSet.single(start, end))
    return rows.select("metric", "value", "available", "reason")


def compute_gmv(spark: SparkSession, tables: Tables, start, end) -> DataFrame:
    """GMV of one period as a metric row."""
    return compute_sales_metrics(spark, {"order_info": tables["order_info"]}, start, end).where(F.col("metric") == "gmv")


def compute_effective_orders(tables: Tables, start, end) -> DataFrame:
    """Orders paid in the period with paid and refunded sums and whether they still count."""
    windows = WindowSet.single(start, end)
    plan = SalesPlan(tables, windows)
    paid = plan._paid_orders()
    outcome = plan._order_outcomes(paid)
    refunded = F.coalesce(F.col("refunded"), F.lit(0)).cast(MONEY)
    return outcome.select(
        "order_id",
        F.col("paid").cast(MONEY).alias("paid"),
        refunded.alias("refunded"),
        (refunded < F.col("paid")).alias("effective"),
    )


def daily_gmv(orders: DataFrame, start, end, dense: bool = False) -> DataFrame:
    """GMV per calendar day of order_time in [start, end); all days when ``dense``."""
    windows = WindowSet.daily(start, end)
    per_day = windows.assign(orders.select("order_time", "order_amount"), "order_time", name="day").groupBy("day").agg(
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("gmv")
    )
    if not dense:
        return per_day
    days = windows.frame(orders.sparkSession, name="day").select("day")
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("gmv"), F.lit(0)).cast(MONEY).alias("gmv")
    )


# -- jobs over a store folder ------------------------------------------------------------


def gmv_period(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """GMV of committed orders placed in [start, end), as one metric row."""
    return compute_gmv(spark, Store(spark, root).tables(["order_info"]), start, end)


def gmv_daily(spark: SparkSession, root: str, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Stored daily GMV series: days with committed orders only."""
    return daily_gmv(Store(spark, root).committed_once("order_info"), start, end)


def gmv_daily_dense(spark: SparkSession, root: str, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Daily GMV series with every day of the range, zero where no order exists."""
    return daily_gmv(Store(spark, root).committed_once("order_info"), start, end, dense=True)


def sales_metrics(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The eight sales metrics over the committed store."""
    tables = Store(spark, root).tables(SALES_TABLES)
    return compute_sales_metrics(spark, tables, start, end)


def effective_orders(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Orders paid in the period with paid and refunded sums and whether they still count."""
    tables = Store(spark, root).tables(["payment_info", "refund_info"])
    return compute_effective_orders(tables, start, end)
