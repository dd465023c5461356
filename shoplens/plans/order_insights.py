"""What orders tell about sales: the channels that bring them, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.contracts import PAYMENT_SUCCESS, REPORT_CHANNELS
from shoplens.functions.columns import MONEY, identifier, in_period, normalize, ratio, status_in
from shoplens.operators.windows import check_period, fmt
from shoplens.plans.customers_orders import compute_order_facts
from shoplens.sources.store import Store, Tables

TOUCH_DAYS = 7

# -- last touch --------------------------------------------------------------------------------


def last_touches(orders: DataFrame, visits: DataFrame, days: int = TOUCH_DAYS) -> DataFrame:
    """The orders with ``touch``: the last visit of the same user within ``days`` before the order.

    ``touch`` is a struct (at, visit_id, channel), null without such a visit.  Visits meet orders
    by user and day: those of the order's own day in time order, those of earlier days as one
    last visit a day.  So a user with very many visits is spread over the days, and no order
    meets every visit of its user.
    """
    # Of rows that repeat a visit the smallest channel counts; a null channel only if there is no other.
    visits = visits.groupBy(
        identifier("user_id").alias("uid"), F.col("visited_at").alias("at"), F.col("visit_id")
    ).agg(F.min("channel").alias("channel"))
    visits = visits.where("uid is not null").select(
        "uid", F.to_date("at").alias("day"), F.struct("at", "visit_id", "channel").alias("visit")
    )
    orders = orders.withColumns({"uid": identifier("user_id"), "day": F.to_date("order_time")})

    events = orders.withColumn("at", F.col("order_time")).unionByName(
        visits.withColumn("at", F.col("visit.at")), allowMissingColumns=True
    )
    # Visits of the very second of an order come before it.
    so_far = Window.partitionBy("uid", "day").orderBy("at", F.col("visit").isNull(), "visit.visit_id")
    same_day = F.last("visit", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = events.where("uid is not null").withColumn("same_day", same_day).where("order_id is not null")

    later_days = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
    before = (
        visits.groupBy("uid", "day").agg(F.max("visit").alias("visit"))
        .select("uid", later_days.alias("day"), "visit")
        .groupBy("uid", "day").agg(F.max("visit").alias("before"))
    )
    touch = F.coalesce("same_day", "before")
    recent = touch["at"] >= F.col("order_time") - F.make_dt_interval(F.lit(days))
    found = known.join(before, ["uid", "day"], "left").withColumn("touch", F.when(recent, touch))
    columns = [c for c in orders.columns if c not in ("uid", "day")]
    return found.select(*columns, "touch").unionByName(
        orders.where("uid is null").select(*columns), allowMissingColumns=True
    )


def compute_last_touch_channels(order_facts: DataFrame, visits: DataFrame, start, end) -> DataFrame:
    """Orders, paid and refunded money of [start, end) by the channel of the last visit before the order.

    Visits of channels that reports don't know count as 'other', orders without a visit as 'none'.
    All channels are always listed.
    """
    s, e = check_period(start, end)
    orders = order_facts.where(in_period("order_time", fmt(s), fmt(e)))
    orders = orders.select("order_id", "user_id", "order_time", "paid", "refunded")
    from_time = F.lit(fmt(s)).cast("timestamp_ntz") - F.make_dt_interval(F.lit(TOUCH_DAYS))
    visits = visits.where((F.col("visited_at") >= from_time) & (F.col("visited_at") < F.lit(fmt(e)).cast("timestamp_ntz")))
    channel = normalize("touch.channel")
    label = (
        F.when(F.col("touch").isNull(), "none").when(channel.isin(list(REPORT_CHANNELS)), channel).otherwise("other")
    )
    sums = last_touches(orders, visits).groupBy(label.alias("channel")).agg(
        F.count("*").alias("orders"), F.sum("paid").alias("paid"), F.sum("refunded").alias("refunded")
    )

    def or_zero(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    names = order_facts.sparkSession.createDataFrame([(c,) for c in (*REPORT_CHANNELS, "other", "none")], "channel string")
    return names.join(sums, "channel", "left").select(
        "channel", or_zero("orders", "bigint"), or_zero("paid", MONEY), or_zero("refunded", MONEY)
    )


def last_touch_channels(spark: SparkSession, root: str, start="2025-01-01", end="2026-07-01") -> DataFrame:
    """Which channels bring sales: every order is credited to its customer's last visit before it."""
    store = Store(spark, root)
    tables = store.tables(["order_item", "payment_info", "refund_info", "ad_attribution"])
    facts = compute_order_facts(store.committed("order_info"), tables)
    return compute_last_touch_channels(facts, store.committed("traffic_visit"), start, end)


# -- products bought together ------------------------------------------------------------------


def compute_products_bought_together(tables: Tables) -> DataFrame:
    """Every pair of products that a paid order holds, with its number of orders and its lift.

    The lift tells how much more often the two are bought together than by chance.  Only pairs
    within one order are formed, and they are counted before anything else is joined to them.
    """
    paid = tables["payment_info"].where(status_in("payment_status", PAYMENT_SUCCESS)).select("order_id")
    lines = tables["order_item"].join(paid, "order_id", "left_semi").select("order_id", "product_id").distinct()
    a = lines.select("order_id", F.col("product_id").alias("product_a"))
    b = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    )
    of_product = lines.groupBy("product_id").agg(F.count("*").alias("n"))
    baskets = lines.agg(F.count_distinct("order_id")).scalar()

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    return (
        pairs.join(of_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(of_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .withColumn("baskets", baskets)
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            ratio(exact("orders") * exact("baskets"), exact("orders_a") * exact("orders_b")).alias("lift"),
        )
    )


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products for bundles and recommendations, over all paid orders of the store."""
    return compute_products_bought_together(Store(spark, root).tables_with_copies(["payment_info", "order_item"]))
