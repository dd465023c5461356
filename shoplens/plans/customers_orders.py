"""Wide tables for analysts: every order and every customer with their sums, and customers by the month they came.

Each side table is summed up by order before it is joined, so sums over one table never grow by
rows of another, and what is shuffled for the join is one row an order.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.contracts import CART_EVENTS, PAYMENT_SUCCESS, REFUND_SUCCESS
from shoplens.functions.columns import MONEY, identifier, normalize, ratio, status_in, strip
from shoplens.plans.audits import dedup_orders
from shoplens.session import work_path
from shoplens.sources.store import Store, Tables

# -- one row an order ----------------------------------------------------------------------


def compute_order_facts(orders: DataFrame, tables: Tables) -> DataFrame:
    """Each order with units, products, payments, refunds and ads; zeros where it has none."""
    items = tables["order_item"].groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.count_distinct("product_id").alias("products")
    )
    payments = tables["payment_info"].where(status_in("payment_status", PAYMENT_SUCCESS)).groupBy("order_id").agg(
        F.sum("payment_amount").alias("paid"), F.min("paid_at").alias("first_paid_at")
    )
    refunds = tables["refund_info"].where(status_in("refund_status", REFUND_SUCCESS)).groupBy("order_id").agg(
        F.sum("refund_amount").alias("refunded")
    )
    ads = tables["ad_attribution"].groupBy("order_id").agg(F.count_distinct("ad_id").alias("ads"))
    joined = dedup_orders(orders)
    for sums in (items, payments, refunds, ads):
        joined = joined.join(sums, "order_id", "left")

    def or_zero(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return joined.select(
        "order_id", "user_id", "order_time", "channel", "order_status", "order_amount",
        or_zero("units", "bigint"), or_zero("products", "bigint"), or_zero("paid", MONEY), "first_paid_at",
        or_zero("refunded", MONEY), or_zero("ads", "bigint"),
    )


def order_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide order table to the shared work folder and return it as stored."""
    store = Store(spark, root)
    tables = store.tables(["order_item", "payment_info", "refund_info", "ad_attribution"])
    path = work_path(spark, "order-facts", uuid.uuid4().hex)
    compute_order_facts(store.committed("order_info"), tables).write.parquet(path)
    return spark.read.parquet(path)


# -- one row a customer -----------------------------------------------------------------------


def compute_customer_profiles(order_facts: DataFrame, tables: Tables) -> DataFrame:
    """Each customer's registration, orders, money, visits and cart events; zeros where there are none.

    Every table is summed up by customer on its own, and the sums are then added up together, so a
    customer known from a single table has a row too.
    """
    uid = identifier("user_id").alias("user_id")
    cart = normalize("event_type").isin(list(CART_EVENTS))
    parts = [
        tables["user_info"].groupBy(uid).agg(F.min("register_time").alias("registered_at")),
        order_facts.groupBy(uid).agg(
            F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("paid").alias("paid"),
            F.sum("refunded").alias("refunded"), F.min("first_paid_at").alias("first_paid_at"),
            F.max("order_time").alias("last_order_at"),
        ),
        tables["traffic_visit"].groupBy(uid).agg(F.count("*").alias("visits"), F.max("visited_at").alias("last_visit_at")),
        tables["behavior_info"].groupBy(uid).agg(F.count_if(cart).alias("cart_events")),
    ]
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("user_id is not null")
    kinds = {"registered_at": None, "orders": "bigint", "units": "bigint", "paid": MONEY, "refunded": MONEY,
             "first_paid_at": None, "last_order_at": None, "visits": "bigint", "last_visit_at": None, "cart_events": "bigint"}
    # A time comes from one table only, so any aggregate returns it.
    return known.groupBy("user_id").agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) if kind else F.max(name).alias(name)
        for name, kind in kinds.items()
    ])


def customer_profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide customer table to the shared work folder and return it as stored."""
    store = Store(spark, root)
    tables = store.tables(["order_item", "payment_info", "refund_info", "ad_attribution", "user_info", "traffic_visit",
                           "behavior_info"])
    path = work_path(spark, "customer-profiles", uuid.uuid4().hex)
    compute_customer_profiles(compute_order_facts(store.committed("order_info"), tables), tables).write.parquet(path)
    return spark.read.parquet(path)


# -- customers by month --------------------------------------------------------------------


def compute_cohorts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers who pay again, by the month of their first payment and the months since.

    Only distinct customers and months count, so re-delivered rows change nothing.
    """
    latest = F.max(F.struct("order_time", identifier("user_id").alias("uid")))
    owners = orders.groupBy(strip("order_id").alias("oid")).agg(latest["uid"].alias("uid")).where("uid is not null")
    paid = payments.where(status_in("payment_status", PAYMENT_SUCCESS)).select(
        strip("order_id").alias("oid"), F.trunc("paid_at", "month").alias("month")
    )
    active = paid.distinct().join(owners, "oid").select("uid", "month").distinct()
    first = active.groupBy("uid").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    counts = active.join(first, "uid").groupBy("cohort", since.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # Every customer is active in month 0; there are only as many rows as pairs of months.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", ratio(F.col("customers"), F.col("cohort_size")))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new customers who pay again in each later month."""
    store = Store(spark, root)
    return compute_cohorts(store.committed("order_info"), store.committed("payment_info"))
