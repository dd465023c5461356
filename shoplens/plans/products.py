"""Product sales of a period: units and revenue per product and the top-ten rankings.

Paid orders are the distinct orders with a successful payment in the period.  Their
order lines are kept with a semi join (fully refunded orders included), then aggregated
per product with map-side partial aggregation, so a product holding a large share of all
lines costs no more than any other.  Rankings are distributed top-k (``orderBy`` +
``limit``), and product names are looked up only for the ranked ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.contracts import PAYMENT_SUCCESS, PERIOD_END, PERIOD_START
from shoplens.functions.columns import MONEY, in_period, status_in
from shoplens.operators.windows import check_period, fmt
from shoplens.sources.store import Store, Tables

TOP_N = 10
NOT_COMPUTABLE = "missing_item_amount_and_unit_price"


def paid_order_ids(payments: DataFrame, start, end) -> DataFrame:
    """Distinct order ids with a successful payment whose paid_at is in [start, end)."""
    s, e = check_period(start, end)
    return (
        payments.where(in_period("paid_at", fmt(s), fmt(e)) & status_in("payment_status", PAYMENT_SUCCESS))
        .select("order_id")
        .distinct()
    )


def paid_lines(tables: Tables, start, end) -> DataFrame:
    """Order lines of orders paid in the period."""
    paid = paid_order_ids(tables["payment_info"], start, end)
    return tables["order_item"].join(paid, "order_id", "left_semi")


def _line_revenue(items: DataFrame):
    unit_price = F.col("unit_price") if "unit_price" in items.columns else F.lit(None).cast(MONEY)
    amount = F.col("item_amount") if "item_amount" in items.columns else F.lit(None).cast(MONEY)
    return F.coalesce(amount, unit_price * F.col("quantity"))


def compute_product_aggregates(tables: Tables, start, end) -> DataFrame:
    """Per product: units, revenue (null if some line's revenue is unknowable) and lines."""
    lines = paid_lines(tables, start, end)
    revenue = _line_revenue(lines)
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.when(F.count_if(revenue.isNull()) == 0, F.sum(revenue)).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def product_names(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Name per product id: the row of the smallest batch, ties by smallest name, as stored."""
    wanted = products.join(ids.select("product_id").distinct(), "product_id", "left_semi")
    first = F.min(F.struct("import_batch_id", "product_name"))
    return wanted.groupBy("product_id").agg(first["product_name"].alias("product_name"))


def _ranked(aggregates: DataFrame, value: str, limit: int) -> DataFrame:
    order = [F.col(value).desc_nulls_last(), F.col("product_id").cast("string").asc()]
    top = aggregates.orderBy(*order).limit(max(limit, 0))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _with_names(ranked: DataFrame, tables: Tables) -> DataFrame:
    products = tables.get("product_info")
    if products is None:
        return ranked.withColumn("product_name", F.lit(None).cast("string"))
    return ranked.join(F.broadcast(product_names(products, ranked)), "product_id", "left")


def compute_top_products_quantity(tables: Tables, start, end, limit: int = TOP_N) -> DataFrame:
    ranked = _ranked(compute_product_aggregates(tables, start, end), "quantity", limit)
    return _with_names(ranked, tables).select("rank", "product_id", "product_name", "quantity").orderBy("rank")


def compute_revenue_computable(tables: Tables, start, end) -> DataFrame:
    """Whether every paid line has a revenue, and how many lines lack one."""
    lines = paid_lines(tables, start, end)
    amount = F.col("item_amount") if "item_amount" in lines.columns else F.lit(None)
    unit_price = F.col("unit_price") if "unit_price" in lines.columns else F.lit(None)
    offending = amount.isNull() & (unit_price.isNull() | F.col("quantity").isNull())
    counted = lines.agg(F.count_if(offending).alias("offending_lines"))
    return counted.select(
        (F.col("offending_lines") == 0).alias("computable"),
        F.col("offending_lines"),
        F.when(F.col("offending_lines") > 0, F.lit(NOT_COMPUTABLE)).alias("reason"),
    )


def compute_top_products_revenue(tables: Tables, start, end, limit: int = TOP_N) -> DataFrame:
    """Top products by revenue; no rows when some paid line's revenue is unknowable."""
    aggregates = compute_product_aggregates(tables, start, end)
    ranked = _ranked(aggregates, "revenue", limit)
    check = compute_revenue_computable(tables, start, end).where("computable").select(F.lit(1).alias("_ok"))
    gated = ranked.withColumn("_ok", F.lit(1)).join(F.broadcast(check), "_ok", "left_semi").drop("_ok")
    return _with_names(gated, tables).select("rank", "product_id", "product_name", "revenue").orderBy("rank")


# -- jobs over a store folder ------------------------------------------------------------


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return Store(spark, root).tables(names)


def product_sales_aggregates(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Units, revenue and lines per product over orders paid in the period."""
    return compute_product_aggregates(_tables(spark, root, ["payment_info", "order_item"]), start, end)


def top_products_quantity(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END,
                          limit: int = TOP_N) -> DataFrame:
    """The products with the most units sold in orders paid during the period."""
    tables = _tables(spark, root, ["payment_info", "order_item", "product_info"])
    return compute_top_products_quantity(tables, start, end, limit)


def top_products_revenue(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END,
                         limit: int = TOP_N) -> DataFrame:
    """The products with the most revenue in orders paid during the period."""
    tables = _tables(spark, root, ["payment_info", "order_item", "product_info"])
    return compute_top_products_revenue(tables, start, end, limit)


def revenue_computable(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Whether product revenue can be computed for the period."""
    return compute_revenue_computable(_tables(spark, root, ["payment_info", "order_item"]), start, end)
