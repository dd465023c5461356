"""Product sales snapshots: uploaded files analysed in place, never stored.

A snapshot file has header cells named exactly by an alias of title, price and sale_count
(the last present alias of a field wins).  A line is kept when price and sale_count both
parse as numbers ≥ 0; its estimated sales are price × sale_count.  Totals are one
aggregate per upload; the per-upload rankings are windows partitioned by upload, whose
size is bounded by the upload size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.contracts import SNAPSHOT_ALIASES
from shoplens.functions.columns import strip
from shoplens.sources.store import Store
from shoplens.sources.uploads import data_lines, header_cells

TOP_N = 10


def snapshot_positions(uploads: DataFrame) -> DataFrame:
    """Per snapshot upload: header position of title, price, sale_count and store (last alias wins)."""
    cells = header_cells(uploads)
    aggs = [
        F.max(F.when(F.col("cell").isin(list(aliases)), F.col("position"))).alias(field)
        for field, aliases in SNAPSHOT_ALIASES.items()
    ]
    found = cells.groupBy("upload_id").agg(*aggs)
    return found.where(F.col("title").isNotNull() & F.col("price").isNotNull() & F.col("sale_count").isNotNull())


def _number(c: F.Column) -> F.Column:
    value = strip(c).try_cast("double")
    return F.when(~F.isnan(value), value)


def snapshot_lines(uploads: DataFrame) -> DataFrame:
    """Kept snapshot lines: upload, line, title, store, price, sale_count, estimated_sales."""
    positions = snapshot_positions(uploads)
    lines = data_lines(uploads).join(positions, "upload_id")

    def cell(field: str) -> F.Column:
        return F.try_element_at(F.col("cells"), F.col(field).cast("int"))

    parsed = lines.select(
        "upload_id", "line_no",
        cell("title").alias("title"),
        F.when(F.col("store").isNotNull(), F.coalesce(cell("store"), F.lit(""))).alias("store"),
        F.col("store").isNotNull().alias("has_store"),
        _number(cell("price")).alias("price"),
        _number(cell("sale_count")).alias("sale_count"),
    )
    kept = parsed.where((F.col("price") >= 0) & (F.col("sale_count") >= 0))
    return kept.withColumn("estimated_sales", F.col("price") * F.col("sale_count"))


def totals(uploads: DataFrame) -> DataFrame:
    """Kept lines and their sums for every snapshot file; zeros for one without a kept line."""
    sums = snapshot_lines(uploads).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("estimated_sales").alias("estimated_sales"),
        F.floor(F.sum("sale_count")).cast("bigint").alias("total_sales_count"),
    )
    files = snapshot_positions(uploads).select("upload_id")
    return files.join(sums, "upload_id", "left").na.fill(0)


def top_products(lines: DataFrame, limit: int = TOP_N) -> DataFrame:
    w = Window.partitionBy("upload_id").orderBy(F.col("estimated_sales").desc(), F.col("line_no").asc())
    ranked = lines.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= limit).select(
        "upload_id", "rank", "line_no", "title", "sale_count", "estimated_sales"
    )


def top_stores(lines: DataFrame, limit: int = TOP_N) -> DataFrame:
    stores = lines.where("has_store").groupBy("upload_id", "store").agg(
        F.sum("sale_count").alias("sale_count"), F.sum("estimated_sales").alias("estimated_sales")
    )
    w = Window.partitionBy("upload_id").orderBy(F.col("estimated_sales").desc(), F.col("store").asc())
    ranked = stores.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= limit).select("upload_id", "rank", "store", "sale_count", "estimated_sales")


# -- jobs over a store folder ------------------------------------------------------------


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_lines(Store(spark, root).raw("upload_rows"))


def snapshot_totals(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows, estimated sales and units sold of each uploaded sales snapshot."""
    return totals(Store(spark, root).raw("upload_rows"))


def snapshot_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Top ten products of each uploaded sales snapshot by estimated sales."""
    return top_products(_lines(spark, root))


def snapshot_top_stores(spark: SparkSession, root: str) -> DataFrame:
    """Top ten stores of each uploaded sales snapshot by summed estimated sales."""
    return top_stores(_lines(spark, root))
