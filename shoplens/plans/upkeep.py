"""Upkeep of stored batches: missing dataset ids, times of last reuse, and marks on outlier rows.

Nothing is rewritten in place.  The upkeep writes its changes to a folder of their own: new values of the
manifest, and whole copies of only those batches that hold outliers, with ``is_outlier`` on every
row.  ``maintained_rows`` reads a table with these copies in place of the stored batches.  A
second upkeep of the same store finds everything there and writes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.contracts import MONEY_COLUMNS_BY_TABLE
from shoplens.operators.outliers import batch_fences, mark_outliers
from shoplens.plans.audits import backfill_dataset_ids
from shoplens.session import path_exists, work_path
from shoplens.sources.store import BATCH_COLUMN, MANIFEST, OUTLIER_MARK, Store


def last_reuse(manifest: DataFrame, uploads: DataFrame) -> DataFrame:
    """(batch_id, last_accessed_at) of completed batches whose file was uploaded again."""
    latest = uploads.groupBy("file_hash").agg(F.max("uploaded_at").alias("last_accessed_at"))
    return manifest.where("status = 'completed'").join(latest, "file_hash").select("batch_id", "last_accessed_at")


def marked_tables(store: Store) -> dict[str, DataFrame]:
    """The committed rows of every money table, each marked by the outlier fences of its own batch."""
    committed = {t: store.committed(t).drop(OUTLIER_MARK) for t in MONEY_COLUMNS_BY_TABLE if store.has(t)}
    fences = batch_fences(committed, MONEY_COLUMNS_BY_TABLE).checkpoint()  # a few rows a batch
    return {t: mark_outliers(rows, t, fences, MONEY_COLUMNS_BY_TABLE[t]) for t, rows in committed.items()}


def maintained_rows(store: Store, updates: str, table: str) -> DataFrame:
    """Rows of a table, with the batches that the upkeep copied in place of the stored ones."""
    if not path_exists(store.spark, f"{updates}/{table}.parquet"):
        return store.raw(table)
    copied = store.spark.read.parquet(f"{updates}/{table}.parquet")
    rest = store.raw(table).join(copied.select(BATCH_COLUMN).distinct(), BATCH_COLUMN, "left_anti")
    return rest.unionByName(copied, allowMissingColumns=True)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose keys the table at the path does not hold yet; write nothing if there are none."""
    if path_exists(spark, path):
        known = spark.read.parquet(path).select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        rows = rows.join(known, same, "left_anti")
    if not rows.isEmpty():
        rows.write.mode("append").parquet(path)


def store_upkeep(spark: SparkSession, root: str, updates: str | None = None) -> DataFrame:
    """Bring every batch up to date; per batch, what changed.

    ``updates`` is the folder for the changes (by default a new one).
    """
    updates = updates or work_path(spark, "upkeep", uuid.uuid4().hex)
    store = Store(spark, root)
    tables = marked_tables(store)
    counts = reduce(DataFrame.unionByName, [
        rows.where(OUTLIER_MARK).groupBy(F.col(BATCH_COLUMN).alias("batch_id")).agg(F.count("*").alias("n"))
        .withColumn("table_name", F.lit(table)) for table, rows in tables.items()
    ]).checkpoint()
    filled = backfill_dataset_ids(store.manifest()).select("batch_id", F.col("dataset_id").alias("new_id"))
    changes = (
        store.manifest().select("batch_id", F.col("dataset_id").isNull().alias("id_filled"))
        .join(filled, "batch_id")
        .join(last_reuse(store.manifest(), store.raw("upload_rows")), "batch_id", "left")
        .join(counts.groupBy("batch_id").agg(F.sum("n").alias("outlier_rows")), "batch_id", "left")
        .fillna(0, ["outlier_rows"])
        .withColumn("changed", F.col("id_filled") | F.col("last_accessed_at").isNotNull() | (F.col("outlier_rows") > 0))
        .checkpoint()
    )
    for table, rows in tables.items():
        batches = counts.where(F.col("table_name") == table).select(F.col("batch_id").alias(BATCH_COLUMN))
        _append_new(spark, rows.join(batches, BATCH_COLUMN, "left_semi"), f"{updates}/{table}.parquet", [BATCH_COLUMN])
    noted = changes.where("id_filled or last_accessed_at is not null").select(
        "batch_id", F.col("new_id").alias("dataset_id"), "last_accessed_at")
    _append_new(spark, noted, f"{updates}/{MANIFEST}.parquet", noted.columns)
    return changes.select("batch_id", "id_filled", "last_accessed_at", "outlier_rows", "changed")
