"""Structured Streaming jobs over store tables: daily GMV and event deduplication.

Both read a table as a file stream, keep rows of completed batches with a stream-static
semi join on the manifest, and write through ``foreachBatch`` into partitions that an
epoch overwrites as a whole, so replaying an epoch after a failure rewrites the same data
and a restart from the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.columns import MONEY
from shoplens.operators.dedup import keep_first, order_key
from shoplens.sources.store import BATCH_COLUMN, Store
from shoplens.streaming.sources import job_folder, read_or_empty, start_stream, stream_table

EVENT_ORDER = [BATCH_COLUMN, ("occurred_at", "nulls_last"), ("event_type", "nulls_last"),
               ("user_id", "nulls_last"), ("product_id", "nulls_last"), ("visit_id", "nulls_last")]
EVENT_COLUMNS = ("event_id", "event_type", "occurred_at", "user_id", "product_id", "visit_id", BATCH_COLUMN)
EVENT_SCHEMA = ("event_id string, event_type string, occurred_at timestamp_ntz, user_id string, product_id string, "
                "visit_id string, import_batch_id bigint, replaces bigint, epoch bigint")


def _committed_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    rows = stream_table(spark, root, table, max_files_per_trigger)
    completed = Store(spark, root).completed_batches()
    return rows.join(completed, rows[BATCH_COLUMN] == completed["batch_id"], "left_semi")


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def start_daily_gmv(spark: SparkSession, root: str, folder: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running daily GMV: exact dedup of re-delivered rows, then a per-day sum in update mode.

    The dedup state holds every distinct order row ever seen (late copies must still be
    recognised, so no watermark may evict it); the sum state holds one row per day.  Each
    micro-batch overwrites only the day partitions whose totals changed.
    """
    orders = _committed_stream(spark, root, "order_info", max_files_per_trigger)
    content = [c for c in orders.columns if c != BATCH_COLUMN]
    daily = orders.dropDuplicates(content).groupBy(F.to_date("order_time").alias("day")).agg(
        F.sum("order_amount").alias("gmv")
    )
    out = f"{folder}/daily_gmv"

    def publish(batch: DataFrame, epoch: int) -> None:
        _overwrite_partitions(batch.select("day", F.coalesce("gmv", F.lit(0)).cast(MONEY).alias("gmv")), out, "day")

    return start_stream(daily.writeStream.outputMode("update").foreachBatch(publish), folder, available_now)


def daily_gmv_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_or_empty(spark, f"{folder}/daily_gmv", "gmv decimal(38,2), day date").select("day", "gmv")


def stream_daily_gmv(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Run (or, with the same ``run_id``, resume) the daily GMV stream to the end of the input."""
    folder = job_folder(spark, "daily_gmv", root, run_id)
    start_daily_gmv(spark, root, folder).awaitTermination()
    return daily_gmv_table(spark, folder)


def start_event_dedup(spark: SparkSession, root: str, folder: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each event id once: the first row per id of its earliest batch.

    Within a micro-batch the smallest row per id wins (a ``min`` aggregate).  Ids already in the
    output table, which is the durable set of seen ids, are not written again, unless a row of an
    earlier batch arrives late: it is appended with the epoch of the row that it replaces.  Each
    epoch writes its own partition.
    """
    events = _committed_stream(spark, root, "behavior_info", max_files_per_trigger)
    out = f"{folder}/events"

    def publish(batch: DataFrame, epoch: int) -> None:
        first = keep_first(batch.select(*EVENT_COLUMNS), ["event_id"], EVENT_ORDER).withColumn("_order", F.struct(*order_key(EVENT_ORDER)))
        seen = event_table(batch.sparkSession, folder, epoch).select(
            F.col("event_id").alias("_seen_id"), F.struct(*order_key(EVENT_ORDER)).alias("_seen"), F.col("epoch").alias("replaces")
        )
        new = first.join(seen, F.col("event_id").eqNullSafe(F.col("_seen_id")), "left").where(
            F.col("replaces").isNull() | (F.col("_order") < F.col("_seen"))
        )
        _overwrite_partitions(new.select(*EVENT_COLUMNS, "replaces", F.lit(epoch).cast("bigint").alias("epoch")), out, "epoch")

    return start_stream(events.writeStream.foreachBatch(publish), folder, available_now)


def event_table(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The kept events and the epoch that wrote each, on request only of the epochs before one."""
    rows = read_or_empty(spark, f"{folder}/events", EVENT_SCHEMA)
    if before is not None:
        rows = rows.where(F.col("epoch") < before)
    replaced = rows.where(F.col("replaces").isNotNull()).select(
        F.col("event_id").alias("_id"), F.col("replaces").alias("_epoch")
    )
    gone = F.col("event_id").eqNullSafe(F.col("_id")) & (F.col("epoch") == F.col("_epoch"))
    return rows.join(replaced, gone, "left_anti")


def stream_event_dedup(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Run (or, with the same ``run_id``, resume) the event dedup stream; return the events."""
    folder = job_folder(spark, "event_dedup", root, run_id)
    start_event_dedup(spark, root, folder).awaitTermination()
    return event_table(spark, folder).select(*EVENT_COLUMNS)
