"""Streaming reads of store tables and per-job state folders."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplens.session import path_exists, path_is_dir, work_path


#: Keeps state on disk, so that it may outgrow the executors' memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a store table as a file stream (a table is a folder of files, or one file).

    A micro-batch takes all files that have arrived since the last one: each has fixed costs,
    so their number should follow the arrivals and not the number of files in a backlog.
    """
    path = posixpath.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    # A single file: stream its folder, keeping only that file name.
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def job_folder(spark: SparkSession, job: str, root: str, run_id: str | None = None) -> str:
    """State folder of one streaming run over one store, under the shared checkpoint folder.

    Starting again with the same ``run_id`` resumes from that run's checkpoint, so a
    stopped run continues where it stopped and a finished one adds nothing twice; without
    a ``run_id`` every call is a new run that reads the input from the beginning.
    """
    digest = hashlib.sha256(str(root).rstrip("/").encode("utf-8")).hexdigest()[:16]
    return work_path(spark, "streams", job, digest, run_id or uuid.uuid4().hex)


def start_stream(writer: DataStreamWriter, folder: str, available_now: bool) -> StreamingQuery:
    """Start a stream with its checkpoint in the job's folder; the session's settings stay as they are."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        return writer.start()  # the stream keeps a copy of the settings
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)
