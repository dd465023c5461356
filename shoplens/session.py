"""Spark session settings used by the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, ANSI arithmetic, adaptive execution with
# skew handling, and no web UI.
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of DataFrames that are no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (dedup of re-delivered rows) can grow large: keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "shoplens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    ``checkpoint_dir`` is only used when the cluster has not named one in
    ``spark.checkpoint.dir``.
    """
    _expose_package_to_workers()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def _expose_package_to_workers() -> None:
    """Let Python workers started by this process import the package (pandas UDFs).

    On a cluster the package is shipped with ``--py-files``; for sessions started from a
    source checkout, the checkout is added to the ``PYTHONPATH`` the workers inherit.
    """
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = os.environ.get("PYTHONPATH", "")
    if package_root not in current.split(os.pathsep):
        os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (package_root, current) if p)


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Register the shared checkpoint folder with the context so ``checkpoint()`` works."""
    folder = configured_checkpoint_dir(spark)
    if folder and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Frames made and run in here leave no shuffle files behind.

    Spark otherwise keeps them until the driver collects its garbage, which may be after the job.
    Don't hand out frames made in here: a second run of one would have to rebuild its shuffles.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame read back from a checkpoint; the shuffles that led to it are removed."""
    with shuffles_removed(frame.sparkSession):
        return frame.select("*").checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for state and intermediate tables."""
    folder = ensure_checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return "/".join([folder.rstrip("/"), *parts])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names (local, HDFS, object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
