"""Small helpers for tables whose other columns the operators carry along untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Bytes of texts that Spark hands to a Python task at once.  With Spark's own 64 MB, the copies on
#: both sides take more memory than the work itself.
BATCH_BYTES = 4 << 20


def free_name(frame: DataFrame, wish: str) -> str:
    """A column name that the frame does not use yet (names compare without case)."""
    taken = {c.lower() for c in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def texts_of(documents: DataFrame) -> DataFrame:
    """(doc_id bigint, text string) of every row; null texts stay null.

    The session then sends Arrow batches of at most ``BATCH_BYTES``, as texts may be long.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")
    )


def held_out(parts: int, remainder: int, key: str = "doc_id"):
    """Whether a row belongs to the held-out fold: crc32 of the id as text, modulo ``parts``.

    Rows without an id count as held out, so nothing is learned from them.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == remainder, F.lit(True))
