"""Landing raw CSV files as upload rows.

Each CSV file under a folder becomes one upload: every record is a row
``(upload_id, source_name, file_hash, uploaded_at, line_no, cells)`` with all cells kept as
text (``NA``, ``NULL`` and ``N/A`` stay text; empty cells are blank), record 1 being the
header.  Files are read with Spark's CSV reader in multi-line mode (quoted newlines and
embedded quotes survive), so each file is read by one task, whose size the upload size
limit bounds; the record number is the read order within the file.  The SHA-256 and size
of every file come from the ``binaryFile`` source and give the upload its identity.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def widest_record(files: DataFrame) -> int:
    """The most cells that any record of the files (a ``content`` column) has."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            texts = (io.StringIO(raw.decode(errors="replace"), newline="") for raw in batch.column(0).to_pylist())
            widths = [max(map(len, csv.reader(text)), default=0) for text in texts]
            yield pa.record_batch([pa.array(widths, pa.int32())], names=["width"])

    widest = files.select("content").mapInArrow(measure, "width int").agg(F.max("width")).first()[0]
    return max(widest or 0, 1)


def land_csv_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Upload rows of every CSV file under ``folder`` (one upload per file), however wide."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(folder)
    )
    max_columns = widest_record(files)
    schema = ", ".join(f"_c{i} string" for i in range(max_columns))
    records = (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("maxColumns", max_columns + 1)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .csv(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("uploaded_at"),
            F.monotonically_increasing_id().alias("_read_order"),
            F.array(*[F.col(f"_c{i}") for i in range(max_columns)]).alias("_cells"),
        )
    )
    # Trailing cells a record does not have are dropped; blank cells inside stay blank.
    last = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_columns)), F.lit(0),
        lambda acc, i: F.when(F.element_at("_cells", i).isNotNull(), i).otherwise(acc),
    )
    cells = F.transform(F.slice("_cells", 1, F.greatest(last, F.lit(1))), lambda c: F.coalesce(c, F.lit("")))
    numbered = records.select(
        "path", "uploaded_at", cells.alias("cells"),
        F.row_number().over(Window.partitionBy("path").orderBy("_read_order")).cast("bigint").alias("line_no"),
    )
    identity = files.select("path", F.sha2("content", 256).alias("file_hash"))
    landed = numbered.join(identity, "path")
    upload_id = F.conv(F.substring(F.sha2(F.concat_ws(":", "path", "file_hash"), 256), 1, 15), 16, 10).cast("bigint")
    return landed.select(
        upload_id.alias("upload_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("source_name"),
        "file_hash",
        F.col("uploaded_at").cast("timestamp"),
        "line_no",
        "cells",
    )
