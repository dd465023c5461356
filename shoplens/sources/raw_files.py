"""Delivered folders of raw CSV files, landed as upload rows.

Each file arrives as one text.  Spark deals the files out; a task cuts their texts into records and sends
them on in small batches, so a file of any width or length needs little more memory than its own text.

A file feeds the canonical table that it is named after, or else the one its header fits.  Other files and
files without records are skipped.  If two files of a folder feed the same table, it is not clear which one counts, and the
whole folder is refused.  Headers are read first, so only the files that go on are cut and written.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.contracts import TABLES
from shoplens.session import work_path
from shoplens.sources.store import Store
from shoplens.sources.uploads import detect_tables

#: One cell and what ends it.  A quoted cell may hold anything, with quotes doubled; text after its closing quote
#: belongs to it.  A carriage return ends a record only before a line feed.
CELL = re.compile(r'(?:"([^"]*(?:""[^"]*)*)(?:"|\Z))?([^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*)(,|\r?\n|\Z)')
BATCH_CHARS = 1 << 20


def records_of(text: str) -> Iterator[list[str]]:
    """The records of a CSV text as lists of cells; empty lines are skipped."""
    at, cells = 1 if text.startswith("\ufeff") else 0, []
    while at < len(text) or cells:
        cell = CELL.match(text, at)
        quoted, plain, end = cell.groups()
        blank_line = not cells and quoted is None and not plain and end != ","
        if not blank_line:
            cells.append(plain if quoted is None else quoted.replace('""', '"') + plain)
        at = cell.end()
        if end != ",":
            if cells:
                yield cells
            cells = []


def cut_records(files: DataFrame, first_only: bool = False) -> DataFrame:
    """(file_id, line_no, cells) of every record of (file_id, content) rows, or of the first one of each file."""

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, numbers, cells = zip(*rows, strict=True)
        columns = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()), pa.array(cells, pa.list_(pa.string()))]
        return pa.record_batch(columns, names=["file_id", "line_no", "cells"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for given in batches:
            for file_id, text in zip(given.column(0).to_pylist(), given.column(1), strict=True):
                for number, cells in enumerate(islice(records_of(text.as_py() or ""), 1 if first_only else None), 1):
                    held.append((file_id, number, cells))
                    size += sum(map(len, cells)) + 16 * len(cells)
                    if size >= BATCH_CHARS:
                        yield batch(held)
                        held, size = [], 0
        if held:
            yield batch(held)

    return files.select("file_id", "content").mapInArrow(cut, "file_id bigint, line_no bigint, cells array<string>")


def route_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(file_id, table_name) of the files that go on, and the refused folders with the tables fed twice."""
    headers = cut_records(files, first_only=True).withColumnRenamed("file_id", "upload_id").checkpoint()
    detected = detect_tables(headers).select(F.col("upload_id").alias("file_id"), F.col("table_name").alias("by_header"))
    name = F.regexp_replace("file_name", r"\.csv$", "")
    routed = (
        files.select("file_id", "folder_id", "file_name")
        .join(detected, "file_id")
        .select("file_id", "folder_id", F.when(name.isin(list(TABLES)), name).otherwise(F.col("by_header")).alias("table_name"))
        .where("table_name is not null")
        .checkpoint()
    )
    refused = routed.groupBy("folder_id", "table_name").count().where("count > 1").select(
        "folder_id", F.lit("duplicate_detected_table").alias("reason"), "table_name"
    )
    return routed.join(refused, "folder_id", "left_anti").select("file_id", "table_name"), refused


def land_delivery_folders(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Land the records of all delivered folders that can be told apart.

    ``landing`` (by default a new folder) gets ``upload_rows``, which the import reads, and
    ``refused_folder`` with each folder left out, the reason and the table.
    """
    landing = landing or work_path(spark, "landing", uuid.uuid4().hex)
    files = Store(spark, root).raw("landed_file")
    routes, refused = route_files(files)
    identity = files.join(routes, "file_id").select(
        "file_id", "table_name", F.col("file_name").alias("source_name"), F.sha2("content", 256).alias("file_hash"),
        F.col("landed_at").alias("uploaded_at"),
    )
    lines = cut_records(files.join(routes, "file_id", "left_semi")).join(identity, "file_id")
    lines.withColumn("upload_id", F.col("file_id")).write.mode("overwrite").parquet(f"{landing}/upload_rows.parquet")
    refused.write.mode("overwrite").parquet(f"{landing}/refused_folder.parquet")
    return spark.read.parquet(f"{landing}/upload_rows.parquet").select("file_id", "line_no", "table_name", "cells")


def upload_file_identity(spark: SparkSession, root: str, max_bytes: int = 100 * 1024 * 1024) -> DataFrame:
    """SHA-256 and size in bytes of every delivered file, and whether it is too large to import."""
    size = F.octet_length("content").cast("bigint")
    return Store(spark, root).raw("landed_file").select(
        "file_id", "folder_id", "file_name", F.sha2("content", 256).alias("file_hash"), size.alias("file_size"),
        (size > max_bytes).alias("too_large"),
    )
