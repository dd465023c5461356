"""Helpers that compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from shoplens.contracts import TABLES, column_type

TOLERANCE = 1e-6

MANIFEST = """batch_id bigint, dataset_id string, source_name string, file_hash string, file_size bigint, table_name string,
    status string, processed_rows bigint, written_rows bigint, skipped_rows bigint, error_code string,
    created_at timestamp_ntz, completed_at timestamp_ntz"""
UPLOADS = """upload_id bigint, source_name string, file_hash string, uploaded_at timestamp_ntz, line_no bigint,
    cells array<string>"""


def table_frame(spark, name: str, rows: list[dict]):
    """Rows of a canonical table, given as the columns that matter; batch 1 unless they say otherwise."""
    fields = TABLES[name].fields
    schema = ", ".join([*(f"{f} {column_type(f)}" for f in fields), "import_batch_id bigint"])
    return spark.createDataFrame([(*(r.get(f) for f in fields), r.get("import_batch_id", 1)) for r in rows], schema)


def write_store(spark, folder: str, tables: dict[str, list[dict]], files: list[list[list[str]]]) -> None:
    """A made-up store: one completed batch with the given rows, and uploaded files numbered from 1."""
    for name, rows in tables.items():
        table_frame(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    batch = (1, "d", "old.csv", "old", 1, "order_info", "completed", 1, 1, 0, None, None, None)
    spark.createDataFrame([batch], MANIFEST).write.parquet(f"{folder}/import_batch.parquet")
    lines = [
        (number, f"{number}.csv", f"hash {number}", None, line_no, cells)
        for number, lines in enumerate(files, 1) for line_no, cells in enumerate(lines, 1)
    ]
    spark.createDataFrame(lines, UPLOADS).write.parquet(f"{folder}/upload_rows.parquet")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(sql: str, folder: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[:-8] for f in os.listdir(folder) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a, b = normalised_rows(left), normalised_rows(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > TOLERANCE * max(1.0, abs(u), abs(v)):
                    return False, f"values differ: {x} vs {y}"
            elif isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if abs(float(u) - float(v)) > TOLERANCE * max(1.0, abs(u), abs(v)):
                    return False, f"values differ: {x} vs {y}"
            elif u != v:
                return False, f"values differ: {x} vs {y}"
    return True, ""
