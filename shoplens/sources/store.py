"""Reading the committed store: canonical tables appended by import batches plus a manifest.

A stored row counts only when its ``import_batch_id`` names a manifest row with status
``completed``.  Re-deliveries of the same row by several batches are collapsed so that a
row differing from another only in ``import_batch_id`` counts once (the copy from the
smallest batch is kept).

Imports may be written to a folder of their own, laid out like the store.  A store opened
with that folder reads both as one, so every job sees the imported batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.contracts import STORED_TABLES
from shoplens.session import path_exists

MANIFEST = "import_batch"
BATCH_COLUMN = "import_batch_id"
#: A mark that the import sets on rows; it does not tell two copies of a row apart.
OUTLIER_MARK = "is_outlier"

Tables = Mapping[str, DataFrame]


class Store:
    """Parquet tables under one folder, one ``<name>.parquet`` file or folder each.

    ``imports`` names a second folder with batches that were imported later.
    """

    def __init__(self, spark: SparkSession, root: str, imports: str | None = None):
        self.spark = spark
        self.root = root
        self.imports = imports
        self._cache: dict[str, DataFrame] = {}
        self._present: dict[str, bool] = {}

    def path(self, name: str) -> str:
        return "/".join([self.root.rstrip("/"), f"{name}.parquet"])

    def import_path(self, name: str) -> str | None:
        """Where later imports keep a table; None if there are none."""
        path = f"{self.imports.rstrip('/')}/{name}.parquet" if self.imports else None
        return path if path and path_exists(self.spark, path) else None

    def has(self, name: str) -> bool:
        if name not in self._present:
            self._present[name] = path_exists(self.spark, self.path(name)) or self.import_path(name) is not None
        return self._present[name]

    def raw(self, name: str) -> DataFrame:
        """Every stored row of a table, whatever its batch."""
        if name not in self._cache:
            imported = self.import_path(name)
            parts = [self.spark.read.parquet(self.path(name))] if path_exists(self.spark, self.path(name)) else []
            if imported:
                parts.append(self.spark.read.parquet(imported))
            rows = parts[0] if parts else self.spark.read.parquet(self.path(name))
            for part in parts[1:]:
                rows = rows.unionByName(part, allowMissingColumns=True)
            self._cache[name] = rows
        return self._cache[name]

    def manifest(self) -> DataFrame:
        return self.raw(MANIFEST)

    def completed_batches(self) -> DataFrame:
        return self.manifest().where(F.col("status") == "completed").select(F.col("batch_id"))

    def committed(self, name: str) -> DataFrame:
        """Rows of completed batches, copies kept."""
        return only_committed(self.raw(name), self.completed_batches())

    def committed_once(self, name: str) -> DataFrame:
        """Rows of completed batches with re-delivered copies collapsed."""
        return collapse_copies(self.committed(name))

    def tables(self, names: Iterable[str] = STORED_TABLES) -> dict[str, DataFrame]:
        """The committed, copy-free tables that exist in the folder."""
        return {n: self.committed_once(n) for n in names if self.has(n)}

    def tables_with_copies(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """The committed tables as delivered, for jobs that count distinct keys only."""
        return {n: self.committed(n) for n in names if self.has(n)}


def only_committed(rows: DataFrame, completed: DataFrame) -> DataFrame:
    """Keep rows whose batch completed (a semi join on the small manifest)."""
    return rows.join(completed, rows[BATCH_COLUMN] == completed["batch_id"], "left_semi")


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct content, ignoring the batch id; keeps the smallest batch id.

    A hash aggregate with map-side partial aggregation, so a row delivered many times is
    reduced before the shuffle.
    """
    content = [c for c in rows.columns if c not in (BATCH_COLUMN, OUTLIER_MARK)]
    if BATCH_COLUMN not in rows.columns:
        return rows.dropDuplicates()
    kept = [F.min(BATCH_COLUMN).alias(BATCH_COLUMN)]
    if OUTLIER_MARK in rows.columns:
        kept.append(F.max(OUTLIER_MARK).alias(OUTLIER_MARK))
    return rows.groupBy(*content).agg(*kept).select(*rows.columns)


def align_to_contract(rows: DataFrame, columns: Iterable[str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Add missing contract columns as nulls so that old and new batches read alike.

    Columns added to a table later (additive schema evolution) are null in older files;
    ``unionByName(allowMissingColumns=True)`` does the same when batches are combined.
    """
    types = types or {}
    out = rows
    for c in columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(types.get(c, "string")))
    return out


def read_batches(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Several batch folders of one table as one DataFrame, whatever columns each adds."""
    frames = [spark.read.parquet(p) for p in paths]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f, allowMissingColumns=True)
    return result
