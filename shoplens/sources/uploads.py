"""Landed upload files: header detection, column mapping and idempotency.

``upload_rows`` holds every landed CSV file cell by cell: one row per (upload, line) with
the line's cells as ``array<string>``; line 1 is the header.  Everything here is expressed
over that table with DataFrame operations, so thousands of files are detected and mapped
in one job:

* header cells are normalised (whitespace, ``_`` and ``-`` removed, lower-cased) and
  joined with the alias index of the canonical contracts (a constant of about 250 rows);
* per (upload, table) the mapped and ambiguous cells are counted; a table is a candidate
  when no cell is ambiguous and all required fields are mapped; the candidate with the most
  mapped cells wins, a tie is ``ambiguous_table`` and no candidate ``no_matching_table``;
* a file whose hash equals that of a completed batch is ``reused``; a later upload of a
  hash seen before is a ``repeat``; anything else is ``new``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.contracts import SNAPSHOT_ALIASES, TABLES

SEPARATORS = re.compile(r"[\s_-]+")


def normalise_name(name: str) -> str:
    """Header normalisation: drop whitespace, '_' and '-', lower-case."""
    return SEPARATORS.sub("", name).lower()


def normalise_cell(c: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(c, r"(?U)[\s_-]+", ""))


def alias_index(spark: SparkSession) -> DataFrame:
    """(table_name, field, alias) for every canonical field name and alias, normalised."""
    rows = sorted({
        (table, field, normalise_name(alias))
        for table, contract in TABLES.items()
        for field in contract.fields
        for alias in contract.names_of(field)
    })
    return spark.createDataFrame(rows, "table_name string, field string, alias string")


def required_fields() -> F.Column:
    """Map table name -> array of its required fields."""
    pairs = []
    for table, contract in TABLES.items():
        pairs += [F.lit(table), F.array(*[F.lit(f) for f in sorted(contract.required)])]
    return F.create_map(*pairs)


def distinct_lines(uploads: DataFrame) -> DataFrame:
    """One row per (upload, line): rows equal in both are copies of one line."""
    return uploads.dropDuplicates(["upload_id", "line_no"])


def header_cells(uploads: DataFrame) -> DataFrame:
    """(upload_id, position, cell, norm) for every header cell (position is 1-based)."""
    headers = uploads.where(F.col("line_no") == 1).dropDuplicates(["upload_id"])
    return headers.select(
        "upload_id", F.posexplode("cells").alias("pos0", "cell")
    ).select("upload_id", (F.col("pos0") + 1).alias("position"), "cell", normalise_cell(F.col("cell")).alias("norm"))


def cell_candidates(cells: DataFrame) -> DataFrame:
    """Per (upload, table, position): the distinct fields the cell could map to."""
    index = alias_index(cells.sparkSession)
    matched = cells.join(F.broadcast(index), cells["norm"] == index["alias"]).select(
        "upload_id", "table_name", "position", "field"
    ).distinct()
    return matched.groupBy("upload_id", "table_name", "position").agg(
        F.count(F.lit(1)).alias("n_fields"), F.min("field").alias("field")
    )


def detect_tables(uploads: DataFrame) -> DataFrame:
    """Per upload: detected table (or reason), mapped cell count and snapshot flag."""
    cells = header_cells(uploads)
    per_cell = cell_candidates(cells)
    per_table = per_cell.groupBy("upload_id", "table_name").agg(
        F.count_if(F.col("n_fields") == 1).alias("mapped_cells"),
        F.max(F.col("n_fields") > 1).alias("ambiguous"),
        F.collect_set(F.when(F.col("n_fields") == 1, F.col("field"))).alias("fields"),
    )
    missing = F.array_except(required_fields()[F.col("table_name")], F.col("fields"))
    candidates = per_table.where(~F.col("ambiguous") & (F.size(missing) == 0))
    best = candidates.groupBy("upload_id").agg(
        F.max("mapped_cells").alias("best"),
        F.max_by("table_name", "mapped_cells").alias("top_table"),
    )
    ties = candidates.join(best, "upload_id").where(F.col("mapped_cells") == F.col("best")).groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_best"), F.min("table_name").alias("winner")
    )
    uploads_seen = cells.groupBy("upload_id").agg(
        F.collect_list("cell").alias("header"),
    )
    snapshot = F.lit(True)
    for field in ("title", "price", "sale_count"):
        snapshot = snapshot & F.arrays_overlap(F.col("header"), F.array(*[F.lit(a) for a in SNAPSHOT_ALIASES[field]]))
    result = uploads_seen.join(ties, "upload_id", "left").join(best.select("upload_id", "best"), "upload_id", "left")
    won = F.col("n_best") == 1
    return result.select(
        "upload_id",
        F.when(won, F.col("winner")).alias("table_name"),
        F.when(F.col("n_best").isNull(), F.lit("no_matching_table"))
        .when(~won, F.lit("ambiguous_table")).alias("reason"),
        F.when(won, F.col("best")).otherwise(F.lit(0)).cast("int").alias("mapped_cells"),
        F.coalesce(snapshot, F.lit(False)).alias("snapshot"),
    )


def column_mapping(uploads: DataFrame, detection: DataFrame | None = None) -> DataFrame:
    """Per detected upload and header position: field, duplicate target, missing required."""
    detection = detection if detection is not None else detect_tables(uploads)
    cells = header_cells(uploads)
    per_cell = cell_candidates(cells).where(F.col("n_fields") == 1)
    detected = detection.where(F.col("table_name").isNotNull()).select("upload_id", "table_name")
    mapped = per_cell.join(detected, ["upload_id", "table_name"]).select("upload_id", "position", "field")
    rows = cells.join(detected, "upload_id").join(mapped, ["upload_id", "position"], "left")
    per_field = mapped.groupBy("upload_id", "field").agg(F.count(F.lit(1)).alias("n_cells"))
    fields = mapped.groupBy("upload_id").agg(F.collect_set("field").alias("fields"))
    rows = rows.join(per_field, ["upload_id", "field"], "left").join(fields, "upload_id", "left")
    missing = F.array_except(required_fields()[F.col("table_name")], F.coalesce(F.col("fields"), F.array().cast("array<string>")))
    return rows.select(
        "upload_id",
        F.col("position").cast("int").alias("position"),
        F.col("cell").alias("source_column"),
        "table_name",
        "field",
        F.coalesce(F.col("n_cells") > 1, F.lit(False)).alias("duplicate_target"),
        F.array_join(F.array_sort(missing), ",").alias("missing_required"),
    )


def importable(mapping: DataFrame) -> DataFrame:
    """Uploads whose mapping has no duplicate target and no missing required field."""
    return mapping.groupBy("upload_id", "table_name").agg(
        (~F.max("duplicate_target") & (F.max(F.length("missing_required")) == 0)).alias("importable")
    )


def field_positions(mapping: DataFrame) -> DataFrame:
    """Per upload: map field -> 1-based header position of its cell."""
    # A field mapped by two cells makes the upload unimportable; keep its first cell here.
    first = mapping.where(F.col("field").isNotNull()).groupBy("upload_id", "table_name", "field").agg(
        F.min("position").alias("position")
    )
    return first.groupBy("upload_id", "table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "position"))).alias("positions")
    )


def upload_states(uploads: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per upload: new, repeat (an earlier upload has the hash) or reused (a completed batch has it)."""
    files = uploads.select("upload_id", "file_hash").distinct()
    first = files.groupBy("file_hash").agg(F.min("upload_id").alias("first_upload_id"))
    done = manifest.where((F.col("status") == "completed") & F.col("file_hash").isNotNull()).groupBy("file_hash").agg(
        F.min(F.struct("batch_id", "dataset_id")).alias("_batch")
    )
    joined = files.join(first, "file_hash").join(done, "file_hash", "left")
    state = (
        F.when(F.col("_batch").isNotNull(), F.lit("reused"))
        .when(F.col("first_upload_id") < F.col("upload_id"), F.lit("repeat"))
        .otherwise(F.lit("new"))
    )
    return joined.select(
        "upload_id",
        state.alias("state"),
        "first_upload_id",
        F.col("_batch.batch_id").alias("batch_id"),
        F.col("_batch.dataset_id").alias("dataset_id"),
        "file_hash",
    )


def data_lines(uploads: DataFrame) -> DataFrame:
    """Data lines (after the header) with copies removed."""
    return distinct_lines(uploads.where(F.col("line_no") >= 2)).select("upload_id", "line_no", "cells")


def with_fields(lines: DataFrame, positions: DataFrame, fields: list[str]) -> DataFrame:
    """Add one text column per canonical field: the cell at the field's header position.

    Fields the file lacks, and cells missing at the end of a short line, are null.
    """
    joined = lines.join(positions, "upload_id")
    cols = [
        F.try_element_at(F.col("cells"), F.try_element_at(F.col("positions"), F.lit(f)).cast("int")).alias(f)
        for f in fields
    ]
    return joined.select("upload_id", "line_no", "table_name", *cols)


# Row granularity of each canonical table and the identifiers that prove two rows are the
# same entity (payments and refunds by their own id; the natural key is a separate rule).
PROFILE_KEYS: dict[str, tuple[str, ...]] = {
    "user_info": ("user_id",),
    "product_info": ("product_id",),
    "order_info": ("order_id",),
    "order_item": ("order_id", "product_id"),
    "traffic_visit": ("visit_id",),
    "behavior_info": ("event_id",),
    "ads_info": ("ad_id", "ad_date"),
    "ad_attribution": ("order_id", "ad_id", "attributed_at"),
    "payment_info": ("payment_id",),
    "refund_info": ("refund_id",),
}
GRANULARITY: dict[str, str] = {
    "user_info": "user snapshot",
    "product_info": "product snapshot",
    "order_info": "order",
    "order_item": "order line",
    "traffic_visit": "visit session",
    "behavior_info": "behaviour event",
    "ads_info": "ad day",
    "ad_attribution": "attribution",
    "payment_info": "payment",
    "refund_info": "refund",
    "behavior_funnel": "anonymous funnel visitor",
}


def dataset_profiles(mapping: DataFrame) -> DataFrame:
    """Per detected upload: row granularity, entity key, dedup policy and confidence.

    A table whose identifying fields are mapped is deduplicated by business key
    (confidence 0.95); without them every row is kept (0.55).  Funnel exports carry no
    stable identifier and always keep every row (0.95).
    """
    fields = mapping.where(F.col("field").isNotNull()).groupBy("upload_id", "table_name").agg(
        F.collect_set("field").alias("fields")
    )
    keys = F.create_map(*[x for t, ks in PROFILE_KEYS.items() for x in (F.lit(t), F.array(*[F.lit(k) for k in ks]))])
    labels = F.create_map(*[x for t, g in GRANULARITY.items() for x in (F.lit(t), F.lit(g))])
    present = F.filter(F.coalesce(keys[F.col("table_name")], F.array().cast("array<string>")),
                       lambda k: F.array_contains(F.col("fields"), k))
    funnel = F.col("table_name") == "behavior_funnel"
    keyed = ~funnel & (F.size(present) > 0)
    return fields.select(
        "upload_id", "table_name",
        labels[F.col("table_name")].alias("row_granularity"),
        F.when(funnel, F.array().cast("array<string>")).otherwise(present).alias("entity_key"),
        F.when(keyed, F.lit("business_key")).otherwise(F.lit("preserve_rows")).alias("deduplication_policy"),
        F.when(funnel | keyed, F.lit(0.95)).otherwise(F.lit(0.55)).alias("confidence"),
    )
