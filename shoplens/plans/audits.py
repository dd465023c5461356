"""Store audits: loads, identity backfill, orphans, cross-batch duplicates, profiles,
deduplication, channel standardisation and money outlier fences.

Each audit over several tables builds one plan per table and unions them, so the whole
audit is a single Spark job whose stages run side by side.
"""

from __future__ import annotations

import uuid
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.contracts import (
    BUSINESS_KEYS,
    DUAL_KEYS,
    IMPORT_CHANNEL_ALIASES,
    MONEY_COLUMNS_BY_TABLE,
    PERIOD_END,
    PERIOD_START,
    STORED_TABLES,
    TIME_COLUMNS,
    UNKNOWN_CHANNEL,
)
from shoplens.functions.columns import in_period, is_blank, strip
from shoplens.operators.dedup import count_distinct_keys, greedy_dual_key, keep_first
from shoplens.operators.outliers import batch_fences
from shoplens.operators.windows import check_period, fmt
from shoplens.session import work_path
from shoplens.sources.store import BATCH_COLUMN, Store, only_committed

# Child column -> parent column relations checked by the orphan audit.
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("order_info", "user_id", "user_info", "user_id"),
    ("order_item", "order_id", "order_info", "order_id"),
    ("order_item", "product_id", "product_info", "product_id"),
    ("payment_info", "order_id", "order_info", "order_id"),
    ("refund_info", "order_id", "order_info", "order_id"),
    ("behavior_info", "user_id", "user_info", "user_id"),
    ("behavior_info", "product_id", "product_info", "product_id"),
    ("behavior_info", "visit_id", "traffic_visit", "visit_id"),
    ("ad_attribution", "order_id", "order_info", "order_id"),
    ("ad_attribution", "ad_id", "ads_info", "ad_id"),
)

ATTRIBUTION_LOOKAHEAD_DAYS = 7


# -- committed period load -----------------------------------------------------------------


def load_period(store: Store, table: str, start, end, history_days: int = 365,
                dataset_ids: list[str] | None = None,
                lookahead_days: int = ATTRIBUTION_LOOKAHEAD_DAYS) -> DataFrame:
    """Committed rows of chosen datasets in [start − history, end) (attributions to end + lookahead)."""
    s, e = check_period(start, end)
    manifest = store.manifest().where(F.col("status") == "completed")
    if dataset_ids is not None:
        manifest = manifest.where(F.col("dataset_id").isin(list(dataset_ids)))
    rows = only_committed(store.raw(table), manifest.select("batch_id"))
    column = TIME_COLUMNS.get(table)
    if column is None:
        return rows
    upper = e + timedelta(days=lookahead_days) if table == "ad_attribution" else e
    return rows.where(in_period(column, fmt(s - timedelta(days=history_days)), fmt(upper)))


def committed_period_load(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END,
                          history_days: int = 365, dataset_ids: list[str] | None = None) -> DataFrame:
    """Committed order rows of the chosen datasets for the period plus its history window."""
    return load_period(Store(spark, root), "order_info", start, end, history_days, dataset_ids)


# -- dataset identity ----------------------------------------------------------------------


def derived_uuid(*parts) -> F.Column:
    """A stable lower-case uuid text derived from the given columns (version 5 layout).

    Derived rather than random so that a retried task or a re-run produces the same id.
    """
    h = F.sha2(F.concat_ws("\u001f", F.lit("dataset"), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12),
    )


def backfill_dataset_ids(manifest: DataFrame) -> DataFrame:
    """The manifest with every missing dataset id filled with a new unique id."""
    fresh = derived_uuid(F.col("batch_id"), F.col("source_name"), F.col("created_at"))
    return manifest.withColumn("dataset_id", F.coalesce(F.col("dataset_id"), fresh))


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Write the rewritten manifest as a new table version."""
    manifest.write.mode("overwrite").parquet(path)


def dataset_identity_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Batch id and dataset id of every manifest row after the backfill."""
    return backfill_dataset_ids(Store(spark, root).manifest()).select("batch_id", "dataset_id")


# -- orphans -------------------------------------------------------------------------------


def compute_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows checked and rows without a parent, per relation.

    A table is read once for all of its references.  Equal references are counted before the
    join, so a hot value is one row there.  Parents are reduced to distinct keys one by one:
    copies of whole rows don't matter there, and so the planner leaves out collapsing them.
    """
    known = [r for r in RELATIONS if r[0] in tables and r[2] in tables]
    references, parents = [], []
    for child in dict.fromkeys(r[0] for r in known):
        own = [
            F.struct(F.lit(f"{child}.{ccol}").alias("relation"), F.lit(parent).alias("parent"), F.col(ccol).alias("v"))
            for name, ccol, parent, _ in known if name == child
        ]
        references.append(tables[child].select(F.inline(F.array(*own))))
    for parent, pcol in dict.fromkeys(r[2:] for r in known):
        keys = tables[parent].select(F.col(pcol).alias("v")).distinct()
        parents.append(keys.select(F.lit(parent).alias("parent"), "v"))
    values = reduce(DataFrame.unionByName, references).where("v is not null").groupBy("relation", "parent", "v").agg(
        F.count(F.lit(1)).alias("n")
    )
    found = reduce(DataFrame.unionByName, parents).withColumn("hit", F.lit(True))
    counts = values.join(found, ["parent", "v"], "left").groupBy("relation").agg(
        F.sum(F.when(F.col("hit").isNull(), F.col("n"))).alias("missing_parent"), F.sum("n").alias("checked_rows")
    )
    names = values.sparkSession.createDataFrame([(f"{r[0]}.{r[1]}",) for r in known], "relation string")
    return names.join(counts, "relation", "left").na.fill(0)


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Committed child rows whose reference has no committed parent, per relation."""
    names = sorted({r[0] for r in RELATIONS} | {r[2] for r in RELATIONS})
    return compute_orphans(Store(spark, root).tables(names))


# -- cross-batch duplicates ----------------------------------------------------------------


def key_shapes() -> list[tuple[str, tuple[str, ...], bool]]:
    """(table, key columns, drop blank first column) for every key shape."""
    shapes: list[tuple[str, tuple[str, ...], bool]] = []
    for table in STORED_TABLES:
        if table in BUSINESS_KEYS:
            shapes.append((table, BUSINESS_KEYS[table], False))
        elif table in DUAL_KEYS:
            id_col, natural = DUAL_KEYS[table]
            shapes.append((table, (id_col,), True))
            shapes.append((table, natural, False))
    return shapes


def compute_cross_batch_duplicates(committed: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, keys, skip_blank in key_shapes():
        if table not in committed:
            continue
        rows = committed[table]
        if skip_blank:
            rows = rows.where(~is_blank(keys[0]))
        per_key = rows.groupBy(*keys).agg(
            F.count_distinct(BATCH_COLUMN).alias("batches"), F.count(F.lit(1)).alias("rows")
        )
        parts.append(per_key.where(F.col("batches") >= 2).agg(
            F.count(F.lit(1)).alias("duplicate_keys"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_involved"),
        ).select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_shape"),
                 "duplicate_keys", "rows_involved"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def cross_batch_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Business keys committed by more than one batch, per table and key shape."""
    store = Store(spark, root)
    committed = {t: store.committed(t) for t in STORED_TABLES if store.has(t)}
    return compute_cross_batch_duplicates(committed)


# -- redundant batches ---------------------------------------------------------------------


def compute_redundant_batches(committed: dict[str, DataFrame]) -> DataFrame:
    """Rows of each batch, and how many of them an earlier batch of the table delivered."""
    parts = []
    for table, rows in committed.items():
        content = [F.col(c) for c in rows.columns if c != BATCH_COLUMN]
        copies = rows.groupBy(*content, BATCH_COLUMN).agg(F.count(F.lit(1)).alias("n_copies"))
        first = F.min(BATCH_COLUMN).over(Window.partitionBy(*content))
        parts.append(
            copies.select(BATCH_COLUMN, "n_copies", (F.col(BATCH_COLUMN) > first).alias("repeated"))
            .groupBy(F.lit(table).alias("table_name"), BATCH_COLUMN)
            .agg(
                F.sum("n_copies").alias("row_count"),
                F.sum(F.when(F.col("repeated"), F.col("n_copies")).otherwise(0)).alias("repeated_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts).withColumn("redundant", F.col("repeated_rows") == F.col("row_count"))


def redundant_batches(spark: SparkSession, root: str) -> DataFrame:
    """Committed batches, marked where earlier batches delivered every row; deletes nothing."""
    store = Store(spark, root)
    return compute_redundant_batches({t: store.committed(t) for t in STORED_TABLES if store.has(t)})


# -- column profile ------------------------------------------------------------------------


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count and non-empty cells per column of one table."""
    checks = []
    for field in df.schema.fields:
        c = F.col(field.name)
        filled = c.isNotNull() & (strip(c) != "") if isinstance(field.dataType, StringType) else c.isNotNull()
        checks.append(F.count_if(filled).alias(field.name))
    counted = df.agg(F.count(F.lit(1)).alias("_rows"), *checks)
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("non_empty")) for f in df.schema.fields
    ])
    return counted.select(
        F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(pairs)
    ).select("table_name", "column_name", "row_count", "non_empty")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and non-empty cell count of every column of every stored table."""
    store = Store(spark, root)
    parts = [profile_table(t, store.raw(t)) for t in STORED_TABLES if store.has(t)]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# -- deduplication -------------------------------------------------------------------------


def dedup_orders(committed_orders: DataFrame) -> DataFrame:
    """One order row per order id: earliest batch, then earliest time and smallest values."""
    order = [BATCH_COLUMN, "order_time", ("order_amount", "nulls_last"), ("channel", "nulls_last"),
             ("order_status", "nulls_last"), ("user_id", "nulls_last")]
    return keep_first(committed_orders, ["order_id"], order)


def dedup_committed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Committed orders reduced to one row per order id, keeping the earliest-delivered copy."""
    return dedup_orders(Store(spark, root).committed("order_info"))


def dedup_table(rows: DataFrame, table: str) -> DataFrame:
    """One row per business key: the copy from the smallest batch (other columns break ties)."""
    keys = list(BUSINESS_KEYS[table])
    rest = [(c, "nulls_last") for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    return keep_first(rows, keys, [BATCH_COLUMN, *rest])


def compute_dedup_counts(committed: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, keys in BUSINESS_KEYS.items():
        if table not in committed:
            continue
        rows = committed[table]
        total = rows.agg(F.count(F.lit(1)).alias("committed_rows"))
        kept = count_distinct_keys(rows, keys).withColumnRenamed("keys", "kept_rows")
        parts.append(
            total.unionByName(kept, allowMissingColumns=True)
            .agg(F.max("committed_rows").alias("committed_rows"), F.max("kept_rows").alias("kept_rows"))
            .select(F.lit(table).alias("table_name"), "committed_rows", "kept_rows",
                    (F.col("committed_rows") - F.col("kept_rows")).alias("removed_rows"))
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def write_deduplicated_tables(store: Store, out_root: str) -> list[str]:
    """Write every keyed table reduced to one row per business key under ``out_root``."""
    written = []
    for table in BUSINESS_KEYS:
        if store.has(table):
            path = f"{out_root}/{table}.parquet"
            dedup_table(store.committed(table), table).write.mode("overwrite").parquet(path)
            written.append(path)
    return written


def dedup_committed_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every keyed table with one row per business key; committed, kept and removed rows of each.

    ``out`` is the folder for the tables (by default a new one).
    """
    store = Store(spark, root)
    write_deduplicated_tables(store, out or work_path(spark, "deduplicated", uuid.uuid4().hex))
    return compute_dedup_counts({t: store.committed(t) for t in BUSINESS_KEYS if store.has(t)})


def dedup_payments(committed_payments: DataFrame) -> DataFrame:
    """Payments kept by the greedy payment-id / natural-key rule in delivery order."""
    id_col, natural = DUAL_KEYS["payment_info"]
    order = [BATCH_COLUMN, "paid_at", "order_id", "payment_amount", "payment_id", "payment_status",
             "payment_method"]
    return greedy_dual_key(committed_payments, id_col, natural, order)


def dedup_payments_dual_key(spark: SparkSession, root: str) -> DataFrame:
    """Committed payments deduplicated greedily on payment id or natural key."""
    return dedup_payments(Store(spark, root).committed("payment_info"))


# -- channel standardisation ---------------------------------------------------------------


def standard_channel(c: F.Column) -> F.Column:
    """Import-time channel name: alias dictionary on the trimmed, lower-cased value, else 未知."""
    mapping = F.create_map(*[F.lit(x) for kv in IMPORT_CHANNEL_ALIASES.items() for x in kv])
    return F.coalesce(mapping[F.lower(strip(c))], F.lit(UNKNOWN_CHANNEL))


def channel_standardisation(spark: SparkSession, root: str) -> DataFrame:
    """Raw order channel values, their canonical channel and row counts (all stored rows)."""
    orders = Store(spark, root).raw("order_info")
    return orders.groupBy(F.col("channel").alias("raw_channel")).agg(F.count(F.lit(1)).alias("row_count")).select(
        "raw_channel", standard_channel(F.col("raw_channel")).alias("channel"), "row_count"
    )


# -- money outliers ------------------------------------------------------------------------


def amount_outlier_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-batch fences Q3 + 3·IQR of every money column and rows above them."""
    store = Store(spark, root)
    committed = {t: store.committed(t) for t in MONEY_COLUMNS_BY_TABLE if store.has(t)}
    return batch_fences(committed, MONEY_COLUMNS_BY_TABLE)


APPROX_COLUMNS = {
    "order_info": ("order_amount",),
    "order_item": ("item_amount",),
    "payment_info": ("payment_amount",),
}


def amount_outlier_thresholds_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-batch fences for the main amount columns."""
    store = Store(spark, root)
    committed = {t: store.committed(t) for t in APPROX_COLUMNS if store.has(t)}
    return batch_fences(committed, APPROX_COLUMNS, approximate=True)
