"""Deduplication operators.

* ``keep_first`` keeps one row per business key, the smallest by an explicit order.  It is
  a ``min(struct(order…, row…))`` aggregate rather than a ``row_number`` window, so rows
  are combined map-side before the shuffle and a hot key never gathers in one task.
* ``greedy_dual_key`` applies the sequential rule "drop a row when its natural key or its
  id equals that of an earlier *kept* row" exactly, as a fix-point of set operations: in
  each round every undecided row that is the earliest undecided row of both its key groups
  is kept, and undecided rows sharing a key with a newly kept row are dropped.  Rows whose
  keys clash with no other row are kept beforehand, found by counting hashes of the keys, so
  only the others pay for the rounds; lineage is cut with ``checkpoint()`` in the shared
  checkpoint folder after every round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import is_blank, key_text
from shoplens.operators.claims import greedy_claims
from shoplens.session import ensure_checkpoint_dir


def order_key(columns: Sequence[str | tuple[str, str]]) -> list[Column]:
    """Struct fields that sort like ``ORDER BY`` with per-column null placement.

    Each entry is a column name (nulls first) or ``(name, "nulls_last")``.
    """
    fields: list[Column] = []
    for i, entry in enumerate(columns):
        name, placement = (entry, "nulls_first") if isinstance(entry, str) else entry
        if placement == "nulls_last":
            fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_o{i}"))
    return fields


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | tuple[str, str]]) -> DataFrame:
    """One row per key: the smallest by ``order`` (remaining columns break ties)."""
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*order_key(order), F.struct(*[F.col(c) for c in rest]).alias("_row"))
    picked = df.groupBy(*[F.col(k) for k in keys]).agg(F.min(packed).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick._row.{c}").alias(c) for c in rest]).select(*df.columns)


def count_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of distinct key tuples (a null is a value of its own)."""
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("keys"))


def greedy_dual_key(df: DataFrame, id_col: str, natural: Sequence[str],
                    order: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Rows kept by the sequential dual-key rule, in the delivery order given by ``order``.

    Fully equal rows count once.  A row is dropped when its natural key or its non-blank
    id equals that of an earlier kept row; dropped rows block nothing.
    """
    # Text forms of the keys, so that null parts still compare equal.
    natural_token = F.concat(F.lit("n:"), key_text(natural))
    id_token = F.when(~is_blank(id_col), F.concat(F.lit("i:"), F.col(id_col)))
    # Two keys with one hash only send a row through the rounds that need not go there.
    hashed = df.select("*", F.xxhash64(natural_token).alias("_natural"), F.xxhash64(F.coalesce(id_token, natural_token)).alias("_id"))
    clashes = (F.count("*").over(Window.partitionBy("_natural")) > 1).alias("_clash")
    counted = hashed.select(*df.columns, "_id", clashes).withColumn(
        "_clash", F.col("_clash") | (F.count("*").over(Window.partitionBy("_id")) > 1)
    )
    alone = counted.where(~F.col("_clash")).select(*df.columns)

    ensure_checkpoint_dir(df.sparkSession)
    rows = counted.where("_clash").select(*df.columns).dropDuplicates().checkpoint()
    ordered = {c if isinstance(c, str) else c[0] for c in order}
    rest = [c for c in df.columns if c not in ordered]
    seq = F.struct(*order_key(order), *[F.col(c).alias(f"_r_{c}") for c in rest])
    keyed = rows.select("*", seq.alias("_seq"), key_text([seq]).alias("_row"))
    claims = keyed.select(
        F.col("_row").alias("item"), F.col("_seq").alias("seq"),
        F.explode(F.array(natural_token, id_token)).alias("token"),
    )
    kept = greedy_claims(claims)
    return alone.unionByName(keyed.join(kept.select(F.col("item").alias("_row")), "_row", "left_semi").select(*df.columns))
