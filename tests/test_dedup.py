"""Deduplication operators against sequential brute-force versions."""

from __future__ import annotations

import random
from shoplens.operators.dedup import greedy_dual_key, keep_first

SCHEMA = "seq int, pid string, nat string"


def sequential_dual_key(rows):
    """The rule walked row by row: drop on a natural-key or id clash with a kept row."""
    seen, kept = set(), []
    for seq, pid, nat in sorted(set(rows)):
        has_id = pid is not None and pid.strip() != ""
        if ("n", nat) in seen or (has_id and ("i", pid) in seen):
            continue
        seen.add(("n", nat))
        if has_id:
            seen.add(("i", pid))
        kept.append((seq, pid, nat))
    return kept


def run_dual(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = greedy_dual_key(df, "pid", ["nat"], ["seq"])
    return sorted(tuple(r) for r in out.collect())


def test_dropped_rows_block_nothing(spark):
    rows = [(1, "id1", "n1"), (2, "id1", "n2"), (3, "id3", "n2")]
    assert run_dual(spark, rows) == [(1, "id1", "n1"), (3, "id3", "n2")]


def test_mirrored_input(spark):
    rows = [(1, "id1", "n1"), (2, "id2", "n1"), (3, "id2", "n2")]
    assert run_dual(spark, rows) == [(1, "id1", "n1"), (3, "id2", "n2")]


def test_blank_ids_use_natural_key_only(spark):
    # Blank and null ids never clash; repeated identical rows count once.
    rows = [(1, " ", "n1"), (2, None, "n2"), (3, "", "n3"), (4, None, "n2"), (4, None, "n2")]
    assert run_dual(spark, rows) == [(1, " ", "n1"), (2, None, "n2"), (3, "", "n3")]


def test_random_inputs_match_sequential_rule(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(400):
        pid = rng.choice([None, "", f"id{rng.randrange(60)}"])
        rows.append((seq, pid, f"n{rng.randrange(80)}"))
    assert run_dual(spark, rows) == sorted(sequential_dual_key(rows))


def test_keep_first_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", 2, 5), ("a", 1, None), ("a", 1, 3), ("b", 7, None)], "k string, batch int, v int"
    )
    out = keep_first(df, ["k"], ["batch", ("v", "nulls_last")])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 3), ("b", 7, None)]
