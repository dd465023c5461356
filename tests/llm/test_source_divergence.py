"""The divergence audit against its SQL statement, on the test tables and on rows made up for the test."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from shoplens.llm import source_divergence as audit

DOCS = "text string, lang string, source string, value int, term string"


def by_sql(path: str) -> set[tuple]:
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{path}')")
    return set(con.execute(audit.SOURCE_DIVERGENCE_SQL.read_text(encoding="utf-8")).fetchall())


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_audit_of_the_tables(spark, data_dir, store):
    found = [tuple(r) for r in audit.table_divergence(spark, str(data_dir / store)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_sql(f"{data_dir / store}/documents.parquet")


def odd_rows():
    draw = random.Random(5)
    words = ["the", "The", "ÄÖ", "äÖ", "日本", "it's", "a1b", "x@y", "z_z", "end.", *(f"w{chr(97 + i)}" for i in range(20))]
    for lang in ("en", "de", "", None):
        for source in [f"s{i}" for i in range(40)] + [None, ""]:
            for _ in range(draw.randint(1, 3)):
                yield " ".join(draw.choices(words, k=draw.randint(0, 30))), lang, source, 1, "kept"
    yield None, "en", "quiet", 1, None
    yield "", "xx", "one", 1, None
    yield "rare words only", "xx", "two", 1, None
    yield "the end " * 100_000, "en", "s1", 1, None


def test_many_groups_and_odd_rows(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.createDataFrame([*odd_rows()], DOCS).coalesce(1).write.parquet(path)
    found = [tuple(r) for r in audit.source_divergence(spark.read.parquet(path)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_sql(f"{path}/*.parquet")
    assert ("xx", "one", "pair", "two", 0, 1) in found


def test_no_documents(spark):
    assert audit.source_divergence(spark.createDataFrame([], DOCS)).collect() == []


def test_tree_prices_every_pair_like_the_whole_matrix():
    draw = np.random.default_rng(2)
    unseen = draw.integers(1, 1000, 70)
    points = np.where(draw.random((70, 900)) < 0.01, draw.integers(1, 10**9, (70, 900)), unseen[:, None])
    points[20:60, 200:] = unseen[20:60, None]
    groups, terms = np.nonzero(points != unseen[:, None])
    sums, compared = audit.CountTree(groups, terms, points[groups, terms], unseen).differences()
    assert 0 < compared[:70, :70][np.triu_indices(70, 1)].min() < 900
    for a in range(70):
        for b in range(a + 1, 70):
            both = int(unseen[a] - unseen[b]) ** 2 // int(unseen[a] + unseen[b])
            whole = (np.square(points[a] - points[b]) // (points[a] + points[b])).sum()
            assert sums[a, b] + (900 - compared[a, b]) * both == whole
