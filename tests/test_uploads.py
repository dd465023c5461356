"""Upload detection, funnel, snapshot and import jobs against line-by-line models."""

from __future__ import annotations

import pytest

import upload_model as model
from shoplens.plans import  snapshot
from shoplens.sources.store import Store

STORES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def uploads(spark, data_dir):
    out = {}
    for store in STORES:
        folder = str(data_dir / store)
        rows = Store(spark, folder).raw("upload_rows").collect()
        out[store] = (folder, model.files_of(rows))
    return out


def test_snapshot_totals_from_handmade_upload(spark):
    # A made-up snapshot upload with a repeated store, a blank store, a bad price and a
    # short line.
    header = ["id", "title", "price", "sale_count", "店名", "comment_count"]
    lines = [
        ["1", "a", "10", "3", "S1", "0"],
        ["2", "b", "abc", "3", "S1", "0"],
        ["3", "c", "2.5", "4", "", "0"],
        ["4", "d", "0", "7", "S2", "0"],
        ["5", "e", "1"],
    ]
    rows = [(9, "snap.csv", "h9", None, 1, header)] + [
        (9, "snap.csv", "h9", None, i + 2, cells) for i, cells in enumerate(lines)
    ]
    # Another snapshot whose only line has no usable price.
    rows += [(10, "bad.csv", "h10", None, 1, header), (10, "bad.csv", "h10", None, 2, lines[1])]
    df = spark.createDataFrame(
        rows, "upload_id bigint, source_name string, file_hash string, uploaded_at timestamp, line_no bigint, cells array<string>"
    )
    kept = snapshot.snapshot_lines(df)
    assert sorted(map(tuple, snapshot.totals(df).collect())) == [(9, 3, 40.0, 14), (10, 0, 0.0, 0)]
    stores = [(r["rank"], r["store"], r["estimated_sales"]) for r in snapshot.top_stores(kept).collect()]
    assert stores == [(1, "S1", 30.0), (2, "", 10.0), (3, "S2", 0.0)]
