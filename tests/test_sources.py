"""Sources and small helpers: markdown folders, schema alignment, page landing, read-only SQL."""

from __future__ import annotations

from datetime import datetime

import pytest

from shoplens.plans import adhoc, retrieval
from shoplens.sources.markdown import markdown_files
from shoplens.sources.platform import platform_page_pull, platform_records
from shoplens.sources.store import align_to_contract, read_batches


def test_markdown_folder_is_chunked_like_documents(spark, tmp_path):
    docs = tmp_path / "knowledge"
    (docs / "sub").mkdir(parents=True)
    (docs / "a.md").write_text("intro line\n# First\nbody one\n## Second\n\n", encoding="utf-8")
    (docs / "sub" / "b.md").write_text("### Only\ntext", encoding="utf-8")
    (docs / "skip.txt").write_text("# not markdown", encoding="utf-8")
    files = markdown_files(spark, str(docs))
    assert [r["source"] for r in files.collect()] == ["knowledge/a.md", "knowledge/sub/b.md"]
    chunks = sorted((r["source"], r["title"], r["content"]) for r in retrieval.split_sections(files).collect())
    assert chunks == [
        ("knowledge/a.md", "First", "body one"),
        ("knowledge/a.md", "knowledge/a.md", "intro line"),
        ("knowledge/sub/b.md", "Only", "text"),
    ]


def test_old_batches_gain_new_columns(spark, tmp_path):
    old = spark.createDataFrame([("o1", 1)], "order_id string, import_batch_id bigint")
    new = spark.createDataFrame([("o2", "paid", 2)], "order_id string, order_status string, import_batch_id bigint")
    old.write.parquet(str(tmp_path / "b1"))
    new.write.parquet(str(tmp_path / "b2"))
    both = read_batches(spark, [str(tmp_path / "b1"), str(tmp_path / "b2")])
    assert sorted(tuple(r) for r in both.select("order_id", "order_status").collect()) == [("o1", None), ("o2", "paid")]
    aligned = align_to_contract(old, ["order_id", "order_status"])
    assert aligned.columns == ["order_id", "import_batch_id", "order_status"]


PAGES = """page_id bigint, account_id bigint, resource string, cursor string, next_cursor string, rows array<struct<
    record_id: string, occurred_at: timestamp_ntz, order_id: string, buyer_id: string, amount: decimal(18,2), status: string>>"""


def page(page_id, cursor, following, *records, account=1):
    """A made-up page; each record is (id, day of March, status)."""
    rows = [(name, datetime(2026, 3, day) if day else None, None, None, None, status) for name, day, status in records]
    return page_id, account, "orders", cursor, following, rows


def test_chains_of_platform_pages(spark):
    pages = spark.createDataFrame([
        page(9, None, "a", ("r1", 1, "paid"), ("r2", 2, "paid")),
        page(2, "a", "b", ("r3", 3, "pending")),
        page(3, "a", "b", ("r3", 3, "paid"), (None, 4, "x"), (None, 4, "x")),  # fetched again
        page(1, "b", "c", ("r3", 3, "pending"), ("r4", None, "paid")),  # repeats r3 from an older fetch
        page(5, "c", None, ("r5", 9, "paid")),
        page(20, "lost", "b", ("r9", 1, "paid")),  # no cursor leads here
        page(6, None, "p", ("r1", 5, "paid"), account=2),
        page(7, "q", None, ("r2", 5, "paid"), account=2),  # behind the missing page "p"
        page(8, None, "x", ("r1", 6, "paid"), account=3),
        page(10, "x", "y", ("r2", 6, "paid"), account=3),
        page(11, "y", "x", ("r3", 6, "paid"), account=3),  # leads back
        page(12, "z", None, account=4),
    ], PAGES)
    records, missing = platform_records(pages)
    found = sorted((r.account_id, r.record_id or "", r.status, r.page_id) for r in records.collect())
    assert found == [
        (1, "", "x", 3), (1, "", "x", 3), (1, "r1", "paid", 9), (1, "r2", "paid", 9), (1, "r3", "paid", 3),
        (1, "r4", "paid", 1), (1, "r5", "paid", 5), (2, "r1", "paid", 6),
        (3, "r1", "paid", 8), (3, "r2", "paid", 10), (3, "r3", "paid", 11),
    ]
    assert [tuple(r) for r in missing.collect()] == [(2, "orders", "p")]
    some, _ = platform_records(pages, "2026-03-02", "2026-03-04")
    assert sorted(r.record_id for r in some.collect()) == ["r2", "r3"]


def test_pages_of_the_store_follow_every_chain(spark, small_store):
    pages = spark.read.parquet(f"{small_store}/platform_page.parquet").collect()
    latest = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        latest[p.account_id, p.resource, p.cursor] = p
    expected = {}
    for account, resource in {(p.account_id, p.resource) for p in pages}:
        at, first = None, True
        while (first or at is not None) and (p := latest.get((account, resource, at))):
            for r in p.rows:
                known = expected.get((account, resource, r.record_id), (0,))
                expected[account, resource, r.record_id] = max(known, (p.page_id, r.status), key=lambda x: x[0])
            at, first = p.next_cursor, False
    found = {(r.account_id, r.resource, r.record_id): (r.page_id, r.status)
             for r in platform_page_pull(spark, small_store).collect()}
    assert found == expected


def test_read_only_questions(spark, small_store):
    capped = adhoc.run_read_only(spark, small_store, "SELECT * FROM order_info", max_rows=7)
    assert capped.count() == 7
    for bad in ("DROP TABLE order_info", "SELECT 1; SELECT 2", "INSERT INTO x SELECT 1"):
        with pytest.raises(ValueError):
            adhoc.check_read_only(bad)
    with pytest.raises(Exception):
        adhoc.run_read_only(spark, small_store, f"SELECT * FROM parquet.`{small_store}/order_info.parquet`").collect()


def test_dataset_profiles(spark, small_store):
    from shoplens.sources.store import Store
    from shoplens.sources.uploads import column_mapping, dataset_profiles

    uploads = Store(spark, small_store).raw("upload_rows")
    profiles = {r["table_name"]: r for r in dataset_profiles(column_mapping(uploads)).collect()}
    assert profiles["order_info"]["entity_key"] == ["order_id"]
    assert profiles["order_info"]["deduplication_policy"] == "business_key"
    assert profiles["behavior_funnel"]["deduplication_policy"] == "preserve_rows"
    assert profiles["behavior_funnel"]["confidence"] == 0.95
