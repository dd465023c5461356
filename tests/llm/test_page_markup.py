"""Pages made up for the test whose markup easily misleads an extractor."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from shoplens.llm.main_text import SHARED_TOKENS, _agreeing_neighbours, _openings, page_texts, read_page

TEXT = "<p>First words.</p><p>More words.</p>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><meta charset=utf-8><body><article>{TEXT}</article>",
    f"<title>T</title><script>var a = '<div>';</script><article>{TEXT}</article>",
    f'<html class="no-sidebar has-nav"><body class="no-sidebar"><article class="post comments-open">{TEXT}</article></body></html>',
    f'<body><article><div class="with-comments">{TEXT}</div><div class="comments-area"><p>Reply</p></div></article></body>',
    f'<body class="sidebar"><main id="search"><article>{TEXT}<aside>Beside</aside></article></main></body>',
])
def test_article_is_kept_whole(page):
    assert read_page(page).article == ["First words.", "More words."]


def test_formulas_stay_in_their_sentence():
    page = read_page("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>")
    assert page.article == ["So x=2 holds."]


def test_articles_of_the_table_equal_a_plain_parse(spark, small_store):
    """Every page of the table has an article, whose blocks the page's text must hold in order."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_store}/pages.parquet").collect()}
    for row in page_texts(spark, small_store).collect():
        assert row.text == "\n".join(read_page(pages[row.page_id] or "").article)
        assert row.n_chars == len(row.text)


def test_suffixes_sort_by_their_first_tokens():
    words = [f"w{i}" for i in range(SHARED_TOKENS + 1)]
    assert _openings([" ".join(words), "short one"]) == [
        " ".join(words[:-1]), " ".join(words[1:]), *[""] * (SHARED_TOKENS - 1), "", "", "", ""
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 9])
def test_neighbours_that_agree_are_counted_by_page(size):
    rows = [("a", "", 0, 1), ("a", "", 0, 2), ("a", "x y", 7, 1), ("a", "x y", 7, 1), ("a", "x y", 7, 3), ("b", "x y", 7, 3)]
    columns = [pa.array(c) for c in zip(*rows, strict=True)]
    table = pa.record_batch(columns, names=["host", "opening", "name", "content"])
    found = Counter()
    for batch in _agreeing_neighbours(table.slice(at, size) for at in range(0, len(rows), size)):
        for r in batch.to_pylist():
            found[r["host"], r["name"]] += r["n"]
    assert found == {("a", 0): 2, ("a", 7): 2, ("b", 7): 1}
