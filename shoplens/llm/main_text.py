"""The main text of web pages: markup first, then text that a host's pages share.

A page's ``article`` elements hold its text whenever it has any, apart from menus, adverts,
forms, reader comments and the like inside them.  Pages without an article keep what is left
after the text that the host repeats has gone:

The text outside articles is a token stream for each page, and a host's streams together
are searched for long repeated strings by their suffix array: Spark sorts the suffixes of all
pages by host and text, as far as their first ``SHARED_TOKENS`` tokens, and neighbours in this
order that agree so far belong to one repeated string.  The order is cut into ranges that may
also end between two pages with the same string, so a host may have any share of the pages.
Whole blocks are counted the same way whatever their length, which finds menu items and short
notices.  Tokens under a repeated string or block go, the others stay.

Repeated means on a tenth of the host's distinct pages and on four at least, so phrases that
writers share and versions of one page stay.  Hosts of three to five pages need more than half
of them, and with fewer pages a frame cannot be told from a copied text.
"""

from __future__ import annotations

import html
import re
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import load
from shoplens.llm.text_blocks import mix, signed

SHARED_TOKENS = 25
PAGE_SHARE = 0.1
MIN_PAGES = 4
#: Stands among the names of repeated strings for the page itself.
PAGE = 0

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

#: Elements and words in class, id or role that mark text beside the article.
_BESIDE_TAGS = frozenset("nav aside footer form button dialog menu".split())
_BESIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo promoted recommended related replies respond share sharing sidebar social sponsor sponsored subscribe
    toolbar widget complementary contentinfo search""".split()
)
#: Elements that hold the whole page or its article, whatever their class says about what is in them.
_WHOLE = frozenset("html body main article".split())
#: A name that starts like this says what a page has or lacks, as ``no-sidebar`` does, not what the element is.
_STATES = ("no-", "has-", "with-", "without-")
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr br
    math mfrac mi mn mo mroot mrow ms mspace msqrt msub msubsup msup mtext semantics""".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Page:
    """Text blocks of a page by place: in an article, loose, or beside the content."""

    article: list[str] = field(default_factory=list)
    loose: list[str] = field(default_factory=list)
    beside: list[str] = field(default_factory=list)


def _is_beside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _BESIDE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in _WHOLE:
        return False
    names = " ".join(m.strip("\"'") for m in _MARKS.findall(attributes)).lower().split()
    words = {word for name in names if not name.startswith(_STATES) for word in re.split(r"[^a-z]+", name)}
    return not _BESIDE_WORDS.isdisjoint(words) or bool(_HIDDEN.search(attributes))


def read_page(source: str) -> Page:
    """Split a page into text blocks; white space inside a block becomes one blank."""
    page, pieces, at = Page(), [], 0
    open_tags: list[tuple[str, bool, bool]] = []  # tag, in an article, beside the content

    def flush() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                _, article, beside = open_tags[-1] if open_tags else ("", False, False)
                (page.beside if beside else page.article if article else page.loose).append(text)

    for match in _MARKUP.finditer(source):
        if match.start() > at:
            pieces.append(source[at : match.start()])
        at = match.end()
        tag = (match[3] or match[1] or "").lower()
        if not match[3]:
            if tag:
                pieces.append(" ")
            continue
        if tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            elif not match[2] and match[4] and tag not in _VOID and _is_beside(tag, match[4], True):
                flush()
                open_tags.append((tag, False, True))
            elif match[2] and open_tags and open_tags[-1][0] == tag:
                flush()
                open_tags.pop()
            continue
        flush()
        if match[2]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
        elif tag not in _VOID and not match[4].endswith("/"):
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            _, article, beside = open_tags[-1] if open_tags else ("", False, False)
            open_tags.append((tag, article or tag == "article", beside or _is_beside(tag, match[4], article)))
    if at < len(source):
        pieces.append(source[at:])
    flush()
    return page


def _names(blocks: list[str]) -> np.ndarray:
    """For every token of the blocks the name of the SHARED_TOKENS tokens from it on, then a name for each block.

    Strings end with their block; where fewer tokens are left the name is 0.
    """
    out = [np.zeros(0, np.uint64)]
    for block in blocks:
        tokens = np.array([xxhash.xxh3_64_intdigest(t) for t in block.split(" ")], np.uint64)
        count = max(len(tokens) - SHARED_TOKENS + 1, 0)
        names = np.zeros(len(tokens), np.uint64)
        if count:
            for i in range(SHARED_TOKENS):
                names[:count] = mix(names[:count] + tokens[i : i + count])
        out.append(names)
    out.append(np.array([xxhash.xxh3_64_intdigest(b, seed=1) for b in blocks], np.uint64))
    return np.concatenate(out)


def _with_article(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the pages that have an article, or have nothing else either."""
    for batch in batches:
        pages = [read_page(source or "") for source in batch.column(2).to_pylist()]
        done = [bool(p.article) or not p.loose for p in pages]
        rows = batch.select([0, 1]).filter(pa.array(done, pa.bool_()))
        texts = ["\n".join(p.article) for p, ready in zip(pages, done, strict=True) if ready]
        yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def _without_article(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The loose text blocks of the other pages, with the names of their strings and blocks."""
    warnings.simplefilter("ignore", RuntimeWarning)
    for batch in batches:
        pages = [read_page(source or "") for source in batch.column(2).to_pylist()]
        left = [not p.article and bool(p.loose) for p in pages]
        rows = batch.filter(pa.array(left, pa.bool_()))
        blocks = [p.loose for p, loose in zip(pages, left, strict=True) if loose]
        names = [signed(_names(b)).tolist() for b in blocks]
        yield pa.record_batch(
            [
                *(rows.column(i) for i in (0, 1, 3, 4)),
                pa.array(blocks, pa.list_(pa.string())),
                pa.array(names, pa.list_(pa.int64())),
            ],
            names=["page_id", "url", "host", "page", "blocks", "names"],
        )


def _openings(blocks: list[str]) -> list[str]:
    """The text that each name of ``_names`` sorts by: the suffix's first tokens, or nothing for short ones and blocks."""
    out = []
    for block in blocks:
        tokens = block.split(" ")
        whole = max(len(tokens) - SHARED_TOKENS + 1, 0)
        out += [" ".join(tokens[i : i + SHARED_TOKENS]) for i in range(whole)] + [""] * (len(tokens) - whole)
    return out + [""] * len(blocks)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct suffixes and blocks of each page's text outside articles, and PAGE once for every page."""
    warnings.simplefilter("ignore", RuntimeWarning)
    for batch in batches:
        hosts, openings, found, contents = [], [], [np.zeros(0, np.uint64)], []
        for source, host in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            page = read_page(source or "")
            blocks = page.loose + page.beside
            names, first = np.unique(np.append(_names(blocks), np.uint64(PAGE)), return_index=True)
            texts = [*_openings(blocks), ""]
            hosts += [host] * len(names)
            openings += [texts[i] for i in first.tolist()]
            found.append(names)
            contents += [xxhash.xxh3_64_intdigest("\n".join(page.article + page.loose)) >> 1] * len(names)
        yield pa.record_batch(
            [pa.array(hosts, pa.string()), pa.array(openings, pa.string()), pa.array(signed(np.concatenate(found))),
             pa.array(contents, pa.int64())],
            names=["host", "opening", "name", "content"],
        )


def _agreeing_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, name, n) for each run of sorted suffixes that agree, with the number of its distinct pages.

    A run that goes on in the next batch or range comes in several rows.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        differs = [pc.not_equal(c.slice(1), c.slice(0, len(rows) - 1)).to_numpy() for c in rows.columns]
        opens = np.logical_or.reduce(differs[:3])
        is_page = opens | differs[3]
        if last is None:
            opens, is_page = np.append(True, opens), np.append(True, is_page)
        last = batch.slice(batch.num_rows - 1)
        opens[0] = True
        starts = np.flatnonzero(opens)
        runs = batch.take(pa.array(starts))
        yield pa.record_batch(
            [runs.column(0), runs.column(2), pa.array(np.add.reduceat(is_page.astype(np.int64), starts))],
            names=["host", "name", "n"],
        )


def _keep_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the tokens under repeated strings and blocks; a page with nothing else keeps its text."""
    for batch in batches:
        texts = []
        for blocks, names, shared in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
            own = np.array(names, np.int64)
            repeated = np.isin(own, np.array(shared or [], np.int64)) & (own != PAGE)
            size = len(names) - len(blocks)
            gone = np.zeros(size, bool)
            for at in np.flatnonzero(repeated[:size]):
                gone[at : at + SHARED_TOKENS] = True
            kept, at = [], 0
            for block, whole in zip(blocks, repeated[size:], strict=True):
                tokens = block.split(" ")
                left = [t for t, cut in zip(tokens, gone[at : at + len(tokens)], strict=True) if not (cut or whole)]
                at += len(tokens)
                if left:
                    kept.append(" ".join(left))
            texts.append("\n".join(kept or blocks))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def _repeated_names(source: DataFrame) -> DataFrame:
    """(host, name) of the strings and blocks that enough of the host's distinct pages hold.

    PAGE stays among them: a filter on it would give the two uses of the counts different plans,
    and Spark would read all pages twice.
    """
    order = ["host", "opening", "name", "content"]
    counts = (
        source.mapInArrow(_suffixes, "host string, opening string, name bigint, content bigint")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_agreeing_neighbours, "host string, name bigint, n bigint")
        .where("host is not null and name is not null")
        .groupBy("host", "name")
        .agg(F.sum("n").alias("n"))
    )
    pages = counts.groupBy("host").agg(F.max(F.when(F.col("name") == PAGE, F.col("n"))).alias("pages"))
    few = F.least(F.floor(F.col("pages") / 2) + 1, F.lit(MIN_PAGES))
    return (
        counts.where("n > 1")
        .join(pages.where("pages > 2"), "host")
        .where((F.col("n") >= few) & (F.col("n") >= PAGE_SHARE * F.col("pages")))
        .select("host", "name")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; ``text`` is empty where a page has none.

    Blocks come in page order, joined by line breaks.  Null or empty html gives an empty text;
    pages without a url share one nameless host.  Repeated rows repeat their result, and exact
    copies of a page do not count as other pages when repeated strings are looked for.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    source = pages.select(
        "page_id",
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
        host.alias("host"),
        F.xxhash64("page_id", "url", "html").alias("page"),
    )
    key = source.schema["page_id"].dataType.simpleString()
    result = f"page_id {key}, url string, text string"
    articles = source.mapInArrow(_with_article, result)
    loose = source.mapInArrow(
        _without_article,
        f"page_id {key}, url string, host string, page bigint, blocks array<string>, names array<bigint>",
    )
    found = (
        loose.select("host", "page", F.explode(F.array_distinct("names")).alias("name"))
        .distinct()
        .join(_repeated_names(source), ["host", "name"])
        .groupBy("page")
        .agg(F.collect_list("name").alias("shared"))
    )
    cleaned = (
        loose.join(found, "page", "left")
        .select("page_id", "url", "blocks", "names", "shared")
        .mapInArrow(_keep_unique, result)
    )
    return articles.unionByName(cleaned)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(load(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))
