"""How much the sources of each language differ in the words they use.

Every (language, source) group and every language spreads a billion points over the terms of the language, in
proportion to their smoothed counts.  Two such spreads differ in a term by (p - q)^2 / (p + q), rounded
down.  The audit returns, for each source, its summed difference from every other source of the
language, and the terms that it uses most above the language's own share.

The counts form a matrix of groups by terms, most of it 0.  It is cut into stripes of terms and blocks of
groups, one task each, and a task holds its part as a quadtree: a quadrant without any count is one leaf, the others are
split until they hold ``LEAF_GROUPS`` by ``LEAF_TERMS`` cells.  The trees of two blocks are walked together.
Where both quadrants are empty, every pair of groups differs by the same amount in each of their terms, so these terms are
priced by a product; only the other leaves are compared cell by cell.

All numbers are whole and exact.  Terms are runs of letters and other characters outside ASCII, with only
A-Z in lower case; those in fewer than ``min_texts`` documents of a language are left out.  Null texts,
languages and sources count as empty.  Repeated rows count each.  A group without terms still takes part, with every
count 0; in a language without terms all sources differ by 0.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import load
from shoplens.llm.text_blocks import column_bytes
from shoplens.llm.word_groups import word_groups

#: What each byte of a text becomes: letters in lower case, bytes outside ASCII as they are, others a space.
TERM_BYTES = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)
#: Texts counted at once, and rows sent to Spark at once.
GROUP_BYTES, BATCH_ROWS = 16 << 20, 1 << 16
MIN_TEXTS = 10
TOP_TERMS = 10
#: Terms of a stripe, groups of a block, and cells of a leaf; powers of two.
STRIPE_TERMS, BLOCK_GROUPS = 1 << 14, 1 << 7
LEAF_TERMS, LEAF_GROUPS = 64, 16
#: Leaf pairs compared at once.
LEAF_PAIRS = 64

#: The audit of the table ``documents`` in DuckDB SQL.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_name("source_divergence.sql")


def _points(count: str, total: str, terms: str) -> Column:
    """A term's share of a billion points, exact for counts of any size."""
    smoothed = f"cast(1000000000 as decimal(10, 0)) * cast({count} + 2 as decimal(20, 0))"
    return F.expr(f"1 + {smoothed} div cast({total} + 2 * {terms} as decimal(20, 0))")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))")


def _only_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with its texts in lower case and a space for every character between terms."""
    data, offsets = column_bytes(batch.column(2))
    texts = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(offsets), pa.py_buffer(TERM_BYTES[data]))
    return batch.set_column(2, "text", texts)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, texts) of some megabytes of texts at a time."""
    for group in word_groups(map(_only_terms, batches), with_words=True, group_bytes=GROUP_BYTES):
        terms = group.words()
        width = max(1, len(terms))
        rows = pa.Table.from_batches([block.rows for block in group.blocks]).combine_chunks()
        langs, sources = (rows[name].combine_chunks().dictionary_encode() for name in ("lang", "source"))
        owner = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        found = np.concatenate([block.in_group[block.numbers] for block in group.blocks]).astype(np.int64)
        lengths = np.concatenate([np.diff(block.first) for block in group.blocks])
        in_text, times = np.unique(np.repeat(np.arange(len(rows)), lengths) * width + found, return_counts=True)
        cells, place = np.unique(owner[in_text // width] * width + in_text % width, return_inverse=True)
        owners, numbers = np.divmod(cells, width)
        counted = pa.record_batch(
            [langs.dictionary.take(pa.array(owners // len(sources.dictionary))),
             sources.dictionary.take(pa.array(owners % len(sources.dictionary))),
             terms.take(pa.array(numbers)).cast(pa.string()),
             pa.array(np.bincount(place, times, len(cells)).astype(np.int64)), pa.array(np.bincount(place, minlength=len(cells)))],
            names=["lang", "source", "term", "count", "texts"],
        )
        for first in range(0, len(counted), BATCH_ROWS):
            yield counted.slice(first, BATCH_ROWS)


def term_counts(documents: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """(lang, source, term, count, lang_count) of the terms in at least ``min_texts`` texts of their language."""
    per_group = (
        documents.select("lang", "source", "text")
        .mapInArrow(_count_terms, "lang string, source string, term string, count bigint, texts bigint")
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("texts").alias("texts"))
    )
    same_term = Window.partitionBy("lang", "term")
    return (
        per_group.withColumn("lang_texts", F.sum("texts").over(same_term))
        .withColumn("lang_count", F.sum("count").over(same_term))
        .where(F.col("lang_texts") >= min_texts)
        .drop("texts", "lang_texts")
    )


class CountTree:
    """Quadtree over some groups' points per term: which quadrants hold counts, and the leaves' cells."""

    def __init__(self, groups: np.ndarray, terms: np.ndarray, points: np.ndarray, unseen: np.ndarray):
        """Cells by group and term number; ``unseen`` has each group's points of a term with count 0."""
        height = -(-len(unseen) // LEAF_GROUPS)
        size = _power_of_two(max(height, -(-(int(terms.max(initial=0)) + 1) // LEAF_TERMS)))
        held = np.zeros((size, size), bool)
        row, column = groups // LEAF_GROUPS, terms // LEAF_TERMS
        held[row, column] = True
        self.levels = [held]
        while len(held) > 1:
            held = held[::2, ::2] | held[1::2, ::2] | held[::2, 1::2] | held[1::2, 1::2]
            self.levels.append(held)
        # One leaf per quadrant with counts, and after them an empty one for every row of leaves.
        base = np.ones(height * LEAF_GROUPS, np.int64)
        base[: len(unseen)] = unseen
        rows, columns = np.nonzero(self.levels[0])
        self.leaf = np.repeat(np.arange(height)[:, None] + len(rows), size, axis=1)
        self.leaf[rows, columns] = np.arange(len(rows))
        per_row = base.reshape(height, LEAF_GROUPS)
        self.cells = np.repeat(np.concatenate([per_row[rows], per_row])[:, :, None], LEAF_TERMS, axis=2)
        self.cells[self.leaf[row, column], groups % LEAF_GROUPS, terms % LEAF_TERMS] = points

    def leaf_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaf rows (a <= b) and column of all pairs of leaves that are not both empty."""
        a = b = column = np.zeros(1, np.int64)
        for held in reversed(self.levels):
            if len(held) > 1:
                a, b, column = (
                    np.add.outer(2 * nodes, offsets).ravel()
                    for nodes, offsets in ((a, [0, 0, 0, 0, 1, 1, 1, 1]), (b, [0, 0, 1, 1] * 2), (column, [0, 1] * 4))
                )
            rows = -(-len(self.leaf) * len(held) // len(self.levels[0]))
            open_pairs = (a <= b) & (b < rows) & (held[a, column] | held[b, column])
            a, b, column = a[open_pairs], b[open_pairs], column[open_pairs]
        return a, b, column

    def differences(self) -> tuple[np.ndarray, np.ndarray]:
        """For every pair of groups the summed difference, and number of terms, of the leaves compared."""
        size = len(self.leaf) * LEAF_GROUPS
        sums, terms = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)
        a, b, column = self.leaf_pairs()
        inner = np.arange(LEAF_GROUPS)
        for first in range(0, len(a), LEAF_PAIRS):
            rows, others = a[first : first + LEAF_PAIRS], b[first : first + LEAF_PAIRS]
            at = column[first : first + LEAF_PAIRS]
            p, q = self.cells[self.leaf[rows, at]][:, :, None], self.cells[self.leaf[others, at]][:, None]
            found = (np.square(p - q) // (p + q)).sum(axis=3)
            place = (rows[:, None, None] * LEAF_GROUPS + inner[:, None], others[:, None, None] * LEAF_GROUPS + inner)
            np.add.at(sums, place, found)
            np.add.at(terms, place, LEAF_TERMS)
        return sums, terms


def _power_of_two(n: int) -> int:
    return 1 << max(0, n - 1).bit_length()


def compare_blocks(key: tuple, table: pa.Table) -> pa.Table:
    """Differences of all pairs of groups from two blocks, over the compared terms of one stripe.

    Rows with a null term carry the points of each group's unseen terms.
    """
    lang, _, block, other = (value.as_py() for value in key)
    names, groups = np.unique(table["group_no"].to_numpy(), return_inverse=True)
    points, terms = table["points"].to_numpy(), table["term"]
    given = terms.is_valid().to_numpy()
    unseen = np.ones(len(names), np.int64)
    unseen[groups[~given]] = points[~given]
    # Terms that many groups share get neighbouring numbers, which leaves larger empty quadrants.
    numbers = terms.filter(pa.array(given)).combine_chunks().dictionary_encode().indices.to_numpy()
    widespread = np.argsort(-np.bincount(numbers), kind="stable")
    order = np.empty(len(widespread), np.int64)
    order[widespread] = np.arange(len(widespread))
    sums, compared = CountTree(groups[given], order[numbers], points[given], unseen).differences()
    a, b = np.triu_indices(len(names), 1)
    between = (compared[a, b] > 0) & (names[a] // BLOCK_GROUPS == block) & (names[b] // BLOCK_GROUPS == other)
    a, b = a[between], b[between]
    return pa.table({
        "lang": pa.array([lang] * len(a), pa.string()), "group_a": names[a], "group_b": names[b],
        "compared": sums[a, b], "terms_compared": compared[a, b],
    })


def source_divergence(documents: DataFrame, min_texts: int = MIN_TEXTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, and their most typical terms.

    ``part`` is ``pair`` for the difference from another source (``item``), ``term`` for a typical term.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = term_counts(texts, min_texts).checkpoint()
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = counts.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.count("*").alias("lang_terms"), F.sum("n").alias("lang_total"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "lang_terms", "lang_total"])
        .withColumn("group_no", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("unseen", F.when(F.col("lang_terms") > 0, _points("0", "total", "nullif(lang_terms, 0)")).otherwise(1))
        .checkpoint()
    )
    cells = counts.join(groups, ["lang", "source"])
    rank = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    own, whole = _points("count", "total", "lang_terms"), _points("lang_count", "lang_total", "lang_terms")
    typical = (
        cells.select("lang", "source", F.col("term").alias("item"), own.alias("p"), whole.alias("q"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), "item", _difference("p", "q").alias("value"))
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= top_terms)
    )
    pairs = (
        _pair_differences(cells.withColumn("points", own), groups)
        .withColumn("part", F.lit("pair"))
        .withColumn("rank", F.row_number().over(rank))
    )
    return pairs.select(columns).unionByName(typical.select(columns))


def _pair_differences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, in both directions."""
    stripes = F.ceil(F.col("lang_terms") / STRIPE_TERMS)
    stored = cells.select(
        "lang", "group_no", "points", "term", F.pmod(F.xxhash64("term"), F.greatest(stripes, F.lit(1))).alias("stripe")
    )
    unseen = groups.where("lang_terms > 0").select(
        "lang", "group_no", F.col("unseen").alias("points"), F.lit(None).cast("string").alias("term"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), stripes - 1)).alias("stripe"),
    )
    last = groups.groupBy("lang").agg(F.floor(F.max("group_no") / BLOCK_GROUPS).alias("last_block"))
    block = F.floor(F.col("group_no") / BLOCK_GROUPS)
    parts = (
        stored.unionByName(unseen).join(last, "lang")
        .withColumn("own_block", block)
        .withColumn("met_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last_block"))))
        .select("lang", "stripe", F.least("own_block", "met_block").alias("block"),
                F.greatest("own_block", "met_block").alias("other_block"), "group_no", "term", "points")
    )
    compared = (
        parts.groupBy("lang", "stripe", "block", "other_block")
        .applyInArrow(compare_blocks, "lang string, group_a int, group_b int, compared bigint, terms_compared bigint")
        .groupBy("lang", "group_a", "group_b")
        .agg(F.sum("compared").alias("compared"), F.sum("terms_compared").alias("terms_compared"))
    )
    ours = groups.select("lang", "source", "group_no", "unseen", "lang_terms")
    theirs = groups.select("lang", F.col("source").alias("item"), F.col("group_no").alias("item_no"),
                           F.col("unseen").alias("item_unseen"))
    # The terms that no leaf held have the same difference, that of two unseen terms.
    rest = (F.col("lang_terms") - F.coalesce("terms_compared", F.lit(0))) * _difference("unseen", "item_unseen")
    return (
        ours.join(theirs, "lang").where("group_no <> item_no")
        .withColumns({"group_a": F.least("group_no", "item_no"), "group_b": F.greatest("group_no", "item_no")})
        .join(compared, ["lang", "group_a", "group_b"], "left")
        .select("lang", "source", "item", (F.coalesce("compared", F.lit(0)) + rest).alias("value"))
    )


def table_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of a corpus folder's documents."""
    return source_divergence(load(spark, folder, "documents"))
