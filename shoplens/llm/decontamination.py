"""Find benchmark passages in documents, edited ones included, by q-gram filtering.

If a passage of m bytes occurs in a text with at most k edits, then m + 1 - q - k * q of its
q-grams occur there unchanged, all of them near one diagonal (position in the text minus
position in the passage).  Every task therefore

1. looks up the q-grams of its texts in an index of the benchmark's q-grams,
2. counts the hits of each passage in overlapping bands of diagonals, and
3. aligns the passage only with the regions of bands that reach the count, within the band.

No match within the edit budget is lost, and clean texts hardly ever get past the count.  The
benchmark is sent to the tasks in blocks of bounded size, so it may be of any length; the
documents are read once for each block.  Bytes are compared after A-Z became a-z and each white
space a blank.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import load, texts_of
from shoplens.llm.text_blocks import TextBlock, mix, text_blocks

Q = 8
EDIT_SHARE = 0.10
MIN_PASSAGE_BYTES = 32
BENCHMARK_BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
BAND_BITS = 18

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32

_HITS = "doc_id bigint, item_id bigint, start bigint, length bigint, edits int"


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at every position but the last q - 1, as one integer each."""
    count = max(len(data) - Q + 1, 0)
    return np.lib.stride_tricks.as_strided(data, (count, Q), (1, 1)).copy().view(np.uint64).ravel()


def edit_budget(length: int) -> int:
    """Edits allowed for a passage: a tenth of its length, or fewer while q-grams must remain."""
    return max(0, min(int(length * EDIT_SHARE), (length - Q) // Q))


@dataclass
class PassageIndex:
    """The q-grams of some passages, sorted, with the passage and position of each."""

    ids: list[int]
    passages: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    position: np.ndarray
    known: np.ndarray

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> PassageIndex:
        passages = [_FOLD[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        grams = [_grams(p) for p in passages]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        position = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        known = np.zeros(1 << FILTER_BITS, bool)
        known[mix(grams) >> np.uint64(64 - FILTER_BITS)] = True
        return cls(ids, passages, grams[order], item[order], position[order], known)

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text position, passage and passage position of every shared q-gram."""
        grams = _grams(data)
        at = np.flatnonzero(self.known[mix(grams) >> np.uint64(64 - FILTER_BITS)])
        left = np.searchsorted(self.grams, grams[at], side="left")
        count = np.searchsorted(self.grams, grams[at], side="right") - left
        rows = np.repeat(left - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(at, count), self.item[rows], self.position[rows]


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best place of the passage in the region, if within budget.

    The region is as wide as the band allows, so the alignment only looks at these bytes.
    """
    cost = np.zeros(len(region) + 1, np.int32)
    begin = np.arange(len(region) + 1, dtype=np.int32)
    steps = np.arange(len(region) + 1, dtype=np.int32)
    for i, byte in enumerate(passage, 1):
        change = cost[:-1] + (region != byte)
        new = cost + 1
        source = begin.copy()
        np.copyto(source[1:], begin[:-1], where=change < new[1:])
        np.minimum(new[1:], change, out=new[1:])
        # Insertions run along the row: the smallest (value - column) so far decides.
        shifted = new - steps
        lowest = np.minimum.accumulate(shifted)
        origin = np.maximum.accumulate(np.where(shifted == lowest, steps, 0))
        cost, begin = lowest + steps, source[origin]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def _regions(index: PassageIndex, block: TextBlock, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, passage, first byte, last byte) where a band holds enough shared q-grams."""
    at, item, position = index.hits(data)
    if not len(at):
        return
    text = np.searchsorted(block.offsets, at, side="right") - 1
    inside = at + Q <= block.offsets[text + 1]
    at, item, position, text = at[inside], item[inside], position[inside], text[inside]
    lengths = np.array([len(p) for p in index.passages])
    budgets = np.array([edit_budget(n) for n in lengths])
    needed = lengths + 1 - Q - budgets * Q
    diagonal = at - position + int(lengths.max())
    width = budgets[item] + 1
    # Bands are two widths wide and start at each width: any k neighbouring diagonals share one.
    band = diagonal // width
    key = np.concatenate([band, band + 1])
    pair = np.concatenate([item, item]).astype(np.int64)
    both_at, both_text = np.concatenate([at, at]), np.concatenate([text, text])
    both_position = np.concatenate([position, position])
    # Most hits are chance ones in bands of a few; counts of hashed bands, never too low, rule these out.
    slot = (both_text * len(lengths) + pair) * np.int64(0x2545F4914F6CDD1D) + key * np.int64(0x5851F42D4C957F2D)
    slot = slot.view(np.uint64) >> np.uint64(64 - BAND_BITS)
    crowded = np.flatnonzero(np.bincount(slot.view(np.int64), minlength=1 << BAND_BITS)[slot] >= needed[pair])
    if not len(crowded):
        return
    key, pair, both_at, both_text, both_position = (
        x[crowded] for x in (key, pair, both_at, both_text, both_position)
    )
    order = np.lexsort((both_position, key, pair, both_text))
    key, pair, both_at, both_text, both_position = (x[order] for x in (key, pair, both_at, both_text, both_position))
    opens = np.append(True, (key[1:] != key[:-1]) | (pair[1:] != pair[:-1]) | (both_text[1:] != both_text[:-1]))
    group = np.cumsum(opens) - 1
    # A q-gram of the passage counts once in a band, however often the text repeats it there.
    fresh = opens | np.append(True, both_position[1:] != both_position[:-1])
    first = np.flatnonzero(opens)
    counts = np.bincount(group, weights=fresh)
    for g in np.flatnonzero(counts >= needed[pair[first]]):
        row = first[g]
        k, p = int(budgets[pair[row]]), int(pair[row])
        low = (int(key[row]) - 1) * (k + 1) - int(lengths.max())
        begin, end = block.offsets[both_text[row]], block.offsets[both_text[row] + 1]
        yield int(both_text[row]), p, max(low - k, int(begin)), min(low + 2 * (k + 1) + int(lengths[p]) + k, int(end))


def _matches(index: PassageIndex, block: TextBlock) -> list[tuple[int, int, int, int, int]]:
    """(text, passage, start in the text, length, edits) of every occurrence in a block."""
    data = _FOLD[block.data]
    found: dict[tuple[int, int, int], tuple[int, int]] = {}
    for text, item, begin, end in _regions(index, block, data):
        passage = index.passages[item]
        match = align(passage, data[begin:end], edit_budget(len(passage)))
        if match:
            edits, start, stop = match
            place = (text, item, begin + stop - int(block.offsets[text]))
            found[place] = min((edits, stop - start), found.get(place, (len(passage), 0)))
    return [(text, item, stop - length, length, edits) for (text, item, stop), (edits, length) in found.items()]


def _search(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warnings.simplefilter("ignore", RuntimeWarning)  # 64-bit names wrap around by design
        index = sent.value
        for batch in batches:
            ids = batch.column(0)
            for block in text_blocks(batch.column(1)):
                rows = [
                    (ids[block.first + text].as_py(), index.ids[item], start, length, edits)
                    for text, item, start, length, edits in _matches(index, block)
                ]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "item_id", "start", "length", "edits"],
                )

    return run


def _keep_clean(sent, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warnings.simplefilter("ignore", RuntimeWarning)
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for block in text_blocks(batch.column(text_at)):
                for text, *_ in _matches(sent.value, block):
                    clean[block.first + text] = False
            yield batch.filter(pa.array(clean))

    return run


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes over at most BENCHMARK_BLOCK_BYTES of passages each."""
    ids, texts, size = [], [], 0
    usable = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    for row in usable.where(f"octet_length(text) >= {MIN_PASSAGE_BYTES}").distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
        if size >= BENCHMARK_BLOCK_BYTES:
            yield PassageIndex.build(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield PassageIndex.build(ids, texts)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, length, edits): where benchmark passages occur in documents.

    ``start`` and ``length`` count UTF-8 bytes.  A passage matches with edits on up to a tenth of
    its bytes.  Null texts match nothing, and passages shorter than 32 bytes are not searched:
    phrases that short also occur in clean texts.  Rows that repeat repeat their matches.
    """
    spark = documents.sparkSession
    texts = texts_of(documents).where(f"octet_length(text) >= {MIN_PASSAGE_BYTES // 2}")
    parts = [texts.mapInArrow(_search(spark.sparkContext.broadcast(i)), _HITS) for i in _benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], _HITS)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their columns unchanged.

    Each document is judged where it is read, so nothing is shuffled.
    """
    text_at = documents.columns.index("text")
    for index in _benchmark_blocks(benchmark):
        sent = documents.sparkSession.sparkContext.broadcast(index)
        documents = documents.mapInArrow(_keep_clean(sent, text_at), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark passage in the documents."""
    return benchmark_matches(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
