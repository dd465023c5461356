"""Remove every passage of at least 100 bytes that an earlier document already holds.

The search is prefix doubling on position-rank pairs.  A position's rank of length 8 is the
name of its 8 bytes; ranks of twice the length come from the pair (rank at the position, rank
at the position plus the offset).  A rank is a 64-bit name that follows from the bytes alone,
so a task can form the pairs of its own texts, and Spark sorts the position-rank pairs of the
whole corpus only to find which ranks are shared.  Positions whose rank is unique leave the
search after each sort:

1. Of all ranks of length 24, each 100-byte window keeps the smallest one as its *core*.
   Neighbouring windows mostly share their core, so a text yields one row for about 39 bytes
   (a *run* of windows).  Equal windows have equal cores at the same place.
2. Spark sorts the runs by core.  A core seen once ends the search there.  A run whose whole
   content stood earlier is repeated as a whole.
3. The runs that are left lie at the edges of repeated passages.  Their windows get ranks of
   the full length of 100 bytes, and every window but the first of a rank is repeated.

Only the bytes that repeated windows cover are removed; matches never cross documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.tables import free_name, load, texts_of
from shoplens.llm.text_blocks import TextBlock, column_bytes, mix, signed, text_blocks
from shoplens.session import checkpointed, ensure_checkpoint_dir

MIN_BYTES = 100
CORE_BYTES = 24
#: A core with more distinct surroundings than this is resolved by rows instead of in place.
CROWDED_CORE = 20_000
#: Windows that one step of the in-place search holds at a time, at least one core's worth.
WINDOWS_AT_A_TIME = 1_000_000

_RUNS = "doc_id bigint, start bigint, windows int, core bigint, content bigint"
_PASSAGES = "core bigint, doc_id bigint, start bigint, passage binary, places bigint"
_REPEATS = "doc_id bigint, start bigint, windows int"


def _ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of ``length`` (8, 16 or 24) bytes at every position, by pairing shorter ones."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1)).copy().view(np.uint64).ravel()
    first = mix(eight)
    rank, offset = first, 8
    while offset < length:
        pair = rank[: len(data) - offset] * np.uint64(0x9E3779B97F4A7C15 + 2 * offset)
        pair ^= first[offset : offset + len(pair)]
        rank, offset = mix(pair), offset + 8
    return rank


def _block_runs(block: TextBlock, size: int) -> tuple[np.ndarray, ...]:
    """Text index, start, number of windows, core and content name of each run of a block."""
    n, reach = len(block.data), size - CORE_BYTES + 1
    if n < size:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    ranks = _ranks(block.data, CORE_BYTES)
    # The leftmost smallest rank of each window: high half of the rank, then the position.
    low = (ranks & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(ranks), dtype=np.uint64)
    span = 1
    while span < reach:
        step = min(span, reach - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    low = low[: n - size + 1]
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[: len(low)]
    last_start = block.offsets[text + 1] - size
    valid = np.arange(len(low)) <= last_start
    opens = valid.copy()
    opens[1:] &= (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(opens)
    ends = np.minimum(np.append(starts[1:], len(low)), last_start[starts] + 1)
    core = ranks[(low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return text[starts], starts, ends - starts, core, block.byte_names(starts, ends + size - 1)


def _version(raw: np.ndarray) -> int:
    """Where the positions of a text begin.

    Texts that share a doc_id get ranges of positions of their own, ordered by a checksum.
    """
    return (zlib.crc32(raw) & 0xFFFFF) << 40


def _find_runs(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in text_blocks(batch.column(1)):
                text, starts, windows, core, content = _block_runs(block, size)
                bounds = zip(block.offsets[:-1], block.offsets[1:], strict=True)
                versions = np.array([_version(block.data[a:b]) for a, b in bounds], np.int64)
                yield pa.record_batch(
                    [
                        ids.take(pa.array(block.first + text)),
                        pa.array(starts - block.offsets[text] + versions[text]),
                        pa.array(windows.astype(np.int32)),
                        pa.array(signed(core)),
                        pa.array(signed(content)),
                    ],
                    names=["doc_id", "start", "windows", "core", "content"],
                )

    return run


def _cut_passages(size: int):
    """The bytes of the runs that still are in the search."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            rows = {"core": [], "doc_id": [], "start": [], "passage": [], "places": []}
            ids, all_runs = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for doc_id, begin, end, runs in zip(ids, offsets[:-1], offsets[1:], all_runs, strict=True):
                version = _version(data[begin:end])
                for r in runs:
                    at = r["start"] - version
                    if 0 <= at < end - begin:
                        rows["core"].append(r["core"])
                        rows["doc_id"].append(doc_id)
                        rows["start"].append(r["start"])
                        rows["passage"].append(data[begin + at : begin + at + r["windows"] + size - 1].tobytes())
                        rows["places"].append(r["places"])
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.record_batch([pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], names=list(rows))

    return run


def _windows_of(passages: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage index, offset in the passage and full-length rank of every window."""
    found = []
    for block in text_blocks(passages.cast(pa.large_binary()).view(pa.large_string())):
        counts = np.diff(block.offsets) - size + 1
        index = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        within = np.arange(len(index), dtype=np.int32) - np.repeat(np.cumsum(counts) - counts, counts).astype(np.int32)
        starts = block.offsets[index] + within
        found.append((index + np.int32(block.first), within, block.byte_names(starts, starts + size)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _repeats_in_order(table: pa.Table, size: int) -> pa.RecordBatch:
    """The windows that repeat one of an earlier place; the table holds whole cores."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    index, within, names = _windows_of(table["passage"].combine_chunks(), size)
    order = np.argsort(names, kind="stable")
    place = np.stack([table["doc_id"].to_numpy()[index], table["start"].to_numpy()[index] + within], 1)[order]
    same = names[order][1:] == names[order][:-1]
    heads = np.maximum.accumulate(np.where(np.append(True, ~same), np.arange(len(order)), 0))
    later = order[(place != place[heads]).any(axis=1)]
    later.sort()
    # Neighbouring windows of one passage form one row.
    opens = np.ones(len(later), bool)
    opens[1:] = (index[later][1:] != index[later][:-1]) | (within[later][1:] != within[later][:-1] + 1)
    first = later[opens]
    length = np.diff(np.append(np.flatnonzero(opens), len(later)))
    return pa.record_batch(
        [
            pa.array(table["doc_id"].to_numpy()[index[first]]),
            pa.array(table["start"].to_numpy()[index[first]] + within[first]),
            pa.array(length.astype(np.int32)),
        ],
        names=["doc_id", "start", "windows"],
    )


def _resolve_sorted(size: int):
    """Search passages that arrive sorted by core, a bounded number of whole cores at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        windows = 0
        for batch in batches:
            held.append(batch)
            windows += batch.num_rows * (size - CORE_BYTES) // 2
            if windows >= WINDOWS_AT_A_TIME:
                table = pa.Table.from_batches(held).combine_chunks()
                cores = table["core"].to_numpy()
                cut = int(np.searchsorted(cores, cores[-1]))
                if cut:
                    yield _repeats_in_order(table.slice(0, cut), size)
                    held = table.slice(cut).to_batches()
                    windows = (len(table) - cut) * (size - CORE_BYTES) // 2
        if held and sum(b.num_rows for b in held):
            yield _repeats_in_order(pa.Table.from_batches(held), size)

    return run


def _name_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                index, within, names = _windows_of(part.column(3), size)
                yield pa.record_batch(
                    [
                        part.column(1).take(pa.array(index)),
                        pa.array(part.column(2).to_numpy()[index] + within),
                        pa.array(signed(names)),
                    ],
                    names=["doc_id", "start", "rank"],
                )

    return run


def repeated_windows(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, start, windows): byte positions at which strings seen earlier start.

    From ``start`` on, ``windows`` consecutive positions begin a string of ``min_bytes`` bytes
    that also starts earlier: in a document with a smaller id, or before it in the same one.
    """
    texts = texts_of(documents).where(f"doc_id is not null and octet_length(text) >= {int(min_bytes)}")
    by_core = Window.partitionBy("core")
    by_content = Window.partitionBy("core", "content").orderBy("doc_id", "start")
    runs = checkpointed(
        texts.mapInArrow(_find_runs(min_bytes), _RUNS)
        .withColumn("shared", F.min("content").over(by_core) != F.max("content").over(by_core))
        .withColumn("places", F.count("*").over(by_core))
        .where("places > 1")
        .withColumn("earlier", F.rank().over(by_content) > 1)
        .where("earlier or shared")
        .select("doc_id", "start", "windows", "core", "places", "earlier")
    )
    edges = (
        runs.where("not earlier")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "windows", "core", "places")).alias("runs"))
    )
    passages = checkpointed(
        texts.join(edges, "doc_id").select("doc_id", "text", "runs")
        .mapInArrow(_cut_passages(min_bytes), _PASSAGES)
    )
    in_place = (
        passages.where(f"places <= {CROWDED_CORE}")
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(_resolve_sorted(min_bytes), _REPEATS)
    )
    by_rank = Window.partitionBy("rank").orderBy("doc_id", "start")
    by_rows = (
        passages.where(f"places > {CROWDED_CORE}")
        .mapInArrow(_name_windows(min_bytes), "doc_id bigint, start bigint, rank bigint")
        .withColumn("earlier", F.rank().over(by_rank) > 1)
        .where("earlier")
        .select("doc_id", "start", F.lit(1).alias("windows"))
    )
    return runs.where("earlier").select("doc_id", "start", "windows").unionByName(in_place).unionByName(by_rows)


def _remove(size: int, text_at: int):
    """Cut the repeated bytes out of each text; the repeats come in the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(text_at))
            kept, removed, spans = [], [], []
            repeats = batch.column(batch.num_columns - 1).to_pylist()
            for begin, end, found in zip(offsets[:-1], offsets[1:], repeats, strict=True):
                raw = data[begin:end]
                n_removed = n_spans = 0
                if found:
                    version = _version(raw)
                    edges = np.zeros(len(raw) + 1, np.int32)
                    for r in found:
                        at = r["start"] - version
                        if 0 <= at <= len(raw) - size:
                            edges[at] += 1
                            edges[min(at + r["windows"] + size - 1, len(raw))] -= 1
                    gone = np.cumsum(edges[:-1]) > 0
                    n_removed = int(gone.sum())
                    n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    raw = raw[~gone]
                kept.append(raw.tobytes())
                removed.append(n_removed)
                spans.append(n_spans)
            columns = [*batch.columns[:-1], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    return run


def remove_repeated_passages(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents with ``kept`` (binary), ``n_removed`` and ``n_spans`` after their columns.

    ``kept`` holds the bytes of the text that no repeated string of ``min_bytes`` bytes covers;
    ``n_spans`` counts the maximal removed runs.  Every row of the input comes back once.  A
    null or short text has nothing to remove (``kept`` is empty for null).  Rows without a
    doc_id are neither searched nor changed.  An exact copy of a row, id included, is the same
    document and gets the same result; other texts under the same id are documents of their own.
    """
    return _without_repeats(documents, min_bytes)


def _without_repeats(documents: DataFrame, min_bytes: int, then=None) -> DataFrame:
    """The rows of ``remove_repeated_passages``; ``then`` may change their batches in the same task."""
    ensure_checkpoint_dir(documents.sparkSession)
    found = repeated_windows(documents, min_bytes).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("found")
    )
    key, repeats = free_name(documents, "repeats_of"), free_name(documents, "repeats")
    joined = documents.join(
        found.select(F.col("doc_id").alias(key), F.col("found").alias(repeats)),
        documents["doc_id"].cast("bigint") == F.col(key),
        "left",
    ).drop(key)
    schema = T.StructType(
        documents.schema.fields
        + [
            T.StructField(free_name(documents, "kept"), T.BinaryType()),
            T.StructField(free_name(documents, "n_removed"), T.LongType()),
            T.StructField(free_name(documents, "n_spans"), T.LongType()),
        ]
    )
    run = _rename(_remove(min_bytes, documents.columns.index("text")), schema.names)
    return joined.mapInArrow(run if then is None else lambda batches: then(run(batches)), schema)


def without_repeated_passages(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents with the repeated passages cut from ``text``, columns unchanged.

    A character of which a cut left only some bytes goes too.  ``n_chars``, where there is such
    a column, is the new length of texts that were cut.
    """
    text_at, kept_at = documents.columns.index("text"), len(documents.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[: kept_at + 3]
            texts = [
                raw.decode(errors="ignore") if cut else text
                for text, raw, cut in zip(*(columns[i].to_pylist() for i in (text_at, kept_at, kept_at + 1)), strict=True)
            ]
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    cut = _without_repeats(documents, min_bytes, run)
    removed = cut.columns[-2]
    if "n_chars" in documents.columns:
        length = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col(removed) > 0, length).otherwise(F.col("n_chars")))
    return cut.select(*documents.columns)


def _rename(run, names: list[str]):
    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield pa.RecordBatch.from_arrays(batch.columns, names=names)

    return renamed


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and the digest of what is left."""
    result = remove_repeated_passages(texts_of(load(spark, folder, "documents")))
    return result.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
