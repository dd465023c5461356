"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

1. Each text becomes a set of word shingles.  Documents with the same set form one class at
   once, so thousands of copies go on as a single representative.
2. MinHash samples of a set are hashed in bands; sets that agree in a band are candidates.
   The samples are also folded into an *odd sketch*: a bitmap in which every sample flips one
   bit.  The number of bits in which two sketches differ tells how many samples differ, which
   estimates high similarities well, and Spark compares sketches inside the join itself.
3. What the sketches let pass is compared on the full sets.  Links found join documents to
   components; a pair whose ends already are in one component needs no comparison any more.
   A crowded band therefore costs a few comparisons a member (each with the closest of some
   pivots), not one a pair.  Documents that are still apart then meet pair by pair, but only in
   a bitmap of the whole set, whose differing bits prove most pairs to be too different.

With 32 bands of 4 samples, two sets of similarity 0.8 share no band with a probability of
5e-8.  The sketches' cut lies five standard deviations below a similarity of 0.8.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.tables import free_name, load, texts_of
from shoplens.llm.text_blocks import TextBlock, mix, signed, text_blocks
from shoplens.session import checkpointed, ensure_checkpoint_dir

BANDS = 32
BAND_SAMPLES = 4
SKETCH_BITS = 512
PARITY_BITS = 2048
#: Sketches of sets with similarity 0.8 differ in 46 bits on average, 8 standard deviation.
MAX_SKETCH_DISTANCE = 86
#: Rounds in which each document meets only its closest pivot, and pivots of a band.
PIVOT_ROUNDS = 2
PIVOTS = 4
#: Members up to which a band is joined with itself, and members of a more crowded band that meet
#: as many others in one task.
SMALL_BAND = 50
BLOCK_MEMBERS = 2_500

_RANDOM = np.random.Generator(np.random.PCG64(77))
_FACTORS = _RANDOM.integers(1, 2**62, BANDS * BAND_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(1, 2**63, BANDS * BAND_SAMPLES, dtype=np.uint64)
_WORD_FACTOR = np.uint64(0x9DDFEA08EB382D69)


def block_shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the distinct shingles of each text, and the offsets of the texts in them.

    A text with fewer words than ``size`` has its whole word sequence as the only shingle.
    """
    starts, ends, first = block.words()
    words = block.word_names(starts, ends)
    sets, offsets = [], [0]
    n = len(words)
    windows = np.zeros(max(n - size + 1, 0), np.uint64)
    for i in range(size):
        windows = windows * _WORD_FACTOR + words[i : i + len(windows)]
    windows = mix(windows)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(windows[a : b - size + 1])
            found = found[np.append(True, found[1:] != found[:-1])]
        elif b > a:
            value = np.uint64(b - a)
            for w in words[a:b]:
                value = value * _WORD_FACTOR + w
            found = mix(np.array([value], np.uint64))
        else:
            found = np.zeros(0, np.uint64)
        sets.append(found)
        offsets.append(offsets[-1] + len(found))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array(offsets, np.int64)


def _signatures(size: int):
    """Set size, set name, band names and odd sketch of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warnings.simplefilter("ignore", RuntimeWarning)  # 64-bit names wrap around by design
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                shingles, offsets = block_shingles(block, size)
                counts = np.diff(offsets)
                full = np.flatnonzero(counts)
                samples = np.zeros((len(block), len(_FACTORS)), np.uint64)
                set_names = np.zeros((len(block), 2), np.uint64)
                if len(full):
                    at = offsets[full]
                    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
                        samples[full, i] = np.minimum.reduceat((shingles ^ shift) * factor, at)
                    set_names[full, 0] = np.add.reduceat(mix(shingles), at)
                    set_names[full, 1] = np.add.reduceat(mix(shingles ^ _SHIFTS[0]), at)
                bands = np.zeros((len(block), BANDS), np.uint64)
                for i in range(BAND_SAMPLES):
                    bands = bands * _WORD_FACTOR + samples[:, i::BAND_SAMPLES]
                bands = mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64) * _FACTORS[0])
                named = mix(samples + np.arange(len(_FACTORS), dtype=np.uint64)).ravel()
                sketch = _parities(named, np.arange(len(block) + 1) * len(_FACTORS), SKETCH_BITS)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        pa.array(counts),
                        pa.array(signed(set_names[:, 0])),
                        pa.array(signed(set_names[:, 1])),
                        _lists(signed(bands)),
                        _lists(sketch),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
                )

    return run


def _parities(names: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """One bitmap for each group of names, in which every name has flipped one bit."""
    texts = len(offsets) - 1
    at = (mix(names) % np.uint64(bits)).astype(np.int64) + np.repeat(np.arange(texts), np.diff(offsets)) * bits
    flips = np.bincount(at, minlength=texts * bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(texts, -1)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _shingle_lists(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warnings.simplefilter("ignore", RuntimeWarning)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                shingles, offsets = block_shingles(block, size)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(block.first, len(block)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(signed(shingles))),
                        _lists(_parities(shingles, offsets, PARITY_BITS)),
                    ],
                    names=["id", "shingles", "parity"],
                )

    return run


def _sketch_distance(a: str, b: str, bits: int = SKETCH_BITS) -> Column:
    """Number of bits in which two sketches differ; plain integer arithmetic inside the join."""
    return reduce(Column.__add__, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(bits // 64)))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("both", both)
        .where(F.lit(100) * F.col("both") >= F.lit(percent) * (F.size("a_set") + F.size("b_set") - F.col("both")))
        .select("a", "b")
    )


def _bands_to_compare(members: DataFrame) -> DataFrame:
    """The bands with several members; of those with the same members only one.

    Near copies agree in many bands, which would all yield the same pairs.
    """
    same = [F.min("id").alias("low"), F.count("*").alias("n"), F.bit_xor("name").alias("names")]
    bands = members.groupBy("band").agg(*same).where("n > 1")
    return bands.groupBy("low", "n", "names").agg(F.min("band").alias("band")).select("band")


def _placed(candidates: DataFrame, labels: DataFrame, active: DataFrame) -> DataFrame:
    """The members of the bands whose members are not all in one component yet.

    They are used several times in one query, so they are checkpointed: repeated in its plan, the
    joins would take much memory and time of Spark's driver.
    """
    placed = candidates.join(labels, "id")
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return checkpointed(placed.join(apart.where("low < high").select("band"), "band")).join(active, "id")


def _pairs_with_pivots(placed: DataFrame, step: int) -> DataFrame:
    """For each document the closest pivot, by sketch, that is in another component.

    A band has at most PIVOTS pivots, drawn anew in each step.
    """
    turn = F.xxhash64("id", F.lit(step))
    pivots = placed.groupBy("band", F.pmod(turn, F.lit(PIVOTS)).alias("slot")).agg(
        F.min_by(F.struct("id", "component", "sketch"), turn).alias("pivot")
    )
    met = placed.join(pivots, "band").where("component <> pivot.component")
    near = F.struct(_sketch_distance("sketch", "pivot.sketch").alias("distance"), F.col("pivot.id").alias("b"))
    return (
        met.groupBy(F.col("id").alias("a"))
        .agg(F.min(near).alias("near"))
        .where(F.col("near.distance") <= MAX_SKETCH_DISTANCE)
        .select("a", "near.b")
    )


def _compare_blocks(percent: int):
    """Similar enough pairs of two blocks of one band's members, which come as one table."""

    def run(members: pa.Table) -> pa.Table:
        first, second = members.filter(pc.field("side") != 2), members.filter(pc.field("side") != 1)
        parity = [_matrix(t["parity"]) for t in (first, second)]
        size, component, ids = ([t[c].to_numpy() for t in (first, second)] for c in ("size", "component", "id"))
        found = []
        for row in range(len(first)):
            most = (size[1] + size[0][row]) * (100 - percent)
            apart = (component[1] != component[0][row]) & (np.abs(size[1] - size[0][row]) * (100 + percent) <= most)
            left = np.flatnonzero(apart)
            differ = np.bitwise_count(parity[1][left] ^ parity[0][row]).sum(axis=1, dtype=np.int64)
            other = ids[1][left[differ * (100 + percent) <= most[left]]]
            found.append(np.stack([np.minimum(other, ids[0][row]), np.maximum(other, ids[0][row])]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})

    return run


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, PARITY_BITS // 64)


def _pairs_still_apart(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs of one band that are in different components and may be similar enough.

    The parity bitmaps of two sets differ in no more bits than the sets differ in shingles, so
    no linked pair is lost here, and hardly any other pair is left.  In small bands, the members
    outside the band's largest component meet all others; the members of crowded bands are dealt
    into blocks, and every two blocks meet in a task of their own.
    """
    shares = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = shares.groupBy("band").agg(
        F.when(F.sum("n") <= SMALL_BAND, 0).otherwise(F.ceil(F.sum("n") / BLOCK_MEMBERS)).cast("int").alias("blocks"),
        F.max_by("component", "n").alias("main"),
    )
    placed = placed.join(bands, "band").select("band", "blocks", "main", "id", "component", "parity", "size")

    small = placed.where("blocks = 0")
    columns = ("id", "component", "parity", "size")
    a = small.where("component <> main").select("band", "main", *(F.col(c).alias(f"a_{c}") for c in columns))
    b = small.select("band", *(F.col(c).alias(f"b_{c}") for c in columns))
    apart = (F.col("b_component") == F.col("main")) | (F.col("a_component") < F.col("b_component"))
    differ = _sketch_distance("a_parity", "b_parity", PARITY_BITS)
    close = differ * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)
    few = a.join(b, (a["band"] == b["band"]) & apart & close).select(
        F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")
    )

    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least(other, F.col("own")).alias("low"),
            F.greatest(other, F.col("own")).alias("high"),
            F.when(other == F.col("own"), 0).when(F.col("own") < other, 1).otherwise(2).alias("side"),
        ),
    )
    many = (
        placed.where("blocks > 0")
        .withColumn("own", own)
        .select("band", "id", "component", "parity", "size", F.inline(meetings))
        .groupBy("band", "low", "high")
        .applyInArrow(_compare_blocks(percent), "a bigint, b bigint")
    )
    return few.unionByName(many).distinct()


def near_duplicate_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of the documents.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest id that links reach, and ``kept`` marks
    the document of that id.  A null, empty or blank text has no shingles and no links.  Rows
    without a doc_id are kept with a null component.  Rows that repeat an id with the same
    words repeat their result; with other words they count as one document for the links.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = texts_of(documents)
    signed_docs = texts.mapInArrow(
        _signatures(shingle_words),
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, sketch array<bigint>",
    ).checkpoint()

    classes = (
        signed_docs.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("s"))
    )
    members = classes.select("id", F.xxhash64("set_a", "set_b").alias("name"), F.explode("s.bands").alias("band"))
    candidates = checkpointed(members.select("id", "band").join(_bands_to_compare(members), "band"))
    sketches = classes.select("id", F.col("s.sketch").alias("sketch"))
    active = candidates.select("id").distinct().join(sketches, "id").groupBy("id").agg(F.min("sketch").alias("sketch"))
    active = checkpointed(active)
    sets = checkpointed(
        texts.join(active.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(_shingle_lists(shingle_words), "id bigint, shingles array<bigint>, parity array<bigint>")
        .groupBy("id")
        .agg(F.min(F.struct("shingles", "parity")).alias("s"))
        .select("id", "s.*")
    )
    parities = sets.select("id", "parity", F.size("shingles").cast("bigint").alias("size"))

    labels = active.select("id", F.col("id").alias("component"))
    for step in range(PIVOT_ROUNDS):
        pairs = _pairs_with_pivots(_placed(candidates, labels, active), step)
        labels = connected_components(_linked(pairs, sets, percent), labels)
    pairs = _pairs_still_apart(_placed(candidates, labels, parities), percent)
    labels = connected_components(_linked(pairs, sets, percent), labels)

    by_set = (
        classes.select("set_a", "set_b", "id")
        .join(labels, "id", "left")
        .select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    )
    joined = signed_docs.select("doc_id", "n_shingles", "set_a", "set_b").join(by_set, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component the smallest id stays.

    Rows that repeat the id and text of a kept document stay once; another text under the same id
    stays too.  Rows without a doc_id cannot be told apart and all stay.
    """
    found = near_duplicate_components(documents, shingle_words, percent)
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    key, turn = documents["doc_id"].cast("bigint"), free_name(documents, "turn")
    order = Window.partitionBy("doc_id", "text").orderBy("doc_id")
    named = documents.where("doc_id is not null").join(dropped, key == dropped["dropped"], "left_anti")
    named = named.withColumn(turn, F.row_number().over(order)).where(F.col(turn) == 1).drop(turn)
    return named.unionByName(documents.where("doc_id is null"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share four fifths of their four-word shingles."""
    return near_duplicate_components(load(spark, folder, "documents"), shingle_words=4)
