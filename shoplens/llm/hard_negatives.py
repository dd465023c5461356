"""Hard negatives for contrastive training: rows of another label that score close to a positive.

For every anchor the best rows of its own label are its positives.  For every positive, the best rows
of other labels whose score lies in a band below the positive's score are its hard negatives.  Scores
are integer inner products of the scaled and floored vectors, so ties are exact and the result does not
depend on how the work is split.

Spark sorts the rows by length and cuts them into buckets of similar length.  A bucket holds its
vectors and, for every coordinate, its rows sorted by their (normalised) value there.  A row that scores
at least ``s`` with an anchor keeps within a certain angle of it, which leaves a range of feasible values
in every coordinate.  The ranges of the anchor's focus coordinates, its largest ones, are read off the
sorted lists and intersected; only the rows left are scored.  ``s`` is the worst score that still
counts, and rises while a task reads its buckets.  Where the ranges exclude nothing, as for vectors that
point in all directions alike, every row of the bucket is scored.

Anchors are searched in blocks of about ``ANCHOR_BLOCK``, each against all buckets.  Only a block and
its positives pass through Spark's driver, which bounds its memory at any size of the table.

Odd input: rows with a null label, a null vector or a component that is null or not finite take no part.
Rows equal in id, label and vector count once; an id with several vectors stands for several rows, none
of which is a positive of the others.  Missing components of shorter vectors count as 0.  Scores beyond
64 bits count as the nearest 64-bit integer.  An empty table, or one without anchors, gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import work_path

ANCHOR_BLOCK = 1 << 14
BUCKET_ROWS = 1 << 12
BUCKET_VALUES = 1 << 20
#: Rows of a bucket are at least this share of its longest row.
SIMILAR_LENGTH = 0.9
FOCUS = 3
#: Anchors scored at once.
SLICE = 256
#: Below this product of lengths, sums of whole doubles are exact.
EXACT = float(1 << 52)
NOTHING = np.iinfo(np.int64).min

BUCKETS = "dims int, ids binary, labels binary, vectors binary, sorted_rows binary"
FOUND = "anchor int, band int, score bigint, vec_id bigint"
NEGATIVES = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
)


def whole_vectors(column: pa.Array, scale: float) -> np.ndarray:
    """The vectors as rows of whole doubles: every component scaled and rounded down."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(column.value_lengths()).astype(np.int64)
    values = np.floor(np.asarray(column.flatten()).astype(np.float64) * scale)
    out = np.zeros((len(column), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt(np.square(vectors).sum(axis=1))
    return vectors / np.where(lengths > 0, lengths, 1.0)[:, None], lengths


@dataclass
class Bucket:
    """Rows of similar length, by ascending id, and their order in every coordinate."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    sorted_rows: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Bucket:
        order = np.argsort(ids, kind="stable")
        vectors = vectors[order]
        return cls(ids[order], labels[order], vectors, np.argsort(_unit(vectors)[0], axis=0).T.astype(np.uint16))

    def __post_init__(self) -> None:
        self.units, lengths = _unit(self.vectors)
        self.longest = lengths.max(initial=0.0)

    def packed(self) -> pa.RecordBatch:
        small = self.vectors.astype(np.float32)
        vectors = small if np.array_equal(small, self.vectors) else self.vectors
        arrays = (self.ids, self.labels, vectors, self.sorted_rows)
        columns = [pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in arrays]
        names = ["dims", "ids", "labels", "vectors", "sorted_rows"]
        return pa.record_batch([pa.array([self.vectors.shape[1]], pa.int32()), *columns], names=names)

    @classmethod
    def unpacked(cls, dims: int, ids: bytes, labels: bytes, vectors: bytes, sorted_rows: bytes) -> Bucket:
        ids = np.frombuffer(ids, np.int64)
        kind = np.float32 if len(vectors) == 4 * dims * len(ids) else np.float64
        matrix = np.frombuffer(vectors, kind).astype(np.float64).reshape(len(ids), dims)
        order = np.frombuffer(sorted_rows, np.uint16).reshape(dims, len(ids))
        return cls(ids, np.frombuffer(labels, np.int64), matrix, order)

    def feasible_rows(self, unit: np.ndarray, cosine: float) -> np.ndarray | None:
        """Rows that may reach the cosine with the unit vector; None if its ranges exclude none."""
        reach, rows = np.arccos(cosine), None
        dims = min(len(unit), len(self.sorted_rows))
        for focus in np.argsort(-np.abs(unit[:dims]))[:FOCUS]:
            away = np.arccos(np.clip(unit[focus], -1.0, 1.0))
            order = self.sorted_rows[focus]
            bounds = np.cos([min(np.pi, away + reach), max(0.0, away - reach)]) + [-1e-9, 1e-9]
            first, last = np.searchsorted(self.units[:, focus], bounds, sorter=order)
            if last - first < len(order):
                inside = order[first:last]
                rows = inside if rows is None else np.intersect1d(rows, inside, assume_unique=True)
        return rows

    def scores(self, vectors: np.ndarray, units: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Scores of every vector with every row; ``NOTHING`` for rows that can't reach ``least``."""
        out = np.full((len(vectors), len(self.ids)), NOTHING)
        reachable = lengths * self.longest
        everything = []
        for i, (low, most) in enumerate(zip(least.tolist(), reachable.tolist(), strict=True)):
            if low > 0 and low > most * (1 + 1e-9):
                continue
            rows = self.feasible_rows(units[i], min(1.0, low / most)) if low > 0 else None
            if rows is None:
                everything.append(i)
            elif len(rows):
                out[i, rows] = _products(vectors[i : i + 1], self.vectors[rows], most)[0]
        if everything:
            out[everything] = _products(vectors[everything], self.vectors, reachable.max())
        return out


def _products(left: np.ndarray, right: np.ndarray, most: float) -> np.ndarray:
    dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :dims], right[:, :dims]
    if most < EXACT:
        return (left @ right.T).astype(np.int64)
    exact = [[sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for y in right] for x in left]
    return np.array([[min(max(v, NOTHING + 1), np.iinfo(np.int64).max) for v in row] for row in exact], np.int64)


def _joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors end to end, without repeated rows (which are neighbours, as rows come sorted)."""
    dims = max(v.shape[1] for _, _, v in parts)
    vectors = np.concatenate([np.pad(v, ((0, 0), (0, dims - v.shape[1]))) for _, _, v in parts])
    ids, labels = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
    return ids[new], labels[new], vectors[new]


def _first_bucket(vectors: np.ndarray, bucket_rows: int) -> int:
    """How many of the vectors, which come by falling length, make the first bucket."""
    most = min(bucket_rows, max(1, BUCKET_VALUES // max(1, vectors.shape[1])))
    lengths = np.sqrt(np.square(vectors[:most]).sum(axis=1))
    short = np.flatnonzero(lengths < SIMILAR_LENGTH * lengths[0])
    return int(short[0]) if len(short) else most


def cut_buckets(batches: Iterator[pa.RecordBatch], scale: float, bucket_rows: int) -> Iterator[pa.RecordBatch]:
    """Buckets of a task's (vec_id, label, embedding) rows, which come by falling length."""
    held = []
    for batch in batches:
        for at in range(0, len(batch), bucket_rows):
            piece = batch.slice(at, bucket_rows)
            ids, labels = (np.asarray(piece.column(i)).astype(np.int64) for i in (0, 1))
            ids, labels, vectors = _joined([*held, (ids, labels, whole_vectors(piece.column(2), scale))])
            while (rows := _first_bucket(vectors, bucket_rows)) < len(ids):
                yield Bucket.of(ids[:rows], labels[:rows], vectors[:rows]).packed()
                ids, labels, vectors = ids[rows:], labels[rows:], vectors[rows:]
            held = [(ids, labels, vectors)]
    for part in held:
        yield Bucket.of(*part).packed()


@dataclass
class Search:
    """Anchors, and for each the bands of scores in which its best ``count`` rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: int
    same_label: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of a task's buckets for every anchor and band."""
        units, lengths = _unit(self.vectors)
        shape = (*self.low.shape, self.count)
        best = np.full(shape, NOTHING)
        best_ids = np.zeros(shape, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                bucket = Bucket.unpacked(**row)
                for first in range(0, len(self.ids), SLICE):
                    part = slice(first, first + SLICE)
                    least = np.maximum(self.low[part], best[part].min(axis=2))
                    scores = bucket.scores(self.vectors[part], units[part], lengths[part], least.min(axis=1))
                    alike = self.labels[part, None] == bucket.labels
                    allowed = alike & (self.ids[part, None] != bucket.ids) if self.same_label else ~alike
                    scores[~allowed] = NOTHING
                    for band in range(self.low.shape[1]):
                        self._merge(scores, bucket.ids, least[:, band], self.high[part, band],
                                    best[part, band], best_ids[part, band])
        anchor, band, place = np.nonzero(best != NOTHING)
        yield pa.record_batch(
            [pa.array(anchor.astype(np.int32)), pa.array(band.astype(np.int32)),
             pa.array(best[anchor, band, place]), pa.array(best_ids[anchor, band, place])],
            names=["anchor", "band", "score", "vec_id"],
        )

    def _merge(self, scores, ids, least, high, best, best_ids) -> None:
        """Put the bucket's best scores within the band among those kept, in place."""
        inside = (scores >= least[:, None]) & (scores <= high[:, None]) & (scores != NOTHING)
        for i in np.flatnonzero(inside.any(axis=1)):
            rows = np.flatnonzero(inside[i])
            values = scores[i, rows]
            if len(rows) > self.count:
                # Ties at the cut go to the smaller ids, which come first.
                cut = np.partition(values, len(rows) - self.count)[len(rows) - self.count]
                above = values > cut
                kept = above | ((values == cut) & (np.cumsum(values == cut) <= self.count - above.sum()))
                rows, values = rows[kept], values[kept]
            values, names = np.concatenate([best[i], values]), np.concatenate([best_ids[i], ids[rows]])
            order = np.lexsort((names, -values, values == NOTHING))
            best[i], best_ids[i] = values[order[: self.count]], names[order[: self.count]]


def _best(index: DataFrame, search: Search) -> DataFrame:
    """Search all buckets; the best rows of every anchor and band, with their rank from 1."""
    sent = index.sparkSession.sparkContext.broadcast(search)
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "vec_id")
    found = index.mapInArrow(lambda batches: sent.value.run(batches), FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.count)


def build_index(rows: DataFrame, scale: float, bucket_rows: int, path: str) -> DataFrame:
    """Write (vec_id, label, embedding) rows as buckets of similar length, the longest first."""
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    by_length = rows.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id")
    ordered = by_length.sortWithinPartitions(F.desc("length"), "vec_id", "label", "embedding")
    ordered.select("vec_id", "label", "embedding").mapInArrow(
        lambda batches: cut_buckets(batches, scale, bucket_rows), BUCKETS
    ).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: float = 256.0,
    anchor_block: int = ANCHOR_BLOCK,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Hard negatives of (vec_id, label, embedding) rows for each anchor and each of its positives.

    A negative's score is from ``low_percent`` to ``high_percent`` per cent of the positive's.  Anchors
    are the rows for which ``is_anchor`` holds; it may use the three columns.
    """
    spark = embeddings.sparkSession
    folder = work_path(spark, "hard-negatives", uuid.uuid4().hex)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), "embedding"
    ).where("vec_id is not null and label is not null and embedding is not null").where(finite)
    anchors = usable.where(is_anchor)
    blocks = -(-anchors.count() // anchor_block)
    if not blocks:
        return spark.createDataFrame([], NEGATIVES)
    index = build_index(usable, scale, bucket_rows, f"{folder}/index")
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).distinct().toArrow()
        if len(block):
            vectors = whole_vectors(block["embedding"], scale)
            ids, labels = (block[name].to_numpy() for name in ("vec_id", "label"))
            _negatives(index, ids, labels, vectors, positives, negatives, low_percent, high_percent).write.mode(
                "append").parquet(f"{folder}/negatives")
    return spark.read.schema(NEGATIVES).parquet(f"{folder}/negatives")


def _negatives(index, ids, labels, vectors, positives, negatives, low_percent, high_percent) -> DataFrame:
    """Hard negatives of one block of anchors."""
    endless = np.iinfo(np.int64).max
    any_score = np.full((len(ids), 1), endless)
    near = Search(ids, labels, vectors, -any_score, any_score, positives, same_label=True)
    found = _best(index, near).toArrow()  # at most ``positives`` rows an anchor
    anchor, place = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
    # Without a positive the band is empty.
    low, high = np.full((len(ids), positives), endless), np.full((len(ids), positives), -endless)
    score = found["score"].to_pylist()
    low[anchor, place] = [-(-low_percent * s // 100) for s in score]
    high[anchor, place] = [high_percent * s // 100 for s in score]
    far = Search(ids, labels, vectors, low, high, negatives, same_label=False)
    pairs = index.sparkSession.createDataFrame(pa.table({
        "anchor": found["anchor"], "band": pa.array(place.astype(np.int32)), "anchor_id": pa.array(ids[anchor]),
        "positive_id": found["vec_id"], "positive_score": found["score"],
    }))
    return _best(index, far).join(pairs, ["anchor", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
