"""Toxicity scores from hashed word features and a sparse logistic regression.

A text is the set of its words, its pairs of neighbouring words and its pairs with one word between
(skip-grams), each hashed to one of ``SLOTS`` numbers; A-Z count as a-z.  The beginnings of longer words count
too, as they stand for all inflected forms and compounds of a word.  The regression is fitted by
FTRL-proximal: every coordinate has a learning rate of its own, which falls with the gradients it has
seen, and an L1 penalty that keeps the weight of most features at exactly 0.  What is left is a small table of
weights, which every scoring task gets.

Fitting works in rounds.  In each, a fixed number of tasks start from the common state and learn from
their share of the rows; Spark averages what they changed.  The tasks' number and shares don't depend on the
cluster, so the same rows give the same model.  It learns from at most ``max_rows`` labelled texts,
those with the smallest hashes of their ids, and from features that ``MIN_TEXTS`` of them hold.  These bounds
(and ``MOST_FEATURES``) keep the model small enough to send; scoring reads every text whole.

Odd input: a null text counts as empty; an empty text gets the score of the bias alone.  Labels other than 0
and 1 are ignored, as are documents whose label rows contradict each other.  If the labels don't hold both
values there is nothing to learn, and every score is 0.5.  Other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.tables import free_name, held_out, load, texts_of
from shoplens.llm.text_blocks import mix, text_blocks

SLOT_BITS = 26
SLOTS = 1 << SLOT_BITS
FIT_ROWS = 40_000
MIN_TEXTS = 8
MOST_FEATURES = 1 << 19
SHARES, ROUNDS = 8, 6
#: FTRL-proximal: learning rate, its offset, and the L1 and L2 penalties.
RATE, OFFSET, L1, L2 = 0.5, 1.0, 5.0, 0.1
#: Lengths, in bytes, of the word beginnings that count as features.
STEM_BYTES = (6, 8)


def features_of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the row and slot of every feature, for blocks of whole texts."""
    for block in text_blocks(column):
        starts, ends, first = block.words()
        names = block.word_names(starts, ends)
        rows = np.repeat(np.arange(len(block)), np.diff(first))
        found_rows, found = [rows], [mix(names)]
        for gap in (1, 2):
            together = rows[gap:] == rows[:-gap]
            pairs = names[:-gap] * np.uint64(2 * gap + 1) + mix(names[gap:])
            found_rows.append(rows[gap:][together])
            found.append(mix(pairs[together]))
        for length in STEM_BYTES:
            longer = ends - starts > length
            stems = block.word_names(starts[longer], starts[longer] + length)
            found_rows.append(rows[longer])
            found.append(mix(stems + np.uint64(length)))
        slots = (np.concatenate(found) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        yield block.first, len(block), np.concatenate(found_rows), slots


def distinct_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct slots of every text."""
    for first, count, rows, slots in features_of(column):
        keys = np.unique(rows << SLOT_BITS | slots)
        bounds = np.searchsorted(keys, np.arange(count + 1) << SLOT_BITS)
        for i in range(count):
            yield first + i, keys[bounds[i] : bounds[i + 1]] & (SLOTS - 1)


@dataclass
class ToxicityModel:
    """The features with a weight, by ascending slot, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        sums = np.full(len(column), self.bias)
        for first, count, rows, slots in features_of(column) if len(self.slots) else ():
            place = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
            known = self.slots[place] == slots
            once = np.unique(rows[known] * len(self.slots) + place[known])
            row, place = np.divmod(once, len(self.slots))
            sums[first : first + count] += np.bincount(row, self.weights[place], minlength=count)
        return 1.0 / (1.0 + np.exp(-np.clip(sums, -30, 30)))


@dataclass
class Ftrl:
    """State of the regression; coordinate 0 is the bias, which has no penalty."""

    z: np.ndarray
    n: np.ndarray

    @classmethod
    def new(cls, features: int) -> Ftrl:
        return cls(np.zeros(features + 1), np.zeros(features + 1))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        penalty = np.full(len(z), L1)
        penalty[np.arange(len(self.z))[at] == 0] = 0.0
        kept = np.sign(z) * np.maximum(np.abs(z) - penalty, 0.0)
        return -kept / ((OFFSET + np.sqrt(self.n[at])) / RATE + L2)

    def learn(self, at: np.ndarray, label: int, cost: float) -> None:
        """One step on a text with the features ``at`` (the bias included)."""
        weights = self.weights(at)
        gradient = cost * (1.0 / (1.0 + np.exp(-np.clip(weights.sum(), -30, 30))) - label)
        seen = self.n[at]
        self.z[at] += gradient - (np.sqrt(seen + gradient**2) - np.sqrt(seen)) / RATE * weights
        self.n[at] = seen + gradient**2


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each batch with the number of its texts that hold them."""
    for batch in batches:
        found = [slots for _, slots in distinct_features(batch.column(0))]
        slots, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
        yield pa.record_batch([pa.array(slots), pa.array(counts)], names=["slot", "texts"])


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` documents, from (doc_id, label) rows.

    The labels are chosen first and sent to the tasks that read the texts, so no text is moved.
    """
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return texts_of(documents).join(F.broadcast(chosen), "doc_id")  # at most max_rows pairs of numbers


def fit_toxicity_model(sample: DataFrame) -> ToxicityModel | None:
    """Fit on (doc_id, text, label 0/1); None unless both labels occur."""
    spark = sample.sparkSession
    totals = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return None
    counted = sample.select("text").mapInArrow(_count_texts, "slot bigint, texts bigint")
    frequent = counted.groupBy("slot").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
    slots = np.sort(frequent.orderBy(F.desc("texts"), "slot").limit(MOST_FEATURES).toArrow()["slot"].to_numpy())
    known = spark.sparkContext.broadcast(slots)
    # Both labels weigh the same in all, so the rarer one is not drowned.
    costs = {label: sum(totals.values()) / (2.0 * count) for label, count in totals.items()}

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, slots in distinct_features(batch.column(2)):
                place = np.minimum(np.searchsorted(known.value, slots), max(0, len(known.value) - 1))
                held = place[known.value[place] == slots] if len(known.value) else place[:0]
                found.append(np.concatenate([[0], held + 1]).astype(np.int32).tobytes())
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                  names=["doc_id", "label", "features"])

    rows = sample.select("doc_id", "label", "text").mapInArrow(select, "doc_id bigint, label int, features binary")
    # Each share lies in one partition, so the rounds read it without moving it again.
    rows = rows.withColumn("share", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SHARES)).cast("int"))
    rows = rows.repartition(SHARES, "share").sortWithinPartitions("share", F.xxhash64("doc_id"), "doc_id").checkpoint()
    state = Ftrl.new(len(slots))
    for _ in range(ROUNDS):
        state = _learn_round(rows, state, costs)
    weights = state.weights(slice(None))
    used = np.flatnonzero(weights[1:])
    return ToxicityModel(slots[used], weights[1:][used].astype(np.float32), float(weights[0]))


def _learn_round(rows: DataFrame, state: Ftrl, costs: dict[int, float]) -> Ftrl:
    """Let every share learn from the common state, and average what they changed."""
    sent = rows.sparkSession.sparkContext.broadcast(state)

    def changed(own: Ftrl) -> pa.RecordBatch:
        at = np.flatnonzero(own.n != sent.value.n)
        return pa.record_batch(
            [pa.array(at), pa.array((own.z - sent.value.z)[at]), pa.array((own.n - sent.value.n)[at])],
            names=["feature", "z", "n"],
        )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, own = None, None
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("share", "label", "features"))
            for row_share, label, features in zip(*columns, strict=True):
                if row_share != share:
                    if own:
                        yield changed(own)
                    share, own = row_share, Ftrl(sent.value.z.copy(), sent.value.n.copy())
                own.learn(np.frombuffer(features, np.int32), label, costs[label])
        if own:
            yield changed(own)

    changes = rows.mapInArrow(learn, "feature bigint, z double, n double")
    changes = changes.groupBy("feature").agg(F.sum("z").alias("z"), F.sum("n").alias("n")).toArrow()
    at = changes["feature"].to_numpy()  # at most one row per feature
    state = Ftrl(state.z.copy(), state.n.copy())
    state.z[at] += changes["z"].to_numpy() / SHARES
    state.n[at] += changes["n"].to_numpy() / SHARES
    return state


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The documents with a ``score`` from 0 to 1 after their columns; higher is more toxic."""
    schema = T.StructType([*documents.schema.fields, T.StructField(free_name(documents, "score"), T.DoubleType())])
    if model is None:
        return documents.withColumn(schema.names[-1], F.lit(0.5))
    sent = documents.sparkSession.sparkContext.broadcast(model)
    text_at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.scores(batch.column(text_at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return documents.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document; a fifth of them is never learned from."""
    documents = load(spark, folder, "documents")
    labels = load(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out(5, 0))
    model = fit_toxicity_model(labelled_sample(documents, labels))
    return score_toxicity(texts_of(documents), model).select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
