"""Text quality scores from naive Bayes features and a linear support vector machine.

A text is the set of its four-byte strings, hashed to a fixed number of features, plus one
feature for how many different strings a text of its length has (repetitive texts have few).  Each
feature indicator is scaled by its log-count ratio: how much more often the feature occurs in texts
labelled 1 than in those labelled 0.  A linear model with hinge loss is then fitted on these
scaled vectors by dual coordinate descent.

The ratios come from at most ``LABELLED_ROWS`` labelled texts, counted by Spark, and the linear model from at
most ``max_rows`` of them, which bounds the memory of the fit; they are those with the
smallest hashes of their ids, so the choice is the same in every run.  The labels are chosen first and sent to the
tasks that read the texts, so texts are never moved to meet their labels.  Scoring is a map over
all texts with the model (one number per feature) sent to the tasks.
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
from shoplens.llm.text_blocks import text_blocks

STRINGS = 1 << 17
LENGTHS, SHARES = 24, 16
FEATURES = STRINGS + LENGTHS * SHARES
#: Weight of the variety feature beside the hundreds of string features of a text.
VARIETY_WEIGHT = 4.0
LABELLED_ROWS = 200_000
FIT_ROWS = 4_000
EPOCHS = 12
COST = 1.0


@dataclass
class QualityModel:
    """One weight per feature (ratio times linear weight), the ratios, and the bias."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float

    def margins(self, column: pa.Array) -> np.ndarray:
        """Signed distance of each text from the separating plane; an empty text has the bias."""
        out = np.full(len(column), self.bias)
        for row, found in features_of(column):
            if len(found):
                length = np.sqrt(np.square(self.ratios[found]).sum()) or 1.0
                out[row] += self.weights[found].sum() / length
        return out


def features_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct feature numbers of every text."""
    seen = np.zeros(STRINGS, bool)
    for block in text_blocks(column):
        padded = np.concatenate([block.data, np.zeros(4, np.uint8)])
        four = np.lib.stride_tricks.as_strided(padded, (len(block.data), 4), (1, 1)).copy().view(np.uint32).ravel()
        hashed = (four * np.uint32(2654435761)) >> np.uint32(32 - (STRINGS.bit_length() - 1))
        bounds = block.offsets.tolist()
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            seen[hashed[a : max(b - 3, a)]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            if b - a > 3:
                share = min(SHARES - 1, SHARES * len(found) // (b - a - 3))
                variety = STRINGS + min(LENGTHS - 1, (b - a - 3).bit_length()) * SHARES + share
                found = np.append(found, variety)
            yield block.first + i, found


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label that hold each feature, summed over the task."""
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for row, found in features_of(batch.column(0)):
            counts[labels[row], found] += 1
    used = np.flatnonzero(counts.sum(axis=0))
    yield pa.record_batch(
        [pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["feature", "bad", "good"]
    )


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model, by dual coordinate descent.

    Each text's scaled vector is made when it is needed, so only the feature numbers are in memory.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = np.zeros(len(rows))
    lengths = np.array([np.sqrt(np.square(ratios[found]).sum()) or 1.0 for found in rows])
    squares = np.array([(v := ratios[found] / n) @ v for found, n in zip(rows, lengths, strict=True)]) + 1.0
    order = np.random.Generator(np.random.PCG64(5))
    # Each class gets the same total cost, so the rarer one is not drowned.
    costs = np.where(labels > 0, len(labels) / max(1, 2 * labels.sum()), len(labels) / max(1, 2 * (1 - labels).sum()))
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            found, vector = rows[i], ratios[rows[i]] / lengths[i]
            slope = signs[i] * (weights[found] @ vector + bias) - 1.0
            dual = min(max(duals[i] - slope / squares[i], 0.0), COST * costs[i])
            step = (dual - duals[i]) * signs[i]
            if step:
                weights[found] += step * vector
                bias += step
                duals[i] = dual
    return weights, bias


def fit_quality_model(labelled: DataFrame, max_rows: int = FIT_ROWS) -> QualityModel | None:
    """Fit on (doc_id, text, label 0/1); None unless both labels occur."""
    usable = labelled.where("label in (0, 1)").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    counts = (
        usable.select("text", "label")
        .mapInArrow(_count_features, "feature bigint, bad bigint, good bigint")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()  # at most one row per feature
    )
    good, bad = np.ones(FEATURES), np.ones(FEATURES)
    good[counts["feature"].to_numpy()] += counts["good"].to_numpy()
    bad[counts["feature"].to_numpy()] += counts["bad"].to_numpy()
    first = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = usable.join(F.broadcast(first), "doc_id", "left_semi")  # at most max_rows ids
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "label", F.xxhash64("text")).limit(max_rows)
    rows = sample.select("text", "label").toArrow()
    labels = rows["label"].to_numpy()
    if not 0 < labels.sum() < len(labels):
        return None
    ratios = np.log((good / good.sum()) / (bad / bad.sum()))
    ratios[(good == 1) & (bad == 1)] = 0.0
    ratios[STRINGS:] *= VARIETY_WEIGHT
    found = [found.astype(np.int32) for _, found in features_of(rows["text"].combine_chunks())]
    weights, bias = fit_hinge(found, labels, ratios)
    return QualityModel((weights * ratios).astype(np.float32), ratios.astype(np.float32), float(bias))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents with a ``score`` from 0 to 1 after their columns; higher is better.

    Null texts count as empty.  Without a model every score is 0.5.
    """
    schema = T.StructType([*documents.schema.fields, T.StructField(free_name(documents, "score"), T.DoubleType())])
    if model is None:
        return documents.withColumn(schema.names[-1], F.lit(0.5))
    sent = documents.sparkSession.sparkContext.broadcast(model)
    text_at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = sent.value.margins(batch.column(text_at))
            scores = 1.0 / (1.0 + np.exp(-3.0 * np.clip(margins, -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return documents.mapInArrow(run, schema)


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, label) of the documents outside the held-out fold that have one label.

    A document whose label rows contradict each other is left out.
    """
    marks = (
        labels.where("quality is not null")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
        .where("label = other")
        .select("doc_id", "label")
        .where(~held_out(3, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )
    return texts_of(documents).where(~held_out(3, 1)).join(F.broadcast(marks), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document; a third of them is never learned from."""
    documents = load(spark, folder, "documents")
    model = fit_quality_model(labelled_texts(documents, load(spark, folder, "labels")))
    return score_quality(texts_of(documents), model).select(
        "doc_id",
        held_out(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
