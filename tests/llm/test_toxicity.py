"""Toxicity scores on texts made up for the test: accuracy on rows never learned from, and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import toxicity
from shoplens.llm.tables import held_out

DOCS = "doc_id bigint, text string, score int, label string"
# Invented words that stand for insults; the second list only insults as a pair.
MARKS, PAIR = ["grobnik", "fliegelump", "snarzel"], ("mild", "turnip")


def text(draw: random.Random, toxic: bool) -> str:
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 4))) for _ in range(draw.randint(20, 60))]
    words += [PAIR[0]] * draw.randint(0, 1) + ["x"] + [PAIR[1]] * draw.randint(0, 1)
    if toxic:
        at = draw.randrange(len(words))
        words[at:at] = [draw.choice(MARKS).title()] if draw.random() < 0.7 else list(PAIR)
    return " ".join(words)


@pytest.fixture(scope="module")
def scored(spark):
    draw = random.Random(11)
    toxic = [draw.random() < 0.2 for _ in range(1500)]
    rows = [(i, text(draw, t), 5, "kept") for i, t in enumerate(toxic)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id bigint, label int")
    odd = spark.createDataFrame([(0, 1), (1, 7), (None, 1), (2, None), (99_999, 1)], "doc_id bigint, label int")
    sample = toxicity.labelled_sample(docs, labels.unionByName(odd).where(~held_out(5, 0)))
    return toxic, toxicity.fit_toxicity_model(sample), docs


def test_held_out_texts_are_told_apart(scored):
    toxic, model, docs = scored
    rows = toxicity.score_toxicity(docs, model).where(held_out(5, 0)).select("doc_id", "score_").collect()
    wrong = [r.doc_id for r in rows if (r.score_ >= 0.5) != toxic[r.doc_id]]
    assert len(rows) > 200 and len(wrong) <= 0.03 * len(rows)


def test_most_weights_are_zero(scored):
    _, model, _ = scored
    assert 3 <= len(model.slots) < 200
    known = [slots for _, slots in toxicity.distinct_features(pa.array([" ".join(MARKS)]))][0]
    assert len(set(known.tolist()) & set(model.slots.tolist())) >= 3


def test_odd_texts_and_columns(spark, scored):
    _, model, _ = scored
    long = "abc def " * 200_000
    rows = [(1, None, 1, "a"), (2, "", None, None), (None, " \n ", 1, "b"), (3, long + MARKS[0], 1, "c"), (3, long, 1, "c")]
    out = toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), model)
    assert out.columns == ["doc_id", "text", "score", "label", "score_"]
    found = [r.score_ for r in out.collect()]
    assert found[0] == found[1] == found[2] < 0.5
    assert found[3] > found[4]
    assert toxicity.score_toxicity(spark.createDataFrame([], DOCS), model).collect() == []


def test_without_both_labels_nothing_is_learned(spark):
    docs = spark.createDataFrame([(1, "some text", 1, "a")], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, label int")
    for given in (labels, labels.limit(0)):
        model = toxicity.fit_toxicity_model(toxicity.labelled_sample(docs, given))
        assert model is None
        assert [r.score_ for r in toxicity.score_toxicity(docs, model).collect()] == [0.5]


def test_sample_is_bounded_and_repeatable(spark, scored):
    _, _, docs = scored
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    first, second = ({r.doc_id for r in toxicity.labelled_sample(docs, labels, 100).collect()} for _ in range(2))
    assert first == second and len(first) == 100
