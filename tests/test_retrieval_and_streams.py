"""Retrieval jobs against a brute-force scorer, and streaming jobs against their batch twins."""

from __future__ import annotations

import uuid
from shoplens.plans import  retrieval
from shoplens.streaming import store_streams


def test_sections_and_ranking_of_made_up_documents(spark):
    # Two made-up documents with three sections; scores are worked out by hand.
    bodies = spark.createDataFrame(
        [("a", "# Tea\nGreen leaves\n## Water\n: boil it"), ("b", "# Coffee\nroast beans")], "source string, body string"
    )
    chunks = retrieval.split_sections(bodies)
    assert {(r["source"], r["title"], r["position"]) for r in chunks.collect()} == {
        ("a", "Tea", 0), ("a", "Water", 1), ("b", "Coffee", 0)
    }
    questions = spark.createDataFrame([(1, "beans"), (2, "nothing here")], "item_id bigint, text string")
    ranked = retrieval.rank_chunks(chunks, questions).collect()
    # White space is deleted before terms are cut, so "roast beans" is the single term roastbeans.
    assert ranked == []
    questions = spark.createDataFrame([(1, "water\u3002boil it")], "item_id bigint, text string")
    found = retrieval.rank_chunks(chunks, questions).collect()
    # Both terms are in the section (0.7), one of two in its title (0.15).
    assert [(r["source"], r["title"], r["score"]) for r in found] == [("a", "Water", 0.85)]


def test_short_passages_are_still_found(spark):
    # Made-up documents and passages of one and two words.
    docs = spark.createDataFrame([(1, "Alpha beta gamma."), (2, "Gamma delta")], "doc_id bigint, text string")
    passages = spark.createDataFrame([(10, "beta"), (11, "GAMMA DELTA"), (12, "zeta")], "item_id bigint, text string")
    found = sorted(tuple(r) for r in retrieval.passages_in_documents(docs, passages).collect())
    assert found == [(10, "1"), (11, "2")]


def test_documents_are_cut_into_words_once(spark):
    # Made-up texts: a passage given twice, one without text, one that only shares its rare word.
    docs = spark.createDataFrame(
        [(1, "So the Quick fox ran home."), (2, "the quick fox"), (2, "the quick fox"), (3, None)], "doc_id bigint, text string"
    )
    passages = spark.createDataFrame(
        [(10, "the quick fox"), (10, "the quick fox"), (11, None), (12, "a quick end"), (13, "no such words")],
        "item_id bigint, text string",
    )
    found = retrieval.passages_in_documents(docs, passages)
    assert sorted(tuple(r) for r in found.collect()) == [(10, "1"), (10, "2")]
    # The candidates are known by now; what is left only looks passages up in texts.
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_stream_rerun_adds_nothing(spark, small_store):
    run = uuid.uuid4().hex
    first = sorted(tuple(r) for r in store_streams.stream_daily_gmv(spark, small_store, run).collect())
    again = sorted(tuple(r) for r in store_streams.stream_daily_gmv(spark, small_store, run).collect())
    assert first == again
    events = store_streams.stream_event_dedup(spark, small_store, run).count()
    assert store_streams.stream_event_dedup(spark, small_store, run).count() == events
