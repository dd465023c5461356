"""Crowded bands are compared in tasks of their own, with the same links as small ones."""

from __future__ import annotations

from shoplens.llm import near_duplicates


def test_crowded_bands_yield_the_same_components(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    # Made-up texts: each differs from the next in its last words, so links form a chain; two stand alone.
    texts = [" ".join(words[: 60 - 3 * i]) for i in range(8)] + ["quite another text with seven words", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "PIVOT_ROUNDS", 0)  # leave all pairs to the last comparison
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 2)

    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_components(documents, 4).collect()}

    assert found == {**dict.fromkeys(range(8), 0), 8: 8, 9: 9}
