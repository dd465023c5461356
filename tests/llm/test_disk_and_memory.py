"""Operators leave no shuffle files behind, and their tasks hold little memory between jobs.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import decontamination, language_model, near_duplicates, quality_classifier, repeated_passages
from shoplens.llm import text_blocks


@pytest.fixture
def documents(spark):
    same = "a passage that several documents have in common, word for word and to the very last letter of it, "
    return spark.createDataFrame([(i, f"{i} opens " + same * 2 + f"and {i} ends") for i in range(20)], "doc_id long, text string")


@pytest.fixture
def new_shuffle_files(spark):
    """Waits until the shuffle files written since the test began are gone; returns those that stay."""
    folders = [str(f) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def files() -> set[str]:
        return {name for top in folders for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}

    before = files()

    def left() -> set[str]:
        end = time.time() + 10
        while files() - before and time.time() < end:
            time.sleep(0.2)
        return files() - before

    return left


def test_search_for_passages_removes_its_shuffles(documents, new_shuffle_files):
    found = repeated_passages.repeated_windows(documents)
    assert not new_shuffle_files()
    assert {r["doc_id"] for r in found.collect()} == set(range(20))


def test_search_for_near_copies_removes_its_shuffles(documents, new_shuffle_files):
    found = near_duplicates.near_duplicate_components(documents)
    assert not new_shuffle_files()
    assert found.count() == 20


def test_passages_are_cut_by_one_python_worker_a_task(documents):
    def steps(frame):
        return frame._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")

    assert steps(repeated_passages.without_repeated_passages(documents)) == steps(
        repeated_passages.remove_repeated_passages(documents)
    )


def test_long_texts_leave_no_long_tables():
    data = np.full(5 * text_blocks.BLOCK_BYTES, 97, np.uint8)
    block = text_blocks.TextBlock(0, data, np.array([0, len(data)]))
    first, second = block.byte_names(np.array([0, len(data) - 9]), np.array([9, len(data)]))
    assert first == second
    assert text_blocks._powers_for(9)[0].size <= 2 * text_blocks.BLOCK_BYTES


def test_chance_hits_are_not_sorted(monkeypatch):
    passage = "every word of this question stands in the text, though never one after the other"
    # Pieces of the passage in reverse order, far apart: many shared strings, but none in line.
    text = ("-" * 200).join(passage[i : i + 12] for i in range(0, len(passage), 12)[::-1])
    index = decontamination.PassageIndex.build([1], [passage])
    block = next(text_blocks.text_blocks(pa.array([text])))
    assert len(index.hits(block.data)[0])

    monkeypatch.setattr(np, "lexsort", lambda keys: pytest.fail("sorted hits that cannot match"))
    assert decontamination._matches(index, block) == []


def test_a_model_is_packed_without_a_copy():
    weights = np.zeros(10_000_000, np.float32)
    tracemalloc.start()
    packed = language_model._pack(weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < weights.nbytes / 2
    assert np.array_equal(language_model._unpack(packed), weights)


def test_quality_fit_holds_no_second_copy_of_its_texts():
    draw = np.random.Generator(np.random.PCG64(1))
    rows = [np.sort(draw.choice(20_000, 5_000, replace=False)).astype(np.int32) for _ in range(200)]
    ratios = draw.normal(size=20_000)
    tracemalloc.start()
    weights, _ = quality_classifier.fit_hinge(rows, np.arange(200) % 2, ratios)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.any()
    assert peak < sum(r.nbytes for r in rows) / 2


def test_members_of_bands_are_joined_once(spark):
    candidates = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 8)], "id long, band long")
    labels = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 3)], "id long, component long")
    placed = near_duplicates._placed(candidates, labels, candidates.select("id"))
    assert sorted(r["id"] for r in placed.collect()) == [1, 2]
    assert placed._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_a_model_passes_the_driver_in_pieces(spark):
    size = 1 << 18

    def task(batches):
        draw = np.random.Generator(np.random.PCG64(1))
        for i in range(language_model.CHUNKS if sum(b.num_rows for b in batches) else 0):
            yield language_model._chunk(i, draw.random(size, np.float32).tobytes(), 1)

    tracemalloc.start()
    pieces = language_model._summed(spark.range(1), task, np.float32, lambda chunk, total, seen: total)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pieces) == language_model.CHUNKS
    assert peak < len(pieces) * size * 4
    expected = np.random.Generator(np.random.PCG64(1)).random(size, np.float32)
    assert np.array_equal(language_model._unpack(pieces[0].value), expected)


def test_equal_rows_move_by_their_sum():
    weights, slope = np.zeros((5, 2), np.float32), np.arange(8, dtype=np.float32).reshape(4, 2)
    language_model._step(weights, np.array([3, 1, 3, 4]), slope)
    expected = np.zeros((5, 2))
    expected[1], expected[3], expected[4] = slope[1] / 5, (slope[0] + slope[2]) / 6, slope[3] / 5
    assert np.allclose(weights, -language_model.RATE * expected)


def test_rows_that_occur_once_move_without_sorting(monkeypatch):
    sorted_sizes = []
    argsort = np.argsort
    monkeypatch.setattr(np, "argsort", lambda values, *a, **k: sorted_sizes.append(len(values)) or argsort(values, *a, **k))
    weights, slope = np.zeros((9, 2), np.float32), np.ones((6, 2), np.float32)
    language_model._step(weights, np.array([8, 1, 3, 4, 1, 0]), slope)
    assert sum(sorted_sizes) <= 1
    moved = np.array([1, 2 * 5 / 6, 0, 1, 1, 0, 0, 0, 1]) / 5
    assert np.allclose(weights, -language_model.RATE * moved[:, None])


def test_all_features_of_a_choice_move_together():
    weights, slope = np.zeros((9, 2), np.float32), np.array([[1, 2], [3, 4]], np.float32)
    language_model._step(weights, np.array([[1, 1], [2, 3], [4, 2]]), slope)
    expected = np.zeros((9, 2))
    expected[1], expected[2] = (slope[0] + slope[1]) / 6, (slope[0] + slope[1]) / 5
    expected[3], expected[4] = slope[1] / 5, slope[0] / 5
    assert np.allclose(weights, -language_model.RATE * expected)


def test_chances_of_words_follow_the_softmax_of_each_choice():
    draw = np.random.Generator(np.random.PCG64(1))
    classes, branches = language_model.CLASSES, 3
    shares = [draw.random((n, width), np.float32) for n, width in ((1, classes), (classes, branches), (classes * branches, branches))]
    weights = [draw.normal(size=(50, width)).astype(np.float32) for width in (classes, branches)]
    tokens, features = language_model._context(draw.integers(0, 2**63, 40).astype(np.uint64), np.array([0, 15, 40]))
    is_seen = np.arange(len(tokens)) % 4 > 0
    expected = np.zeros(len(tokens))
    for level, (which, table, rows, share, branch) in enumerate(language_model.Model(shares, *weights).steps(tokens, features)):
        odds = share * np.exp(table[rows].sum(axis=0))
        chance = np.log(odds[np.arange(len(which)), branch] / odds.sum(axis=1))
        expected[which] += np.where(is_seen[which] | (level == 0), chance, 0)
    found = language_model._log_chances(language_model.Model(shares, *map(np.exp, weights)), tokens, features, is_seen)
    assert np.allclose(found, expected, atol=1e-4)
