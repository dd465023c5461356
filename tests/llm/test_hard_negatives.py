"""Hard negatives against a brute-force search over vectors made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import hard_negatives
from shoplens.llm.hard_negatives import Bucket, mine_hard_negatives

ROWS = "vec_id bigint, embedding array<float>, label int, rank int"


def brute_force(rows, every, positives=5, negatives=10):
    usable = {
        (i, label, tuple(np.floor(np.array(vector, float) * 256).astype(int).tolist()))
        for i, vector, label, _ in rows
        if i is not None and label is not None and vector is not None
        and all(x is not None and np.isfinite(x) for x in vector)
    }

    def score(a, b):
        return sum(x * y for x, y in zip(a[2], b[2], strict=False))

    found = set()
    for anchor in (row for row in usable if row[0] % every == 0):
        order = sorted(usable, key=lambda row: (-score(anchor, row), row[0]))
        for positive in [r for r in order if r[1] == anchor[1] and r[0] != anchor[0]][:positives]:
            best = score(anchor, positive)
            near = [r for r in order if r[1] != anchor[1] and 30 * best <= 100 * score(anchor, r) <= 90 * best]
            for rank, negative in enumerate(near[:negatives], 1):
                found.add((anchor[0], positive[0], rank, negative[0], best, score(anchor, negative)))
    return found


def vectors(count: int, dims: int, spread: float, seed: int = 3):
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(dims)] for _ in range(4)]
    for i in range(count):
        size = draw.choice([0.2, 1.0, 1.05, 6.0])
        yield i, [size * (x + draw.gauss(0, spread)) for x in centres[draw.randrange(4)]], draw.randrange(3), i


def odd_rows():
    rows = [(i, [float(np.float32(x)) for x in v], label, rank) for i, v, label, rank in vectors(300, 6, 0.1)]
    return [
        *rows,
        *rows[:40],  # repeated rows
        *((1000 + i, rows[7][1], i % 3, None) for i in range(60)),  # ties
        (5000, None, 1, 1), (5010, [0.5] * 6, None, 1), (None, [0.5] * 6, 1, 1),
        (5020, [0.5, None, 0.5], 1, 1), (5030, [float("nan")] * 6, 1, 1), (5040, [float("inf")] * 6, 1, 1),
        (5050, [], 1, 1), (5060, [0.5, 0.25], 2, 1), (5070, [0.0] * 6, 1, 1),
    ]


@pytest.mark.parametrize("bucket_rows", [hard_negatives.BUCKET_ROWS, 16])
def test_search_matches_brute_force(spark, bucket_rows):
    rows = odd_rows()
    frame = spark.createDataFrame(rows, ROWS)
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, anchor_block=20, bucket_rows=bucket_rows)
    found_rows = [tuple(r) for r in found.collect()]
    assert len(found_rows) == len(set(found_rows))
    assert set(found_rows) == brute_force(rows, 10)


def test_nothing_to_search(spark):
    frame = spark.createDataFrame([], ROWS)
    assert mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect() == []
    frame = spark.createDataFrame([(1, [1.0], 1, 1)], ROWS)
    assert mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect() == []


def test_ranges_leave_out_rows_but_never_a_good_one():
    rows = list(vectors(500, 8, 0.05, seed=9))
    matrix = np.floor(np.array([v for _, v, _, _ in rows]) * 256)
    bucket = Bucket.of(np.arange(500), np.zeros(500, np.int64), matrix)
    left_out = 0
    for anchor in range(0, 500, 25):
        cosines = bucket.units @ bucket.units[anchor]
        kept = bucket.feasible_rows(bucket.units[anchor], 0.95)
        assert set(np.flatnonzero(cosines >= 0.95)) <= set(kept.tolist())
        left_out += 500 - len(kept)
    assert left_out > 2000


def test_scores_of_huge_vectors_are_exact():
    big = np.array([[2.0**40, 3.0], [2.0**40, -5.0], [2.0**20, 1.0]])
    bucket = Bucket.of(np.arange(3), np.zeros(3, np.int64), big)
    units, lengths = hard_negatives._unit(big)
    scores = bucket.scores(big[2:], units[2:], lengths[2:], np.array([0]))
    assert scores.tolist() == [[2**60 + 3, 2**60 - 5, 2**40 + 1]]
    assert bucket.scores(big[:1], units[:1], lengths[:1], np.array([0])).max() == np.iinfo(np.int64).max
