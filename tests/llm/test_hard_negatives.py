"""Hard negatives against comparing every pair in plain Python, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from trustpanel.llm import hard_negatives
from trustpanel.llm.hard_negatives import labelled_vectors, mine_hard_negatives, products

SCHEMA = "vec_id long, embedding array<float>, label int, part string, block int"


def every_pair(rows, anchor, k=5, percent=80):
    """The same rule, pair by pair."""
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, v, label in sound:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, w, other in sound if b != a and len(w) == len(v))
        for score, p, _ in [s for s in scored if s[2] == label][:k]:
            window = [s for s in scored if s[2] != label and percent * -score <= 100 * -s[0] <= 100 * -score][:k]
            out |= {(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(window, 1)}
    return out


def mined(spark, rows, anchor):
    vectors = labelled_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "embedding", "label")
    return sorted(map(tuple, mine_hard_negatives(vectors, vectors.where(anchor)).collect()))


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 65), (130, 257, 64), (64, 3, 99), (0, 40, 40)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-1 << 24, 1 << 24, (n, shape[2])) for n in shape[:2])
    assert (products(a, b) == a @ b.T).all()


def test_equal_to_every_pair_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "STEP", 7)
    rng = random.Random(4)
    rows = [(i, [float(np.float32(rng.gauss(0.3, 0.4))) for _ in range(40)], rng.randrange(4) if i % 3 else 0, "x", 1) for i in range(400)]
    got = mined(spark, rows, "vec_id % 10 = 0")
    assert len(got) > 300 and len(set(got)) == len(got)
    assert set(got) == every_pair(rows, lambda i: i % 10 == 0)


def test_odd_rows_and_ties(spark):
    same = [0.5, 0.25]
    rows = [(0, same, 1), (100, same, 2), (1, same, 1), (2, same, 1), (3, same, 2), (4, same, 2), (5, same, 2), (6, same, 2), (7, same, 2),
            (8, same, None), (9, None, 1), (10, [], 1), (11, [None, 1.0], 2), (12, [float("nan"), 1.0], 2), (13, [float("inf"), 1.0], 1),
            (200, [1.0], 3), (14, [1.0, 1.0, 1.0], 1), (300, [-0.5, -0.25], 1), (400, [0.0, 0.0], 2)]
    rows = [(*r, "x", 1) for r in rows]
    got = mined(spark, rows, "vec_id % 100 = 0")
    assert set(got) == every_pair(rows, lambda i: i % 100 == 0)
    assert [r[3] for r in got if r[:2] == (0, 1)] == [3, 4, 5, 6, 7]


def test_repeated_anchors_count_once(spark):
    rows = [(0, [1.0], 1, "x", 1), (0, [1.0], 1, "x", 1), (1, [1.0], 1, "x", 1), (2, [1.0], 2, "x", 1)]
    assert mined(spark, rows, "vec_id = 0") == [(0, 1, 1, 2, 65536, 65536)]


def test_no_rows(spark):
    assert mined(spark, [], "true") == []
