"""Searches over vectors against brute force on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemart.llm import vectors
from pulsemart.llm.hard_negatives import hard_negatives, strassen
from pulsemart.llm.top_k import Lists, nearest

COLUMNS = "vec_id long, embedding array<float>, label int, slice string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    made = rng.normal(0, 0.3, (300, 6)).astype(np.float32)
    made[40:90] = made[0]  # many equal vectors, so that scores tie
    made[100:110] = 0
    rows = [(i, x.tolist(), i % 4, "a column of the input") for i, x in enumerate(made)]
    rows[7], rows[8] = (7, [0.5, 0.5], 3, None), (8, [0.25] * 9, 0, None)
    return [*rows, (300, None, 1, None), (301, [0.1, None], 1, None), (302, [float("nan")] * 6, 2, None), (303, [float("-inf")] * 6, 2, None), (320, made[5].tolist(), None, None)]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def known(rows):
    """Whole numbers of the vectors that take part, all of one length."""
    out = {}
    for i, x, label, _ in rows:
        if x is not None and all(c is not None and np.isfinite(c) for c in x):
            out[i] = (np.pad(np.floor(256 * np.array(x, np.float32).astype(float)), (0, 9 - len(x))), label)
    return out


@pytest.fixture
def small_slices(monkeypatch):
    """Slices of about 60 rows, so that lists of several slices have to be merged."""
    monkeypatch.setattr(vectors, "SMALL_SLICE", 60)


def test_nearest_matches_brute_force(frame, rows, small_slices):
    own = known(rows)
    want = []
    for q in own:
        if q % 10 == 0:
            found = sorted((-int(own[q][0] @ x), i) for i, (x, _) in own.items() if i != q)[:5]
            want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(found)]
    got = nearest(frame, frame.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_nearest_of_few_or_no_rows(frame):
    assert nearest(frame.where("vec_id IN (0, 1, 2)"), frame.where("vec_id = 0")).count() == 2
    assert nearest(frame.where("false"), frame).count() == 0
    assert nearest(frame, frame.where("vec_id = 300")).count() == 0


def test_search_stops_early_where_few_vectors_stand_out():
    """Long vectors are found at the top of the lists; the rest is never scored."""
    rng = np.random.default_rng(1)
    made = rng.integers(0, 5, (4000, 4))
    made[:20] += 1000
    lists = Lists.of(np.arange(4000), made)
    scored = []
    counted = lists._replace(vectors=Counted(lists.vectors, scored))
    row, ids, _ = counted.search(np.array([-1]), np.array([[1, 2, 3, 4]]), 5)
    want = np.lexsort((np.arange(4000), -(made @ [1, 2, 3, 4])))[:5]
    assert ids.tolist() == want.tolist() and sum(scored) < 1000


class Counted:
    def __init__(self, rows, scored):
        self.rows, self.scored = rows, scored

    def __getitem__(self, part):
        self.scored.append(part.stop - part.start)
        return self.rows[part]


def test_strassen_multiplies_exactly():
    rng = np.random.default_rng(2)
    for shape in ((1, 1, 1), (70, 64, 130), (65, 33, 99), (129, 131, 127), (5, 64, 700)):
        a, b = rng.integers(-300, 300, shape[:2]), rng.integers(-300, 300, shape[1:])
        assert (strassen(a, b) == a @ b).all()
    a = rng.integers(-(1 << 26), 1 << 26, (64, 64))
    assert (strassen(a, a) == a @ a).all()


def test_hard_negatives_match_brute_force(frame, rows, small_slices):
    own = {i: x for i, x in known(rows).items() if x[1] is not None}
    want = []
    for a in own:
        if a % 10:
            continue
        scores = {i: int(own[a][0] @ x) for i, (x, _) in own.items() if i != a}
        positives = sorted((-s, i) for i, s in scores.items() if own[i][1] == own[a][1])[:5]
        for p, i in positives:
            near = sorted((-s, j) for j, s in scores.items() if own[j][1] != own[a][1] and -30 * p <= 100 * s <= -90 * p)[:10]
            want += [(a, i, n + 1, j, -p, -s) for n, (s, j) in enumerate(near)]
    got = hard_negatives(frame, frame.where(F.col("vec_id") % 10 == 0))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives(frame, frame.where("false")).count() == 0
