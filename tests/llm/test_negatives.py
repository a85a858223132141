"""Hard negatives against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from velora.llm import negatives


def brute_force(ids, labels, vectors, is_anchor, k=5, percent=80):
    whole = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    rows = set()
    for a in (i for i in range(len(ids)) if is_anchor(ids[i])):
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            inside = [i for i in order if labels[i] != labels[a] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            rows |= {(ids[a], ids[p], rank, ids[i], int(scores[p]), int(scores[i])) for rank, i in enumerate(inside[:k], 1)}
    return rows


def made(n=600, width=6):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, width))
    vectors = (centres[rng.integers(12, size=n)] + rng.normal(size=(n, width)) * 0.2).round(2)
    vectors[20:80] = vectors[0]  # copies tie
    labels = np.where(np.arange(n) % 3 == 0, 0, rng.integers(5, size=n))
    return list(range(n)), labels.tolist(), vectors.tolist()


def test_equals_brute_force(spark, monkeypatch):
    ids, labels, vectors = made()
    odd = [(1000, None, vectors[0]), (1010, 1, None), (1020, 1, [None] * 6), (1030, 1, [float("nan")] * 6), (1040, 1, [float("-inf")] * 6)]
    rows = [(i, label, v, "x", 1) for i, label, v in [*zip(ids, labels, vectors), *odd, (5, labels[5], vectors[5]), (10, labels[10], vectors[10])]]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, tree string, place int")
    expected = brute_force(ids, labels, vectors, lambda i: i % 10 == 0)
    assert {tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()} == expected
    for name, size in {"TREE": 16, "TREES": 2, "BLOCK": 128}.items():  # many trees, groups and blocks
        monkeypatch.setattr(negatives, name, size)
    found = [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.9, 5.0]), (3, 3, [-1.0, 0.0])], "vec_id long, label int, embedding array<double>")
    mine = F.col("vec_id") == 0
    assert [tuple(r) for r in negatives.hard_negatives(df, mine).collect()] == [(0, 1, 1, 2, 65536, 230 * 256)]
    for none in (df.limit(0), df.where("vec_id > 0"), df.where("vec_id < 2"), df.where("vec_id = 0")):
        assert negatives.hard_negatives(none, mine).count() == 0


def test_bounds_spare_scores():
    """Near anchors need few exact scores once their parent has them, and the tree is the shortest."""
    ids, _, vectors = made()
    points = np.floor(256 * np.array(vectors))
    order, parents, edges = negatives.spanning_tree(points[:50])
    assert sorted(order) == ids[:50] and (parents[1:] < np.arange(1, 50)).all()
    between = np.linalg.norm(points[:50, None] - points[None, :50], axis=2)
    joined, total = {0}, 0.0
    while len(joined) < 50:
        length, new = min((between[i, j], j) for i in joined for j in range(50) if j not in joined)
        total += length
        joined.add(new)
    assert np.isclose(edges.sum(), total)
    bounds = negatives.Bounds(points[order], points)
    for place, (parent, edge) in enumerate(zip(parents, edges)):
        low, high = bounds.enter(place, parent, edge)
        exact = points @ points[order[place]]
        assert ((low <= exact) & (exact <= high)).all()
        needed = np.flatnonzero(high >= exact.max() * 0.9)
        assert (bounds.score(place, needed) == exact[needed]).all()
    assert bounds.computed < 0.8 * 50 * len(points)
