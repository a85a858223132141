"""Ranked search by words against brute force, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from velora.llm import ranking


def brute_force(docs, items, k=50):
    def terms(text):
        small = "".join(c.lower() if c.isascii() else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small))

    counts = {i: c for i, text in docs if (c := terms(text))}
    n_docs, total = len(counts), sum(c.total() for c in counts.values())
    df, rows = Counter(t for c in counts.values() for t in c), []
    for item, text in items:
        scores = {}
        for doc, c in counts.items():
            m = 100 - 50 + (50 * c.total() * n_docs) // total
            scores[doc] = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms(text) if t in c
            )
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)]
    return rows


def test_equals_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    words = ["the", "The", "élan", "漢字", "x1", "a-b", "naïve", *(f"w{i}" for i in range(200))]
    texts = [" ".join(draw.choices(words, weights=[60, 30, 5, 5, 5, 5, 5, *[1] * 200], k=draw.randint(0, 60))) for _ in range(500)]
    texts += [texts[0]] * 70 + [None, "", " .,;", "w1 " * 3000]
    docs, items = list(enumerate(texts)), [*enumerate(texts[100:120]), (50, None), (51, "none of these"), (52, "the"), (53, texts[0])]
    rows = [(i, t, "x", 1) for i, t in [*docs, docs[3]]] + [(None, "w1", "x", 1)]
    d = spark.createDataFrame(rows, "doc_id long, text string, term string, length int")
    q = spark.createDataFrame([*items, items[1], (None, "w1")], "item_id long, text string")
    expected = brute_force(docs, items)
    assert sorted(map(tuple, ranking.rank_documents(d, q).collect())) == sorted(expected)
    for name, size in {"SHARD": 1000, "ITEMS": 5}.items():
        monkeypatch.setattr(ranking, name, size)
    assert sorted(map(tuple, ranking.rank_documents(d, q).collect())) == sorted(expected)
    assert ranking.rank_documents(d.limit(0), q).count() == 0 == ranking.rank_documents(d, q.limit(0)).count()


def test_reading_stops_early_and_misses_nothing():
    rng = np.random.default_rng(5)
    terms, docs = np.repeat(np.arange(5), 20_000), np.tile(np.arange(20_000), 5)
    impacts = (1e6 / (1 + docs) + rng.integers(0, 3, len(docs))).astype(np.int64)
    lists = ranking.ImpactLists(terms, docs, impacts)
    sums = np.bincount(docs[terms < 4], impacts[terms < 4])
    expected = np.lexsort((np.arange(20_000), -sums))[:10]
    places = lists.places
    lists.places = Counted(places)
    ids, scores = lists.best(np.arange(4), 10)
    assert (ids == expected).all() and (scores == sums[expected]).all()
    assert lists.places.read < 5000


class Counted:
    """An array that counts the entries read from it."""

    def __init__(self, values):
        self.values, self.read = values, 0

    def __getitem__(self, at):
        self.read += len(at)
        return self.values[at]


def test_terms_of_a_long_text():
    text = b"One two. " * 400_000 + b"x" * 2_500_000 + b" one"
    assert ranking.term_counts(text) == Counter({b"one": 400_001, b"two": 400_000, b"x" * 2_500_000: 1})
