"""Isolation forest on the statistics of texts, beside fixed quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The statistics that the forest sees.
FEATURES = ["symbols", "repeats", "capitals", "marks", "echoes"]


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random binary search tree of n rows ends a search that fails."""
    n = np.maximum(n, 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, random: np.random.Generator, depth: int) -> np.ndarray:
    """A tree of random splits, one row per node: feature, value, left child (-1 in a leaf), path length.

    low, high: the box that the splits cut up, so that a row away from all others ends in an empty
    part of it after few splits. The right child follows the left one.
    """
    nodes, waiting = [None], [(0, rows, low, high, 0)]
    while waiting:
        at, part, low, high, level = waiting.pop()
        wide = np.flatnonzero(high > low)
        if level == depth or len(part) < 2 or not len(wide):
            nodes[at] = (0, 0.0, -1, level + float(_mean_path(np.array(len(part)))))
            continue
        feature = int(random.choice(wide))
        value = random.uniform(low[feature], high[feature])
        nodes[at] = (feature, value, len(nodes), 0.0)
        above, middle_high, middle_low = part[:, feature] > value, high.copy(), low.copy()
        middle_high[feature] = middle_low[feature] = value
        waiting += [(len(nodes), part[~above], low, middle_high, level + 1),
                    (len(nodes) + 1, part[above], middle_low, high, level + 1)]
        nodes += [None, None]
    return np.array(nodes)


def anomaly(rows: np.ndarray, trees: list[np.ndarray], sample: int) -> np.ndarray:
    """2 ** -(mean path length / expected one): near 1 for rows that few splits isolate."""
    paths = np.zeros(len(rows))
    everyone = np.arange(len(rows))
    for tree in trees:
        node = np.zeros(len(rows), dtype=np.int64)
        while True:
            left = tree[node, 2].astype(np.int64)
            inner = left >= 0
            if not inner.any():
                break
            above = rows[everyone, tree[node, 0].astype(np.int64)] > tree[node, 1]
            node = np.where(inner, left + above, node)
        paths += tree[node, 3]
    return 2.0 ** (-paths / len(trees) / max(float(_mean_path(np.array(sample))), 1e-9))


def fit(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 3):
    """So many trees, each grown on ``sample`` of the rows inside the box from low to high."""
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(sample))) + 2
    return [grow(rows[random.permutation(len(rows))[:sample]], low, high, random, depth) for _ in range(trees)]


def best_cut(scores: pd.DataFrame) -> float:
    """The score above which rows are anomalous; infinite without labels of both kinds.

    scores: score, good and bad (numbers of labelled rows). Takes the highest share of bad rows above
    plus share of good rows below, and the middle where several neighbouring cuts are equal.
    """
    scores = scores.sort_values("score", ignore_index=True)
    if not len(scores) or not scores["good"].sum() or not scores["bad"].sum():
        return float("inf")
    gain = scores["good"].cumsum() / scores["good"].sum() - scores["bad"].cumsum() / scores["bad"].sum()
    at = int(gain.idxmax())
    return float(scores["score"][at : at + 2].mean())


def judge(stats: DataFrame, labels: DataFrame, sample: int = 50_000, trees: int = 200, tree_rows: int = 256) -> DataFrame:
    """``stats`` with anomaly (double, 0 to 1) and anomalous (boolean).

    stats: doc_id and FEATURES; labels: doc_id and quality (1 good, 0 bad). The trees split the range that
    all rows span, around the ``sample`` good rows with the smallest hashed ids (all rows if none is
    labelled good), so texts unlike good ones end in sparse parts after few splits. The threshold
    comes from all labelled rows. Without labels of both kinds nothing is anomalous.
    """
    labels = labels.select("doc_id", "quality").where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    known = stats.join(labels, "doc_id")
    order = F.xxhash64("doc_id")
    rows = known.where("good = 1").orderBy(order).limit(sample).select(FEATURES).toPandas().to_numpy(float)
    if not len(rows):
        rows = stats.orderBy(order).limit(sample).select(FEATURES).toPandas().to_numpy(float)
    edges = stats.agg(*(F.min(c) for c in FEATURES), *(F.max(c) for c in FEATURES)).first()
    low, high = np.array([x or 0.0 for x in edges], dtype=float).reshape(2, -1)
    forest = fit(rows, low, high, trees, tree_rows)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(anomaly(np.column_stack(columns).astype(float), forest, tree_rows))

    rounded = F.round(score(*FEATURES), 3).alias("score")
    counts = known.select("good", rounded).groupBy("score").agg(
        F.sum(F.col("good").cast("int")).alias("good"), F.sum((F.col("good") == 0).cast("int")).alias("bad")
    )
    cut = best_cut(counts.toPandas())
    return stats.withColumn("anomaly", score(*FEATURES)).withColumn("anomalous", F.col("anomaly") > F.lit(cut))


def with_rules(judged: DataFrame) -> DataFrame:
    """``judged`` with base_failed (under 10 words, or over a fifth of them repeated) and kept."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~F.col("anomalous"))
