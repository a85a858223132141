"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import zip_longest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.session import stored

#: About how many anchors share a tree, how many trees meet a block of rows in one task, and how many rows a block has.
TREE, TREES, BLOCK = 1024, 8, 4096


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree that joins all points: their order from the root on and, in that order, the place of each one's
    parent (the root's is its own) and the distance to it."""
    n = len(points)
    order, parents, edges = np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, np.inf)
    waiting, edges[0] = np.ones(n, dtype=bool), 0
    for i in range(n):
        at = order[i] = np.where(waiting, edges, np.inf).argmin()
        waiting[at] = False
        distance = np.linalg.norm(points - points[at], axis=1)
        nearer = waiting & (distance < edges)
        edges[nearer], parents[nearer] = distance[nearer], at
    return order, np.argsort(order)[parents[order]], edges[order]


class Bounds:
    """Bounds on the scores of all candidates with each anchor of a tree, from the root on.

    A candidate c scores with an anchor what it scores with the parent anchor, give or take |c| times the edge between them.
    Where a score was not computed, the bound starts from the nearest anchor above that has it. Scores are whole numbers.
    """

    def __init__(self, anchors: np.ndarray, candidates: np.ndarray):
        self.anchors, self.candidates, self.norms = anchors, candidates, np.linalg.norm(candidates, axis=1)
        self.scores = np.zeros((len(anchors), len(candidates)))
        self.reach = np.zeros((len(anchors), len(candidates)), dtype=np.float32)
        self.computed = 0

    def enter(self, anchor: int, parent: int, edge: float) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that each candidate can have with the anchor."""
        if parent == anchor:
            self.reach[anchor] = np.inf
            return np.full(len(self.norms), -np.inf), np.full(len(self.norms), np.inf)
        self.scores[anchor], self.reach[anchor] = self.scores[parent], self.reach[parent] + edge * 1.00001
        slack = self.norms * self.reach[anchor] + 0.5
        return self.scores[anchor] - slack, self.scores[anchor] + slack

    def score(self, anchor: int, needed: np.ndarray) -> np.ndarray:
        """The exact scores of some candidates; all of them for a root."""
        if np.isinf(self.reach[anchor]).any():
            self.scores[anchor], self.reach[anchor] = self.candidates @ self.anchors[anchor], 0
            self.computed += len(self.norms)
        else:
            self.scores[anchor, needed], self.reach[anchor, needed] = self.candidates[needed] @ self.anchors[anchor], 0
            self.computed += len(needed)
        return self.scores[anchor, needed]


def first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the k highest scores are; ties go to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))


def positives(tree: pd.DataFrame, anchors: np.ndarray, rows: pd.DataFrame, candidates: np.ndarray, k: int) -> Iterator[tuple]:
    """anchor_id, positive_id, score of the k best other candidates with each anchor's label."""
    ids, labels, bounds = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), Bounds(anchors, candidates)
    for at, parent, edge, own, label in tree[["place", "parent", "edge", "vec_id", "label"]].itertuples(index=False):
        low, high = bounds.enter(at, parent, edge)
        same = np.flatnonzero((labels == label) & (ids != own))
        if len(same) > k:  # k candidates score the kth highest lower bound or more
            same = same[high[same] >= np.partition(low[same], -k)[-k]]
        scores = bounds.score(at, same)
        for i in first(scores, ids[same], k):
            yield own, ids[same[i]], scores[i]


def negatives(
    tree: pd.DataFrame, anchors: np.ndarray, rows: pd.DataFrame, candidates: np.ndarray, k: int, percent: int
) -> Iterator[tuple]:
    """anchor_id, positive_id, positive_score, negative_id, score of the k best candidates with another label that score at
    most as high as the positive, and at least ``percent`` of that."""
    ids, labels, bounds = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), Bounds(anchors, candidates)
    columns = ["place", "parent", "edge", "vec_id", "label", "positives"]
    for at, parent, edge, own, label, found in tree[columns].itertuples(index=False):
        low, high = bounds.enter(at, parent, edge)
        windows = [(p["positive_id"], p["score"]) for p in (() if found is None else found) if p["score"] >= 0]  # a window below 0 is empty
        if not windows:
            other = np.zeros(0, np.int64)
        else:
            least, most = min(s for _, s in windows), max(s for _, s in windows)
            other = np.flatnonzero((labels != label) & (100 * high >= percent * least) & (low <= most))
        scores = bounds.score(at, other)
        for positive, score in windows:
            inside = np.flatnonzero((100 * scores >= percent * score) & (scores <= score))
            for i in inside[first(scores[inside], ids[other[inside]], k)]:
                yield own, positive, score, ids[other[i]], scores[i]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row for each vector, shorter ones filled up with zeros."""
    return np.array(list(zip_longest(*vectors, fillvalue=0.0)), dtype=float).T.reshape(len(vectors), -1)


def _with_trees(anchors: DataFrame, trees: int) -> DataFrame:
    """The anchors, each with its tree, its place in it, its parent's place and the distance to it."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id").drop_duplicates("vec_id")
        order, parents, edges = spanning_tree(_matrix(rows["v"]))
        return rows.iloc[order].assign(place=range(len(rows)), parent=parents, edge=edges)

    dealt = anchors.withColumn("tree", F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(trees)))
    shape = "vec_id long, label long, v array<double>, tree long, place long, parent long, edge double"
    return dealt.groupBy("tree").applyInPandas(join, shape)


def _search(anchors: DataFrame, rows: DataFrame, groups: int, blocks: int, method: Callable[..., Iterator[tuple]], shape: str) -> DataFrame:
    """What ``method`` finds for every tree of anchors in every block of rows."""

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = anchors.select("*", (F.col("tree") % groups).alias("group"), everywhere(blocks).alias("block"))
    held = rows.select("*", everywhere(groups).alias("group"), F.pmod(F.xxhash64(F.lit(4), "vec_id"), F.lit(blocks)).alias("block"))
    names = [part.split()[0] for part in shape.split(", ")]

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(asked) and len(held):
            held = held.drop_duplicates("vec_id")
            vectors = _matrix(pd.concat([asked["v"], held["v"]]))
            asked = asked.assign(row=range(len(asked)))
            for _, tree in asked.groupby("tree"):
                tree = tree.sort_values("place")
                found += method(tree, vectors[tree["row"]], held, vectors[len(asked) :])
        return pd.DataFrame(found, columns=names).clip(-(2.0**62), 2.0**62).astype("int64")

    return asked.groupBy("block", "group").cogroup(held.groupBy("block", "group")).applyInPandas(run, shape)


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, percent: int = 80, scale: float = 256.0) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score of hard negatives.

    vectors: vec_id, label (a whole number) and embedding; other columns are not read. is_anchor: a condition on them.
    Components become floor(scale * x), and scores are their inner products with the anchor, exact below 2**53; higher ones
    come first, ties by smaller vec_id. The first ``k`` other rows with an anchor's label are its positives. The negatives of
    each are the first ``k`` rows with another label that score at most as high, and at least ``percent`` of it.

    Rows take no part if the label or the vector is null, or a component is null or not finite. Of rows with the same vec_id
    one counts. Shorter vectors are filled up with zeros. Anchors without a positive, and positives without a negative,
    give no row. Every row meets every anchor's tree in a task of bounded size, whatever the labels.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    rows = known.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"), is_anchor.alias("is_anchor"),
    )
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    trees, blocks = max(1, -(-n_anchors // TREE)), max(1, -(-n_rows // BLOCK))
    groups = -(-trees // TREES)
    anchors = stored(_with_trees(rows.where("is_anchor").drop("is_anchor"), trees), "anchor-trees")
    rows = rows.drop("is_anchor")

    def ranked(found: DataFrame, keys: list[str], score: str, other: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    shape = "anchor_id long, positive_id long, score long"
    best = ranked(_search(anchors, rows, groups, blocks, partial(positives, k=k), shape), ["anchor_id"], "score", "positive_id")
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    anchors = stored(anchors.join(best, "vec_id", "left"), "anchor-positives")
    shape = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _search(anchors, rows, groups, blocks, partial(negatives, k=k, percent=percent), shape)
    found = ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
