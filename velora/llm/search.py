"""Exact search for the vectors with the highest inner products, by two cover trees at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: About how many vectors, and how many queries, share a tree.
BLOCK, QUERIES = 4096, 2048


class CoverTree:
    """Nested levels of centres: each level covers all points within half the distance of the one above.

    centres[l]: the points that are centres; radii[l]: how far each one's points reach; parents[l]: its
    node on level l - 1; nodes[l]: the node of every point. On the last level each point is a node.
    """

    def __init__(self, points: np.ndarray, depth: int = 8):
        n = len(points)
        far = np.linalg.norm(points - points[0], axis=1)
        self.centres, self.radii, self.parents = [np.array([0])], [np.array([far.max()])], [np.array([0])]
        self.nodes, reach = [np.zeros(n, dtype=np.int64)], far.max() / 2
        for _ in range(depth):
            if not self.radii[-1].any():
                break
            self._split(points, reach)
            reach /= 2
        self.centres.append(np.arange(n))
        self.radii.append(np.zeros(n))
        self.parents.append(self.nodes[-1])
        self.nodes.append(np.arange(n))

    def _split(self, points: np.ndarray, reach: float) -> None:
        centres, radii, parents, nodes = [], [], [], np.zeros(len(points), dtype=np.int64)
        for parent, centre in enumerate(self.centres[-1]):
            left = np.flatnonzero(self.nodes[-1] == parent)
            while len(left):
                distance = np.linalg.norm(points[left] - points[centre], axis=1)
                near = distance <= reach
                nodes[left[near]] = len(centres)
                centres.append(centre)
                radii.append(distance[near].max())
                parents.append(parent)
                left = left[~near]
                centre = left[0] if len(left) else -1
        self.centres.append(np.array(centres))
        self.radii.append(np.array(radii))
        self.parents.append(np.array(parents))
        self.nodes.append(nodes)


def highest(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """query_id, vec_id and score of each query's k best points with another id; ties go to smaller ids.

    A group of queries and a node of points go down together. The node is left out if no query of the group can reach its
    worst kth score so far within the node: with centres q and p and radii r and s, no inner product exceeds
    q.p + |q| s + |p| r + r s.
    """
    trees, norms = (CoverTree(queries), CoverTree(points)), np.linalg.norm(points, axis=1)
    worst, found = np.full(len(queries), -np.inf), []
    last = len(trees[1].centres) - 1
    waiting = [(0, 0, np.arange(len(queries)), 0, np.array([0]))]
    while waiting:
        q_level, q_node, group, level, nodes = waiting.pop()
        centres, radii = trees[1].centres[level][nodes], trees[1].radii[level][nodes]
        scores = queries[group] @ points[centres].T
        scores[query_ids[group][:, None] == ids[centres]] = -np.inf
        if len(centres) >= k:
            worst[group] = np.maximum(worst[group], np.partition(scores, -k, axis=1)[:, -k])
        if level == last:
            for q, row in zip(group, scores):
                best = np.flatnonzero((row >= worst[q]) & (row > -np.inf))
                best = best[np.lexsort((ids[centres[best]], -row[best]))][:k]
                found.append((np.full(len(best), query_ids[q]), ids[centres[best]], row[best]))
            continue
        middle = queries[trees[0].centres[q_level][q_node]]
        r = np.linalg.norm(queries[group] - middle, axis=1).max()
        bound = points[centres] @ middle + np.linalg.norm(middle) * radii + norms[centres] * r + r * radii
        kept = nodes[bound + 1e-9 * np.abs(bound) + 0.5 >= worst[group].min()]
        below = np.flatnonzero(np.isin(trees[1].parents[level + 1], kept))
        if len(group) <= 32 or q_level + 1 == len(trees[0].centres):
            waiting.append((q_level, q_node, group, level + 1, below))
        else:
            own = trees[0].nodes[q_level + 1][group]
            order = np.argsort(own, kind="stable")
            children, starts = np.unique(own[order], return_index=True)
            waiting += [(q_level + 1, c, part, level + 1, below) for c, part in zip(children, np.split(group[order], starts[1:]))]
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pd.DataFrame({"query_id": columns[0], "vec_id": columns[1], "score": np.clip(columns[2], -(2.0**62), 2.0**62)}).astype("int64")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def top_matches(vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest inner products of each query.

    vectors: vec_id and embedding; is_query: a condition on them. Components become floor(scale * x), and scores
    are exact below 2**53. Rows take no part if their vector is null or has a null or non-finite component; of rows with
    the same vec_id one counts; a shorter vector is filled up with zeros. Each block of vectors meets each block of queries
    in a task, whatever the values, so no value makes a task larger. The result has fewer ranks if
    there are fewer vectors, and no row without queries.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & whole).dropDuplicates(["vec_id"]).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
        is_query.alias("is_query"),
    )
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = (max(1, -(-n // size)) for n, size in zip(counts, (BLOCK, QUERIES)))

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    own = F.xxhash64(F.lit(2), "vec_id")
    points = rows.select("vec_id", "v", F.pmod(own, F.lit(blocks)).alias("block"), everywhere(query_blocks).alias("group"))
    queries = rows.where("is_query").select(
        "vec_id", "v", everywhere(blocks).alias("block"), F.pmod(own, F.lit(query_blocks)).alias("group")
    )

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(asked["v"].map(len).max(), held["v"].map(len).max())
        return highest(_matrix(asked["v"], width), asked["vec_id"].to_numpy(), _matrix(held["v"], width), held["vec_id"].to_numpy(), k)

    parts = queries.groupBy("block", "group").cogroup(points.groupBy("block", "group")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
