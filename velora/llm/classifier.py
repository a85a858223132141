"""A quality classifier: kernel ridge regression on text statistics by random Fourier features."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.llm.statistics import SHARES

#: Tasks that sum the normal equations, whatever the number of labelled rows.
PARTS = 32


def fourier(rows: np.ndarray, centre: np.ndarray, scale: np.ndarray, features: int, width: float, seed: int) -> np.ndarray:
    """Cosines of random projections; their inner products approximate a Gaussian kernel. The last is 1."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(rows.shape[1], features)) / width
    shifts = random.uniform(0, 2 * np.pi, features)
    standard = np.clip((rows - centre) / scale, -8, 8)
    waves = np.sqrt(2 / features) * np.cos(standard @ directions + shifts)
    return np.column_stack([waves, np.ones(len(rows))])


def isotonic(scores: np.ndarray, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``means`` by weighted squares, for ascending scores."""
    blocks: list[list[float]] = []
    for mean, count in zip(means, counts):
        blocks.append([float(mean), float(count), 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, n, i), (b, m, j) = blocks[-2:]
            blocks[-2:] = [[(a * n + b * m) / (n + m), n + m, i + j]]
    return np.concatenate([np.full(int(k), value) for value, _, k in blocks])


def fit(known: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 5) -> Callable[..., Column]:
    """A function that gives a column of scores from the columns SHARES.

    known: SHARES and label (1 or 0). The Gram matrix is summed in PARTS tasks and then row by row, so
    the driver gets one of a fixed size. Ridge scores, rounded to thousandths, are then
    calibrated to shares of label 1 by isotonic regression. All labelled rows take part. If
    there are none, every score is 1; with one kind of label, every score is that label.
    """
    kinds = [r.label for r in known.select("label").distinct().limit(2).collect()]
    if len(kinds) < 2:
        constant = float(kinds[0]) if kinds else 1.0
        return lambda: F.lit(constant)
    moments = known.agg(*(F.avg(c) for c in SHARES), *(F.stddev_pop(c) for c in SHARES)).first()
    centre, scale = np.array(moments, dtype=float).reshape(2, -1)
    scale = np.maximum(scale, 1e-6)

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((features + 1, features + 2))
        for rows in batches:
            x = fourier(rows[SHARES].to_numpy(float), centre, scale, features, width, seed)
            gram += x.T @ np.column_stack([x, rows["label"].to_numpy(float)])
        yield pd.DataFrame({"row": range(features + 1), "sums": list(gram)})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"][:1], "sums": [np.sum(np.stack(rows["sums"].to_list()), axis=0)]})

    shape = "row int, sums array<double>"
    sums = known.repartition(PARTS).mapInPandas(partial_sums, shape).groupBy("row").applyInPandas(total, shape)
    equations = np.stack(sums.toPandas().sort_values("row")["sums"].to_list())
    gram, right = equations[:, :-1], equations[:, -1]
    weights = np.linalg.solve(gram + ridge * gram[-1, -1] * np.eye(features + 1) / features, right)

    @F.pandas_udf("double")
    def raw(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(fourier(np.column_stack(columns).astype(float), centre, scale, features, width, seed) @ weights)

    rounded = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw(*SHARES))), 3)
    points = known.select(rounded.alias("raw"), "label").groupBy("raw").agg(
        F.avg("label").alias("mean"), F.count("label").alias("n")
    ).toPandas().sort_values("raw")
    steps, levels = points["raw"].to_numpy(), isotonic(points["raw"], points["mean"], points["n"])

    @F.pandas_udf("double")
    def calibrated(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:  # one function, so one Python worker for each task
        for columns in batches:
            scores = fourier(np.column_stack(columns).astype(float), centre, scale, features, width, seed) @ weights
            yield pd.Series(np.interp(scores, steps, levels))

    return lambda: calibrated(*SHARES)


def labelled(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of labelled texts with their label; of several labels for one id, the lowest."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    return stats.join(known, "doc_id").select("doc_id", *SHARES, "label")


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, by checksum, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def classify(stats: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``least`` on) for each row of ``stats``."""
    score = fit(labelled(stats, labels).where(~held_out(F.col("doc_id"))))
    scored = stats.withColumn("score", score()).withColumn("held_out", held_out(F.col("doc_id")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= least).cast("int").alias("predicted"))
