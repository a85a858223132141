"""Points on the unit sphere in the order of a space-filling curve.

Each point gets one key: the bits of its x, y and z taken in turn. Points of one grid cell share the first bits of
their keys, at every cell size at once, so a table sorted by key answers for all sizes and no point is copied
for each of them. A cell is a range of keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.session import materialize

LEVELS = 21  # bits of each axis in a key; the smallest cells are about 6 metres wide on Earth


def _key(x: Column, y: Column, z: Column) -> Column:
    """The bits of three whole numbers in turn. Binary digits read as octal ones leave room for two others between them."""
    def apart(c: Column) -> Column:
        return F.conv(F.bin(c), 8, 10).cast("long")

    return apart(x) * 4 + apart(y) * 2 + apart(z)


def _place(c: Column, cells: Column) -> Column:
    """The cell of a coordinate from -1 to 1, with so many cells on the axis."""
    return F.greatest(F.lit(0).cast("long"), F.least(F.floor((c + 1) / 2 * cells), cells - 1))


def in_order(points: DataFrame, parts: int | None = None) -> DataFrame:
    """``points`` (with x, y, z) plus ``key`` and ``part``, the range of keys that holds it; stored, as several steps read it."""
    most = F.lit(1 << LEVELS).cast("long")
    keyed = points.withColumn("key", _key(*(_place(F.col(c), most) for c in "xyz")))
    dealt = keyed.repartitionByRange(parts, "key") if parts else keyed.repartitionByRange("key")
    return materialize(dealt.withColumn("part", F.spark_partition_id()))


def successive(points: DataFrame) -> DataFrame:
    """Each point ``b`` with the one before it on the curve, ``a``, as structs with key, place_id, lat and lon.

    Ranges are ordered on their own; only the last point of each range is carried to the next.
    """
    p = points.select("part", F.struct("key", "place_id", "lat", "lon").alias("b"))
    within = p.select(F.lag("b").over(Window.partitionBy("part").orderBy("b")).alias("a"), "b")
    edges = p.groupBy("part").agg(F.min("b").alias("b"), F.max("b").alias("last"))
    between = edges.select(F.lag("last").over(Window.orderBy("part")).alias("a"), "b")
    return within.unionByName(between).filter("a is not null")


def cells_per_level(points: DataFrame) -> dict[int, int]:
    """How many cells of side ``2**-level`` hold points, for each level from 0."""
    differs = F.col("a.key").bitwiseXOR(F.col("b.key"))
    # the first level at which the two lie in different cells; equal keys never part
    parted = F.when(differs > 0, LEVELS - F.floor((F.length(F.bin(differs)) - 1) / 3) - 1)
    new = {r[0]: r[1] for r in successive(points).groupBy(parted.alias("level")).count().collect() if r[0] is not None}
    return {level: 1 + sum(n for at, n in new.items() if at <= level) for level in range(LEVELS)}


def _reached(searching: DataFrame) -> DataFrame:
    """``searching`` with ``low`` and ``high``: the keys of each cell, at most 8, that its radius reaches."""
    level = F.greatest(F.lit(1), F.least(F.lit(LEVELS), F.floor(-F.log2("radius")))).cast("int")
    s = searching.withColumn("level", level).withColumn("cells", F.expr("shiftleft(1L, level)"))
    ends = {f"{c}{i}": _place(F.col(c) + sign * F.col("radius"), F.col("cells")) for c in "xyz" for i, sign in enumerate((-1, 1))}
    corners = F.array(*(_key(*(F.col(f"{c}{i}") for c, i in zip("xyz", way))) for way in product((0, 1), repeat=3)))
    s = s.withColumns(ends).select("*", F.explode(F.array_distinct(corners)).alias("cell"))
    width = F.expr(f"shiftleft(1L, 3 * ({LEVELS} - level))")
    return s.withColumn("low", F.col("cell") * width).withColumn("high", F.col("low") + (width - 1))


def nearest_within(searching: DataFrame, points: DataFrame, id_col: str) -> DataFrame:
    """``id`` and ``near_id``: for each searching point, the other points nearest to it within its ``radius``.

    searching: id_col, x, y, z and radius (a chord); points: what :func:`in_order` gave. Rounding may leave a few
    other points as near as the nearest in the result, and points of several cells; the caller picks from them by its own distance.
    """
    firsts = points.groupBy("part").agg(F.min("key").alias("first")).orderBy("first").collect()
    parts, first = [r["part"] for r in firsts], [r["first"] for r in firsts]
    spark = points.sparkSession
    if not parts:
        return spark.createDataFrame([], "id long, near_id long")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A copy of each row for every range of keys that its cell overlaps."""
        import numpy as np

        starts, names = np.array(first), np.array(parts)
        for rows in batches:
            begin = np.maximum(np.searchsorted(starts, rows["low"], side="right") - 1, 0)
            copies = np.maximum(np.searchsorted(starts, rows["high"], side="right") - begin, 0)
            at = np.repeat(np.arange(len(rows)), copies)
            step = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
            yield rows.iloc[at].assign(part=names[begin[at] + step])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The nearest points for each cell asked for, by ranges of the sorted keys and at most a million pairs at a time."""
        import numpy as np

        held = held.sort_values("key")
        keys, ids, xyz = held["key"].to_numpy(), held["id"].to_numpy(), held[["x", "y", "z"]].to_numpy()
        begin = np.searchsorted(keys, asked["low"], side="left")
        size = np.searchsorted(keys, asked["high"], side="right") - begin
        own, centre, radius = asked["id"].to_numpy(), asked[["x", "y", "z"]].to_numpy(), asked["radius"].to_numpy()
        done, total, found = 0, np.cumsum(size), []
        while done < len(asked):
            to = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + 1_000_000, side="right")))
            n = size[done:to]
            row = np.repeat(np.arange(done, to), n)
            at = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            gap = np.sqrt(((xyz[at] - centre[row]) ** 2).sum(axis=1))
            other = (ids[at] != own[row]) & (gap <= radius[row])
            row, at, gap = row[other], at[other], gap[other]
            least = np.full(to - done, np.inf)
            np.minimum.at(least, row - done, gap)
            kept = gap <= least[row - done] * (1 + 1e-12) + 1e-14
            found.append(pd.DataFrame({"id": own[row[kept]], "near_id": ids[at[kept]]}))
            done = to
        return pd.concat(found) if found else pd.DataFrame({"id": own[:0], "near_id": own[:0]})

    asked = _reached(searching).select(F.col(id_col).cast("long").alias("id"), "x", "y", "z", "radius", "low", "high")
    dealt = asked.mapInPandas(deal, "id long, x double, y double, z double, radius double, low long, high long, part int")
    held = points.select("part", F.col(id_col).cast("long").alias("id"), "x", "y", "z", "key")
    return dealt.groupBy("part").cogroup(held.groupBy("part")).applyInPandas(compare, "id long, near_id long")
