"""Joins that broadcast a table only after counting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(df: DataFrame, items: str | None = None, most: int = 1_000_000) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it is small; else joins shuffle it.

    It is small with at most ``most`` rows and, if it has an array column ``items``, as many items in all.
    """
    count = F.count("*") if items is None else F.count("*") + F.coalesce(F.sum(F.size(items)), F.lit(0))
    return F.broadcast(df) if df.agg(count).first()[0] <= most else df
