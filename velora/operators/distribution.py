"""Exact statistics of a column, the median included, at any number of rows and distinct values.

Equal values are counted first. The counts are dealt to tasks by ranges of the value, so the sums per
range tell which one holds the middle, and only that range is looked at row by row. No task ever holds
all values, and a value that most rows share is a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.session import materialize


def _same(a: str, b: str, keys: list[str]) -> Column:
    """The rows ``a`` and ``b`` agree in all keys; NULLs are equal."""
    return reduce(Column.__and__, (F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys), F.lit(True))


def value_counts(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """``by``, ``v``, its number of rows ``n`` and ``part``, the range of values that holds it."""
    counts = df.groupBy(*by, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts.repartitionByRange(*by, "v").withColumn("part", F.spark_partition_id()))


def medians(counts: DataFrame, by: list[str]) -> DataFrame:
    """``by`` and ``median`` from :func:`value_counts`; for an even number of rows, the mean of the two
    middle values. NULL values do not count, and a group without others has no row."""
    counts = counts.filter(F.col("v").isNotNull())
    in_group = Window.partitionBy(*by)
    parts = counts.groupBy(*by, "part").agg(F.sum("n").alias("size"), F.min("v").alias("first"))
    parts = parts.withColumns({
        "total": F.sum("size").over(in_group),
        "before": F.sum("size").over(in_group.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)),
    }).fillna(0, ["before"])
    # Counted from 0, the middle rows are (total - 1) div 2 and total div 2; they may lie in two ranges.
    lower, upper = F.expr("(total - 1) div 2"), F.expr("total div 2")
    middle = parts.filter((F.col("before") <= upper) & (F.col("before") + F.col("size") > lower))
    rows = counts.alias("c").join(middle.alias("m"), _same("c", "m", [*by, "part"])).select("c.*", "m.before", "m.total")
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy(*by, "part").orderBy("v"))
    rows = rows.withColumn("up_to", up_to)

    def holds(rank: Column) -> Column:
        return ((F.col("up_to") > rank) & (F.col("up_to") - F.col("n") <= rank)).cast("int")

    return rows.groupBy(*by).agg((F.sum(F.col("v") * (holds(lower) + holds(upper))) / 2).alias("median"))


def summary(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """``by``, ``count``, ``max``, ``mean``, ``stddev`` (sample) and exact ``median`` of the non-NULL values.

    A group with only NULLs keeps its row, with count 0 and NULL statistics. Without ``by`` there is
    always one row.
    """
    if not by:
        one = summary(df.select(value, F.lit(0).alias("all")), value, ["all"])
        always = df.sparkSession.range(1).select(F.col("id").cast("int").alias("all"))
        return always.join(one, "all", "left").drop("all").fillna(0, ["count"])
    counts = value_counts(df, value, by)
    known = F.when(F.col("v").isNotNull(), F.col("n"))
    totals = counts.groupBy(*by).agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("count"), F.max("v").alias("max"), (F.sum(F.col("v") * F.col("n")) / F.sum(known)).alias("mean")
    )
    off = F.col("c.v") - F.col("t.mean")
    keys = [F.col(f"t.{k}") for k in by]
    spread = counts.alias("c").join(totals.alias("t"), _same("c", "t", by)).groupBy(*keys).agg(F.sum(off * off * F.col("n")).alias("squares"))
    out = totals.alias("t").join(spread.alias("s"), _same("t", "s", by), "left").join(
        medians(counts, by).alias("m"), _same("t", "m", by), "left"
    )
    deviation = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    return out.select(*keys, "count", "max", "mean", deviation.alias("stddev"), "median")
