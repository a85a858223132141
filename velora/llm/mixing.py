"""Mix sources to target weights: choose how many words of each document a training mix takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: Ranges that each source's random keys are cut into; a range is sorted in one task.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words, as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> Column:
    """A weight for each row of a table of sources: the given ones in turn, by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Adds each source's target: its share by weight of the words of all sources.

    sources: source, source_size, weight. A target stops at ``max_repeats`` times its source's size,
    and what is above goes to the others by weight. With the sources sorted by limit per unit of weight,
    the words left per unit of weight peak exactly where the last source that stops has been
    taken out, so that peak is the common level and no loop is needed. The table has one row per source.
    """
    limit = F.col("source_size") * float(max_repeats)
    all_rows = Window.partitionBy()
    order = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.try_divide(left, F.when(weight_left > 1e-9, weight_left))
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(limit, F.coalesce(F.max("level").over(all_rows), F.lit(0.0)) * F.col("weight")))
        .drop("level")
    )


def mix(docs: DataFrame, size: Column, weights=cyclic_weights, max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Each row of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (longs, target a double).

    docs: doc_id, source and any other columns, which are kept; those named like the four are replaced.
    weights: a function from a table of sources to the column of their weights.

    Rows get random keys by hashing doc_id. Each source is repeated whole as often as its target allows;
    the rest of the budget goes to the rows with the smallest keys, and the row at the cut gives only the
    words that are still missing. Prefix sums run over the key ranges first and then inside each range, so
    a source of any size is spread over many tasks. The same input gives the same mix. Null sources form
    one source; an empty text takes nothing; an empty table gives an empty result; equal rows count each.
    """
    added = ("size", "source_size", "target", "taken")
    key = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in added)).alias("row"), size.alias("size"))
    rows = rows.withColumn("key", key).withColumns({
        "source_key": F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit("")),
        "range": F.floor((F.shiftright("key", 32) + 2**31) * RANGES / 2**32),
    })
    ranges = rows.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    sources = ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")).withColumn(
        "source", F.when(F.col("source_key") != "", F.expr("substring(source_key, 2)"))
    )
    targets = source_targets(sources.withColumn("weight", weights(sources)), max_repeats).drop("source", "weight")
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .select("source_key", "range", "range_start").join(targets, "source_key")
    )
    inside = Window.partitionBy("source_key", "range").orderBy("key", "row.doc_id", "size")
    start = F.col("range_start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - repeats * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return rows.join(ranges, ["source_key", "range"]).withColumn("taken", repeats * F.col("size") + part).select(
        "row.*", *added
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of a mix: each as often as it is taken, the last copy cut after its last taken word."""
    copies = F.ceil(F.try_divide("taken", "size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    pieces = F.slice(F.split("text", WORD_END), F.lit(1), words.cast("int"))
    cut = F.when(words >= F.col("size"), F.col("text")).otherwise(F.array_join(pieces, ""))
    return rows.withColumn("text", cut).drop("copy", "size", "source_size", "target", "taken")
