"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.session import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that links lead to) for every node with a link.

    links: a and b, longs. Each round ties the larger neighbours of a node to its smallest one, then the
    smaller ones too, so chains shorten by half or more and every component ends as a star around its
    smallest node. Links are stored between rounds, and the driver only sees their checksum. No
    links give an empty table.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    checksum = (F.count("*"), F.expr("bit_xor(xxhash64(a, b))"))
    before = links.agg(*checksum).first()
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        links = stored(large.join(smallest, "a").select(tied.alias("a"), F.col("m").alias("b")).distinct(), "links")
        now = links.agg(*checksum).first()
        if now == before:
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
        before = now
