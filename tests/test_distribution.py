"""Exact statistics of many values against Python's own."""

import random
import statistics

from pyspark.sql import functions as F

from velora.operators.distribution import summary


def test_summary_equals_plain_statistics(spark, monkeypatch):
    draw = random.Random(9)
    groups = {"a": [draw.gauss(0, 100) for _ in range(4001)], "b": [3.5] * 500 + [draw.random() for _ in range(500)],
              None: [1.0, 2.0], "one": [7.0], "none": [], "same": [2.0] * 1000, "halves": [1.0] * 5 + [9.0] * 5}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that values lie in many ranges
    try:
        found = {r.g: r for r in summary(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]).collect()}
        all_rows = summary(spark.createDataFrame(rows, "g string, v double"), "v", []).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert set(found) == set(groups) and len(all_rows) == 1
    for r, values in [*((found[g], v) for g, v in groups.items()), (all_rows[0], [v for g in groups.values() for v in g])]:
        assert r["count"] == len(values)
        if not values:
            assert r["max"] is r["mean"] is r["stddev"] is r["median"] is None
            continue
        assert r["max"] == max(values) and r["median"] == statistics.median(values)
        assert abs(r["mean"] - statistics.fmean(values)) < 1e-9
        assert r["stddev"] is None if len(values) == 1 else abs(r["stddev"] - statistics.stdev(values)) < 1e-9
    nothing = summary(spark.range(0).select(F.lit(1.0).alias("v")), "v", []).collect()
    assert [tuple(r) for r in nothing] == [(0, None, None, None, None)]
