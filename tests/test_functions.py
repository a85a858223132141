import math

import pytest
from pyspark.sql import functions as F

from velora.functions import daypart, genre_tokens


def test_daypart_boundaries(spark):
    times = ["05:59", "06:00", "11:59", "12:00", "17:59", "18:00", "23:59", "00:00"]
    df = spark.createDataFrame([(f"2024-02-01 {t}:00",) for t in times] + [(None,)], "s string")
    got = [r[0] for r in df.select(daypart(F.to_timestamp_ntz("s"))).collect()]
    assert got == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night", None]


def test_genre_tokens_are_exact_and_distinct(spark):
    df = spark.createDataFrame([("Drama|Comedy|",), ("drama | Comedy",), (None,), ("(no genre)",), ("A|A",)], "g string")
    got = [r[0] for r in df.select(genre_tokens("g")).collect()]
    assert got == [["Drama", "Comedy"], ["drama ", " Comedy"], None, ["(no genre)"], ["A"]]


SQUARE = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
HOLED = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]], [[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0], [1.0, 1.0]]]]
MULTI = [[[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]], [[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]]]]
