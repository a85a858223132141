from velora.operators import appliances


def test_brand_report_prices_and_reviews(spark):
    meta = spark.createDataFrame(
        [("a", "X", "$1,249.00"), ("a", "X", "$1,249.00"), ("b", "X", "$5.00 - $20.00"), ("c", "X", ""), ("d", None, "12.00"), ("e", None, None),
         ("f", "x", "$3"), ("g", "Y", "$1,2"), ("h", "X", "$7.5"), ("i", "X", "from $9")], "asin string, brand string, price string")
    reviews = spark.createDataFrame(
        [("a", "u", 5.0, 1), ("a", "u", 5.0, 1), ("a", "u", 2.0, 2), ("b", "v", 2.0, 1), ("c", "v", None, 1), ("A", "v", 1.0, 1), ("d", "v", 4.0, 1)],
        "item string, user string, rating double, timestamp long")
    assert {tuple(r) for r in appliances.brand_report(meta, reviews).collect()} == {
        ("X", 5, 3, 12.5, 3, 3.0), (None, 2, 0, None, 1, 4.0), ("x", 1, 1, 3.0, 0, None), ("Y", 1, 0, None, 0, None)}
