"""When ratings of appliances moved to a new level."""

from velora.operators import appliances


def test_shifts_of_made_up_reviews(spark):
    rows = [("fell", f"u{i}", 5.0 if i < 12 else 1.0, i) for i in range(30)]
    rows += [("level", f"u{i}", 4.0, i // 2) for i in range(26)]  # all splits tie, so the earliest allowed one counts
    rows += [("few", f"u{i}", float(i % 5), i) for i in range(21)]
    rows += [("at once", f"u{i}", 3.0, 7) for i in range(40)]
    rows += [("fell", "none", None, 3)]
    reviews = spark.createDataFrame(rows + rows[:9], "item string, user string, rating double, timestamp long")
    meta = spark.createDataFrame([("fell", "Dryer"), ("fell", "Dryer"), ("x", "Oven")], "asin string, title string")
    found = {tuple(r) for r in appliances.rating_shifts(reviews, meta).collect()}
    assert found == {("fell", "Dryer", 12, 12, 5.0, 18, 1.0), ("level", None, 6, 12, 4.0, 14, 4.0)}
