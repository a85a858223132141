"""Appliance reviews and product metadata.

Reviews are deduplicated on the whole row (exact repeats count once) and aggregated per product code
before the join to metadata, so the join sees one row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.defaults import LOW_RATING_BELOW, MIN_REVIEWS_EXCLUSIVE, TOP_K
from velora.operators.distribution import medians, value_counts
from velora.operators.pairs import rank_rows
from velora.session import materialize


def counted_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that count: exact repeated rows once, NULL ratings dropped. A user's several
    reviews of one item all count."""
    return reviews.distinct().filter(F.col("rating").isNotNull())


def products(meta: DataFrame) -> DataFrame:
    """One metadata row per ``asin``; repeated rows of a product are identical copies."""
    return meta.dropDuplicates(["asin"])


def mean_rating(reviews: DataFrame) -> DataFrame:
    """Mean over review rows (not a mean of product means) and the number of rows counted."""
    return counted_reviews(reviews).agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("reviews")
    )


def item_ratings(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Per product code: review count, mean rating and title (NULL when the product is unknown)."""
    per_item = counted_reviews(reviews).groupBy("item").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating")
    )
    titles = products(meta).select(F.col("asin").alias("item"), "title")
    return per_item.join(titles, "item", "left").select("item", "reviews", "mean_rating", "title")


def lowest_mean_rated(reviews: DataFrame, meta: DataFrame, k: int = TOP_K, min_reviews: int = MIN_REVIEWS_EXCLUSIVE) -> DataFrame:
    """The ``k`` products with the lowest mean rating among those with more than ``min_reviews``
    reviews; ties go to the lower product code. Products missing from the metadata still rank."""
    items = item_ratings(reviews, meta).filter(F.col("reviews") > min_reviews)
    ranked = rank_rows(items, [F.col("mean_rating").asc(), F.col("item").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "item", "title", "mean_rating", "reviews")


def lowest_rated_pairs(reviews: DataFrame, meta: DataFrame, below: float = LOW_RATING_BELOW, k: int = TOP_K) -> DataFrame:
    """The ``k`` lowest distinct (rating, title) pairs among single reviews rated below ``below``.

    Single reviews are ranked, not product means. Empty titles are dropped, NULL titles kept and
    sorted last. Two products with one title and rating merge into one row.
    """
    low = reviews.filter(F.col("rating") < F.lit(below)).select("item", "rating")
    titles = meta.select(F.col("asin").alias("item"), "title").distinct()
    pairs = (
        low.join(titles, "item")
        .filter(F.col("title").isNull() | (F.col("title") != F.lit("")))
        .select("rating", "title")
        .distinct()
    )
    ranked = rank_rows(pairs, [F.col("rating").asc(), F.col("title").asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "rating", "title")


_AMOUNT = r"\$((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?)"


def price(text: str) -> Column:
    """The price in dollars that a text like ``$1,249.00`` states, or the midpoint of a range like
    ``$5.00 - $19.99``; NULL for any other text."""
    pattern = rf"^{_AMOUNT}(?:\s*-\s*{_AMOUNT})?$"

    def amount(group: int) -> Column:
        found = F.regexp_replace(F.regexp_extract(text, pattern, group), ",", "")
        return F.when(found != "", found).cast("double")

    return F.when(amount(2).isNull(), amount(1)).otherwise((amount(1) + amount(2)) / 2)


def brand_report(meta: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per brand as stored (NULL is its own row): products, those with a price, their exact median price,
    the reviews of its products and the mean over these."""
    priced = products(meta.select("asin", "brand", "price")).withColumn("price", price("price"))
    rated = counted_reviews(reviews).groupBy(F.col("item").alias("asin")).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    brands = priced.join(rated, "asin", "left").groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"), F.count("price").alias("priced_products"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"), (F.sum("stars") / F.sum("n")).alias("mean_rating"),
    )
    typical = medians(value_counts(priced, "price", ["brand"]), ["brand"])
    out = brands.alias("b").join(typical.alias("t"), F.col("b.brand").eqNullSafe(F.col("t.brand")), "left")
    return out.select("b.brand", "products", "priced_products", F.col("median").alias("median_price"), "reviews", "mean_rating")


def rating_shifts(reviews: DataFrame, meta: DataFrame, more_than: int = 10) -> DataFrame:
    """Per product, the time that splits its reviews into two levels of rating most clearly.

    Both sides need more than ``more_than`` reviews. The split has the highest ``reviews_before * reviews_after *
    (mean_after - mean_before)^2``; of splits within a relative 1e-9 of it, the earliest counts. Reviews are
    added up per instant and dealt to ranges of time, so a product with most of all reviews is spread over many tasks.
    """
    instants = counted_reviews(reviews).groupBy("item", "timestamp").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    instants = materialize(instants.repartitionByRange("item", "timestamp").withColumn("part", F.spark_partition_id()))
    parts = instants.groupBy("item", "part").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    whole, earlier = Window.partitionBy("item"), Window.partitionBy("item").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("item", "part", *(F.sum(c).over(w).alias(f"{name}_{c}") for c in ("n", "stars") for name, w in (("all", whole), ("earlier", earlier))))
    in_part = Window.partitionBy("item", "part").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)

    def before(c: str) -> Column:
        return F.coalesce(F.col(f"earlier_{c}"), F.lit(0)) + F.coalesce(F.sum(c).over(in_part), F.lit(0))

    splits = instants.join(parts, ["item", "part"]).withColumns({"reviews_before": before("n"), "stars_before": before("stars")})
    splits = splits.withColumn("reviews_after", F.col("all_n") - F.col("reviews_before"))
    splits = splits.filter((F.col("reviews_before") > more_than) & (F.col("reviews_after") > more_than)).withColumns({
        "mean_before": F.col("stars_before") / F.col("reviews_before"),
        "mean_after": (F.col("all_stars") - F.col("stars_before")) / F.col("reviews_after"),
    })
    gap = F.col("mean_after") - F.col("mean_before")
    splits = splits.withColumn("score", F.col("reviews_before").cast("double") * F.col("reviews_after") * gap * gap)
    best = splits.groupBy("item").agg(F.max("score").alias("best"))
    columns = ["reviews_before", "mean_before", "reviews_after", "mean_after"]
    found = splits.join(best, "item").filter(F.col("score") >= F.col("best") * (1 - 1e-9)).groupBy("item").agg(
        F.min(F.struct("timestamp", *columns)).alias("split")
    )
    titles = products(meta).select(F.col("asin").alias("item"), "title")
    return found.join(titles, "item", "left").select("item", "title", F.col("split.timestamp").alias("shifted_at"), *(f"split.{c}" for c in columns))
