"""Film ratings: current ratings, per-film and per-genre statistics, leaderboards, similarity.

Rating events are upserts keyed by (user, film); the current rating is the latest event, ties to the
higher rating. Every statistic is first aggregated per film and only then joined to films and
genres, so a heavily rated film is combined before any shuffle join and the join sees one row per
film.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velora.defaults import CHOSEN_GENRES, MIN_RATINGS_EXCLUSIVE, TARGET_FILM, TOP_K
from velora.functions import genre_tokens
from velora.operators.pairs import pair_blocks, rank_rows
from velora.session import stored


def current_ratings(events: DataFrame) -> DataFrame:
    """Each user's current rating of each film: latest timestamp wins, then the higher rating.

    ``max(struct(timestamp, rating))`` is an ordinary aggregate, so it is combined map-side and the
    result does not depend on event order or on how events are batched. NULL ratings are ignored.
    """
    return (
        events.filter(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("timestamp", "rating")).alias("cur"))
        .select("user_id", "movie_id", F.col("cur.rating").alias("rating"), F.col("cur.timestamp").alias("timestamp"))
    )


def film_stats(ratings: DataFrame) -> DataFrame:
    """Per film with a current rating: ``mean_rating``, ``num_ratings`` and the sum of squares
    (used for vector norms). Films absent from the film table are kept."""
    return ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("mean_rating"),
        F.count(F.lit(1)).alias("num_ratings"),
        F.sum("rating").alias("sum_rating"),
        F.sum(F.col("rating") * F.col("rating")).alias("sum_sq"),
    )


def film_genres(films: DataFrame) -> DataFrame:
    """One row per film and distinct genre token it lists."""
    return films.select(
        "movie_id", "title", F.explode(genre_tokens("genres")).alias("genre")
    )


def genre_film_counts(films: DataFrame, genres=CHOSEN_GENRES) -> DataFrame:
    """Films listing each chosen genre, rated or not; genres with no film give no row."""
    g = film_genres(films).filter(F.col("genre").isin(list(genres)))
    return g.groupBy("genre").agg(F.countDistinct("movie_id").alias("films"))


def genre_film_stats(films: DataFrame, ratings: DataFrame, more_than: int = MIN_RATINGS_EXCLUSIVE) -> DataFrame:
    """Per genre and film: mean rating and rating count, for films with more than ``more_than``
    current ratings. Ratings of films missing from ``films`` are not used."""
    stats = film_stats(ratings).filter(F.col("num_ratings") > more_than)
    return film_genres(films).join(stats, "movie_id").select(
        "genre", "movie_id", "title", "mean_rating", "num_ratings"
    )


def genre_mean_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: films listing it, current ratings of those films and their mean (NULL if none).

    The mean is the sum of per-film sums over the sum of per-film counts, i.e. over all ratings.
    """
    stats = film_stats(ratings).select("movie_id", "num_ratings", "sum_rating")
    g = film_genres(films).join(stats, "movie_id", "left")
    return g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.coalesce(F.sum("num_ratings"), F.lit(0)).cast("bigint").alias("num_ratings"),
        F.try_divide(F.sum("sum_rating"), F.sum("num_ratings")).alias("mean_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Current ratings per rating value."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: number and mean of current ratings, first and last rating time (epoch seconds)."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("first_rated"),
        F.max("timestamp").alias("last_rated"),
    )


def yearly_means(ratings: DataFrame) -> DataFrame:
    """Per film and calendar year (UTC) of the rating time: number and mean of current ratings,
    to follow how opinion of a film drifts. The year is derived from whole days since the epoch,
    so it does not depend on the session time zone."""
    year = F.year(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")))
    return ratings.groupBy("movie_id", year.alias("year")).agg(
        F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("mean_rating")
    )


def genre_yearly_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and calendar year (UTC) of the rating time: films rated, current ratings and their mean.

    Ratings are summed per film and year before they meet the genres, so the join carries no single ratings.
    """
    sums = yearly_means(ratings).withColumn("total", F.col("mean_rating") * F.col("num_ratings"))
    genres = film_genres(films).select("movie_id", "genre").distinct()
    return genres.join(sums, "movie_id").groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("films"), F.sum("num_ratings").alias("num_ratings"),
        (F.sum("total") / F.sum("num_ratings")).alias("mean_rating"),
    )


BOARDS = (
    ("most_rated", "num_ratings", False),
    ("least_rated", "num_ratings", True),
    ("best_rated", "mean_rating", False),
    ("worst_rated", "mean_rating", True),
)


def leaderboards(
    films: DataFrame, ratings: DataFrame, genres=CHOSEN_GENRES, k: int = TOP_K, more_than: int = MIN_RATINGS_EXCLUSIVE,
    boards: tuple[str, ...] | None = None,
) -> DataFrame:
    """Per chosen genre, the top ``k`` films by rating count (most, least) and by mean (best,
    worst) among films with more than ``more_than`` ratings; ties go to the lower film id.

    The four boards come from one stats table, each as a ``row_number`` window per genre with a
    group limit, instead of one query per genre and board.
    """
    stats = genre_film_stats(films, ratings, more_than).filter(F.col("genre").isin(list(genres)))
    out = None
    for board, col, ascending in BOARDS:
        if boards is not None and board not in boards:
            continue
        key = F.col(col).asc() if ascending else F.col(col).desc()
        ranked = rank_rows(stats, [key, F.col("movie_id").asc()], k, partition_by=["genre"])
        ranked = ranked.select(
            F.lit(board).alias("board"), "genre", F.col("rank").cast("int").alias("rank"),
            "movie_id", "title", "mean_rating", "num_ratings",
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def _board(films: DataFrame, ratings: DataFrame, board: str, genres, k: int, more_than: int) -> DataFrame:
    return leaderboards(films, ratings, genres, k, more_than, boards=(board,)).drop("board")


def most_rated(films: DataFrame, ratings: DataFrame, genres=CHOSEN_GENRES, k: int = TOP_K, more_than: int = MIN_RATINGS_EXCLUSIVE) -> DataFrame:
    """Per genre, the ``k`` films with the most ratings (more than ``more_than``)."""
    return _board(films, ratings, "most_rated", genres, k, more_than)


def least_rated(films: DataFrame, ratings: DataFrame, genres=CHOSEN_GENRES, k: int = TOP_K, more_than: int = MIN_RATINGS_EXCLUSIVE) -> DataFrame:
    """Per genre, the ``k`` films with the fewest ratings among those with more than ``more_than``."""
    return _board(films, ratings, "least_rated", genres, k, more_than)


def best_rated(films: DataFrame, ratings: DataFrame, genres=CHOSEN_GENRES, k: int = TOP_K, more_than: int = MIN_RATINGS_EXCLUSIVE) -> DataFrame:
    """Per genre, the ``k`` films with the highest mean rating (more than ``more_than`` ratings)."""
    return _board(films, ratings, "best_rated", genres, k, more_than)


def worst_rated(films: DataFrame, ratings: DataFrame, genres=CHOSEN_GENRES, k: int = TOP_K, more_than: int = MIN_RATINGS_EXCLUSIVE) -> DataFrame:
    """Per genre, the ``k`` films with the lowest mean rating (more than ``more_than`` ratings)."""
    return _board(films, ratings, "worst_rated", genres, k, more_than)


def similar_by_mean(films: DataFrame, ratings: DataFrame, target: int = TARGET_FILM, k: int = TOP_K) -> DataFrame:
    """Cosine between one-element vectors: each film's mean current rating against the target's
    current rating from its lowest user id. For positive ratings every score is 1.0, the target
    included; the ranking then falls back to the lower film id. No rows for an unrated target."""
    t = (
        ratings.filter(F.col("movie_id") == F.lit(target))
        .agg(F.min_by("rating", "user_id").alias("t"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 0)
        .select("t")
    )
    means = film_stats(ratings).select("movie_id", "mean_rating")
    scored = (
        means.join(films.select("movie_id", "title"), "movie_id")
        .crossJoin(F.broadcast(t))
        .withColumn(
            "similarity",
            F.try_divide(F.col("mean_rating") * F.col("t"), F.abs(F.col("mean_rating")) * F.abs(F.col("t"))),
        )
    )
    ranked = rank_rows(scored, [F.col("similarity").desc_nulls_last(), F.col("movie_id").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "similarity")


def _norms(ratings: DataFrame) -> DataFrame:
    return film_stats(ratings).select("movie_id", F.sqrt("sum_sq").alias("norm"))


def similar_films(films: DataFrame, ratings: DataFrame, target: int = TARGET_FILM, k: int = TOP_K) -> DataFrame:
    """The ``k`` films most cosine-similar to ``target`` over per-user rating vectors (a missing
    rating counts 0, norms over the full vectors). Only films sharing a rater with the target.

    The target's raters are joined to all ratings on ``user_id``; the work is linear in the ratings
    of those users. Adaptive execution broadcasts the target side when its measured size is small.
    """
    known = films.select("movie_id", "title")
    rated = ratings.join(known.select("movie_id"), "movie_id", "left_semi")
    tgt = rated.filter(F.col("movie_id") == F.lit(target)).select("user_id", F.col("rating").alias("t_rating"))
    dots = (
        rated.filter(F.col("movie_id") != F.lit(target))
        .join(tgt, "user_id")
        .groupBy("movie_id")
        .agg(F.sum(F.col("rating") * F.col("t_rating")).alias("dot"))
    )
    norms = _norms(rated)
    t_norm = norms.filter(F.col("movie_id") == F.lit(target)).select(F.col("norm").alias("t_norm"))
    scored = (
        dots.join(norms, "movie_id")
        .crossJoin(F.broadcast(t_norm))
        .withColumn("similarity", F.try_divide(F.col("dot"), F.col("norm") * F.col("t_norm")))
        .join(known, "movie_id")
    )
    ranked = rank_rows(scored, [F.col("similarity").desc_nulls_last(), F.col("movie_id").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "movie_id", "title", "similarity")


def pair_similarities(films: DataFrame, ratings: DataFrame, chunk_rows: int = 20_000, most_rows: int = 2_000_000) -> DataFrame:
    """Cosine similarity of every pair of films (``movie_a < movie_b``) with a common rater.

    Films are dealt to blocks of ``chunk_rows`` ratings or more, and every two blocks meet in one task that holds all ratings
    of their films. It sums the products of common raters film by film, so only ratings are shuffled, never the
    products, of which a user with many ratings brings the square.
    """
    rated = ratings.join(films.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id", "rating")
    rated = stored(rated, "rated-films")
    blocks = pair_blocks(rated.sparkSession, rated.count(), chunk_rows, most_rows)
    # A rating without a user has no common rater, but counts in the norm.
    vectors = rated.groupBy("movie_id").agg(
        F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"),
        F.collect_list(F.when(F.col("user_id").isNotNull(), F.struct("user_id", F.col("rating").cast("double").alias("rating")))).alias("raters"),
    ).withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
    met = vectors.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "movie_id", "norm", "raters"
    )

    def similarities(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Defined here, with its imports, so it is shipped to the Python workers by value.
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        table = pa.Table.from_batches(batches)

        def side(block):
            part = table.filter(pc.equal(table["block"], block)).combine_chunks()
            ratings = pc.list_flatten(part["raters"]).combine_chunks()
            film = np.repeat(np.arange(len(part)), pc.list_value_length(part["raters"]).to_numpy())
            user, rating = (pc.struct_field(ratings, c).to_numpy(zero_copy_only=False) for c in ("user_id", "rating"))
            return part["movie_id"].to_numpy(), part["norm"].to_numpy(), film, user, rating

        ids_a, norms_a, film_a, user_a, rating_a = side(key[0])
        ids_b, norms_b, film_b, user_b, rating_b = side(key[1])
        del table
        order = np.argsort(user_b, kind="stable")
        film_b, user_b, rating_b = film_b[order], user_b[order], rating_b[order]
        # The ratings of b by the user of each rating of a: a range, since b is in order of users.
        first = np.searchsorted(user_b, user_a, "left")
        common = np.searchsorted(user_b, user_a, "right") - first
        ends = np.concatenate([[0], np.cumsum(common)])
        width = len(ids_b)
        films_at_once = max(1, 1_000_000 // max(1, width))
        for low in range(0, len(ids_a), films_at_once):
            high = min(low + films_at_once, len(ids_a))
            counts, dots = np.zeros((high - low) * width, dtype=np.int64), np.zeros((high - low) * width)
            at, stop = np.searchsorted(film_a, [low, high])
            while at < stop:
                # At most about a million products at once.
                to = min(stop, max(at + 1, np.searchsorted(ends, ends[at] + 1_000_000, "right") - 1))
                a = np.repeat(np.arange(at, to), common[at:to])
                b = np.arange(ends[at], ends[to]) + (first - ends[:-1])[a]
                pair = (film_a[a] - low) * width + film_b[b]
                counts += np.bincount(pair, minlength=len(counts))
                dots += np.bincount(pair, weights=rating_a[a] * rating_b[b], minlength=len(dots))
                at = to
            pairs = np.flatnonzero(counts)
            a, b = pairs // max(1, width) + low, pairs % max(1, width)
            if key[0] == key[1]:
                once = ids_a[a] < ids_b[b]
                pairs, a, b = pairs[once], a[once], b[once]
            norm = norms_a[a] * norms_b[b]
            with np.errstate(divide="ignore", invalid="ignore"):
                similarity = pa.array(dots[pairs] / norm, mask=norm == 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(ids_a[a], ids_b[b])), pa.array(np.maximum(ids_a[a], ids_b[b])), pa.array(counts[pairs]), similarity],
                ["movie_a", "movie_b", "common_raters", "similarity"],
            )

    # More partitions than pairs of blocks, so that few tasks get several of them.
    return met.repartition(2 * blocks * (blocks + 1), "i", "j").groupBy("i", "j").applyInArrow(
        similarities, "movie_a long, movie_b long, common_raters long, similarity double"
    )


def genre_distinct_raters(films: DataFrame, ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct raters per genre from mergeable HyperLogLog sketches.

    One sketch of user ids per film (a partial aggregate, so a film rated by most users costs one
    bounded sketch), then the sketches of a genre's films are unioned. The relative error is about
    ``1.04 / sqrt(2 ** lg_config_k)``.
    """
    rated = ratings.filter(F.col("rating").isNotNull())
    per_film = rated.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sk"))
    g = film_genres(films).select("movie_id", "genre").join(per_film, "movie_id")
    return g.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk", True)).cast("bigint").alias("raters")
    )


def rater_retention(events: DataFrame) -> DataFrame:
    """Of the users whose first rating fell in a month (UTC), how many rated in each later month.

    All events with a rating count, also those replaced later. A month in which no user of the cohort rated has no row.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")), "month")
    active = events.filter(F.col("rating").isNotNull()).select("user_id", month.alias("month")).distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"))
    all_users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", all_users).select(
        "cohort", "months_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )
