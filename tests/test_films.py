import itertools
import math

from velora.operators import films

R = "user_id bigint, movie_id bigint, rating double, timestamp bigint"
F_ = "movie_id bigint, title string, genres string"


def test_current_rating_latest_then_higher(spark):
    ev = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (1, 2, None, 30), (1, 2, 1.0, 5),
                                (2, 1, 5.0, 7), (2, 1, 5.0, 7)], R)
    got = {(r.user_id, r.movie_id): (r.rating, r.timestamp) for r in films.current_ratings(ev).collect()}
    assert got == {(1, 1): (4.0, 20), (1, 2): (1.0, 5), (2, 1): (5.0, 7)}


def test_more_than_ten_ratings_and_two_genres(spark):
    fl = spark.createDataFrame([(1, "Ten", "Drama"), (2, "Eleven", "Drama|Comedy")], F_)
    rows = [(u, 1, 3.0, 1) for u in range(10)] + [(u, 2, 4.0, 1) for u in range(11)]
    cur = films.current_ratings(spark.createDataFrame(rows, R))
    got = {(r.genre, r.movie_id) for r in films.genre_film_stats(fl, cur).collect()}
    assert got == {("Drama", 2), ("Comedy", 2)}


def test_leaderboard_ties_go_to_lower_id(spark):
    fl = spark.createDataFrame([(m, f"t{m}", "Drama") for m in range(1, 14)], F_)
    rows = [(u, m, 3.0, 1) for m in range(1, 14) for u in range(11)]
    cur = films.current_ratings(spark.createDataFrame(rows, R))
    b = films.leaderboards(fl, cur, genres=("Drama",), k=10)
    most = [r.movie_id for r in b.filter("board = 'most_rated'").orderBy("rank").collect()]
    assert most == list(range(1, 11))


def test_similarity_needs_a_common_rater(spark):
    fl = spark.createDataFrame([(589, "t", "Drama"), (2, "u", "Drama"), (3, "v", "Drama")], F_)
    cur = films.current_ratings(spark.createDataFrame([(1, 589, 4.0, 1), (1, 2, 2.0, 1), (2, 3, 5.0, 1)], R))
    got = {r.movie_id: r.similarity for r in films.similar_films(fl, cur).collect()}
    assert set(got) == {2} and math.isclose(got[2], 1.0)
    by_mean = {r.movie_id: r.similarity for r in films.similar_by_mean(fl, cur).collect()}
    assert by_mean == {589: 1.0, 2: 1.0, 3: 1.0}


def test_pair_similarities_brute_force(spark):
    rows = [(u, m, float((u * m) % 5 + 1), 0) for u in range(6) for m in range(5) if (u + m) % 3]
    fl = spark.createDataFrame([(m, f"t{m}", "X") for m in range(5)], F_)
    cur = films.current_ratings(spark.createDataFrame(rows, R))
    got = {(r.movie_a, r.movie_b): (r.common_raters, r.similarity) for r in films.pair_similarities(fl, cur, chunk_rows=2).collect()}
    vec = {}
    for u, m, r, _ in rows:
        vec.setdefault(m, {})[u] = r
    want = {}
    for a, b in itertools.combinations(sorted(vec), 2):
        common = set(vec[a]) & set(vec[b])
        if common:
            dot = sum(vec[a][u] * vec[b][u] for u in common)
            na = math.sqrt(sum(x * x for x in vec[a].values()))
            nb = math.sqrt(sum(x * x for x in vec[b].values()))
            want[(a, b)] = (len(common), dot / (na * nb))
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-12)


def test_pair_similarities_shuffle_ratings_and_not_pairs(spark):
    fl = spark.createDataFrame([(m, f"t{m}", "X") for m in range(60)], F_)
    # One user rated all films, so there are 30 times as many pairs as ratings; a film rated 0 has no direction.
    cur = films.current_ratings(spark.createDataFrame([(1, m, float(m % 5), 0) for m in range(60)], R))
    pairs = films.pair_similarities(fl, cur, chunk_rows=20)
    exchanges = [line for line in pairs._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange" in line]
    assert exchanges and not any("movie_a" in line for line in exchanges)
    got = pairs.collect()
    assert len({(r.movie_a, r.movie_b) for r in got}) == len(got) == 60 * 59 // 2
    assert all((r.similarity is None) == (r.movie_a % 5 == 0 or r.movie_b % 5 == 0) for r in got)


def test_distinct_raters_sketch_within_tolerance(spark):
    fl = spark.createDataFrame([(1, "a", "Drama|Comedy"), (2, "b", "Drama")], F_)
    rows = [(u, 1 + u % 2, 3.0, 0) for u in range(5000)]
    got = {r.genre: r.raters for r in films.genre_distinct_raters(fl, spark.createDataFrame(rows, R)).collect()}
    assert abs(got["Drama"] - 5000) <= 250 and abs(got["Comedy"] - 2500) <= 125


def test_single_boards_equal_the_combined_leaderboards(spark, sf001):
    fl = spark.read.parquet(f"{sf001}/films.parquet")
    cur = films.current_ratings(spark.read.parquet(f"{sf001}/film_ratings.parquet"))
    all_boards = films.leaderboards(fl, cur)
    for fn in (films.most_rated, films.least_rated, films.best_rated, films.worst_rated):
        one = fn(fl, cur)
        assert one.exceptAll(all_boards.filter(f"board = '{fn.__name__}'").drop("board")).count() == 0


def test_yearly_genre_means_run_over_ratings(spark):
    fl = spark.createDataFrame([(1, "One", "Drama|Drama|Comedy"), (2, "Two", "Drama"), (3, "Three", None)], F_)
    y2009, y2010 = 1_240_000_000, 1_270_000_000
    ev = spark.createDataFrame([(1, 1, 1.0, y2009), (1, 1, 5.0, y2010), (2, 1, 2.0, y2010), (1, 2, 2.0, y2010), (3, 2, 4.0, y2009),
                                (1, 3, 3.0, y2009), (1, 9, 3.0, y2009)], R)
    got = {tuple(r) for r in films.genre_yearly_ratings(fl, films.current_ratings(ev)).collect()}
    assert got == {("Drama", 2010, 2, 3, 3.0), ("Comedy", 2010, 1, 2, 3.5), ("Drama", 2009, 1, 1, 4.0)}
