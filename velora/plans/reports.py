"""Report jobs: each reads raw files, computes its report and writes it to an output folder.

The output folder must not hold the outputs already: a job never replaces existing files.

Every job is one function ``run_<report>(spark, <inputs...>, out_dir)`` that returns the main report
table as read back from ``out_dir``; ``python -m velora.plans.reports <report> ...`` runs the same
function from the command line. Raw inputs are read with their declared schemas, fields bound by
position (CSV) or by name (JSON Lines).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.defaults import CHOSEN_GENRES, LOW_RATING_BELOW, SPLIT_SEED, TARGET_FILM, TOP_K
from velora.operators import appliances, films, forecast, recommend, rides, venues, zoning
from velora.operators.zones import zone_table
from velora.plans import catalog
from velora.session import checkpoint_root, job_session, materialize
from velora.sources import schemas
from velora.sources.readers import read_csv, read_geojson_features, read_json_lines
from velora.sources.writers import write_csv, write_table


def _save(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = f"{out_dir.rstrip('/')}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def run_venue_distance_report(spark: SparkSession, venues_csv: str, out_dir: str, header: bool = False) -> DataFrame:
    """The k venues nearest the default query point, then the k closest and k farthest pairs."""
    v = read_csv(spark, venues_csv, schemas.VENUES, header=header)
    report = venues.distance_report(v)
    return _save(spark, report, out_dir, "venue_distance_report")


def run_lowest_rated_appliances_report(
    spark: SparkSession, reviews_csv: str, meta_json: str, out_dir: str, below: float = LOW_RATING_BELOW, k: int = TOP_K
) -> DataFrame:
    """Mean rating over all reviews (``mean_rating/``), and the k lowest (rating, title) pairs among
    single reviews under the threshold, as CSV with header ``rating,title`` (``lowest_rated/``)."""
    reviews = read_csv(spark, reviews_csv, schemas.APPLIANCE_REVIEWS, header=False)
    meta = read_json_lines(spark, meta_json, schemas.APPLIANCE_META)
    write_csv(appliances.mean_rating(reviews), f"{out_dir}/mean_rating", single_file=True)
    ranked = _save(spark, appliances.lowest_rated_pairs(reviews, meta, below, k), out_dir, "lowest_rated_appliances_report")
    write_csv(ranked.orderBy("rank").select("rating", "title"), f"{out_dir}/lowest_rated", single_file=True)
    return ranked


def run_similar_films_report(
    spark: SparkSession, ratings_csv: str, films_csv: str, out_dir: str, target: int = TARGET_FILM, k: int = TOP_K
) -> DataFrame:
    """The k films most cosine-similar to ``target`` by per-user rating vectors."""
    ratings = read_csv(spark, ratings_csv, schemas.FILM_RATINGS, header=True)
    f = read_csv(spark, films_csv, schemas.FILMS, header=True)
    report = films.similar_films(f, films.current_ratings(ratings), target, k)
    return _save(spark, report, out_dir, "similar_films_report")


def run_zone_trip_report(spark: SparkSession, rides_csv: str, zones_geojson: str, out_dir: str) -> DataFrame:
    """Departures and arrivals per zone (``zone_counts/``, each direction busiest first, unmatched
    points as a NULL zone), the two-sided totals (the returned table) and the map table of totals
    with each feature's geometry (``zone_choropleth/``)."""
    r = read_csv(spark, rides_csv, schemas.RIDES, header=True)
    features = read_geojson_features(spark, zones_geojson)
    zones = zone_table(features)
    counts = materialize(zoning.zone_counts(r, zones))
    write_table(counts.orderBy("direction", F.col("trips").desc()), f"{out_dir}/zone_counts")
    totals = _save(
        spark, zoning.zone_totals(r, zones, counts=counts).select("zone_name", "total").orderBy(F.col("total").desc()),
        out_dir, "zone_trip_report",
    )
    write_table(zoning.choropleth_table(totals, features), f"{out_dir}/zone_choropleth")
    return totals.orderBy(F.col("total").desc())  # files read back have no order


def run_ride_distance_report(spark: SparkSession, rides_csv: str, out_dir: str) -> DataFrame:
    """Maximum, mean, sample deviation and exact median of ride distance in metres."""
    r = read_csv(spark, rides_csv, schemas.RIDES, header=True)
    return _save(spark, rides.distance_stats(r), out_dir, "ride_distance_report")


def run_station_demand_report(spark: SparkSession, rides_csv: str, out_dir: str) -> DataFrame:
    """Mean daily departures and arrivals per station, overall and per daypart for Wednesday and
    Sunday rides (the returned table); mean departures and arrivals per station and daypart with
    the station's coordinates (``daypart_means/``)."""
    r = read_csv(spark, rides_csv, schemas.RIDES, header=True)
    base = materialize(rides.demand_counts(r))
    write_table(rides.daypart_means(r, base), f"{out_dir}/daypart_means")
    return _save(spark, rides.demand_report(r, base=base), out_dir, "station_demand_report")


def run_genre_leaderboards_report(
    spark: SparkSession, films_csv: str, ratings_csv: str, out_dir: str, genres=CHOSEN_GENRES, k: int = TOP_K
) -> DataFrame:
    """Films per chosen genre, largest first (``genre_counts/``), and the most, least, best and
    worst rated films per genre among films with more than ten ratings (the returned table)."""
    f = read_csv(spark, films_csv, schemas.FILMS, header=True)
    ratings = films.current_ratings(read_csv(spark, ratings_csv, schemas.FILM_RATINGS, header=True))
    write_table(films.genre_film_counts(f, genres).orderBy(F.col("films").desc()), f"{out_dir}/genre_counts")
    return _save(spark, films.leaderboards(f, ratings, genres, k), out_dir, "genre_leaderboards_report")


def run_als_evaluation_report(spark: SparkSession, ratings_csv: str, out_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Training mean, mean-baseline RMSE and ALS RMSE on the hashed 80/20 split; column types of
    the ratings file are inferred. The fitted model is saved under ``model/``."""
    checkpoint_root(spark)
    raw = read_csv(spark, ratings_csv, None, header=True)
    ratings = films.current_ratings(raw.select("user_id", "movie_id", F.col("rating").cast("double"), "timestamp"))
    report = recommend.evaluate(ratings, seed=seed, save_to=f"{out_dir}/model")
    return _save(spark, report, out_dir, "als_evaluation_report")


def run_station_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The forecast of daily departures per station (the returned table), its error against that of one mean
    (``errors/``) and the fitted model (``model/``)."""
    predicted, errors = forecast.demand_forecast(spark.read.parquet(f"{data_dir}/rides.parquet"), save_to=f"{out_dir}/model")
    write_table(errors, f"{out_dir}/errors")
    return _save(spark, predicted, out_dir, "station_demand_forecast")


def run_als_model_selection(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The cross-validated errors of the recommender's settings, and the best model (``model/``)."""
    checkpoint_root(spark)
    ratings = films.current_ratings(spark.read.parquet(f"{data_dir}/film_ratings.parquet"))
    return _save(spark, recommend.select_model(ratings, save_to=f"{out_dir}/model"), out_dir, "als_model_selection")


def _table_job(query: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str, str], DataFrame]:
    """A job that writes a named query over a folder of Parquet tables."""
    return lambda spark, data_dir, out_dir: _save(spark, query(spark, data_dir), out_dir, query.__name__)


JOBS = {
    "venue_distance_report": (run_venue_distance_report, ["venues_csv"]),
    "lowest_rated_appliances_report": (run_lowest_rated_appliances_report, ["reviews_csv", "meta_json"]),
    "similar_films_report": (run_similar_films_report, ["ratings_csv", "films_csv"]),
    "zone_trip_report": (run_zone_trip_report, ["rides_csv", "zones_geojson"]),
    "ride_distance_report": (run_ride_distance_report, ["rides_csv"]),
    "station_demand_report": (run_station_demand_report, ["rides_csv"]),
    "genre_leaderboards_report": (run_genre_leaderboards_report, ["films_csv", "ratings_csv"]),
    "als_evaluation_report": (run_als_evaluation_report, ["ratings_csv"]),
    "station_demand_forecast": (run_station_demand_forecast, ["data_dir"]),
    "als_model_selection": (run_als_model_selection, ["data_dir"]),
    "station_capacity_plan": (_table_job(catalog.station_capacity_plan), ["data_dir"]),
    "bike_relocations": (_table_job(catalog.bike_relocations), ["data_dir"]),
    "venue_districts": (_table_job(catalog.venue_districts), ["data_dir"]),
    "appliance_brand_report": (_table_job(catalog.appliance_brand_report), ["data_dir"]),
    "fleet_daily_peak": (_table_job(catalog.fleet_daily_peak), ["data_dir"]),
    "rater_retention": (_table_job(catalog.rater_retention), ["data_dir"]),
    "appliance_rating_shifts": (_table_job(catalog.appliance_rating_shifts), ["data_dir"]),
    "venue_duplicates": (_table_job(catalog.venue_duplicates), ["data_dir"]),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="velora.plans.reports", description="Run one report job.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, inputs) in JOBS.items():
        p = sub.add_parser(name)
        for i in inputs:
            p.add_argument(f"--{i.replace('_', '-')}", dest=i, required=True)
        p.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    fn, inputs = JOBS[args.job]
    spark = job_session(args.job)
    result = fn(spark, *[getattr(args, i) for i in inputs], args.out)
    result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
