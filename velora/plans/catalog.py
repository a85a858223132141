"""Named queries over a folder of Parquet tables.

Each function takes a session and the folder holding ``rides.parquet``, ``zone_features.parquet``,
``films.parquet``, ``film_ratings.parquet``, ``appliance_reviews.parquet``,
``appliance_meta.parquet`` and ``venues.parquet``, and returns a lazy DataFrame with the query's
published columns, unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velora.operators import appliances, districts, films, fleet, forecast, recommend, rides, venues, zoning
from velora.operators.zones import zone_table
from velora.session import work_dir
from velora.sources import tables
from velora.sources.schemas import RIDE_COLUMNS


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _current(spark, d):
    return films.current_ratings(_t(spark, d, "film_ratings"))


def _zones(spark, d):
    return zone_table(_t(spark, d, "zone_features"))


# --- venues --------------------------------------------------------------------------------


def venue_distances_to_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in km from every venue to the default point."""
    return venues.distances_to_point(_t(spark, data_dir, "venues")).select("place_id", "name", "distance_km")


def nearest_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 venues nearest the default point."""
    return venues.nearest(_t(spark, data_dir, "venues")).select("rank", "place_id", "name", "distance_km")


def venue_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between every unordered pair of venues."""
    return venues.pair_distances(_t(spark, data_dir, "venues")).select("id_a", "id_b", "name_a", "name_b", "distance_km")


def venue_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues and mean seat count per grid cell, for coverage maps."""
    return venues.cell_density(_t(spark, data_dir, "venues"))


def closest_venue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 closest venue pairs."""
    return venues.closest_pairs(_t(spark, data_dir, "venues")).select(
        "rank", "id_a", "id_b", "name_a", "name_b", "distance_km"
    )


def farthest_venue_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 farthest venue pairs."""
    return venues.farthest_pairs(_t(spark, data_dir, "venues")).select(
        "rank", "id_a", "id_b", "name_a", "name_b", "distance_km"
    )


def venues_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues within 1 km of the default point."""
    return venues.within_radius(_t(spark, data_dir, "venues")).select("place_id", "name", "distance_km")


def nearest_venue_per_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located venue's nearest other venue."""
    return venues.nearest_neighbours(_t(spark, data_dir, "venues")).select("place_id", "neighbor_id", "distance_km")


# --- loaders working on the stored tables ----------------------------------------------------


def load_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone polygons from the zone features, written as a table and read back."""
    out = work_dir(spark, "zones")
    return tables.load_zones(spark, _t(spark, data_dir, "zone_features"), out).select(
        "zone_id", "zone_name", "borough", "location_id", "geometry_type", "polygons"
    )


def ingest_rides_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rides stored once per ride_id (invalid ones quarantined)."""
    base = work_dir(spark, "rides")
    return tables.ingest_rides(spark, _t(spark, data_dir, "rides"), f"{base}/rides", f"{base}/quarantine")


def merge_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events merged into a stored current-ratings table."""
    out = work_dir(spark, "ratings")
    return tables.merge_ratings(spark, _t(spark, data_dir, "film_ratings"), out)


# --- rides --------------------------------------------------------------------------------


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per station location."""
    return rides.station_counts(_t(spark, data_dir, "rides")).select("direction", "station_id", "lat", "lon", "trips")


def ride_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in metres of every ride between two different stations."""
    return rides.ride_distances(_t(spark, data_dir, "rides")).select(
        "ride_id", "start_station_id", "end_station_id", "distance_m"
    )


def ride_distance_stats_by_usertype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance statistics per user type."""
    return rides.distance_stats_by_usertype(_t(spark, data_dir, "rides")).select(
        "usertype", "rides", "max_m", "mean_m", "stddev_m", "median_m"
    )


def ride_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distance quantiles."""
    return rides.distance_quantiles(_t(spark, data_dir, "rides"))


def station_duration_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median duration per start station."""
    return rides.station_duration_median(_t(spark, data_dir, "rides"))


def station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per start date and arrivals per stop date, per station."""
    return rides.station_daily_counts(_t(spark, data_dir, "rides")).select("direction", "station_id", "day", "trips")


def ride_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daypart of each ride's start and stop."""
    return rides.with_dayparts(_t(spark, data_dir, "rides"))


def station_daypart_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily rides per station, direction and daypart, with coordinates."""
    return rides.daypart_means(_t(spark, data_dir, "rides"))


def daypart_heatmap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map frames of mean departures per daypart."""
    return rides.heatmap_frames(_t(spark, data_dir, "rides"))


def weekday_station_profile(spark: SparkSession, data_dir: str, weekday: int = 4) -> DataFrame:
    """Per station and daypart, mean departures and arrivals of rides starting on a weekday
    (default 4, Wednesday)."""
    return rides.weekday_profile(_t(spark, data_dir, "rides"), weekday)


def station_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per ordered station pair."""
    return rides.station_pair_flows(_t(spark, data_dir, "rides"))


def station_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and date."""
    return rides.station_daily_net_flow(_t(spark, data_dir, "rides")).select(
        "station_id", "day", "departures", "arrivals", "net"
    )


def station_hour_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean net arrivals per station and hour of day, for rebalancing schedules."""
    return rides.station_hour_net_flow(_t(spark, data_dir, "rides"))


def station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station and hour of day."""
    return rides.station_hourly_demand(_t(spark, data_dir, "rides")).select(
        "station_id", "hour", "departures", "days_active", "mean_per_active_day"
    )


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station identities with first and last use."""
    return rides.station_directory(_t(spark, data_dir, "rides")).select(
        "station_id", "name", "lat", "lon", "uses", "first_seen", "last_seen"
    )


def daily_ride_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per start date by user type, round trips apart."""
    return rides.daily_ride_totals(_t(spark, data_dir, "rides"))


# --- zones --------------------------------------------------------------------------------


def station_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone of every distinct station location."""
    return zoning.station_zones(_t(spark, data_dir, "rides"), _zones(spark, data_dir))


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ends per direction and zone."""
    return zoning.zone_counts(_t(spark, data_dir, "rides"), _zones(spark, data_dir))


def zone_totals_one_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures plus arrivals per named zone, a missing side counting 0."""
    return zoning.zone_totals(_t(spark, data_dir, "rides"), _zones(spark, data_dir), keep_one_sided=True).select(
        "zone_name", "departures", "arrivals", "total"
    )


def zone_choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone feature: geometry and the zone's two-sided total."""
    totals = zoning.zone_totals(_t(spark, data_dir, "rides"), _zones(spark, data_dir))
    return zoning.choropleth_table(totals, _t(spark, data_dir, "zone_features"))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides between origin and destination zones."""
    return zoning.zone_flow_matrix(_t(spark, data_dir, "rides"), _zones(spark, data_dir))


def zone_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per zone and hour of day."""
    return zoning.zone_hourly_flows(_t(spark, data_dir, "rides"), _zones(spark, data_dir)).select(
        "zone_name", "hour", "departures", "arrivals"
    )


def station_round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each start station's rides that return to it."""
    return rides.round_trip_share(_t(spark, data_dir, "rides")).select("station_id", "rides", "round_trips", "share")


# --- appliances -----------------------------------------------------------------------------


def mean_appliance_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating over all appliance reviews."""
    return appliances.mean_rating(_t(spark, data_dir, "appliance_reviews"))


def appliance_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reviews, mean rating and title."""
    return appliances.item_ratings(_t(spark, data_dir, "appliance_reviews"), _t(spark, data_dir, "appliance_meta"))


def lowest_mean_rated_appliances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 products with the lowest mean among those with more than 10 reviews."""
    return appliances.lowest_mean_rated(_t(spark, data_dir, "appliance_reviews"), _t(spark, data_dir, "appliance_meta"))


# --- films --------------------------------------------------------------------------------


def film_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current rating and rating count per film."""
    return films.film_stats(_current(spark, data_dir)).select("movie_id", "mean_rating", "num_ratings")


def film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film and genre."""
    return films.film_genres(_t(spark, data_dir, "films"))


def film_yearly_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current rating per film and rating year."""
    return films.yearly_means(_current(spark, data_dir)).select("movie_id", "year", "num_ratings", "mean_rating")


def genre_film_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per chosen genre."""
    return films.genre_film_counts(_t(spark, data_dir, "films"))


def genre_film_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and film with more than 10 ratings: mean and count."""
    return films.genre_film_stats(_t(spark, data_dir, "films"), _current(spark, data_dir))


def genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: films, ratings and mean rating."""
    return films.genre_mean_ratings(_t(spark, data_dir, "films"), _current(spark, data_dir))


def genre_yearly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rated, ratings and mean rating per genre and year."""
    return films.genre_yearly_ratings(_t(spark, data_dir, "films"), _current(spark, data_dir))


def film_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings per rating value."""
    return films.rating_histogram(_current(spark, data_dir))


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, mean, first and last rating time."""
    return films.user_activity(_current(spark, data_dir))


def similar_films_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films ranked by the one-element-vector cosine to film 589."""
    return films.similar_by_mean(_t(spark, data_dir, "films"), _current(spark, data_dir)).select(
        "rank", "movie_id", "title", "similarity"
    )


def film_pair_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every film pair with a common rater."""
    return films.pair_similarities(_t(spark, data_dir, "films"), _current(spark, data_dir)).select(
        "movie_a", "movie_b", "common_raters", "similarity"
    )


def similar_films_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 films most similar to film 589 (computed exactly, which meets the approximate
    query's requirements)."""
    return films.similar_films(_t(spark, data_dir, "films"), _current(spark, data_dir)).select(
        "rank", "movie_id", "similarity"
    )


def genre_distinct_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raters per genre from HyperLogLog sketches."""
    return films.genre_distinct_raters(_t(spark, data_dir, "films"), _t(spark, data_dir, "film_ratings"))


# --- recommendation -----------------------------------------------------------------------


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with their hash split."""
    return recommend.split_ratings(_current(spark, data_dir))


def mean_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean predicted for every test rating."""
    train, test = recommend.train_test(_current(spark, data_dir))
    return recommend.mean_baseline(train, test).select("user_id", "movie_id", "rating", "prediction")


def _fitted(spark, data_dir):
    train, test = recommend.train_test(_current(spark, data_dir))
    fm = recommend.fit_als(train, save_to=f"{work_dir(spark, 'als')}/model")
    return fm, train, test


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and film factors of the ALS model fitted on the training split."""
    fm, _, _ = _fitted(spark, data_dir)
    return recommend.factor_table(fm)


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS scores of the test ratings whose user and film occur in training."""
    fm, _, test = _fitted(spark, data_dir)
    return recommend.predict(fm, test)


def als_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unrated films per training user by ALS score."""
    fm, train, _ = _fitted(spark, data_dir)
    return recommend.top_recommendations(fm, train, _t(spark, data_dir, "films"))


def als_similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 films whose ALS factors are most cosine-similar to film 589's."""
    fm, _, _ = _fitted(spark, data_dir)
    return recommend.similar_items(fm, _t(spark, data_dir, "films")).select("rank", "movie_id", "title", "similarity")


# --- streaming ----------------------------------------------------------------------------


def _stream_dirs(spark, name):
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_ride_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides streamed from the table folder into a table holding each ride once."""
    from velora import streaming

    out, ck = _stream_dirs(spark, "stream-rides")
    return streaming.ride_dedup(spark, data_dir, out, ck, pattern="rides.parquet").select(*RIDE_COLUMNS)


def stream_station_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming distinct departures per start station and hour window."""
    from velora import streaming

    out, ck = _stream_dirs(spark, "stream-hourly")
    return streaming.station_hourly_departures(spark, data_dir, out, ck, pattern="rides.parquet").select(
        "station_id", "window_start", "departures"
    )


def stream_zone_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming departures per start zone and date."""
    from velora import streaming

    out, ck = _stream_dirs(spark, "stream-zones")
    return streaming.zone_daily_departures(spark, data_dir, _zones(spark, data_dir), out, ck, pattern="rides.parquet").select(
        "zone_name", "day", "departures"
    )


def stream_film_rating_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming upsert of rating events into the current-ratings table."""
    from velora import streaming

    out, ck = _stream_dirs(spark, "stream-ratings")
    return streaming.rating_upserts(spark, data_dir, out, ck, pattern="film_ratings.parquet")


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each bike's latest ride left it, kept by a stream of rides."""
    from velora import streaming

    out, ck = _stream_dirs(spark, "stream-positions")
    return streaming.bike_positions(spark, data_dir, out, ck, pattern="rides.parquet")


# --- planning ------------------------------------------------------------------------------


def station_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the fewest bikes and docks with which all rides work out."""
    return fleet.capacity_plan(_t(spark, data_dir, "rides"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of bikes between stations that no ride explains."""
    return fleet.relocations(_t(spark, data_dir, "rides"))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's departures on the latest fifth of the days, and what the days before let expect."""
    return forecast.demand_forecast(_t(spark, data_dir, "rides"), save_to=work_dir(spark, "demand-model"))[0]


def als_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated errors of six recommender settings, and the test error of the best one."""
    return recommend.select_model(_current(spark, data_dir), save_to=work_dir(spark, "selected-model"))


def venue_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dining district of each venue, if it lies in one."""
    return districts.venue_districts(_t(spark, data_dir, "venues"))


def appliance_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, median price and review ratings per appliance brand."""
    return appliances.brand_report(_t(spark, data_dir, "appliance_meta"), _t(spark, data_dir, "appliance_reviews"))


def fleet_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the most bikes out at once, when that was, and the hours ridden."""
    return fleet.daily_peak(_t(spark, data_dir, "rides"))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users who began rating in a month still rate in each later one."""
    return films.rater_retention(_t(spark, data_dir, "film_ratings"))


def appliance_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each appliance's ratings moved to a new level."""
    return appliances.rating_shifts(_t(spark, data_dir, "appliance_reviews"), _t(spark, data_dir, "appliance_meta"))


def venue_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue records under different ids that may register the same place twice."""
    return venues.possible_duplicates(_t(spark, data_dir, "venues"))
