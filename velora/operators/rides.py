"""Bike-ride analytics: station demand by location, day, daypart and weekday, trip distances.

Every operator starts from :func:`unique_rides`, since the delivered records repeat some rides.
Aggregations group by small keys (station, date, daypart) and run as partial plus final
aggregates, so a busy station is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.defaults import DISTANCE_QUANTILES, REPORT_WEEKDAYS
from velora.functions import daypart, haversine_km
from velora.operators.distribution import summary

START, END = "start", "end"


def unique_rides(rides: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``ride_id``; repeated deliveries of a ride are identical copies.

    With ``cols``, only ``ride_id`` and those columns are kept, and copies are removed with
    ``distinct`` over them: because copies are identical this equals de-duplicating by id, and it
    runs as a hash aggregate that drops copies map-side, instead of sorting whole rows.
    """
    if cols is None:
        return rides.dropDuplicates(["ride_id"])
    keep = ["ride_id"] + [c for c in cols if c != "ride_id"]
    return rides.select(*keep).distinct()


def end_columns(names: bool = False) -> list[str]:
    """Ride columns that :func:`ride_ends` reads (station ids, coordinates, times; optionally names)."""
    cols = [f"{side}_station_{f}" for side in ("start", "end") for f in ("id", "latitude", "longitude")]
    cols += ["starttime", "stoptime"]
    if names:
        cols += ["start_station_name", "end_station_name"]
    return cols


def ride_ends(rides: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot each ride into its two ends: ``ride_id, direction, station_id, name, lat, lon, ts``
    (plus the ride columns named in ``keep``).

    ``direction`` is 'start' (start station, start time) or 'end' (end station, stop time).
    Coordinates are widened from float to double exactly.
    """
    def end(direction: str, prefix: str, ts: str):
        name = f"{prefix}_station_name"
        return F.struct(
            F.lit(direction).alias("direction"),
            F.col(f"{prefix}_station_id").alias("station_id"),
            (F.col(name) if name in rides.columns else F.lit(None).cast("string")).alias("name"),
            F.col(f"{prefix}_station_latitude").cast("double").alias("lat"),
            F.col(f"{prefix}_station_longitude").cast("double").alias("lon"),
            F.col(ts).alias("ts"),
        )

    return rides.select(
        "ride_id",
        *keep,
        F.inline(F.array(end(START, "start", "starttime"), end(END, "end", "stoptime"))),
    )


def station_counts(rides: DataFrame) -> DataFrame:
    """Departures and arrivals per station location ``(station_id, lat, lon)``.

    A moved station gives one row per coordinate pair; a NULL id with coordinates is its own row;
    an end with no id and no coordinates is not counted.
    """
    ends = ride_ends(unique_rides(rides, end_columns())).filter(
        F.col("station_id").isNotNull() | F.col("lat").isNotNull() | F.col("lon").isNotNull()
    )
    return ends.groupBy("direction", "station_id", "lat", "lon").agg(
        F.count(F.lit(1)).alias("trips")
    )


def ride_distances(rides: DataFrame) -> DataFrame:
    """Start-to-end great-circle distance in metres of every ride between two different stations."""
    # Copies of a ride are identical, so filtering before de-duplication keeps the same rides and
    # lets the predicates reach the Parquet scan.
    r = unique_rides(rides.filter(
        F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull()
        & (F.col("start_station_id") != F.col("end_station_id"))
    ), [c for c in end_columns() if c.endswith(("_id", "itude"))] + ["usertype"])
    dist = haversine_km(
        F.col("start_station_latitude").cast("double"),
        F.col("start_station_longitude").cast("double"),
        F.col("end_station_latitude").cast("double"),
        F.col("end_station_longitude").cast("double"),
    ) * F.lit(1000.0)
    return r.select("ride_id", "start_station_id", "end_station_id", dist.alias("distance_m"), "usertype")


_DISTANCE_NAMES = {"count": "rides", "max": "max_m", "mean": "mean_m", "stddev": "stddev_m", "median": "median_m"}


def distance_stats(rides: DataFrame) -> DataFrame:
    """Maximum, mean, sample standard deviation and exact median of ride distances (metres), in one row."""
    return summary(ride_distances(rides), "distance_m", []).withColumnsRenamed(_DISTANCE_NAMES).drop("rides")


def distance_stats_by_usertype(rides: DataFrame) -> DataFrame:
    """The distance statistics per ``usertype`` (NULL is its own group), with the count of rides that
    have a distance; a group without any keeps its row."""
    return summary(ride_distances(rides), "distance_m", ["usertype"]).withColumnsRenamed(_DISTANCE_NAMES)


def distance_quantiles(rides: DataFrame, quantiles=DISTANCE_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate distance quantiles (metres); rank error at most ``1 / accuracy`` of the count."""
    qs = list(quantiles)
    d = ride_distances(rides).filter(F.col("distance_m").isNotNull())
    agg = d.agg(F.percentile_approx("distance_m", qs, accuracy).alias("v"))
    return agg.select(
        F.posexplode("v").alias("i", "distance_m")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"),
        "distance_m",
    )


def station_duration_median(rides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per start station: exact ride count and approximate median trip duration in seconds."""
    r = unique_rides(rides.filter(
        F.col("start_station_id").isNotNull() & F.col("tripduration").isNotNull()
    ), ["start_station_id", "tripduration"])
    return r.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.percentile_approx("tripduration", 0.5, accuracy).cast("int").alias("median_s"),
    )


def _counted_ends(rides: DataFrame) -> DataFrame:
    """Ride ends with a station id and a time, with their calendar day and daypart."""
    return (
        ride_ends(unique_rides(rides, end_columns()))
        .filter(F.col("station_id").isNotNull() & F.col("ts").isNotNull())
        .withColumn("day", F.to_date("ts"))
        .withColumn("daypart", daypart("ts"))
    )


def station_daily_counts(rides: DataFrame) -> DataFrame:
    """Departures per station and start date, arrivals per station and stop date."""
    return _counted_ends(rides).groupBy("direction", "station_id", "day").agg(
        F.count(F.lit(1)).alias("trips")
    )


def demand_counts(rides: DataFrame) -> DataFrame:
    """The base of all station-demand figures: ride ends with a station id counted per
    ``direction, station_id, lat, lon, day, daypart, start_weekday``.

    ``day`` and ``daypart`` come from the end's own time (NULL when it is missing);
    ``start_weekday`` (1 = Sunday .. 7 = Saturday) always from the ride's start. One scan, one
    de-duplication and one aggregate; the result is bounded by stations x dates x dayparts, so
    every daily, daypart and weekday mean is derived from it without touching the rides again.
    """
    r = unique_rides(rides, end_columns()).withColumn("start_weekday", F.dayofweek("starttime"))
    ends = ride_ends(r, keep=("start_weekday",)).filter(F.col("station_id").isNotNull())
    return ends.groupBy(
        "direction", "station_id", "lat", "lon",
        F.to_date("ts").alias("day"), daypart("ts").alias("daypart"), "start_weekday",
    ).agg(F.count(F.lit(1)).alias("n"))


def _means(base: DataFrame, keys: list[str], weekday: int | None = None) -> DataFrame:
    """Mean over active dates of the daily counts per ``direction, station_id, *keys``."""
    b = base.filter(F.col("day").isNotNull())
    if weekday is not None:
        b = b.filter(F.col("start_weekday") == F.lit(weekday))
    daily = b.groupBy("direction", "station_id", *keys, "day").agg(F.sum("n").alias("trips"))
    return daily.groupBy("direction", "station_id", *keys).agg(F.avg("trips").alias("mean_trips"))


def station_daily_means(rides: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Per station, mean departures and mean arrivals per active date; stations with both only."""
    base = demand_counts(rides) if base is None else base
    return _pivot_means(_means(base, []), ["station_id"])


def with_dayparts(rides: DataFrame) -> DataFrame:
    """One row per ride with the daypart of its start and of its stop."""
    return unique_rides(rides, ["starttime", "stoptime"]).select(
        "ride_id",
        daypart("starttime").alias("start_daypart"),
        daypart("stoptime").alias("end_daypart"),
    )


def station_coordinates(rides: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Distinct ``(direction, station_id, lat, lon)`` seen for each station id on each side."""
    base = demand_counts(rides) if base is None else base
    return base.select("direction", "station_id", "lat", "lon").distinct()


def daypart_means(rides: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Mean daily rides per station and daypart for each direction, repeated once per coordinate
    pair the station had on that side (a moved station gives two rows with one mean)."""
    base = demand_counts(rides) if base is None else base
    means = _means(base, ["daypart"])
    return means.join(station_coordinates(rides, base), ["direction", "station_id"], "left").select(
        "direction", "station_id", "daypart", "mean_trips", "lat", "lon"
    )


def heatmap_frames(rides: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """One frame per daypart: the sorted list of (lat, lon, mean_starts) over start locations.

    A frame holds one entry per station location, a set fixed by the station network, so it is the
    size of a map layer, not of the ride data.
    """
    starts = daypart_means(rides, base).filter(F.col("direction") == START)
    return starts.groupBy("daypart").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("lat").alias("lat"),
                    F.col("lon").alias("lon"),
                    F.col("mean_trips").alias("mean_starts"),
                )
            )
        ).alias("points")
    )


def weekday_profile(rides: DataFrame, weekday: int, base: DataFrame | None = None) -> DataFrame:
    """For rides starting on ``weekday`` (1 = Sunday .. 7 = Saturday): mean daily departures and
    arrivals per station and daypart; arrivals are dated and bucketed by their stop time. Only cells
    with both directions, taken from one aggregate instead of a join."""
    base = demand_counts(rides) if base is None else base
    return _pivot_means(_means(base, ["daypart"], weekday), ["station_id", "daypart"])


def _pivot_means(means: DataFrame, keys: list[str]) -> DataFrame:
    return (
        means.groupBy(*keys)
        .agg(
            F.max(F.when(F.col("direction") == START, F.col("mean_trips"))).alias("mean_starts"),
            F.max(F.when(F.col("direction") == END, F.col("mean_trips"))).alias("mean_ends"),
        )
        .filter(F.col("mean_starts").isNotNull() & F.col("mean_ends").isNotNull())
    )


def station_pair_flows(rides: DataFrame) -> DataFrame:
    """Rides per ordered (start station, end station) pair with both ids present."""
    r = unique_rides(rides.filter(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    ), ["start_station_id", "end_station_id"])
    return r.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips"))


def station_daily_net_flow(rides: DataFrame) -> DataFrame:
    """Per station and date: departures, arrivals and ``net = arrivals - departures``."""
    ends = _counted_ends(rides)
    return (
        ends.groupBy("station_id", "day")
        .agg(
            F.count(F.when(F.col("direction") == START, F.lit(1))).alias("departures"),
            F.count(F.when(F.col("direction") == END, F.lit(1))).alias("arrivals"),
        )
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def station_hour_net_flow(rides: DataFrame) -> DataFrame:
    """Per station and wall-clock hour of day: departures, arrivals, the dates with either, and the
    mean net arrivals per such date. Positive where bikes pile up, negative where they run out."""
    ends = ride_ends(unique_rides(rides, end_columns())).filter(F.col("station_id").isNotNull() & F.col("ts").isNotNull())
    daily = ends.groupBy("station_id", F.hour("ts").alias("hour"), F.to_date("ts").alias("day")).agg(
        F.count_if(F.col("direction") == START).alias("departures"), F.count_if(F.col("direction") == END).alias("arrivals")
    )
    return (
        daily.groupBy("station_id", "hour")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.count(F.lit(1)).alias("days_active"))
        .withColumn("mean_net", (F.col("arrivals") - F.col("departures")) / F.col("days_active"))
    )


def station_hourly_demand(rides: DataFrame) -> DataFrame:
    """Departures per start station and wall-clock hour, the number of dates with a departure in
    that hour, and departures per such date."""
    r = unique_rides(rides.filter(F.col("start_station_id").isNotNull()), ["start_station_id", "starttime"])
    daily = r.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.hour("starttime").alias("hour"),
        F.to_date("starttime").alias("day"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        daily.groupBy("station_id", "hour")
        .agg(F.sum("n").alias("departures"), F.count(F.lit(1)).alias("days_active"))
        .withColumn("mean_per_active_day", F.col("departures") / F.col("days_active"))
    )


def station_directory(rides: DataFrame) -> DataFrame:
    """Every distinct (station_id, name, lat, lon) seen at a ride end, with its number of uses and
    first and last time seen."""
    ends = ride_ends(unique_rides(rides, end_columns(names=True))).filter(F.col("station_id").isNotNull())
    return ends.groupBy("station_id", "name", "lat", "lon").agg(
        F.count(F.lit(1)).alias("uses"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def daily_ride_totals(rides: DataFrame) -> DataFrame:
    """Rides per start date, by user type, and round trips (same non-NULL station at both ends)."""
    r = unique_rides(rides, ["starttime", "usertype", "start_station_id", "end_station_id"])
    return r.groupBy(F.to_date("starttime").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("usertype") == "Subscriber", F.lit(1))).alias("subscriber_rides"),
        F.count(F.when(F.col("usertype") == "Customer", F.lit(1))).alias("customer_rides"),
        F.count(
            F.when(
                F.col("end_station_id").isNotNull()
                & (F.col("start_station_id") == F.col("end_station_id")),
                F.lit(1),
            )
        ).alias("round_trips"),
    )


def round_trip_share(rides: DataFrame) -> DataFrame:
    """Per start station: rides, rides returning to the same station, and their share."""
    r = unique_rides(rides.filter(F.col("start_station_id").isNotNull()), ["start_station_id", "end_station_id"])
    return (
        r.groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count(F.when(F.col("end_station_id") == F.col("start_station_id"), F.lit(1))).alias("round_trips"),
        )
        .withColumn("share", F.col("round_trips") / F.col("rides"))
    )


def demand_report(rides: DataFrame, weekdays=REPORT_WEEKDAYS, base: DataFrame | None = None) -> DataFrame:
    """Mean daily departures and arrivals per station ('daily', daypart NULL) and, for each named
    weekday, per station and daypart of the rides starting that weekday. All sections come from
    one :func:`demand_counts` base."""
    base = demand_counts(rides) if base is None else base
    daily = station_daily_means(rides, base).select(
        F.lit("daily").alias("section"),
        "station_id",
        F.lit(None).cast("string").alias("daypart"),
        "mean_starts",
        "mean_ends",
    )
    out = daily
    for name, wd in weekdays:
        out = out.unionByName(
            weekday_profile(rides, wd, base).select(
                F.lit(name).alias("section"), "station_id", "daypart", "mean_starts", "mean_ends"
            )
        )
    return out
