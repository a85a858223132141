"""Rides aggregated by city zone.

Ride ends are first counted per exact coordinate pair (a partial aggregate, so a busy station is
combined map-side), then each distinct coordinate pair is zoned once, and the counts are summed per
zone. The point-in-polygon test therefore runs per location, not per ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.operators.rides import END, START, end_columns, ride_ends, unique_rides
from velora.operators.zones import choose_cell_size, zone_lookup


def station_zones(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone of every distinct ride-end location ``(station_id, lat, lon)`` with coordinates."""
    locs = (
        ride_ends(rides)
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("station_id", "lat", "lon")
        .distinct()
    )
    coords = locs.select(F.col("lon").alias("_x"), F.col("lat").alias("_y")).distinct()
    hits = zone_lookup(coords, zones, choose_cell_size(zones))
    cond = (F.col("lon") == F.col("_x")) & (F.col("lat") == F.col("_y"))
    return locs.join(hits, cond, "left").select("station_id", "lat", "lon", "zone_id", "zone_name")


def _zoned_end_counts(rides: DataFrame, zones: DataFrame) -> DataFrame:
    counts = (
        ride_ends(unique_rides(rides, end_columns()))
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("direction", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    coords = counts.select(F.col("lon").alias("_x"), F.col("lat").alias("_y")).distinct()
    hits = zone_lookup(coords, zones, choose_cell_size(zones))
    cond = (F.col("lon") == F.col("_x")) & (F.col("lat") == F.col("_y"))
    return counts.join(hits, cond, "left").select("direction", "zone_name", "trips")


def zone_counts(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Ride ends per direction and zone name; ends in no zone or an unnamed zone share the NULL row."""
    return _zoned_end_counts(rides, zones).groupBy("direction", "zone_name").agg(
        F.sum("trips").cast("bigint").alias("trips")
    )


def zone_totals(rides: DataFrame, zones: DataFrame, keep_one_sided: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Departures, arrivals and their total per named zone. By default zones missing either
    direction are dropped; with ``keep_one_sided`` the missing side counts 0. ``counts`` may pass
    an already computed :func:`zone_counts`."""
    c = (zone_counts(rides, zones) if counts is None else counts).filter(F.col("zone_name").isNotNull())
    t = c.groupBy("zone_name").agg(
        F.sum(F.when(F.col("direction") == START, F.col("trips"))).alias("departures"),
        F.sum(F.when(F.col("direction") == END, F.col("trips"))).alias("arrivals"),
    )
    if not keep_one_sided:
        t = t.filter(F.col("departures").isNotNull() & F.col("arrivals").isNotNull())
    t = t.select(
        "zone_name",
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
    )
    return t.withColumn("total", F.col("departures") + F.col("arrivals"))


def choropleth_table(totals: DataFrame, features: DataFrame) -> DataFrame:
    """Per zone feature whose name has a total: ``zone_id, zone_name, total, geometry`` (GeoJSON
    text). Features sharing a name repeat the total; unnamed features get no row."""
    f = features.select(F.col("feature_no").alias("zone_id"), F.col("zone").alias("zone_name"), "geometry")
    return f.join(totals.select("zone_name", "total"), "zone_name").select("zone_id", "zone_name", "total", "geometry")


def zone_flow_matrix(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides from each origin zone to each destination zone, both ends zoned by coordinates.
    Rides missing a coordinate are not counted; NULL zones are kept as their own rows."""
    coords = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]
    r = unique_rides(rides, coords).select(
        F.col("start_station_latitude").cast("double").alias("slat"),
        F.col("start_station_longitude").cast("double").alias("slon"),
        F.col("end_station_latitude").cast("double").alias("elat"),
        F.col("end_station_longitude").cast("double").alias("elon"),
    ).filter("slat IS NOT NULL AND slon IS NOT NULL AND elat IS NOT NULL AND elon IS NOT NULL")
    od = r.groupBy("slat", "slon", "elat", "elon").agg(F.count(F.lit(1)).alias("trips"))
    coords = (
        od.select(F.col("slon").alias("_x"), F.col("slat").alias("_y"))
        .unionByName(od.select(F.col("elon").alias("_x"), F.col("elat").alias("_y")))
        .distinct()
    )
    hits = zone_lookup(coords, zones, choose_cell_size(zones))
    o = hits.select(F.col("_x").alias("ox"), F.col("_y").alias("oy"), F.col("zone_name").alias("origin_zone"))
    d = hits.select(F.col("_x").alias("dx"), F.col("_y").alias("dy"), F.col("zone_name").alias("destination_zone"))
    j = (
        od.join(o, (F.col("slon") == F.col("ox")) & (F.col("slat") == F.col("oy")), "left")
        .join(d, (F.col("elon") == F.col("dx")) & (F.col("elat") == F.col("dy")), "left")
    )
    return j.groupBy("origin_zone", "destination_zone").agg(F.sum("trips").cast("bigint").alias("trips"))


def zone_hourly_flows(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Departures and arrivals per zone name and wall-clock hour, for dispatch planning.

    Each ride end with coordinates and a time counts in the zone containing it (NULL zone for none
    or an unnamed one), at the hour of its own time. Ends are counted per location and hour first,
    so only distinct locations are zoned.
    """
    ends = (
        ride_ends(unique_rides(rides, end_columns()))
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("ts").isNotNull())
        .groupBy("direction", "lat", "lon", F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    coords = ends.select(F.col("lon").alias("_x"), F.col("lat").alias("_y")).distinct()
    hits = zone_lookup(coords, zones, choose_cell_size(zones))
    j = ends.join(hits, (F.col("lon") == F.col("_x")) & (F.col("lat") == F.col("_y")), "left")
    return j.groupBy("zone_name", "hour").agg(
        F.coalesce(F.sum(F.when(F.col("direction") == START, F.col("trips"))), F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce(F.sum(F.when(F.col("direction") == END, F.col("trips"))), F.lit(0)).cast("bigint").alias("arrivals"),
    )
