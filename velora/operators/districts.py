"""Districts: dense areas of venues of any shape, apart from scattered single venues.

A venue is core if enough venues, itself included, lie within the radius. Core venues within the radius of each
other share a district, however long the chain.

Venues lie on a 3-D grid over their unit vectors, so the poles and the antimeridian need no special
care. Its cells are so small that any two venues of one cell are within the radius. A cell with enough venues
is thus core as a whole, and only venues of emptier cells are compared one by one. Cells are joined through one
venue for each of their corners first, and venue by venue only where no two of these are near.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.functions import EARTH_RADIUS_KM, haversine_km, unit_vector
from velora.operators.components import components
from velora.operators.venues import located
from velora.session import stored

#: Each cell has so many parts along an axis.
PARTS = 8


def _near(a: str, b: str, radius_km: float) -> Column:
    return haversine_km(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon") <= F.lit(radius_km)


def _spots(places: DataFrame, side: float) -> DataFrame:
    """One row per exact location: its venues, their lowest id, its cell and the part of the cell."""
    spots = places.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("venues"), F.min("place_id").alias("id"))
    fine = [F.floor(c / F.lit(side / PARTS)) for c in unit_vector("lat", "lon")]
    return spots.select("*", F.struct(*(F.floor(f / PARTS).alias(n) for f, n in zip(fine, "xyz"))).alias("cell"),
                        F.struct(*(f.alias(n) for f, n in zip(fine, "xyz"))).alias("part"))


def _gap(a: str, b: str, side: float) -> Column:
    """The least distance, as a chord, between points of two cubes of a grid."""
    steps = (F.greatest(F.abs(F.col(f"{a}.{n}") - F.col(f"{b}.{n}")) - 1, F.lit(0)) for n in "xyz")
    return F.sqrt(sum(s * s for s in steps)) * F.lit(side)


def _neighbours(cells: DataFrame, side: float, chord: float) -> DataFrame:
    """Pairs of different occupied cells, each both ways, that may hold venues within the radius."""
    steps = F.expr("sequence(-2, 2)")
    around = cells.select("cell")
    for n in "xyz":
        around = around.withColumn(n, F.explode(steps)).withColumn(n, F.col(f"cell.{n}") + F.col(n))
    # Only cells that the surface of the sphere passes through can hold venues.
    low = sum(F.pow(F.least(F.abs(F.col(n)), F.abs(F.col(n) + 1)) * F.lit(side), F.lit(2.0)) for n in "xyz")
    high = sum(F.pow(F.greatest(F.abs(F.col(n)), F.abs(F.col(n) + 1)) * F.lit(side), F.lit(2.0)) for n in "xyz")
    around = around.filter((low <= 1 + 1e-9) & (high >= 1 - 1e-9)).select("cell", F.struct(*"xyz").alias("other"))
    around = around.filter((F.col("cell") != F.col("other")) & (_gap("cell", "other", side) <= chord))
    return around.join(cells.select(F.col("cell").alias("other")), "other").select("cell", "other")


def _linked_cells(core: DataFrame, neighbours: DataFrame, side: float, chord: float, radius_km: float) -> DataFrame:
    """Pairs of cells, each once, that hold core venues within the radius of each other."""
    pairs = neighbours.filter(F.col("cell") < F.col("other"))
    corners = core.groupBy("cell", "part").agg(F.min_by(F.struct("lat", "lon"), "id").alias("spot"))

    def ends(rows: DataFrame, spot: Column) -> tuple[DataFrame, DataFrame]:
        return (rows.select("cell", F.col("part").alias("a_part"), spot.alias("a")),
                rows.select(F.col("cell").alias("other"), F.col("part").alias("b_part"), spot.alias("b")))

    left, right = ends(corners, F.col("spot"))
    parts = stored(
        pairs.join(left, "cell").join(right, "other").filter(_gap("a_part", "b_part", side / PARTS) <= chord)
        .select("cell", "other", "a_part", "b_part", _near("a", "b", radius_km).alias("near")), "cell-parts",
    )
    linked = stored(parts.filter("near").select("cell", "other").distinct(), "linked-cells")
    left, right = ends(core, F.struct("lat", "lon"))
    rest = parts.join(linked, ["cell", "other"], "left_anti").join(left, ["cell", "a_part"]).join(right, ["other", "b_part"])
    return linked.union(rest.filter(_near("a", "b", radius_km)).select("cell", "other").distinct())


def venue_districts(venues: DataFrame, radius_km: float = 0.3, min_venues: int = 3) -> DataFrame:
    """``place_id``, ``district_id`` (the lowest id of the district's core venues) and ``is_core`` for every
    venue with both coordinates.

    A venue that is not core joins the district of the nearest core venue within the radius, ties to the lower
    id; without one its district is NULL. The radius is above 0 and inclusive.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be above 0")
    chord = 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * (1 + 1e-9) + 1e-12
    side = chord / math.sqrt(3) * (1 - 1e-6)
    places = located(venues)
    spots = stored(_spots(places, side), "venue-spots")
    cells = stored(spots.groupBy("cell").agg((F.sum("venues") >= min_venues).alias("full")), "venue-cells")
    neighbours = stored(_neighbours(cells, side, chord), "venue-neighbours")

    # Of the spots in emptier cells: the venues within the radius.
    single = spots.join(cells.filter(~F.col("full")), "cell").drop("full")
    near = neighbours.union(cells.select("cell", F.col("cell").alias("other")))
    around = single.alias("a").join(near, "cell").join(spots.select(F.col("cell").alias("other"), "lat", "lon", "venues").alias("b"), "other")
    counted = around.filter(_near("a", "b", radius_km)).groupBy("a.id").agg(F.sum("b.venues").alias("around"))
    single = stored(single.join(counted, "id").withColumn("is_core", F.col("around") >= min_venues).drop("around"), "venue-single")
    core = stored(
        spots.join(cells.filter("full"), "cell").drop("full").unionByName(single.filter("is_core").drop("is_core")), "venue-core"
    )

    nodes = core.groupBy("cell").agg(F.min("id").alias("node"))
    links = _linked_cells(core, neighbours, side, chord, radius_km)
    links = links.join(nodes, "cell").withColumnRenamed("node", "a").join(nodes.withColumnsRenamed({"cell": "other", "node": "b"}), "other")
    joined = nodes.join(components(links.select("a", "b")), "node", "left")
    districts = stored(joined.select("cell", F.coalesce("component", "node").alias("district_id")), "cell-districts")

    alone = single.filter(~F.col("is_core")).select("cell", "lat", "lon")
    reached = alone.alias("a").join(near, "cell").join(core.select(F.col("cell").alias("other"), "lat", "lon", "id").alias("b"), "other")
    nearest = F.min_by("other", F.struct(haversine_km("a.lat", "a.lon", "b.lat", "b.lon"), F.col("b.id")))
    reached = reached.filter(_near("a", "b", radius_km)).groupBy("a.lat", "a.lon").agg(nearest.alias("cell"))
    found = core.join(districts, "cell").select("lat", "lon", "district_id", F.lit(True).alias("is_core")).union(
        reached.join(districts, "cell").select("lat", "lon", "district_id", F.lit(False))
    )
    return places.join(found, ["lat", "lon"], "left").select("place_id", "district_id", F.coalesce("is_core", F.lit(False)).alias("is_core"))
