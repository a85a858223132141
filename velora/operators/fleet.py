"""Where bikes are: how many a station needs, how many are out at once, and which ones moved without a ride.

All follow events in time order. Each date of a station or bike is worked through on its own, and only one
row per date is put in order over the whole period. So a station or bike with a large share of all rides
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.operators.rides import START, end_columns, ride_ends, unique_rides


def capacity_plan(rides: DataFrame) -> DataFrame:
    """Per station: departures, arrivals, and the fewest bikes and docks with which all rides work out.

    The balance is arrivals minus departures so far. ``bikes_needed`` is how far it ever falls below 0, and
    ``docks_needed`` adds the highest balance. Events at one instant apply together. Ride ends without a
    station or a time do not count.
    """
    ends = ride_ends(unique_rides(rides, end_columns())).filter(F.col("station_id").isNotNull() & F.col("ts").isNotNull())
    started = F.count_if(F.col("direction") == START)
    instants = ends.groupBy("station_id", F.to_date("ts").alias("day"), "ts").agg(
        started.alias("departures"), (F.count(F.lit(1)) - started).alias("arrivals")
    )
    change = F.col("arrivals") - F.col("departures")
    days = instants.withColumn("balance", F.sum(change).over(Window.partitionBy("station_id", "day").orderBy("ts"))).groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.min("balance").alias("lowest"), F.max("balance").alias("highest"),
    )
    earlier = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum(change).over(earlier), F.lit(0)))
    return days.groupBy("station_id").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.greatest(F.lit(0), -F.min(F.col("before") + F.col("lowest"))).alias("bikes_needed"),
        F.greatest(F.lit(0), F.max(F.col("before") + F.col("highest"))).alias("highest"),
    ).select("station_id", "departures", "arrivals", "bikes_needed", (F.col("bikes_needed") + F.col("highest")).alias("docks_needed"))


def relocations(rides: DataFrame) -> DataFrame:
    """The moves of bikes between stations that no ride explains, such as transfers by truck.

    A bike was moved if its next ride, by start time and then ride id, starts at another station than the one
    where the ride before ended. A ride with an unknown station on that side gives no move.
    ``ride_id`` and ``found_at`` belong to the later ride, ``left_at`` is when the earlier one stopped.
    """
    r = unique_rides(rides, ["bikeid", "starttime", "stoptime", "start_station_id", "end_station_id"]).select(
        "bikeid", F.to_date("starttime").alias("day"), F.struct("starttime", "ride_id", "stoptime", "start_station_id", "end_station_id").alias("ride")
    )
    within = r.withColumn("before", F.lag("ride").over(Window.partitionBy("bikeid", "day").orderBy("ride")))
    days = r.groupBy("bikeid", "day").agg(F.min("ride").alias("ride"), F.max("ride").alias("last"))
    between = days.select("bikeid", "day", "ride", F.lag("last").over(Window.partitionBy("bikeid").orderBy("day")).alias("before"))
    return within.unionByName(between).filter(F.col("before.end_station_id") != F.col("ride.start_station_id")).select(
        "ride.ride_id", "bikeid", F.col("before.end_station_id").alias("from_station_id"),
        F.col("ride.start_station_id").alias("to_station_id"), F.col("before.stoptime").alias("left_at"),
        F.col("ride.starttime").alias("found_at"),
    )


def daily_peak(rides: DataFrame) -> DataFrame:
    """Per date with a ride under way: the most rides at one instant, the first such instant, and the hours ridden.

    A ride is under way from its start up to, but not including, its stop; rides without a later stop do not count.
    Changes are added up within minutes, then minutes within dates, then dates, so no task needs all rides of a date, and
    a ride of many days is two changes however long it lasts. Dates without any change keep the number of the date before.
    """
    r = unique_rides(rides, ["starttime", "stoptime"]).filter(F.col("stoptime") > F.col("starttime"))
    ends = F.array(F.struct(F.col("starttime").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("stoptime").alias("ts"), F.lit(-1).alias("change")))
    changes = r.select(F.inline(ends)).groupBy("ts").agg(F.sum("change").alias("change"))
    # What earlier dates leave is there from midnight, unless it changes at that instant.
    midnights = changes.select(F.to_date("ts").cast("timestamp_ntz").alias("ts"), F.lit(0).cast("long")).distinct()
    changes = changes.union(midnights).groupBy("ts").agg(F.sum("change").alias("change")).withColumns({
        "day": F.to_date("ts"), "minute": F.hour("ts") * 60 + F.minute("ts"), "left": F.expr("86400 - hour(ts) * 3600 - minute(ts) * 60 - extract(SECOND FROM ts)"),
    })

    def first_peak(height: Column) -> Column:
        return F.min(F.struct((-height).alias("height"), "ts"))

    steps = changes.withColumn("height", F.sum("change").over(Window.partitionBy("day", "minute").orderBy("ts")))
    minutes = steps.groupBy("day", "minute").agg(
        F.sum("change").alias("change"), F.sum(F.col("change") * F.col("left")).alias("seconds"), first_peak(F.col("height")).alias("peak")
    )
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("before", F.coalesce(F.sum("change").over(so_far.partitionBy("day")), F.lit(0))).withColumn("ts", F.col("peak.ts"))
    days = minutes.groupBy("day").agg(
        F.sum("change").alias("change"), F.sum("seconds").alias("seconds"), first_peak(F.col("before") - F.col("peak.height")).alias("peak")
    )
    by_day = Window.orderBy("day")
    days = days.withColumns({
        "before": F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)), "next": F.lead("day").over(by_day),
    })
    busy = days.select(
        "day", (F.col("before") - F.col("peak.height")).alias("peak_in_use"), F.col("peak.ts").alias("peak_at"),
        ((F.col("before") * 86400 + F.col("seconds")).cast("double") / 3600).alias("bike_hours"),
    )
    after = F.col("before") + F.col("change")
    quiet = days.filter((after > 0) & (F.datediff("next", "day") > 1)).select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), after.alias("peak_in_use")
    ).select("day", "peak_in_use", F.col("day").cast("timestamp_ntz").alias("peak_at"), (F.col("peak_in_use") * 24).cast("double").alias("bike_hours"))
    return busy.filter("peak_in_use > 0").unionByName(quiet)
