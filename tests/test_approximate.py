"""Approximate ride statistics stay within their bound of ranks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from velora.operators import rides


def in_reach(values, found, share, bound=0.01):
    """Whether ``found`` is one of the sorted values with a rank within ``bound`` of the share."""
    low, high = bisect_left(values, found) + 1, bisect_right(values, found)
    return low <= high and low <= (share + bound) * len(values) + 1 and high >= (share - bound) * len(values) - 1


def test_distance_quantiles_are_distances_of_near_ranks(spark, sf001):
    r = spark.read.parquet(f"{sf001}/rides.parquet")
    distances = sorted(row.distance_m for row in rides.ride_distances(r).collect() if row.distance_m is not None)
    found = rides.distance_quantiles(r.union(r)).collect()
    assert [row["quantile"] for row in found] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert all(in_reach(distances, row.distance_m, row["quantile"]) for row in found)


def test_duration_medians_are_durations_of_near_ranks(spark, sf001):
    r, durations = spark.read.parquet(f"{sf001}/rides.parquet"), defaultdict(dict)
    for row in r.select("ride_id", "start_station_id", "tripduration").collect():
        if None not in tuple(row):
            durations[row.start_station_id][row.ride_id] = row.tripduration
    found = {row.station_id: row for row in rides.station_duration_median(r.union(r)).collect()}
    assert found.keys() == durations.keys()
    for station, by_ride in durations.items():
        assert found[station].rides == len(by_ride) and in_reach(sorted(by_ride.values()), found[station].median_s, 0.5)
