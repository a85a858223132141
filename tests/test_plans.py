"""Plan shape: no Python evaluation in relational queries, no all-pairs joins in pruned searches."""

import pytest

from velora.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["station_counts", "zone_counts", "genre_film_stats", "ride_distances",
                                  "station_daypart_means", "appliance_item_ratings", "film_pair_similarities"])
def test_no_python_udf(spark, sf001, name):
    p = _plan(getattr(catalog, name)(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize("name", ["closest_venue_pairs", "farthest_venue_pairs", "nearest_venue_per_venue", "venue_pair_distances"])
def test_no_cartesian_product(spark, sf001, name):
    p = _plan(getattr(catalog, name)(spark, sf001))
    assert "CartesianProduct" not in p


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = _plan(catalog.ride_distances(spark, sf001))
    assert "IsNotNull(start_station_id), IsNotNull(end_station_id)" in p.split("PushedFilters:")[1].split("]")[0]
    assert "bikeid" not in p.split("ReadSchema:")[1].split("\n")[0]
