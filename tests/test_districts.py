"""Districts of venues, and connected components, against brute force."""

import math
import random

import pytest

from velora.operators.components import components
from velora.operators.districts import venue_districts


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1)))


def brute_force(places, radius, least):
    near = {i: [j for j in places if distance(places[i], places[j]) <= radius] for i in places}
    core = {i for i in places if len(near[i]) >= least}
    district = {}
    for i in sorted(core):
        waiting = [i] if i not in district else []
        while waiting:
            at = waiting.pop()
            if at not in district:
                district[at] = i
                waiting += [j for j in near[at] if j in core]
    rows = {(i, district[i], True) for i in core}
    for i in places.keys() - core:
        reached = min(((distance(places[i], places[j]), j) for j in near[i] if j in core), default=None)
        rows.add((i, district[reached[1]] if reached else None, False))
    return rows


def made(spark, places):
    return spark.createDataFrame([(i, "x", lat, lon) for i, (lat, lon) in places.items()], "id long, name string, latitude_wgs84 double, longitude_wgs84 double")


@pytest.mark.parametrize("centre", [(55.75, 37.6), (10.0, 180.0), (89.999, 0.0), (0.0, 0.0)])
def test_equals_brute_force(spark, centre):
    draw, places = random.Random(7), {}
    for i in draw.sample(range(10_000), 400):
        lat = centre[0] + draw.gauss(0, 0.01)
        lon = centre[1] + draw.gauss(0, 0.01) / max(math.cos(math.radians(centre[0])), 0.01)
        places[i] = (min(lat, 90.0), (lon + 180) % 360 - 180)
    ids = list(places)
    for i, j in zip(ids[:40], ids[40:80]):  # several venues at one spot
        places[i] = places[j]
    places |= {20_000 + i: (centre[0] - 0.5 - 0.002 * i, centre[1] % 180) for i in range(60)}  # a long chain
    expected = brute_force(places, 0.3, 3)
    rows = made(spark, places)
    odd = spark.createDataFrame([(-1, "x", None, 1.0), (-2, "x", 1.0, None)], rows.schema)
    found = [tuple(r) for r in venue_districts(rows.union(odd).union(rows.limit(30))).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_dense_areas_and_ties(spark):
    draw = random.Random(8)
    places = {i: (50 + draw.uniform(0, 0.006), 8 + draw.uniform(0, 0.009)) for i in range(700)}
    places |= {900: (50.02, 8.0), 901: (50.02, 8.0), 902: (50.022, 8.0), 903: (50.024, 8.0), 904: (50.024, 8.0)}
    for radius, least in ((0.05, 4), (0.3, 3), (0.02, 1)):
        assert {tuple(r) for r in venue_districts(made(spark, places), radius, least).collect()} == brute_force(places, radius, least)
    assert venue_districts(made(spark, places).limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(10, 70)] + [(5, 300), (300, 200), (7, 7), (4, 90), (90, 4)]
    found = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 10) for i in range(10, 71)} | {(5, 5), (300, 5), (200, 5), (4, 4), (90, 4)}
