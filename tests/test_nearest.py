"""Tests for nearest-site search against brute-force pairwise distances."""

import math
import random

import pytest

from lanecast.operators.gap_fill import fill_weather_gaps
from lanecast.operators.nearest import nearest_sites
from lanecast.schemas import CORRIDORS
from tests.builders import create_df, priors, reading, readings
from tests.comparison import assert_rows_equal


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(y - x) / 2) for x, y in zip(a, b, strict=True)
    )
    haversine = (
        lat_term**2
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * lon_term**2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(1, haversine)))


@pytest.mark.parametrize("worldwide", [0, 40])
def test_nearest_sites_handles_dense_clusters_poles_and_antimeridian(spark, worldwide):
    rng = random.Random(worldwide)

    def sample_global(count):
        return [(rng.uniform(-90, 90), rng.uniform(-180, 540)) for _ in range(count)]

    def sample_cluster(count):
        return [(rng.gauss(50, 0.05), rng.gauss(180, 0.05)) for _ in range(count)]

    sites = [
        (f"s{n}", *point)
        for n, point in enumerate(2 * [*sample_cluster(150), *sample_global(worldwide)])
    ]
    points = [
        *sample_cluster(50),
        *sample_global(100),
        (90.0, 0.0),
        (-90.0, 7.0),
        (50.0, -180.0),
        sites[0][1:],
    ]
    nearest = [
        min((haversine_km(point, site[1:]), site[0]) for site in sites)
        for point in points
    ]
    result = nearest_sites(
        create_df(spark, points * 2, "lat double, lon double"),
        create_df(spark, sites, "site string, lat double, lon double"),
        fan_out=8,
    )
    expected = [
        (*point, site, km) for point, (km, site) in zip(points, nearest, strict=True)
    ]
    assert_rows_equal(result, expected)


def test_gap_fill_breaks_distance_ties_by_lowest_donor_name(spark):
    locations = [
        ("T-48", 50, 8),
        ("b", 50, 7),
        ("a", 50, 9),
        ("late", 50, 8.1),
        ("off", 91, 8),
    ]
    reading_rows = [
        reading(corridor="a", weather_code=95),
        reading(corridor="a", ts="soon"),
    ]
    reading_rows += [
        reading(corridor="b"),
        reading("04:59:59", corridor="late"),
        reading(corridor="off"),
    ]

    def fill_gaps(corridors):
        input_dfs = create_df(spark, corridors, CORRIDORS), readings(
            spark, reading_rows
        )
        result = fill_weather_gaps(*input_dfs, priors(spark, {"T-48": 100}))
        return result.select("corridor", "status", "donor", "road", "risk_score")

    expected = [("T-48", "never", "a", "T-48", 42), ("late", "stale", "a", None, 40)]
    assert_rows_equal(fill_gaps(locations), expected)
    assert_rows_equal(fill_gaps(locations[:1]), [("T-48", "never", None, "T-48", None)])
