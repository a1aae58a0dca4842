"""Edge-case and brute-force comparison tests for near repeats, hot zones and station loads."""

import random

import pytest

from beatwatch.operators import places
from beatwatch.operators.incidents import parse_occurred_at
from beatwatch.operators.places import filter_valid_locations
from beatwatch.operators.proximity import (
    ProximityThreshold,
    find_predecessor_groups,
    to_search_points,
)
from beatwatch.plans.geography.grids import contiguous_hot_zones
from beatwatch.plans.geography.near_repeats import (
    near_repeat_incidents,
    near_repeat_series,
)
from beatwatch.plans.geography.stations import nearest_station_load
from beatwatch.sources.tables import read_table
from tests import brute_force
from tests.builders import timestamp_at, incident
from tests.checking import assert_matches_sql_definition, assert_rows, executed_plans

DAY = 86_400


@pytest.fixture(scope="module")
def crowd():
    """Return sorted (second, id, location) tuples near a hotspot, the antimeridian and the pole."""
    rng = random.Random(8)

    def jitter_location(latitude, longitude, spread):
        raw_longitude = longitude + rng.uniform(-spread, spread)
        return latitude + rng.uniform(-0.004, 0.004), (raw_longitude + 180) % 360 - 180

    locations = [(38.4, -96.6)] * 120 + [
        jitter_location(38.4, -96.6, 0.006) for _ in range(250)
    ]
    locations += [jitter_location(10, 180, 0.004) for _ in range(60)] + [
        jitter_location(89.996, 0, 180) for _ in range(60)
    ]
    rng.shuffle(locations)
    return sorted(
        (rng.randrange(48) * DAY // 4, *entry) for entry in enumerate(locations)
    )


@pytest.fixture(scope="module")
def predecessors(crowd):
    """Map each incident to its ordered predecessors using brute-force pairwise comparison."""
    return {
        incident_id: [
            prior_id
            for prior_second, prior_id, prior_location in crowd[:index]
            if second - prior_second <= DAY
            and brute_force.haversine_meters(location, prior_location) <= 200
        ]
        for index, (second, incident_id, location) in enumerate(crowd)
    }


@pytest.fixture
def crowded_source(crowd, source_of):
    return source_of(
        incidents=[
            incident(incident_id, second, location)
            for second, incident_id, location in crowd
        ]
    )


def test_same_location_incidents_are_grouped_without_pairwise_expansion(
    spark, source_of
):
    source = source_of(incidents=[incident(n, n % 100) for n in range(5000)])
    points = to_search_points(
        parse_occurred_at(
            filter_valid_locations(read_table(spark, source, "incidents"))
        )
    )
    groups = find_predecessor_groups(points, ProximityThreshold()).selectExpr(
        "count(*)", "sum(predecessors)"
    )
    assert_rows(groups, [(4999, 5000 * 4999 // 2)])


@pytest.mark.parametrize("at_one_address", [0, 200])
def test_incidents_are_not_shuffled_once_per_probe(spark, source_of, at_one_address):
    rng = random.Random(5)
    locations = [
        (rng.uniform(38.36, 38.44), rng.uniform(-96.61, -96.59)) for _ in range(5000)
    ]
    rows = [
        incident(n, rng.randrange(70 * DAY), location)
        for n, location in enumerate(locations)
    ]
    rows += [incident(len(locations) + n, n) for n in range(at_one_address)]
    source = source_of(incidents=rows)
    with executed_plans(spark) as metrics:
        assert_matches_sql_definition(
            near_repeat_incidents(spark, source), "near_repeat_incidents", source
        )
    assert metrics.most_rows_shuffled < 1.5 * len(rows)


def test_near_repeats_drop_duplicate_and_invalid_incidents(spark, source_of):
    # Inject invalid values into incidents that would otherwise be near repeats.
    invalid_fields = [
        dict(primary_type=None),
        dict(date_text=None),
        dict(date_text="UNKNOWN"),
    ]
    invalid_fields += [
        dict(latitude=None),
        dict(longitude=""),
        dict(latitude="NaN"),
        dict(place=(0, 0)),
    ]
    rows = [
        incident(n, **overrides) for n, overrides in enumerate(invalid_fields * 2, 10)
    ]
    rows += [
        incident(n, primary_type=crime_type)
        for n, crime_type in enumerate(["THEFT", ""] * 2)
    ] * 2
    expected = [(2, "THEFT", 1, 0), (3, "", 1, 1)]
    assert_rows(near_repeat_incidents(spark, source_of(incidents=rows)), expected)


def test_near_repeats_use_latest_version_and_inclusive_thresholds(spark, source_of):
    rows = [
        incident(1, 0),
        incident(2, DAY, place=(38.40179, -96.6)),
        incident(3, DAY, place=(38.39819, -96.6)),
        incident(4, -DAY - 1),
        incident(5, 1, primary_type="Theft"),
        incident(6, 1),
        incident(6, 1, primary_type=None, exported_at=timestamp_at(DAY)),
    ]
    assert_rows(
        near_repeat_incidents(spark, source_of(incidents=rows)), [(2, "THEFT", 1, 1)]
    )


def test_hot_zones_connect_diagonally_but_not_across_gaps(spark, source_of):
    hot_cells = [(-1, 0), (0, -1), (1, 0), (1, 2)] * 10
    cold_cells = [(50, 3 * step) for step in range(20)]
    locations = [((y + 0.5) / 500, (x + 0.5) / 500) for y, x in hot_cells + cold_cells]
    source = source_of(
        incidents=[incident(n, place=location) for n, location in enumerate(locations)]
    )
    zones = contiguous_hot_zones(spark, source).drop("latitude", "longitude")
    assert_rows(zones, [(-1, 0, 3, 30), (1, 2, 1, 10)])


@pytest.mark.parametrize("inlined", [64, 0])
def test_nearest_station_uses_great_circle_distance(
    spark, source_of, monkeypatch, inlined
):
    monkeypatch.setattr(places, "MAX_INLINED_SITES", inlined)
    sites = dict(east=(60, -179.9), north=(60.15, 179.9), nowhere=(0, 0))
    stations = [
        dict(district=n, latitude=str(y), longitude=str(x))
        for n, (y, x) in sites.items()
    ]
    crimes = [
        incident(n, place=(60, 179.9), district=d)
        for n, d in enumerate(["east", "7", None])
    ]
    meters = brute_force.haversine_meters((60, 179.9), sites["east"])
    expected = [("east", None, 3, 1, meters, meters), ("north", None, 0, 0, None, None)]
    source = source_of(incidents=crimes, stations=stations)
    assert_rows(nearest_station_load(spark, source), expected)


def test_equidistant_crimes_are_assigned_to_first_station(spark, source_of):
    longitudes = {"001": "-96.602", "002": "-96.6"}
    stations = [
        dict(district=name, latitude="38.4", longitude=x)
        for name, x in longitudes.items()
    ]
    crimes = [incident(n, place=(38 + n / 50, -96.601)) for n in range(50)]
    loads = nearest_station_load(spark, source_of(incidents=crimes, stations=stations))
    assert_rows(loads.select("district", "crime_count"), [("001", 50), ("002", 0)])
