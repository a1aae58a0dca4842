"""Tests for the k-means jobs against clustering invariants and a reference implementation."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from beatwatch.plans.geography.hotspots import (
    hotspot_centers,
    hotspot_count_selection,
    hotspot_table,
    hotspots_by_type,
)
from beatwatch.plans.geography.stations import station_seeded_hotspots
from beatwatch.streaming.hotspots import hotspot_scoring_stream, online_hotspot_stream
from beatwatch.streaming.runner import StreamOptions
from tests import brute_force
from tests.builders import (
    timestamp_at,
    incident,
    message,
    messages_at,
    read_rows,
    write_tables,
)
from tests.checking import assert_rows, query

DEGREES = ["latitude", "longitude"]
BLOBS = [(38.0, -96.0), (38.2, -96.9), (38.4, -96.3), (38.6, -96.7), (38.8, -96.1)]


def query_points(source, condition):
    return query(source, f"SELECT * FROM typed_incidents WHERE {condition}").df()


def incidents_at(locations, **overrides):
    return [
        incident(n, place=location, **overrides) for n, location in enumerate(locations)
    ]


def validate_and_compute_cost(clusters, points):
    """Validate cluster IDs, sizes and centroids, then return the sum of squared distances."""
    clusters = clusters.sort_values(DEGREES)
    points = points[["lat", "lon"]].to_numpy()
    centroids = clusters[DEGREES].to_numpy()
    assignments, squared_distances = brute_force.find_nearest_centres(points, centroids)
    assert list(clusters.cluster_id) == list(range(1, len(centroids) + 1))
    assert list(clusters.crime_count) == list(np.bincount(assignments))
    for index, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(points[assignments == index].mean(axis=0) - centroid) < 0.005
        )
    return squared_distances.sum()


def best_cost(points, k):
    return brute_force.best_kmeans_cost(points[["lat", "lon"]].to_numpy(), k)


def test_finds_five_hotspots_within_cost_tolerance(spark, place):
    hotspots = hotspot_table(spark, place).toPandas()
    points = query_points(place, "has_coordinates")
    assert len(hotspots) == 5
    assert validate_and_compute_cost(hotspots, points) <= 1.5 * best_cost(points, 5)


@pytest.mark.parametrize("seed", range(3))
def test_cost_on_skewed_locations_matches_or_beats_mllib(spark, town, source_of, seed):
    colocated_incidents = incidents_at([(38.4, -96.65)] * 800)
    source = source_of(incidents=read_rows(town, "incidents") + colocated_incidents)
    points = query_points(source, "has_coordinates")[["lat", "lon"]]
    features = array_to_vector(array("lat", "lon")).alias("features")
    mllib_model = KMeans(k=5, seed=seed).fit(
        spark.createDataFrame(points).select(features)
    )
    cost = validate_and_compute_cost(
        hotspot_table(spark, source, seed=seed).toPandas(), points
    )
    assert cost <= 1.01 * min(mllib_model.summary.trainingCost, best_cost(points, 5))


def test_recovers_synthetic_clusters_from_csv_with_invalid_rows(
    spark, tmp_path, capsys
):
    valid_lines = [
        f"{lat + offset},{lon - offset}"
        for lat, lon in BLOBS
        for offset in (-0.001, 0, 0, 0.001)
    ]
    lines = ["Latitude,Longitude", *valid_lines, "NaN,1", ",", "n/a,2"]
    (tmp_path / "incidents.csv").write_text("\n".join(lines))
    expected = [
        (cluster_id, *centroid, 20)
        for cluster_id, centroid in enumerate(BLOBS, start=1)
    ]
    assert_rows(hotspot_centers(spark, tmp_path), expected)
    assert "Hotspot centres" in capsys.readouterr().out


def test_cluster_count_is_capped_at_distinct_point_count(spark, source_of):
    source = source_of(incidents=incidents_at([BLOBS[0]] * 9 + BLOBS[1:3]))
    expected = [(1, *BLOBS[0], 9), (2, *BLOBS[1], 1), (3, *BLOBS[2], 1)]
    assert_rows(hotspot_table(spark, source), expected)
    assert_rows(
        hotspots_by_type(spark, source), [("THEFT", *row, 11) for row in expected]
    )
    assert_rows(
        hotspot_count_selection(spark, source).groupBy("k").count(), [(2, 2), (3, 3)]
    )


def test_cost_for_each_k_is_accurate_and_within_tolerance(spark, place):
    fits = hotspot_count_selection(spark, place).toPandas()
    points = query_points(place, "on_map")
    assert dict(fits.groupby("k").size()) == {k: k for k in range(2, 11)}
    assert set(fits.valid_points) == {len(points)}
    for k, clusters in fits.groupby("k"):
        assert clusters.cost.sum() == pytest.approx(
            validate_and_compute_cost(clusters, points)
        )
        assert clusters.cost.sum() <= 1.1 * best_cost(points, k)


def test_crime_types_are_clustered_separately_within_cost_tolerance(spark, place):
    fits = hotspots_by_type(spark, place).toPandas()
    cost = reference_cost = 0
    for crime_type, points in query_points(place, "on_map").groupby("primary_type"):
        clusters = fits[fits.primary_type == crime_type]
        assert len(clusters) == min(5, len(points.drop_duplicates(["lat", "lon"])))
        assert set(clusters.type_points) == {len(points)}
        cost = cost + validate_and_compute_cost(clusters, points)
        reference_cost = reference_cost + best_cost(points, 5)
    assert cost <= 1.1 * reference_cost


def test_station_seeded_hotspots_match_lloyd_kmeans(spark, place):
    stations = query(
        place, "SELECT * FROM stations WHERE latitude <> '0' ORDER BY district"
    ).df()
    points = query_points(place, "on_map")[["lat", "lon"]].to_numpy()
    centroids, sizes, iterations = brute_force.run_lloyd_kmeans(
        points, stations[DEGREES].to_numpy()
    )
    clusters = zip(stations.district, centroids.tolist(), sizes.tolist(), strict=True)
    expected = [
        (district, *centroid, size, iterations) for district, centroid, size in clusters
    ]
    assert_rows(station_seeded_hotspots(spark, place), expected)


def test_crimes_are_assigned_to_first_of_colocated_stations(spark, source_of):
    stations = [
        dict(district=name, latitude="38.0", longitude="-96.0") for name in ("2", "10")
    ]
    source = source_of(incidents=incidents_at([BLOBS[0]] * 3), stations=stations)
    expected = [("10", *BLOBS[0], 3, 1), ("2", *BLOBS[0], 0, 1)]
    assert_rows(station_seeded_hotspots(spark, source), expected)


def test_scoring_stream_assigns_events_to_nearest_centroid(spark, place):
    scored = hotspot_scoring_stream(spark, place).toPandas()
    has_coordinates = "isfinite(try_cast(latitude AS DOUBLE)) AND isfinite(try_cast(longitude AS DOUBLE))"
    expected = query(
        place, f"SELECT message_id FROM valid_events WHERE {has_coordinates}"
    ).df()
    assert sorted(scored.message_id) == sorted(expected.message_id)
    centroids = np.unique(
        scored[["center_latitude", "center_longitude"]].to_numpy(), axis=0
    )
    assignments, _ = brute_force.find_nearest_centres(
        scored[DEGREES].to_numpy(), centroids
    )
    assert (
        centroids[assignments]
        == scored[["center_latitude", "center_longitude"]].to_numpy()
    ).all()


def test_scoring_stream_reuses_centroids_after_restart(spark, source_of, target):
    midpoint = dict(latitude=" 2 ", longitude="1")
    history = incidents_at([(1, 1), (3, 1)])
    source = source_of(incidents=history, crime_events=[message(1, 0, **midpoint)])
    hotspot_scoring_stream(spark, source, target)
    new_messages = [
        message(2, 1, **midpoint),
        message(3, 1, latitude="NaN", longitude="1"),
    ]
    write_tables(source, incidents=incidents_at([(2, 1)]), crime_events=new_messages)
    expected = [(message_id, 2.0, 1.0, 1, 1.0, 1.0) for message_id in (1, 2)]
    assert_rows(hotspot_scoring_stream(spark, source, target), expected)


def test_online_centroid_is_time_decayed_mean_of_events(spark, source_of, target):
    def run_stream():
        settings = dict(k=2, half_life_hours=1)
        return online_hotspot_stream(spark, source, target, **settings)

    south = messages_at([0] * 4, latitude="10", longitude="5")
    north = messages_at([0] * 2, first_id=4, latitude="50", longitude="5")
    source = source_of(
        crime_events=[*south, *north, message(6, 0, latitude="0", longitude="0")]
    )
    assert_rows(
        run_stream(),
        [(1, 10.0, 5.0, 4.0, timestamp_at(0)), (2, 50.0, 5.0, 2.0, timestamp_at(0))],
    )
    write_tables(source, crime_events=[message(7, 3600, latitude="13", longitude="5")])
    assert_rows(
        run_stream(),
        [
            (1, 11.0, 5.0, 3.0, timestamp_at(3600)),
            (2, 50.0, 5.0, 1.0, timestamp_at(3600)),
        ],
    )
    assert spark.read.parquet(f"{target}/live_hotspot_tracks").count() == 4


def test_online_centroids_move_away_from_inactive_locations(spark, source_of):
    def make_batch(first_id, second, shift):
        locations = enumerate(BLOBS * 10, first_id)
        return [
            message(n, second, latitude=lat + shift, longitude=lon)
            for n, (lat, lon) in locations
        ]

    source = source_of(
        crime_events=make_batch(0, 0, shift=0) + make_batch(100, 10**7, shift=5)
    )
    stream_options = StreamOptions(batch_messages=10 * len(BLOBS))
    centroids = online_hotspot_stream(spark, source, options=stream_options).select(
        "cluster_id", *DEGREES
    )
    assert_rows(
        centroids, [(n, lat + 5, lon) for n, (lat, lon) in enumerate(BLOBS, start=1)]
    )


def test_online_centroids_are_updated_until_convergence(spark, source_of, target):
    source = source_of(
        crime_events=[message(n, 0, latitude=1 + n, longitude=5) for n in (0, 1)]
    )
    online_hotspot_stream(spark, source, target, k=2)
    collinear_events = [
        message(n + 2, 10**7, latitude=1 + n / 4, longitude=5) for n in range(320)
    ]
    write_tables(source, crime_events=collinear_events)
    weights = [
        row.weight
        for row in online_hotspot_stream(spark, source, target, k=2).collect()
    ]
    assert weights == pytest.approx([160, 160], abs=1.01)
