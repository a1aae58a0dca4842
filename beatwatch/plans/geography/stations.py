"""Crime metrics and hotspots by police station.

The station table is small and static. It is collected once and its coordinates are embedded in the
query plan as literals, so finding a crime's nearest station does not require a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from beatwatch.functions.sphere import (
    AXES,
    ROUNDING_TOLERANCE_METERS,
    cartesian_coordinates,
    great_circle_meters,
)
from beatwatch.operators.kmeans import (
    FINE_TOLERANCE,
    MAX_ITERATIONS,
    refine_centres,
    to_weighted_points,
)
from beatwatch.operators.places import (
    COORDINATE_COLUMNS,
    filter_valid_locations,
    squared_distances,
    with_nearest,
)
from beatwatch.sources.tables import Source, read_table, create_small_df
from beatwatch.workspace import cached

MAX_STATIONS = 50_000


def nearest_station_load(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each crime to its nearest station and report counts and distances per station.

    Distances are great-circle distances in metres. `other_district_count` is the number of assigned
    crimes recorded in a district other than the station's own.
    """
    stations = _collect_located_stations(spark, source)
    points = filter_valid_locations(read_table(spark, source, "incidents")).withColumns(
        cartesian_coordinates()
    )
    distances = squared_distances(
        [[station[axis] for axis in AXES] for station in stations], AXES
    )
    assigned = with_nearest(
        points, distances, "station", ROUNDING_TOLERANCE_METERS
    ).select(
        "station",
        F.col("district").alias("filed_under"),
        great_circle_meters("squared_distance").alias("meters"),
    )
    station_district_stats = assigned.groupBy("station", "filed_under").agg(
        F.count("*").alias("crimes"),
        F.sum("meters").alias("total"),
        F.max("meters").alias("farthest"),
    )
    station_rows = [
        (index + 1, row.district, row.station_name)
        for index, row in enumerate(stations)
    ]
    station_lookup = create_small_df(
        spark, station_rows, "station int, district string, station_name string"
    )
    return (
        station_lookup.join(station_district_stats, "station", "left")
        .groupBy("district", "station_name")
        .agg(
            F.expr("coalesce(sum(crimes), 0) AS crime_count"),
            F.expr(
                "sum(if(filed_under <> district, crimes, 0)) AS other_district_count"
            ),
            F.expr("sum(total) / sum(crimes) AS mean_meters"),
            F.expr("max(farthest) AS max_meters"),
        )
    )


def station_seeded_hotspots(
    spark: SparkSession,
    source: Source,
    *,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = FINE_TOLERANCE,
) -> DataFrame:
    """Run k-means on crime locations, using station coordinates as the initial centroids.

    The fixed initialisation makes results reproducible and labels each hotspot with a district.
    """
    stations = _collect_located_stations(spark, source)
    initial_centroids = [
        [station[axis] for axis in COORDINATE_COLUMNS] for station in stations
    ]
    with cached(
        to_weighted_points(
            filter_valid_locations(read_table(spark, source, "incidents"))
        )
    ) as points:
        [clusters], iterations = refine_centres(
            points, [initial_centroids], max_iterations, tolerance
        )
    rows = [
        (station.district, *cluster.mean, cluster.weight, iterations)
        for station, cluster in zip(stations, clusters, strict=True)
    ]
    schema = "district string, latitude double, longitude double, crime_count bigint, rounds int"
    return create_small_df(spark, rows, schema)


def _collect_located_stations(spark: SparkSession, source: Source) -> list[Row]:
    """Collect stations with valid coordinates, sorted by district. This order also breaks ties."""
    valid_stations = filter_valid_locations(
        read_table(spark, source, "stations")
    ).withColumns(cartesian_coordinates())
    stations = valid_stations.orderBy("district").take(MAX_STATIONS + 1)
    if len(stations) > MAX_STATIONS:
        raise ValueError(f"The station directory has more than {MAX_STATIONS} entries")
    return stations
