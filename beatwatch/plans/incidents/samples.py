"""Sampling jobs for the incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwatch.operators.frames import get_top_n
from beatwatch.operators.incidents import current_incidents
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.running import with_row_number
from beatwatch.schemas import EXPORT_COLUMNS
from beatwatch.sources.stores import Target, open_folder
from beatwatch.sources.tables import Source, read_table
from beatwatch.workspace import checkpoint

SAMPLE_HEADERS = {"ID": "incident_id", "Exported At": "exported_at", **EXPORT_COLUMNS}
_EXPORT_ORDER = ("incident_id", "exported_at")
_PILOT_ROWS = 100
# Row counts across 256 hash buckets give a cutoff that limits how many rows need sorting.
_HASH_BUCKET_EXPR = "shiftright(lot, 56)"


def sample_first_incidents(
    spark: SparkSession, source: Source, target: Target = None, *, size: int = 50_000
) -> DataFrame:
    """Cut the first rows, by id and export time, and write them as the CSV `incident_sample.csv`.

    The CSV is a folder whose headered parts, in name order, hold the rows in order.
    """
    incidents = read_table(spark, source, "incidents").select(*SAMPLE_HEADERS.values())
    sample = checkpoint(
        get_top_n(_prefilter_first_rows(incidents, size), size, *_EXPORT_ORDER)
    )
    with open_folder(spark, target).versions.replacing("incident_sample.csv") as folder:
        sample.orderBy("position").drop("position").toDF(*SAMPLE_HEADERS).write.csv(
            folder,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        )
    return sample


def _prefilter_first_rows(incidents: DataFrame, size: int) -> DataFrame:
    """Filter the table to an id range guaranteed to contain its first `size` rows.

    A plain sort and limit would send `size` rows from every partition to a single task. A small
    pilot sample estimates an id cutoff at about `2 * size` rows, which enables predicate pushdown.
    """
    pilot_sample = incidents.select("incident_id").sample(
        min(1.0, _PILOT_ROWS / max(size, 1)), seed=0
    )
    lowest_id_rows = pilot_sample.orderBy("incident_id").take(2 * _PILOT_ROWS)
    if len(lowest_id_rows) < 2 * _PILOT_ROWS:
        return incidents
    candidates = incidents.filter(
        F.col("incident_id") <= lowest_id_rows[-1].incident_id
    )
    return candidates if candidates.count() >= size else incidents


def stratified_incident_sample(
    spark: SparkSession, source: Source, *, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Sample exactly `1 / one_in` of each district's incidents, rounded up, with sampling weights.

    Incidents with the lowest seeded id hashes are selected, so the sample is deterministic
    regardless of the table's physical layout.
    """
    incidents = read_table(spark, source, "incidents")
    latest = checkpoint(
        current_incidents(incidents, "district", "primary_type", "arrest")
    )
    # Wrap the district in a struct to make the join key null-safe.
    population = latest.withColumns(
        dict(stratum=F.struct("district"), lot=F.xxhash64("incident_id", F.lit(seed)))
    )
    with_quota = join_lookup(
        population, _compute_stratum_quotas(population, one_in), ["stratum"]
    )
    candidates = with_quota.filter(f"{_HASH_BUCKET_EXPR} <= last_band")
    ranked = with_row_number(candidates, ["district"], ["lot", "incident_id"], "rank")
    columns = ("incident_id", "primary_type", "arrest", "weight")
    sample = ranked.filter("rank <= quota").select("district", *columns)
    numbered_sample = with_row_number(sample, ["district"], ["incident_id"], "position")
    return numbered_sample.select("district", "position", *columns)


def _compute_stratum_quotas(population: DataFrame, one_in: int) -> DataFrame:
    """Compute each stratum's `quota`, `weight` and last required hash bucket (`last_band`)."""
    bucket_counts = population.groupBy(
        "stratum", F.expr(_HASH_BUCKET_EXPR).alias("band")
    ).count()
    cumulative_counts = bucket_counts.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY stratum ORDER BY band) AS so_far",
        "sum(count) OVER (PARTITION BY stratum) AS size",
    )
    return (
        cumulative_counts.withColumn(
            "quota", F.expr(f"(size + {one_in - 1}) div {one_in}")
        )
        .filter("so_far >= quota")
        .groupBy("stratum", "quota", F.expr("size / quota AS weight"))
        .agg(F.min("band").alias("last_band"))
    )
