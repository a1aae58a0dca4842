"""Tests for model accuracy on held-out data."""

import numpy as np
import pandas as pd
import pytest

from beatwatch.plans.models.arrest_likelihood import arrest_likelihood_model
from beatwatch.plans.models.daily_forecast import district_daily_forecast
from beatwatch.plans.models.missing_district import infer_missing_district
from tests import brute_force
from tests.builders import incident, read_rows
from tests.checking import assert_rows, query

DAY = 86_400


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize(
    ("tables", "allowed"), [("village", 1.0), ("town", 1.2), ("city", 1.0)]
)
def test_arrest_model_log_loss_is_within_tolerance_of_per_type_baseline(
    spark, request, tables, allowed
):
    source = request.getfixturevalue(tables)
    scored = (
        arrest_likelihood_model(spark, source).toPandas().sort_values("incident_id")
    )
    baseline = query(
        source,
        """SELECT incident_id, arrested,
                  (count(*) FILTER (is_past AND arrested) OVER kind + 1)
                  / (count(*) FILTER (is_past) OVER kind + 2) AS chance
           FROM (SELECT *, year(occurred_at) < max(year(occurred_at)) OVER () AS is_past
                 FROM current_incidents)
           WINDOW kind AS (PARTITION BY primary_type) QUALIFY NOT is_past ORDER BY incident_id""",
    ).df()
    assert list(scored.incident_id) == list(baseline.incident_id)
    assert list(scored.label) == list(baseline.arrested)
    assert scored.probability.between(0, 1, inclusive="neither").all()
    loss = log_loss(scored.label, scored.probability)
    assert loss < allowed * log_loss(baseline.arrested, baseline.chance)


def test_holdout_year_labels_do_not_leak_into_training(spark, town, source_of):
    rows = read_rows(town, "incidents")
    unseen_type_row = incident(-1, -DAY, primary_type="PIRACY", district=None)
    relabelled_rows = [
        row | {"arrest": "true"} if "/2024 " in str(row["date_text"]) else row
        for row in rows
    ]
    original_scores, relabelled_scores = (
        arrest_likelihood_model(
            spark, source_of(incidents=[*table, unseen_type_row])
        ).drop("label")
        for table in (rows, relabelled_rows)
    )
    assert_rows(relabelled_scores, original_scores.collect())


def test_arrest_probability_defaults_to_half_without_training_data(spark, source_of):
    source = source_of(
        incidents=[incident(1, arrest="true"), incident(2, date_text=None)]
    )
    assert_rows(arrest_likelihood_model(spark, source), [(1, 1, 0.5)])


def test_forecasts_beat_weekday_mean_baseline(spark, place):
    forecasts = district_daily_forecast(spark, place).toPandas()
    crimes = (
        query(place, "SELECT district, occurred_at FROM typed_incidents").df().dropna()
    )
    daily_counts = pd.crosstab(crimes.occurred_at.dt.normalize(), crimes.district)
    history, actual = np.split(
        daily_counts.asfreq("D", fill_value=0).to_numpy()[-56:], 2
    )
    baseline = np.tile(history.reshape(4, 7, -1).mean(axis=0), (4, 1))

    pivoted = forecasts.pivot(index="crime_day", columns="district")
    assert np.array_equal(pivoted.actual_count, actual) and (pivoted.forecast >= 0).all(
        axis=None
    )
    assert np.mean((pivoted.forecast.to_numpy() - actual) ** 2) < np.mean(
        (baseline - actual) ** 2
    )


def test_forecasts_capture_weekly_seasonality_and_ignore_outliers_and_holdout(
    spark, source_of
):
    counts = [90, 30, 30, 30, 30, 30, 30] * 20 + [1] * 28
    counts[10] = 9000
    rows = [
        incident(0, day * DAY) for day, count in enumerate(counts) for _ in range(count)
    ]
    new_district_row = incident(1, (len(counts) - 1) * DAY, district="new")
    forecasts = district_daily_forecast(
        spark, source_of(incidents=[*rows, new_district_row])
    ).collect()
    expected = pytest.approx(counts[:7] * 4 + [0] * 28, rel=0.1)
    assert [row.forecast for row in sorted(forecasts)] == expected


def test_masked_districts_are_imputed_from_nearest_neighbour(spark, place, source_of):
    rows = read_rows(place, "incidents")
    masked_ids = {row["incident_id"] for row in rows[:: len(rows) // 300]}
    source = source_of(
        incidents=[
            row | {"district": ""} if row["incident_id"] in masked_ids else row
            for row in rows
        ]
    )
    inferred = infer_missing_district(spark, source).toPandas()
    geolocated = query(source, "SELECT * FROM current_incidents WHERE on_map").df()
    geolocated = geolocated.fillna({"district": ""})
    assert sorted(inferred.incident_id) == sorted(
        geolocated.incident_id[geolocated.district == ""]
    )

    labelled = geolocated[geolocated.district.str.fullmatch("[0-9]{3}")]
    locations = inferred[["latitude", "longitude"]].to_numpy()
    nearest_indices, _ = brute_force.find_nearest_centres(
        locations, labelled[["lat", "lon"]].to_numpy()
    )
    assert (
        np.mean(
            labelled.district.to_numpy()[nearest_indices] == inferred.inferred_district
        )
        > 0.97
    )


@pytest.mark.parametrize(("known", "inferred"), [("001", "001"), ("1", None)])
def test_imputation_uses_only_valid_districts_with_no_distance_limit(
    spark, source_of, known, inferred
):
    distant_incident = incident(1, place=(-89, -179), district=known)
    source = source_of(
        incidents=[distant_incident, incident(2, place=(89, 179), district=None)]
    )
    assert_rows(infer_missing_district(spark, source), [(2, 89.0, 179.0, inferred)])


def test_arrest_model_learns_location_effect_despite_class_imbalance(spark, source_of):
    def make_incident(incident_id):
        arrested = incident_id % 300 == 0
        location = "AIRPORT" if arrested else "STREET"
        second = 0 if incident_id >= 12_000 else -DAY
        return incident(
            incident_id,
            second,
            arrest=str(arrested).lower(),
            location_description=location,
        )

    source = source_of(incidents=map(make_incident, range(15_000)))
    scored = arrest_likelihood_model(spark, source).toPandas()
    assert log_loss(scored.label, scored.probability) < 0.8 * log_loss(
        scored.label, 41 / 12_002
    )
