"""Generate a small synthetic dataset with known patterns and data quality edge cases."""

import random

from tests.builders import timestamp_at, incident, message, raw_message

DAY = 86_400
DISTRICT_CENTRES = {
    "001": (38.0, -96.0),
    "002": (38.1, -96.3),
    "003": (38.3, -96.1),
    "014": (38.4, -96.4),
}
ARREST_PROBABILITIES = {"THEFT": 0.1, "BATTERY": 0.3, "DRUG OFFENSE": 0.7}

EDGE_CASE_VALUES = dict(
    case_number=[None, "", "c1"],
    date_text=[None, "UNKNOWN", "02/30/2024 01:00:00 PM", "2024-01-01T00:00:00"],
    block=[None, "", "Café St"],
    primary_type=[None, "Theft", "BATTERY "],
    location_description=[None],
    arrest=[None, "True", "Y"],
    district=[None, "", "1", "001 ", "N/A"],
    latitude=[None, "", "NaN", "n/a", "38,1", " 38.2 "],
    longitude=[None, "Infinity"],
)


def generate_village_tables():
    rng = random.Random(11)
    incidents = [_random_incident(incident_id, rng) for incident_id in range(3000)]
    revisions = [
        row | dict(arrest="true", exported_at=timestamp_at(DAY))
        for row in incidents[::40]
    ]
    duplicates = incidents[::60] + incidents[:1] * 30
    zero_coordinate_incidents = [incident(-n, -400 * DAY, place=(0, 0)) for n in (1, 2)]

    events = [
        _random_event_message(message_id, row, rng)
        for message_id, row in enumerate(incidents[:800])
    ]
    malformed_payloads = [None, "", "oops", "[1]", '{"case_number": "C1"']
    malformed_events = [
        raw_message(-n, 0, payload)
        for n, payload in enumerate(malformed_payloads, start=1)
    ]

    stations = [
        dict(district=district, latitude=str(lat + 0.1), longitude=str(lon))
        for district, (lat, lon) in DISTRICT_CENTRES.items()
    ]
    stations_without_location = [
        dict(district="Headquarters"),
        dict(district="099", latitude="0", longitude="0"),
    ]
    return dict(
        incidents=incidents + revisions + duplicates + zero_coordinate_incidents,
        crime_events=events + malformed_events,
        stations=stations + stations_without_location,
    )


def _random_incident(incident_id, rng):
    [district] = rng.choices(list(DISTRICT_CENTRES), weights=[1, 1, 2, 4])
    crime_type = rng.choice(list(ARREST_PROBABILITIES))
    location_type = rng.choice(["STREET", "HOUSE"])
    is_arrested = rng.random() < ARREST_PROBABILITIES[crime_type] + 0.2 * (
        location_type == "STREET"
    )
    row = incident(
        incident_id,
        second=-rng.randrange(1, 3 * 365 * DAY),
        place=[
            round(rng.gauss(degrees, 0.05), 5) for degrees in DISTRICT_CENTRES[district]
        ],
        block=f"BLOCK {rng.randrange(400)}",
        primary_type=crime_type,
        location_description=location_type,
        arrest=str(is_arrested).lower(),
        district=district,
    )
    columns_to_corrupt = [column for column in EDGE_CASE_VALUES if rng.random() < 0.03]
    return row | {
        column: rng.choice(EDGE_CASE_VALUES[column]) for column in columns_to_corrupt
    }


def _random_event_message(message_id, incident_row, rng):
    fields = {
        name: incident_row[name]
        for name in ("case_number", "district", "latitude", "longitude")
    }
    return message(
        message_id,
        rng.randrange(DAY * 1000) / 1000,
        date=incident_row["date_text"],
        **fields,
    )
