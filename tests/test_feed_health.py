"""Tests for outage detection and lateness reporting on the event feed."""

from beatwatch.plans.events.feed_health import (
    event_feed_gaps,
    partition_lateness_report,
)
from tests.builders import timestamp_at, message, messages_at, raw_message
from tests.checking import assert_rows

HOUR, DAY = 3600, 86_400
# Five days of traffic: one message per minute from 08:00 to 22:00 and one per hour overnight.
TRAFFIC = [
    s for s in range(0, 5 * DAY, 60) if 8 * HOUR <= s % DAY < 22 * HOUR or s % HOUR == 0
]


def test_detects_daytime_and_ongoing_outages_but_ignores_overnight_gaps(
    spark, source_of
):
    noon = 2 * DAY + 12 * HOUR
    feeds = {
        "001": TRAFFIC,
        "002": [second for second in TRAFFIC if not noon < second < noon + HOUR / 2],
        "003": [second for second in TRAFFIC if second <= 4 * DAY + 21 * HOUR],
        "004": [*TRAFFIC, *[3 * HOUR] * 2000],
    }
    messages = [message(-1, noon + 600, district="002", case_number="")]
    for district, seconds in feeds.items():
        messages += messages_at(seconds, len(messages), district=district)
    expected = [
        ("002", timestamp_at(noon), timestamp_at(noon + HOUR / 2), 30.0, False),
        (
            "003",
            timestamp_at(4 * DAY + 21 * HOUR),
            timestamp_at(4 * DAY + 23 * HOUR),
            61.0,
            True,
        ),
    ]
    assert_rows(event_feed_gaps(spark, source_of(feed_messages=messages)), expected)


def test_feed_without_outages_has_no_gaps(spark, city):
    assert event_feed_gaps(spark, city, messages="crime_events").isEmpty()


def test_lateness_is_measured_against_strictly_earlier_fetches(spark, source_of):
    fetches = [
        (0, 400, 399),
        (1, 0, 399),
        (1, 100, 401),
        (1, 340, 402),
        (1, 340.5, 402),
    ]
    fetches += [(2, -1, 9)]
    messages = [
        raw_message(n, arrived, None)
        | dict(partition_id=partition, fetched_at=timestamp_at(fetched))
        for n, (partition, arrived, fetched) in enumerate(fetches)
    ]
    expected = [
        (0, timestamp_at(0), 1, 0, 0, 0, -1.0, 0.0),
        (1, timestamp_at(0), 4, 3, 2, 1, 399.0, 300.0),
        (2, timestamp_at(-HOUR), 1, 0, 0, 0, 10.0, 0.0),
    ]
    assert_rows(
        partition_lateness_report(spark, source_of(feed_messages=messages)), expected
    )
