"""Tests for the alert threshold backtest: breach counts and shuffle volume across settings."""

import random

from beatwatch.plans.alerts.backfills import alert_threshold_backtest
from tests.builders import messages_at
from tests.checking import executed_plans


def test_events_are_not_shuffled_once_per_setting(spark, source_of):
    events = messages_at([i / 4 for i in range(2000)])
    with executed_plans(spark) as plans:
        results = alert_threshold_backtest(
            spark, source_of(crime_events=events)
        ).collect()
    assert sorted(row.breach_count for row in results) == sorted([1901, 1981, 1996] * 4)
    # Counting needs three rows per event: one for its arrival and one for its expiry from each window.
    assert len(events) <= plans.most_rows_shuffled < 4 * len(events)
