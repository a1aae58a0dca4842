"""Registry of all jobs, grouped by category."""

from __future__ import annotations

from beatwatch.plans.alerts import backfills, history, repair
from beatwatch.plans.arrests import bookings
from beatwatch.plans.districts import comparisons, correlations
from beatwatch.plans.events import feed_health, live_cases
from beatwatch.plans.exports import audits, loading
from beatwatch.plans.geography import grids, hotspots, near_repeats, stations
from beatwatch.plans.incidents import profiles, revisions, samples, upkeep
from beatwatch.plans.models import arrest_likelihood, daily_forecast, missing_district
from beatwatch.plans.reports import rankings, trends
from beatwatch.plans.serving import dashboard, refresh
from beatwatch.streaming import detectors, intake, takeover, totals, windows
from beatwatch.streaming import hotspots as live_hotspots

JOBS_BY_CATEGORY = {
    "Export files": (
        audits.export_file_audit,
        audits.export_column_profile,
        loading.clean_export_files,
        loading.load_incident_files,
        loading.publish_crime_events,
    ),
    "The incident table": (
        upkeep.upsert_current_incidents,
        upkeep.incremental_trends_merge,
        profiles.incident_quality_profile,
        profiles.approx_distinct_cases,
        profiles.approx_frequent_blocks,
        revisions.incident_revision_summary,
        revisions.reporting_lag_profile,
        samples.sample_first_incidents,
        samples.stratified_incident_sample,
    ),
    "Reports": (
        rankings.incident_overview_report,
        rankings.incident_ranking_report,
        rankings.arrest_rate_by_district,
        rankings.arrest_rate_by_type,
        rankings.arrest_rate_cube,
        rankings.top_types_per_district,
        trends.monthly_change_by_type,
        trends.district_weekday_hour_profile,
        trends.daily_district_anomalies,
    ),
    "Serving tables and dashboard": (
        refresh.batch_layer_refresh,
        refresh.populate_serving_tables,
        refresh.hourly_trends_table,
        dashboard.dashboard_refresh,
        dashboard.latest_alerts,
    ),
    "District comparisons": (
        comparisons.district_comparison_job,
        comparisons.correlation_table,
        comparisons.side_table_comparison,
        comparisons.side_key_comparison,
        comparisons.district_profile,
        comparisons.crime_per_offender_by_block,
        comparisons.violence_case_audit,
        correlations.district_correlation_report,
        correlations.district_correlation_matrix,
        correlations.monthly_violence_correlation,
    ),
    "Arrests": (
        bookings.arrest_rates_by_race,
        bookings.arrest_flag_audit,
        bookings.time_to_arrest,
    ),
    "Geography": (
        hotspots.hotspot_centers,
        hotspots.hotspot_table,
        hotspots.hotspot_count_selection,
        hotspots.hotspots_by_type,
        stations.station_seeded_hotspots,
        stations.nearest_station_load,
        grids.incident_density_grid,
        grids.emerging_hot_cells,
        grids.hot_cell_hit_rate,
        grids.contiguous_hot_zones,
        near_repeats.near_repeat_incidents,
        near_repeats.near_repeat_series,
    ),
    "Models": (
        arrest_likelihood.arrest_likelihood_model,
        daily_forecast.district_daily_forecast,
        missing_district.infer_missing_district,
    ),
    "Stored events": (
        live_cases.batch_and_live_view,
        live_cases.event_incident_reconciliation,
        feed_health.approx_report_delay,
        feed_health.event_feed_gaps,
        feed_health.partition_lateness_report,
    ),
    "Alert backfills and history": (
        backfills.running_district_counts,
        backfills.trailing_district_counts,
        backfills.burst_alert_backfill,
        backfills.alert_threshold_backtest,
        backfills.alert_evidence,
        history.alert_history_rollup,
        history.alert_episodes,
        repair.alert_store_reconciliation,
        repair.restore_alerts_from_log,
    ),
    "Streams": (
        detectors.burst_alert_stream,
        takeover.detector_takeover_stream,
        detectors.window_breach_stream,
        detectors.running_count_stream,
        detectors.cumulative_alert_stream,
        detectors.export_to_alerts_replay,
        windows.sliding_window_alert_stream,
        windows.district_activity_sessions_stream,
        intake.validate_event_stream,
        intake.event_digest_stream,
        intake.first_report_stream,
        totals.district_event_totals_stream,
        totals.live_arrest_rates_stream,
        totals.event_time_counts_stream,
        totals.district_surge_stream,
        live_hotspots.hotspot_scoring_stream,
        live_hotspots.online_hotspot_stream,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
