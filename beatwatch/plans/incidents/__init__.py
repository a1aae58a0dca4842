"""Maintenance, data quality, sampling and summary jobs for the incident table."""
