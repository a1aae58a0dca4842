"""Batch jobs, grouped by subject area. Each takes a session and a source and returns a DataFrame.

Jobs that write output also take a `target`. The `.sql` file named after a job is an independent
DuckDB definition of its result; see `beatwatch.definitions`.
"""
