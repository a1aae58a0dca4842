"""Structured Streaming jobs that consume the `crime_events` topic in their source.

By default a job processes all available messages, stops and returns its stored result. A rerun with
the same target resumes from the checkpoint. Use `StreamOptions` to run continuously instead.
"""
