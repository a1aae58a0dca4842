"""Cleaning, auditing, loading and publishing of delivered export files."""
