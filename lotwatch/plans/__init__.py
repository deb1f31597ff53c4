"""Batch jobs, grouped by subject area."""
