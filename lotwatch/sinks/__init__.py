"""Sinks with atomic writes: Parquet tables and CSV attachments."""
