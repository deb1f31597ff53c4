"""Data sources: Parquet folders, the operational database and legacy attachments."""
