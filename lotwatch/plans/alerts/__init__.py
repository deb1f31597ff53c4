"""The scheduled alert run: its five reports, attachments, digest and last-run state."""
