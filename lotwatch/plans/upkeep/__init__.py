"""Jobs that load and maintain stored tables."""
