"""Data quality checks for source table issues that distort or suppress alerts."""
