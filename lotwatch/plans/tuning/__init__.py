"""Replays of past runs for tuning run schedules, lookbacks and thresholds."""
