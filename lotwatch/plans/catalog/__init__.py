"""Catalog plans for lots, locations, airports, attributes and schedules."""
