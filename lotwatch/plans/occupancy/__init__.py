"""Occupancy and booking pace plans for lots, locations and airports."""
