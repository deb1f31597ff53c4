"""Forecasting, segmentation and pricing models trained on historical marketplace data."""
