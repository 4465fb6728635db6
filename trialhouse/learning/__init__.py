"""Spark ML models trained on trial data."""
