"""Validation and data quality metrics for claims and feature rows."""
