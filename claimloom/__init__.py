"""Claimloom: a feature store for medical claims, built on Apache Spark."""

__version__ = "0.1.0"
