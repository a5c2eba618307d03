"""Tillworks: Spark jobs that load, validate, transform and report on retail data."""

__version__ = "0.1.0"
