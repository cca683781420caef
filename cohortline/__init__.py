"""Cohort curation, risk models and survival curves for radiosurgery records, on Apache Spark."""

__version__ = "0.1.0"
