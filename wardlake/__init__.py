"""Ingestion, auditing, maintenance and analytics for clinic records on Apache Spark."""

__version__ = "0.1.0"
