"""Bike-hire journey analytics on Spark: typed ingestion of raw extract lines,
data-quality accounting, station counts and reports, as batch and streaming jobs."""

__version__ = "0.1.0"
