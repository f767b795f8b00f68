"""Page-view analytics on Apache Spark: page rankings from hourly count files and access logs."""

__version__ = "0.1.0"
