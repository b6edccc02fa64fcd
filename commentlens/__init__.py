"""Screen, label, normalise and report on video comments with Apache Spark."""

__version__ = "0.1.0"
