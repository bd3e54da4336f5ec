"""Analytics for archives of forum posts and comments, on Apache Spark."""

__version__ = "0.1.0"
