"""App-store listing, review and flight punctuality analytics on Apache Spark."""

__version__ = "0.1.0"
