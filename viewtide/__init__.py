"""Channel and video analytics on Spark, from raw JSON captures to dashboard tables."""

__version__ = "0.1.0"
