"""Daily stock bars on Spark: ingest, exploration, cleaning, features, reports and models."""

__version__ = "0.1.0"
