"""Card-payment risk analytics on Apache Spark: ingest, train, score, alert and monitor."""

__version__ = "0.1.0"
