"""pricelake: retail fuel-price snapshots to clean history and metrics, on Apache Spark."""

__version__ = "0.1.0"
