"""Job-posting analytics on PySpark, from archive ingestion to dashboard queries."""

__version__ = "0.1.0"
