"""gridlens: campus meter telemetry analytics on Spark.

Batch reports, cleaning, alerting, ingest and forecasting over meter readings,
written as plain functions from DataFrame to DataFrame (``operators``), named
jobs over a folder of tables (``plans``) and Structured Streaming queries
(``streaming``).  All times are UTC; sessions built by ``gridlens.session``
pin the session time zone accordingly.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
