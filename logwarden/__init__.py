"""Intrusion detection over system logs as composable Spark DataFrame jobs."""

__version__ = "0.1.0"
