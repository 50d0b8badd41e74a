"""Structured Streaming forms of ingestion, history, window features and alerting."""
