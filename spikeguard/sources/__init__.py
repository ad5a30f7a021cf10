"""Declared schemas, table readers and the daily-bar ingest job."""
