"""Data sources and sinks: explicit schemas, Parquet tables, CSV exports and versioned tables."""
