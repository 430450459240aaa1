"""Data sources and sinks: schema definitions, CSV extracts, result tables and restart-safe persisted tables."""
