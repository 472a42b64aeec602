"""Data sources and sinks: raw tables, JSON exports, lookups and the table store."""
