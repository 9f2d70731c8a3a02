"""Sinks: file exports, catalog and database tables, and tables with idempotent writes."""
