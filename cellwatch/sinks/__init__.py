"""Sinks: streaming tables, topics and HTTP dashboards."""
