"""Data sources and sinks: tables, message topics and scratch storage."""
