"""Shared column expressions for event time, measures and JSON payloads."""
