"""Assayline: a PySpark medallion lakehouse (Bronze, Silver, Gold) for e-commerce events."""
