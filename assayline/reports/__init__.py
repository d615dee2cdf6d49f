"""Read-only reports on ingestion health and shopper behavior, built from event DataFrames."""
