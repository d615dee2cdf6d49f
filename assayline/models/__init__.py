"""Models trained on Silver events."""
