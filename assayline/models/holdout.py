"""The time-based train/test split shared by all models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_DAYS = 7


def holdout_start(silver: DataFrame, days: int = HOLDOUT_DAYS) -> date:
    """Return the start of the last ``days`` days by ingest date. Only earlier rows train models."""
    latest_date = silver.select(F.max("ingest_date")).first()[0] or date.today()
    return latest_date - timedelta(days=days - 1)
