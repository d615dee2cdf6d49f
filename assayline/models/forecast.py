"""Forecast daily orders per category, as a baseline for checking new loads.

Orders are modelled as a category's level times a daily factor shared by all categories: weekday
seasonality on a constant growth trend. Spark aggregates the events to daily counts; the factor's
nine coefficients are then fitted to one total per ingest date.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import is_cart, is_purchase
from assayline.models.holdout import HOLDOUT_DAYS
from assayline.sources.scratch import materialize

# Shrinks the weekday and growth effects towards zero until about this many events support them.
_REGULARIZATION_STRENGTH = 30.0
# Growth is extrapolated at most this many days past the last training date.
_GROWTH_HORIZON_DAYS = 14


def forecast_orders(
    silver: DataFrame, catalog: DataFrame, start_date: date, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return forecast and actual orders per catalog category and ingest date.

    The forecast covers ``days`` days from ``start_date`` and uses only earlier rows. Seasonality
    and trend are fitted on cart and purchase events combined, which are several times as frequent
    as purchases alone and, unlike views, free of crawler traffic.
    """
    daily_counts = materialize(
        silver.filter(is_cart() | is_purchase())
        .groupBy("category", "ingest_date")
        .agg(F.count("*").alias("intents"), F.count_if(is_purchase()).alias("orders"))
    )
    training_df = daily_counts.filter(F.col("ingest_date") < start_date)
    daily_totals = dict(
        training_df.groupBy("ingest_date").agg(F.sum("intents")).collect()
    )
    forecast_dates = [start_date + timedelta(days=offset) for offset in range(days)]
    daily_shares = [
        F.struct(F.lit(day).alias("ingest_date"), F.lit(share).alias("share"))
        for day, share in zip(
            forecast_dates, _forecast_volume_shares(daily_totals, forecast_dates)
        )
    ]
    levels = training_df.groupBy("category").agg(F.sum("orders").alias("level"))
    return (
        catalog.select("category")
        .dropna()
        .distinct()
        .join(levels, "category", "left")
        .select("category", "level", F.inline(F.array(*daily_shares)))
        .join(daily_counts, ["category", "ingest_date"], "left")
        .select(
            "category",
            "ingest_date",
            F.zeroifnull("orders").alias("actual_orders"),
            (F.zeroifnull("level") * F.col("share")).alias("forecast_orders"),
        )
    )


def _forecast_volume_shares(
    daily_totals: Mapping[date, int], forecast_dates: Sequence[date]
) -> list[float]:
    """Return each forecast date's expected volume as a fraction of the total training volume."""
    if not daily_totals:
        return [0.0] * len(forecast_dates)
    training_dates = sorted(daily_totals)

    def design_matrix(days: Sequence[date]) -> np.ndarray:
        weeks = [
            min((day - training_dates[-1]).days, _GROWTH_HORIZON_DAYS) / 7
            for day in days
        ]
        weekdays = np.eye(7)[[day.weekday() for day in days]]
        return np.column_stack([np.ones(len(days)), weeks, weekdays])

    # Ridge regression on log counts, weighted by count as in a Poisson model.
    counts = np.array([daily_totals[day] for day in training_dates], dtype=float)
    weighted = design_matrix(training_dates).T * counts
    penalty = np.diag([0.0] + [_REGULARIZATION_STRENGTH] * 8)
    coefs = np.linalg.solve(
        weighted @ design_matrix(training_dates) + penalty, weighted @ np.log(counts)
    )
    return (
        np.exp(design_matrix(forecast_dates) @ coefs)
        / np.exp(design_matrix(training_dates) @ coefs).sum()
    ).tolist()
