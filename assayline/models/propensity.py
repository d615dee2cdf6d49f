"""Predict a session's purchase probability from its first event alone.

Each attribute of that event, including the user, is target-encoded as a lift: the purchase rate of
training sessions with the same value, relative to the base rate. A logistic regression is then
fitted on the lifts and the price. Unseen values have a neutral lift and are scored as average.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import has_session, is_finite, is_purchase
from assayline.operators.skew import lookup_join
from assayline.sources.scratch import cached, materialize

_ATTRIBUTES = ("device", "country", "category", "event_type", "user_id")
# Smooth each value's purchase rate towards the base rate with a prior of this many sessions.
_SMOOTHING_SESSIONS = 10
# The L2 penalty prevents a near-constant lift from getting a very large coefficient.
_REG_PARAM = 0.001


def score_sessions(silver: DataFrame, test_start_date: date) -> DataFrame:
    """Train on rows before ``test_start_date`` and score sessions that begin on or after it.

    Returns ``session_id``, whether the session ``purchased``, and the predicted ``probability``.
    """
    sessions = materialize(_get_first_session_events(silver, test_start_date))
    averages = sessions.filter("is_training").agg(F.avg("label"), F.avg("log_price"))
    base_rate, mean_log_price = averages.first()
    if base_rate in (None, 0, 1):
        probability = F.lit(base_rate or 0.0)
    else:
        sessions = _add_attribute_counts(sessions)
        centered_log_price = F.coalesce(
            F.col("log_price") - F.lit(mean_log_price), F.lit(0.0)
        )
        features = [
            *(_smoothed_log_lift(name, base_rate) for name in _ATTRIBUTES),
            centered_log_price,
        ]
        probability = _fit_logistic(sessions.filter("is_training"), features)
    return sessions.filter(~F.col("is_training")).select(
        "session_id", "purchased", probability.alias("probability")
    )


def _get_first_session_events(silver: DataFrame, test_start_date: date) -> DataFrame:
    """Return each session's first event. ``label`` uses training rows; ``purchased`` uses all."""
    is_training = F.col("ingest_date") < test_start_date
    price = F.col("price")
    first_event = F.struct(
        # Hashing gives the values a fixed size and treats null as a category of its own.
        *(F.xxhash64(name).alias(name) for name in _ATTRIBUTES),
        F.when(is_finite(price) & (price >= 0), F.log1p(price)).alias("log_price"),
    )
    arrival_order = F.struct("ingest_date", "kafka_ingest_ts", "event_id")
    return (
        silver.filter(has_session())
        .groupBy("session_id")
        .agg(
            F.min_by(first_event, arrival_order).alias("first"),
            F.bool_or(is_training).alias("is_training"),
            (F.count_if(is_purchase() & is_training) > 0).cast("int").alias("label"),
            (F.count_if(is_purchase()) > 0).alias("purchased"),
        )
        .select("session_id", "first.*", "is_training", "label", "purchased")
    )


def _add_attribute_counts(sessions: DataFrame) -> DataFrame:
    """Add the training session and purchase counts for each attribute value."""
    counts = materialize(
        sessions.filter("is_training")
        .unpivot("label", list(_ATTRIBUTES), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("sessions"), F.sum("label").alias("purchases"))
    )
    for name in _ATTRIBUTES:
        value_counts = counts.filter(F.col("attribute") == name).drop("attribute")
        sessions = lookup_join(
            sessions,
            value_counts.toDF(name, f"{name}_sessions", f"{name}_purchases"),
            [name],
            "left",
        )
    return sessions


def _smoothed_log_lift(name: str, base_rate: float) -> Column:
    # Leave-one-out encoding: exclude a training session from its own counts to avoid label leakage.
    session_count = F.zeroifnull(f"{name}_sessions") - F.col("is_training").cast("int")
    purchase_count = F.zeroifnull(f"{name}_purchases") - F.col("label")
    return F.log(
        (purchase_count / base_rate + _SMOOTHING_SESSIONS)
        / (session_count + _SMOOTHING_SESSIONS)
    )


def _fit_logistic(training_df: DataFrame, features: list[Column]) -> Column:
    """Fit a logistic regression for ``label`` and return its probability as a column expression."""
    examples = training_df.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    # With few features, IRLS converges in a handful of passes where gradient methods need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REG_PARAM, tol=1e-3
    )
    with cached(examples):
        model = regression.fit(examples)
    weights = model.coefficients.toArray().tolist()
    margin = model.intercept + sum(
        weight * value for weight, value in zip(weights, features)
    )
    return 1 / (1 + F.exp(-margin))
