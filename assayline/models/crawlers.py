"""Score sessions for crawler-like behaviour, which inflates the top of the funnel.

Crawlers view many pages at a high rate and rarely add to a cart. Each feature is standardised
using quantiles, so that the crawlers themselves do not skew the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.clock import MINUTE_MS
from assayline.functions.integers import floor_div
from assayline.functions.measures import has_session, funnel_step_counts
from assayline.sources.scratch import materialize

ANOMALY_THRESHOLD = 3.5

# The median, and the quantile one standard deviation above it in a normal distribution.
_QUANTILES = [0.5, 0.84]
# Prevents a near-constant feature from turning every small deviation into an outlier.
_MIN_SPREAD = 0.25


def _session_features() -> dict[str, Column]:
    views = F.col("page_views")
    return {
        "volume": F.log1p(views),
        "pace": F.log1p(views / F.col("active_minutes")),
        "idle_browsing": F.log1p(
            views / (1 + F.col("add_to_carts") + F.col("purchases"))
        ),
    }


def score_crawling(
    silver: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per session with its counts, feature deviations, and their mean ``score``.

    Pace is based on the distinct minutes in which the broker ingested events, so neither client
    clock skew nor a session id that lasts for weeks distorts it.
    """
    minute = floor_div(F.unix_millis("kafka_ingest_ts"), MINUTE_MS)
    sessions = materialize(
        silver.filter(has_session())
        .groupBy("session_id")
        .agg(*funnel_step_counts(), F.count_distinct(minute).alias("active_minutes"))
    )
    features = _session_features()
    quantiles_df = sessions.select(
        [F.percentile_approx(feature, _QUANTILES) for feature in features.values()]
    )

    deviations = {}
    for (name, feature), quantiles in zip(features.items(), quantiles_df.first()):
        median, upper = quantiles or (0.0, 0.0)
        deviations[f"{name}_deviation"] = (feature - median) / max(
            upper - median, _MIN_SPREAD
        )
    return (
        sessions.withColumns(deviations)
        .withColumn("score", sum(map(F.col, deviations)) / len(deviations))
        .withColumn("is_unusual", F.col("score") > threshold)
    )
