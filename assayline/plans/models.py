"""ML models trained on Silver. Predictive models use its last seven ingest dates as a holdout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.models.crawlers import score_crawling
from assayline.models.forecast import forecast_orders
from assayline.models.holdout import holdout_start
from assayline.models.propensity import score_sessions
from assayline.models.recommendations import recommend_products
from assayline.models.segments import segment_users
from assayline.sources.snapshot import Snapshot


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each holdout session's purchase probability from its first event only.

    The score is available at session start, in time to act on it. The actual outcome is returned
    alongside it.
    """
    silver = Snapshot(spark, folder).silver.read()
    return score_sessions(silver, holdout_start(silver))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten new products to each user seen before the holdout week.

    Recommendations are popular products from the categories the user has shown interest in,
    excluding any the user has already interacted with.
    """
    silver = Snapshot(spark, folder).silver.read()
    return recommend_products(
        silver.filter(F.col("ingest_date") < holdout_start(silver))
    )


def orders_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual orders per category for the holdout dates.

    The forecast models weekly seasonality and trend. A load far below the forecast is probably
    incomplete.
    """
    snapshot = Snapshot(spark, folder)
    silver = snapshot.silver.read()
    return forecast_orders(silver, snapshot.catalog.read(), holdout_start(silver))


def shopper_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by browsing, add-to-cart and purchase activity.

    Segments come from k-means and are numbered from least to most active, so they can be targeted
    separately.
    """
    return segment_users(Snapshot(spark, folder).silver.read())


def unusual_session_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each session for crawler-like behaviour.

    Crawlers view many pages quickly and buy nothing, which lowers conversion rates.
    ``is_unusual`` flags the sessions to exclude.
    """
    return score_crawling(Snapshot(spark, folder).silver.read())
