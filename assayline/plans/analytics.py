"""Sales and user behaviour reports built from Silver."""

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.rehearsal import allocate_scratch_paths
from assayline.reports import funnel, journeys, products, sales, users
from assayline.sources.lake import reach_table
from assayline.sources.snapshot import Snapshot


def funnel_rate_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the averages of the daily conversion rates.

    Useful as a quick sanity check after a load. Also counts the days with a rate above 1, which
    suggest missing events or clock skew.
    """
    daily_funnel = funnel.build_funnel_conversion(Snapshot(spark, folder).silver.read())
    return funnel.compute_average_rates(daily_funnel)


def funnel_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily funnel by country and device, with subtotals.

    Shows which segments drive a change in conversion. ``segment_level`` distinguishes subtotal
    rows from nulls in the data.
    """
    return funnel.build_segmented_funnel(Snapshot(spark, folder).silver.read())


def session_ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sessions per day that go from view to cart to purchase in that order.

    Unlike the Gold funnel, which counts rows and ignores order, this tracks each session and
    measures the time from first view to purchase.
    """
    return funnel.build_session_funnel(Snapshot(spark, folder).silver.read())


def sales_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's rolling seven-day revenue with the previous week.

    Full weeks cancel out the weekend peak, so the ratio shows the trend. Days without purchases
    count as 0.
    """
    return sales.compute_rolling_revenue(Snapshot(spark, folder).silver.read())


def sales_approx_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sales with subtotals and approximate distinct buyer counts.

    Distinct counts are not additive across days or categories. Sketches can be merged, with about
    1% error, so no user ids are shuffled.
    """
    return sales.build_sales_with_subtotals(Snapshot(spark, folder).silver.read())


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per category and week.

    Products are ranked by units sold, so a single bad price cannot distort the ranking. Products
    missing from the catalog are kept with a null title.
    """
    snapshot = Snapshot(spark, folder)
    return sales.rank_best_sellers(snapshot.silver.read(), snapshot.catalog.read())


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Find add-to-cart events that were not followed by a purchase of the product within a day.

    Returns the candidates for a reminder and their cart value. Carts too recent to classify are
    excluded.
    """
    return journeys.find_abandoned_carts(Snapshot(spark, folder).silver.read())


def purchase_last_view(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each purchase to the buyer's latest view of the product in the preceding week.

    Credits the sale to a view and its device, across sessions. Purchases with no matching view
    are kept, with nulls.
    """
    return journeys.attribute_purchases(Snapshot(spark, folder).silver.read())


def active_users_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts.

    Each window ends on the row's date and counts distinct users, so the ratios between them show
    how regularly users return.
    """
    return users.count_active_users(Snapshot(spark, folder).silver.read())


def user_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Count the returning users and buyers in each weekly cohort.

    A user's cohort is the week of their first event. Comparing cohorts separates growth from
    acquisition and growth from retention.
    """
    return users.compute_weekly_retention(Snapshot(spark, folder).silver.read())


def user_reach_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store a user sketch per day and category, then estimate weekly reach from the sketches.

    Sketches can be merged, so distinct users for any period can be estimated later without
    rereading Silver.
    """
    sketch_table = reach_table(spark, *allocate_scratch_paths(spark, "reach"))
    sketch_table.overwrite(
        users.build_daily_reach(Snapshot(spark, folder).silver.read())
    )
    return users.estimate_weekly_reach(sketch_table.read())


def identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Group the user ids that are connected by shared sessions.

    One person may appear under several ids. Links are followed transitively, and each group is
    identified by its smallest id.
    """
    return users.resolve_identities(Snapshot(spark, folder).silver.read())


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find the product pairs bought in the same session, with their lift.

    A lift above 1 means that two products co-occur more often than their individual popularity
    predicts, which makes them a bundle candidate.
    """
    return products.find_copurchased_products(Snapshot(spark, folder).silver.read())


def product_navigation_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each product's centrality in the page navigation graph.

    The score is PageRank over consecutive views, so it favours pages reached from other popular
    pages. Scores sum to 1.
    """
    return products.compute_product_page_rank(Snapshot(spark, folder).silver.read())
