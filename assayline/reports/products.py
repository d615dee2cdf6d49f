"""Product reports: catalog mismatches, price outliers, co-purchases and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.clock import has_event_time
from assayline.functions.measures import (
    amount,
    has_session,
    is_finite,
    is_purchase,
    is_view,
)
from assayline.operators.cooccurrence import count_cooccurrences
from assayline.operators.graph import page_rank
from assayline.operators.ordered import (
    add_cumulative_counts,
    contains_median,
    add_running_aggregates,
)
from assayline.operators.skew import lookup_join, never_broadcast
from assayline.sources.scratch import materialize


def find_catalog_mismatches(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return purchases with a missing or unknown product id, or a catalog category mismatch."""
    catalog_lookup = catalog.select(
        "product_id",
        F.col("category").alias("catalog_category"),
        F.lit(True).alias("known"),
    )
    purchases = silver.filter(is_purchase()).select(
        "event_id", "product_id", "category", amount().alias("amount")
    )
    mismatch_type = (
        F.when(F.col("product_id").isNull(), "missing_product_id")
        .when(F.col("known").isNull(), "unknown_product")
        .when(F.col("category") != F.col("catalog_category"), "category_mismatch")
    )
    return (
        lookup_join(purchases, catalog_lookup, ["product_id"], "left")
        .withColumn("problem", mismatch_type)
        .filter(F.col("problem").isNotNull())
        .select(
            "event_id",
            "product_id",
            "category",
            "catalog_category",
            "problem",
            "amount",
        )
    )


def find_price_outliers(
    silver: DataFrame, factor: float = 8, min_rows: int = 5
) -> DataFrame:
    """Return events priced more than ``factor`` times above or below their product's exact median.

    Medians are computed from counts per distinct price, so best sellers do not cause skew.
    Products with fewer than ``min_rows`` priced events or a non-positive median are skipped.
    """
    price = F.col("price")
    median = F.col("median_price")
    priced_events = silver.filter(
        F.col("product_id").isNotNull() & is_finite(price)
    ).select("event_id", "product_id", "price")
    histogram = priced_events.groupBy("product_id", "price").count()
    medians = materialize(
        add_cumulative_counts(histogram, ["product_id"], "price", ["count"])
        .filter(
            contains_median("count")
            & (F.col("count_overall") >= min_rows)
            & (price > 0)
        )
        .select("product_id", price.alias("median_price"))
    )
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(priced_events, medians, ["product_id"])
        .select("event_id", "product_id", price, median, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def find_copurchased_products(silver: DataFrame) -> DataFrame:
    """Return product pairs that share a basket, with their lift (observed / expected frequency).

    A basket is the set of products purchased in one session.
    """
    basket_items = materialize(
        silver.filter(is_purchase() & has_session() & F.col("product_id").isNotNull())
        .select(F.col("session_id").alias("set_id"), F.col("product_id").alias("item"))
        .distinct()
    )
    item_counts = materialize(basket_items.groupBy("item").count())
    pairs = materialize(
        count_cooccurrences(basket_items).toDF("product_a", "product_b", "baskets_both")
    )
    for suffix in "ab":
        counts = item_counts.toDF(f"product_{suffix}", f"baskets_{suffix}")
        pairs = lookup_join(pairs, counts, [f"product_{suffix}"])
    total_baskets = basket_items.select(
        F.count_distinct("set_id").cast("double")
    ).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        (F.col("baskets_both") * total_baskets / lift_denominator).alias("lift"),
    )


def compute_product_page_rank(silver: DataFrame) -> DataFrame:
    """Compute each viewed product's inbound and outbound transition counts and its PageRank.

    A transition (graph edge) is two consecutive page views of different products in one session.
    """
    views = silver.filter(
        is_view() & has_session() & F.col("product_id").isNotNull() & has_event_time()
    ).select("session_id", F.struct("event_ts", "event_id", "product_id").alias("view"))
    with_previous_view = add_running_aggregates(
        views, ["session_id"], ["view.event_ts", "view.event_id"], {"view": F.max}
    )

    # Views that are not transitions get a null source, so isolated products are still included.
    target = F.col("view.product_id")
    source = F.nullif("view_before.product_id", target)
    view_counts = materialize(
        with_previous_view.groupBy(source.alias("node"), target.alias("target")).count()
    )
    transitions = view_counts.filter(F.col("node").isNotNull())
    transition_count = F.when(F.col("node").isNotNull(), F.col("count"))
    products = materialize(
        view_counts.select(
            F.col("target").alias("node"), transition_count.alias("arrived")
        )
        .unionByName(
            transitions.select("node", F.col("count").alias("left")),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(F.sum("arrived").alias("moves_in"), F.sum("left").alias("moves_out"))
        .fillna(0)
    )
    edges = lookup_join(transitions, products.drop("moves_in"), ["node"]).select(
        "node", "target", (F.col("count") / F.col("moves_out")).alias("chance")
    )
    scores = never_broadcast(page_rank(products, edges))
    return products.join(scores, "node").withColumnRenamed("node", "product_id")
