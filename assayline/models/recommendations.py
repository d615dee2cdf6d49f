"""Recommend products that a user has not interacted with.

The likelihood of a user's next product is modelled as their category affinity, learned from their
interactions and smoothed towards the global distribution, times the product's share of that
category. The ranking within a category is the same for all users, so candidates come from the top
of a few ranked lists. This avoids a cross join between users and the full catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import is_cart, is_purchase
from assayline.operators.ordered import add_running_aggregates, top_n_per_group
from assayline.operators.skew import fits_broadcast, lookup_join, never_broadcast
from assayline.session import get_shuffle_partitions
from assayline.sources.scratch import materialize

# Implicit feedback weights for cart and purchase events; any other event has weight 1.
_CART_INTEREST, _PURCHASE_INTEREST = 1.25, 1.5
# Weight of the prior that smooths a user's category affinity towards the global distribution.
_PRIOR_INTEREST = 4.0

_ALL_PRODUCTS = "all"


def recommend_products(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each user's top ``limit`` products with no prior interaction, ranked by ``place``.

    Each product is in two candidate groups (``shelf``): its category and all products. If a user
    has seen n products in a group, their best unseen ones are in its top n + ``limit``, so scoring
    these candidates gives exactly the same result as scoring every product.
    """
    product_events = events.filter(F.col("product_id").isNotNull())
    interest = F.when(is_purchase(), _PURCHASE_INTEREST).when(is_cart(), _CART_INTEREST)
    interactions = materialize(
        product_events.groupBy("user_id", "product_id").agg(
            F.max(interest.otherwise(1.0)).alias("interest")
        )
    )
    products = materialize(
        interactions.groupBy("product_id")
        .agg(F.sum("interest").alias("popularity"))
        .join(
            never_broadcast(_get_most_frequent_categories(product_events)), "product_id"
        )
    )
    if fits_broadcast(products):
        # A small catalog bounds the candidates per user, so the later steps can share one shuffle.
        interactions = interactions.repartition(
            get_shuffle_partitions(events.sparkSession), "user_id"
        )
    affinities = (
        lookup_join(
            interactions, products.select("product_id", "category"), ["product_id"]
        )
        .withColumn("shelf", F.explode(_candidate_groups()))
        .groupBy("user_id", "shelf")
        .agg(F.sum("interest").alias("interest"), F.count("*").alias("products_seen"))
    )
    affinity = F.when(F.col("shelf") == _ALL_PRODUCTS, 0.0).otherwise(F.col("interest"))
    candidate_ranks = affinities.select(
        "user_id",
        "shelf",
        affinity.alias("taste"),
        F.explode(F.sequence(F.lit(1), F.col("products_seen") + limit)).alias("rank"),
    )
    score = F.col("taste") * F.col("shelf_share") + _PRIOR_INTEREST * F.col(
        "overall_share"
    )
    unseen_products = (
        lookup_join(
            candidate_ranks,
            materialize(_rank_products_by_group(products)),
            ["shelf", "rank"],
        )
        .select("user_id", "product_id", score.alias("score"))
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("interest").alias("interest"))
        .filter(F.col("interest").isNull())
    )
    top_products = top_n_per_group(
        unseen_products, ["user_id"], [F.desc("score"), "product_id"], limit
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _candidate_groups() -> Column:
    return F.array(
        F.lit(_ALL_PRODUCTS), F.concat_ws(":", F.lit("category"), "category")
    )


def _get_most_frequent_categories(events: DataFrame) -> DataFrame:
    """Return each product's most frequent category, since a few events are always mislabelled."""
    category_counts = events.groupBy("product_id", "category").count()
    top_category = F.max(F.struct("count", "category"))["category"]
    return category_counts.groupBy("product_id").agg(top_category.alias("category"))


def _rank_products_by_group(products: DataFrame) -> DataFrame:
    product_groups = products.withColumn(
        "shelf", F.explode(_candidate_groups())
    ).withColumn("products", F.lit(1))
    group_totals = product_groups.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_total")
    )
    ranked_products = add_running_aggregates(
        lookup_join(product_groups, group_totals, ["shelf"]),
        ["shelf"],
        [F.desc("popularity"), "product_id"],
        {"products": F.sum},
    )
    total_popularity = products.select(F.sum("popularity")).scalar()
    return ranked_products.select(
        "shelf",
        (F.zeroifnull("products_before") + 1).alias("rank"),
        "product_id",
        (F.col("popularity") / F.col("shelf_total")).alias("shelf_share"),
        (F.col("popularity") / total_popularity).alias("overall_share"),
    )
