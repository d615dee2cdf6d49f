"""Iterative graph algorithms. Passes are materialized, so a lost executor costs only one pass."""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assayline.operators.skew import lookup_join, prepare_lookup_join
from assayline.sources.scratch import materialize, create_scratch_folder

_RANK_STEPS_PER_PASS = 6
_RESCALED_RANK_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): every node merges into the neighbour with the lowest hash, which shrinks the
    graph by a constant factor, so even a long chain takes a logarithmic number of passes. No task
    ever holds a whole component.
    """
    mappings = []
    edges = _normalize_edges(edges)
    for pass_index in count():
        # Use the same hashes for two consecutive passes so that a hub merges all its leaves at once.
        priority = F.struct(
            F.xxhash64(F.lit(pass_index // 2), "candidate"), "candidate"
        )
        endpoints = F.explode(F.array("a", "b"))
        mapping = materialize(
            edges.withColumn("node", endpoints)
            .withColumn("candidate", endpoints)
            .groupBy("node")
            .agg(F.min_by("candidate", priority).alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            remapped = lookup_join(edges, mapping.toDF(endpoint, "merged"), [endpoint])
            edges = remapped.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges = _normalize_edges(edges)
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = materialize(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    ``edges`` has a source ``node``, a ``target`` and a transition probability, ``chance``, that
    sums to 1 per source. The random walk teleports to a random node with probability
    ``1 - damping``, and always does so from a dangling node.

    The scores are proportional to the solution of ``mass = 1 + damping * inflow``. If no mass
    changes by more than e in a step, each is within relative error e of that solution, so the
    convergence criterion guarantees the tolerance.
    """
    spark = nodes.sparkSession
    # Zero-weight self-loops keep every node, and its previous mass, in each step.
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("chance")
    )
    ranks, previous_folder = nodes.select("node", F.lit(1.0).alias("mass")), None
    join_ranks = prepare_lookup_join(
        materialize(edges.unionByName(self_loops)), ranks, ["node"]
    )
    new_mass = (1 + damping * F.sum(F.col("chance") * F.col("mass"))).alias("mass")
    old_mass = F.max(F.when(F.col("node") == F.col("target"), F.col("mass"))).alias(
        "previous"
    )

    def propagate_ranks(ranks: DataFrame, *agg_exprs: Column) -> DataFrame:
        return join_ranks(ranks).groupBy(F.col("target").alias("node")).agg(*agg_exprs)

    for pass_index in count():
        for _ in range(_RANK_STEPS_PER_PASS - 1):
            ranks = propagate_ranks(ranks, new_mass)
        last_step = propagate_ranks(ranks, new_mass, old_mass)
        delta = F.col("mass") - F.col("previous")
        observation = Observation()
        folder = create_scratch_folder(spark, "rank")
        ranks = materialize(
            last_step.observe(
                observation,
                F.count("*").alias("nodes"),
                F.sum("mass").alias("total"),
                F.sum(delta).alias("gain"),
                F.max(F.abs(delta)).alias("largest_change"),
            ).drop("previous"),
            folder,
        )
        if previous_folder:
            previous_folder.remove()
        previous_folder, metrics = folder, observation.get

        # Normalizing by the total can double the error, hence the margin.
        if not metrics["nodes"] or metrics["largest_change"] <= 0.45 * tolerance:
            return ranks.select(
                "node", (F.col("mass") / F.lit(metrics["total"])).alias("score")
            )
        # The total mass converges slowest, so early passes rescale the inflows to the point where
        # it stops growing. Later passes skip rescaling and are guaranteed to converge on any graph.
        if pass_index < _RESCALED_RANK_PASSES:
            scale = metrics["nodes"] / (metrics["nodes"] - metrics["gain"])
            ranks = ranks.withColumn("mass", 1 + (F.col("mass") - 1) * scale)
