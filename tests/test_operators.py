"""Test the generic operators against plain Python on both small- and large-input code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayline.operators.cooccurrence import count_cooccurrences
from assayline.operators.dedup import deduplicate_events
from assayline.operators.graph import connected_components, page_rank
from assayline.operators.ordered import (
    add_cumulative_counts,
    contains_median,
    add_running_aggregates,
)
from assayline.operators.skew import build_hot_key_filter, lookup_join
from assayline.plans.analytics import product_navigation_rank
from assayline.plans.analytics_sql import CONSECUTIVE_VIEWS
from assayline.schemas import DOUBLE, LONG, STRING, build_schema
from tests.compare import connect_duckdb
from tests.rows import event, make_dataframe, values


def table(spark, rows, **columns):
    return make_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], build_schema(**columns)
    )


def test_dedup_keeps_earliest_record_by_offset_then_partition(spark):
    duplicates = [
        event("a", None, price=1.0),
        event("a", 9, kafka_partition=0, price=2.0),
        event("a", 5, kafka_partition=2, price=3.0),
        event("a", 5, kafka_partition=1, price=None),
        event("", 1),
        event("", 1),
    ]
    assert values(
        deduplicate_events(make_dataframe(spark, duplicates)), "event_id", "price"
    ) == [
        ("", 4.0),
        ("a", None),
    ]


def test_hot_key_filter_detects_skewed_key(spark):
    df = spark.range(600_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    assert df.filter(build_hot_key_filter(df, ["key"])).count() == 200_000
    assert build_hot_key_filter(df, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, at_any_size, how):
    keys = ["hot"] * 60 + [None] * 30 + ["absent"] * 30 + [f"k{n}" for n in range(10)]
    df = table(spark, zip(keys, range(len(keys))), key=STRING, number=LONG)
    lookup_df = table(
        spark, [("hot", 1), ("k3", 2), (None, 3), ("unused", 4)], key=STRING, value=LONG
    )
    assert values(
        lookup_join(df, lookup_df, ["key"], how), "number", "value"
    ) == values(df.join(lookup_df, "key", how), "number", "value")


def test_running_totals_match_python_reference(spark, at_any_size):
    rng = random.Random(3)
    keys = ["hot", "hot", None, "a", "b", "c"] * 9 + list("uvwxyz")
    rows = [
        (rng.choice(keys), position, rng.choice([None, 1, 5]))
        for position in range(400)
    ]
    expected, totals = [], {}
    for key, position, value in reversed(rows):
        expected.append((position, totals.get(key)))
        if value is not None:
            totals[key] = totals.get(key, 0) + value
    df = table(spark, rows, key=STRING, position=LONG, value=LONG)
    result = add_running_aggregates(df, ["key"], [F.desc("position")], {"value": F.sum})
    assert values(result, "position", "value_before") == sorted(expected)


def test_histogram_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        key: [
            rng.choice([0.0, -3.5, 1e300, round(rng.uniform(-2, 9), 2)])
            for _ in range(size)
        ]
        for key, size in [("one", 1), ("two", 2), (None, 7), ("many", 500)]
    }
    rows = [(key, value) for key, samples in groups.items() for value in samples]
    histogram_df = (
        table(spark, rows, key=STRING, value=DOUBLE).groupBy("key", "value").count()
    )
    medians_df = add_cumulative_counts(
        histogram_df, ["key"], "value", ["count"]
    ).filter(contains_median("count"))
    assert Counter(map(tuple, medians_df.select("key", "value").collect())) == Counter(
        (key, sorted(samples)[(len(samples) - 1) // 2])
        for key, samples in groups.items()
    )


def test_cooccurrence_counts_match_python_reference(spark, at_any_size):
    rng = random.Random(9)
    itemsets = [
        range(25),
        [4],
        *([[1, 2]] * 30),
        *(rng.sample(range(30), 5) for _ in range(20)),
    ]
    rows = [(set_id, item) for set_id, items in enumerate(itemsets) for item in items]
    expected = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    result = count_cooccurrences(table(spark, rows, set_id=LONG, item=LONG))
    assert values(result, "item_a", "item_b", "sets") == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    components = defaultdict(list)
    for row in connected_components(
        table(spark, chain + star + cycle, a=LONG, b=LONG)
    ).collect():
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == [
        list(range(151)),
        list(range(1000, 1200)),
        [2000, 2001, 2002],
    ]


def test_page_rank_handles_high_fan_in_and_dangling_node(spark):
    edges = [(n, n + 1, 1.0) for n in range(5)] + [(n, 0, 1.0) for n in range(6, 300)]
    edges_df = table(spark, edges, node=LONG, target=LONG, chance=DOUBLE)
    chain_ranks = [1 + 0.85 * 294]
    while len(chain_ranks) < 6:
        chain_ranks.append(1 + 0.85 * chain_ranks[-1])
    expected = np.array(chain_ranks + [1] * 294)
    scores = values(page_rank(spark.range(300).toDF("node"), edges_df), "node", "score")
    assert [score for _, score in scores] == pytest.approx(
        expected / expected.sum(), rel=0.001
    )


def test_navigation_rank_matches_random_walk_stationary_distribution(
    spark, snapshot_dir
):
    transitions = connect_duckdb(snapshot_dir).sql(CONSECUTIVE_VIEWS)
    node_index = {
        product_id: n
        for n, product_id in enumerate({target for _, target in transitions.fetchall()})
    }
    num_nodes = len(node_index)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target in transitions.fetchall():
        if source not in (None, target):
            adjacency[node_index[source], node_index[target]] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    ranked = product_navigation_rank(spark, snapshot_dir).collect()
    assert len(ranked) == num_nodes
    assert sum(row.score for row in ranked) == pytest.approx(1)
    for row in ranked:
        n = node_index[row.product_id]
        assert (row.moves_in, row.moves_out) == (
            adjacency[:, n].sum(),
            adjacency[n].sum(),
        )
        assert row.score == pytest.approx(expected[n], rel=0.001)
