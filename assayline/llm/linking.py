"""Connected components of similar documents in candidate groups, without materializing all pairs.

Each task compares only members not yet known to be connected, and returns one label per member.
A group too large for one task is split into slices, with the group's leader replicated to each.
Members that connect to the leader are resolved. Only the rest are compared against every slice,
so the cost of a huge group of near duplicates is linear in its size, and no edge is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    columns_to_numpy,
    sizes_to_run_ids,
    concat_ranges,
    find_run_starts,
)
from assayline.llm.corpus import Keep
from assayline.llm.sets import Similarity
from assayline.operators.graph import connected_components
from assayline.operators.skew import lookup_join, never_broadcast

SLICE_BYTES = 4 << 20
# Per-member overhead added to the payload size. This also bounds the number of pairs in a slice.
_BYTES_PER_MEMBER = 8 << 10
_PAIR_BATCH_SIZE = 1 << 18

# Takes pairs of row indices and returns a boolean mask of the linked pairs.
type LinkTest = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Linker:
    """Links documents by their ``profiles`` (``doc_id``, set ``size``, binary ``payload``).

    ``test_for`` builds a task's link predicate from its payloads and sizes. Only pairs that pass
    the size filter for ``similarity`` are tested.
    """

    profiles: DataFrame
    test_for: Callable[[pa.ChunkedArray, np.ndarray], LinkTest]
    similarity: Similarity
    keep: Keep

    def components(self, members: DataFrame) -> DataFrame:
        """Return each linked ``doc_id`` with a ``leader``, the representative of its component.

        ``members`` holds the distinct (``leader``, ``doc_id``) rows of groups that may overlap.
        Each leader must be a member of its own group.
        """
        members = self._weighed(members).withColumn("label", F.col("doc_id"))
        sliced = self.keep(_with_slice_count(members, members, "slices"))
        tiles = F.when(F.col("doc_id") == F.col("leader"), _all_slice_ids("slices"))
        first_pass = self._resolve(
            sliced, F.coalesce(tiles, F.array(_hash_slice_id("slices")))
        )
        labels = first_pass

        multi_slice = first_pass.where(F.col("slices") > 1)
        unresolved = multi_slice.where(F.col("label") != F.col("leader"))
        if not unresolved.isEmpty():
            # Tile (i, j) compares slice i of the unresolved members with slice j of all members.
            grid = self.keep(
                _with_slice_count(multi_slice.distinct(), unresolved, "rows")
            )
            member_tiles = F.transform(
                _all_slice_ids("rows"),
                lambda i: i * F.col("slices") + _hash_slice_id("slices"),
            )
            unresolved_tiles = F.transform(
                _all_slice_ids("slices"),
                lambda j: _hash_slice_id("rows") * F.col("slices") + j,
            )
            tiles = F.when(F.col("label") == F.col("leader"), member_tiles)
            second_pass = self._resolve(
                grid, tiles.otherwise(F.array_union(member_tiles, unresolved_tiles))
            )
            labels = first_pass.unionByName(second_pass)
        return self._joined_up(labels.where(F.col("doc_id") != F.col("label")))

    def _weighed(self, members: DataFrame) -> DataFrame:
        weight = F.octet_length("payload").cast("long") + _BYTES_PER_MEMBER
        weights = self.profiles.select("doc_id", weight.alias("weight"))
        return self.keep(members.join(never_broadcast(weights), "doc_id"))

    def _resolve(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Replicate each member to its tiles and assign it a component label within each tile."""
        build_predicate = self.test_for
        similarity = self.similarity
        columns = ["leader", "doc_id", "slices", "weight", "label"]
        replicated = members.select(*columns, F.explode(tiles).alias("tile"))
        total_bytes = replicated.agg(F.sum("weight")).first()[0] or 0
        num_tasks = max(1, ceil(total_bytes / SLICE_BYTES))

        def label_members(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by(
                [(name, "ascending") for name in ("leader", "tile", "size")]
            )
            labels = _assign_component_labels(rows, build_predicate, similarity)
            return rows.select(columns[:-1]).append_column("label", [labels])

        return self.keep(
            replicated.hint("shuffle_hash")
            .join(self.profiles, "doc_id")
            .groupBy(F.pmod(F.xxhash64("leader", "tile"), F.lit(num_tasks)))
            .applyInArrow(label_members, ", ".join(f"{name} long" for name in columns))
        )

    def _joined_up(self, links: DataFrame) -> DataFrame:
        """Merge labels into global components. A document has a label per tile it was linked in."""
        star_edges = links.select(
            F.explode(F.array("doc_id", "label")).alias("doc_id"), "label"
        )
        min_labels = self.keep(
            star_edges.groupBy("doc_id").agg(F.min("label").alias("leader"))
        )
        label_edges = self.keep(
            star_edges.distinct()
            .join(never_broadcast(min_labels), "doc_id")
            .where(F.col("label") != F.col("leader"))
            .select(F.col("label").alias("a"), F.col("leader").alias("b"))
        )
        if label_edges.isEmpty():
            return min_labels
        merged = connected_components(label_edges).toDF("leader", "merged")
        return self.keep(
            lookup_join(min_labels, merged, ["leader"], "left").select(
                "doc_id", F.coalesce("merged", "leader").alias("leader")
            )
        )


def _with_slice_count(members: DataFrame, subset: DataFrame, name: str) -> DataFrame:
    """Add the slice count for each group's ``subset`` rows, dropping groups that have none."""
    slice_counts = subset.groupBy("leader").agg(
        F.ceil(F.sum("weight") / SLICE_BYTES).alias(name)
    )
    return lookup_join(members, slice_counts, ["leader"])


def _all_slice_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _hash_slice_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _assign_component_labels(
    rows: pa.Table, build_predicate: Callable, similarity: Similarity
) -> np.ndarray:
    """Label each member with its leader if connected to it, else its component's minimum label.

    ``rows`` must be sorted by leader, tile and size.
    """
    leaders, tiles, sizes, labels = columns_to_numpy(
        rows, "leader", "tile", "size", "label"
    )
    tile_keys = (
        sizes_to_run_ids(np.diff(find_run_starts(leaders, tiles), append=len(tiles)))
        << 32
    )
    max_partner_sizes = np.minimum(similarity.largest_partner(sizes), (1 << 32) - 1)
    ends = (tile_keys + sizes).searchsorted(tile_keys + max_partner_sizes, "right")
    component_keys = tile_keys + pd.factorize(labels)[0]
    _, first_indices, component_ids = np.unique(
        component_keys, return_index=True, return_inverse=True
    )
    roots = connect_components(
        first_indices[component_ids], ends, build_predicate(rows["payload"], sizes)
    )

    root_labels = np.full(len(roots), np.iinfo(np.int64).max)
    np.minimum.at(root_labels, roots, labels)
    root_labels[roots[labels == leaders]] = leaders[labels == leaders]
    return root_labels[roots]


def connect_components(
    roots: np.ndarray, ends: np.ndarray, is_link: LinkTest
) -> np.ndarray:
    """Merge the components in ``roots`` by testing each item i against items i < j < ``ends[i]``.

    Cursors advance in growing steps and skip the item's own component, so when most items are
    linked, about one comparison per item is enough.
    """
    active = np.arange(len(roots))
    cursors = np.arange(len(roots)) + 1
    step = 1
    while True:
        active = active[cursors[active] < ends[active]]
        run_bounds = np.append(find_run_starts(roots), len(roots))
        same_component = active[roots[cursors[active]] == roots[active]]
        cursors[same_component] = run_bounds[
            run_bounds.searchsorted(cursors[same_component], "right")
        ]
        active = active[cursors[active] < ends[active]]
        if not len(active):
            return roots
        steps = np.minimum(ends[active] - cursors[active], step)
        left = np.repeat(active, steps)
        right = concat_ranges(cursors[active], steps)
        cursors[active] += steps
        disjoint = np.flatnonzero(roots[left] != roots[right])
        linked = disjoint[is_link(left[disjoint], right[disjoint])]
        roots = _union_components(roots, left[linked], right[linked])
        step = max(1, min(2 * step, _PAIR_BATCH_SIZE // len(active)))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
