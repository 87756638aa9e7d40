"""Link members of overlapping groups by a pairwise predicate, without materializing all pairs.

Members are compared within tasks, in tiles of bounded weight, skipping pairs already known to be
connected. Each task emits at most one link per member.

The first pass assigns each member to one primary tile, together with the anchor (the member with
the lowest ``oddness``) of one of its groups. A small sample of each block is also replicated to
another block. This connects nearly all of a near-duplicate group of any size with linear work. The
second pass makes the result exact: in each group that still spans multiple components, members
outside the largest component are compared with all other members.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.draws import uniform
from txnrisk.llm.components import LINK_SCHEMA, connected_components
from txnrisk.llm.joins import aggregate_for_skew_join, with_group_aggregates
from txnrisk.llm.tasks import BLOCK_BYTES, Batches, split_batch, map_batches
from txnrisk.sources.scratch import materialize

# Takes a member's index in a tile and an array of candidate indices; returns which ones match.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]

TILE_ASSIGNMENT_COLUMNS = ("tile", "node", "component", "probes", "is_probed")

_LINKS_PER_BATCH = 1 << 16
_CROSS_BLOCK_SAMPLE_SIZE = 12


def link_within_groups(
    members: DataFrame,
    fetch_features: Callable[[DataFrame], DataFrame],
    make_predicate: Callable[..., PairPredicate],
    block_weight: int,
) -> DataFrame:
    """Return the connected components of pairs that share a group and match a symmetric predicate.

    Components are returned as star graphs of (``node``, ``root``) links.

    ``members`` has ``group``, ``node``, a positive ``weight`` and ``oddness``, an outlier score
    that only affects performance. ``fetch_features`` takes rows with ``TILE_ASSIGNMENT_COLUMNS``
    and appends the columns the predicate needs. ``make_predicate`` receives those columns for one
    tile, one sequence per column. A tile's total weight is at most a few times ``block_weight``.
    """

    def compute_links(assignments: DataFrame) -> DataFrame:
        enriched = fetch_features(assignments.select(*TILE_ASSIGNMENT_COLUMNS))
        tiles = enriched.repartition("tile").sortWithinPartitions("tile")
        return map_batches(
            tiles, lambda batches: _link_tiles(batches, make_predicate), LINK_SCHEMA
        )

    aggregates = F.min_by("node", "oddness").alias("anchor"), F.count("*").alias("size")
    non_singletons = with_group_aggregates(members, ["group"], *aggregates).filter(
        F.col("size") > 1
    )
    anchored_members = materialize(
        non_singletons.select("group", "node", "weight", "anchor")
    )
    primary_tiles = materialize(_assign_primary_tiles(anchored_members, block_weight))
    components = connected_components(
        compute_links(_build_first_pass_assignments(primary_tiles))
    )

    unresolved = materialize(
        _find_unresolved_groups(anchored_members, primary_tiles, components)
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        components.union(
            compute_links(_build_second_pass_assignments(unresolved, block_weight))
        )
    )


def _assign_primary_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    node_anchors = members.groupBy("node", "weight").agg(
        F.min("anchor").alias("anchor")
    )
    with_block_counts = with_group_aggregates(
        node_anchors, ["anchor"], F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    block = _hash_to_block(F.col("blocks"))
    # Sampled members link the blocks into a binary tree, in case the anchor matches no other member.
    is_sampled = (
        uniform("node", "visitor") * block_weight
        < F.col("weight") * _CROSS_BLOCK_SAMPLE_SIZE
    )
    replica_block = F.when(is_sampled, F.shiftright(block, 1)).otherwise(block)
    tiles = F.xxhash64("anchor", block).alias("tile"), F.xxhash64(
        "anchor", replica_block
    ).alias("visits")
    return with_block_counts.select("node", "anchor", *tiles)


def _build_first_pass_assignments(primary_tiles: DataFrame) -> DataFrame:
    stack_expr = "stack(3, tile, node, tile, anchor, visits, node) as (tile, node)"
    assignments = primary_tiles.selectExpr(stack_expr).distinct()
    return assignments.withColumns(
        {"component": F.col("node"), "probes": F.lit(True), "is_probed": F.lit(True)}
    )


def _find_unresolved_groups(
    members: DataFrame, primary_tiles: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of groups that span multiple components and multiple primary tiles."""
    component = F.coalesce("root", "node").alias("component")
    node_components = primary_tiles.join(components, "node", "left").select(
        "node", "tile", component
    )
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("tile") < F.max("tile")
    )
    flagged = with_group_aggregates(
        members.join(node_components, "node"),
        ["group"],
        is_unresolved.alias("is_divided"),
    )
    return flagged.filter("is_divided").select("group", "node", "weight", "component")


def _build_second_pass_assignments(
    unresolved: DataFrame, block_weight: int
) -> DataFrame:
    """Assign tiles that pair each unresolved block with itself and every later block.

    In groups exceeding ``block_weight``, the largest component is treated as resolved. Its blocks
    are numbered last and are not paired with each other.
    """
    component_weights = unresolved.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("weight", "component")).alias("largest")
    group_stats = aggregate_for_skew_join(
        component_weights, ["group"], F.sum("weight").alias("total"), largest
    )

    is_split = F.col("total") > block_weight
    resolved_weight = F.when(is_split, F.col("largest.weight")).otherwise(0)
    is_resolved = is_split & (F.col("component") == F.col("largest.component"))
    n_unresolved_blocks = F.ceil((F.col("total") - resolved_weight) / block_weight)
    n_resolved_blocks = F.ceil(resolved_weight / block_weight)
    resolved_block = F.when(
        is_resolved, n_unresolved_blocks + _hash_to_block(n_resolved_blocks)
    )
    n_partners = n_unresolved_blocks + F.when(is_resolved, 0).otherwise(
        n_resolved_blocks
    )

    block, partner = F.col("block"), F.col("partner")
    tile = F.xxhash64("group", F.least(block, partner), F.greatest(block, partner))
    return (
        unresolved.join(group_stats, "group")
        .withColumn(
            "block", resolved_block.otherwise(_hash_to_block(n_unresolved_blocks))
        )
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), n_partners - 1))
        )
        .withColumn("tile", tile)
        .withColumns({"probes": block <= partner, "is_probed": block >= partner})
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _link_tiles(
    batches: Batches, make_predicate: Callable[..., PairPredicate]
) -> Batches:
    links: list[tuple[int, int]] = []
    for _, tile_rows in groupby(_iter_rows(batches), itemgetter(0)):
        rows_by_node = {row[1]: row[2:] for row in tile_rows}
        components, probes, is_probed, *features = zip(*rows_by_node.values())
        if len(set(components)) > 1:
            links += _link_tile(
                np.array(components), probes, is_probed, make_predicate(*features)
            )
        if len(links) >= _LINKS_PER_BATCH:
            yield _to_link_batch(links)
            links = []
    yield _to_link_batch(links)


def _link_tile(
    components: np.ndarray, probes: tuple, is_probed: tuple, predicate: PairPredicate
) -> set:
    roots = components.copy()
    is_candidate = np.array(is_probed)
    for probe_index in np.flatnonzero(probes):
        is_candidate[probe_index] = False
        candidates = np.flatnonzero(is_candidate & (roots != roots[probe_index]))
        if len(candidates) and len(
            matches := candidates[predicate(probe_index, candidates)]
        ):
            roots_to_merge = np.append(roots[matches], roots[probe_index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    changed = roots != components
    return set(zip(components[changed].tolist(), roots[changed].tolist()))


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for block in split_batch(batch, BLOCK_BYTES):
            yield from zip(
                *(column.to_numpy(zero_copy_only=False) for column in block.columns)
            )


def _to_link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    nodes, roots = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "root": roots})
