"""Connected components of matches within groups, without materializing all candidate pairs.

Each task processes a *tile* (a set of members with bounded total weight), skips pairs that are
already connected, and emits at most one edge per member. A small group fits in one tile. A large
group is split into blocks with its first member replicated to each, which connects a group of
near-duplicates in linear time. Members left outside the group's largest component are then tiled
against the whole group, so no match is missed.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm.arrays import run_starts
from lanecast.llm.execution import store
from lanecast.llm.graph import label_connected_components
from lanecast.operators.skew import Dimension, lookup
from lanecast.sources.storage import release

# Takes a tile and returns a function that filters candidate rows to those matching a pivot row.
Linker = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_TILES_PER_BATCH = 256


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch["tile"].to_numpy()
            for start, end in pairwise([*run_starts(keys), len(keys)]):
                yield keys[start], batch[start:end]

    for _, tile_slices in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in tile_slices])


def _link_tile(tile: pa.RecordBatch, linker: Linker) -> np.ndarray:
    initial_labels = tile["component"].to_numpy()
    find_matches = linker(tile)
    labels = initial_labels.copy()
    for pivot in range(len(labels)):
        candidates = pivot + np.flatnonzero(labels[pivot:] != labels[pivot])
        if not len(candidates):
            break
        if len(matches := find_matches(pivot, candidates)):
            labels[np.isin(labels, labels[matches])] = labels[pivot]
    return np.array([initial_labels, labels])[:, initial_labels != labels]


def _link_tiles(
    tile_assignments: DataFrame, features: DataFrame, linker: Linker
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (_link_tile(tile, linker) for tile in _iter_tiles(batches))
        while edge_batch := list(islice(edges, _TILES_PER_BATCH)):
            yield pa.record_batch(list(np.hstack(edge_batch)), names=["a", "b"])

    tile_rows = tile_assignments.select("tile", "id", "component").join(features, "id")
    sorted_rows = tile_rows.repartition("tile").sortWithinPartitions("tile", "id")
    return sorted_rows.mapInArrow(link_partition, "a long, b long")


def _assign_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles covering every pair in a group, except pairs within its largest component."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil(F.max("weight") / block_weight).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("rest_blocks"),
    )
    in_main = F.col("component") == F.col("main")
    rest_blocks = F.col("rest_blocks")
    block = F.when(in_main, rest_blocks + _assign_block("main_blocks")).otherwise(
        _assign_block(rest_blocks)
    )
    n_partners = F.when(in_main, rest_blocks).otherwise(
        rest_blocks + F.col("main_blocks")
    )
    tile = F.xxhash64("group", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        lookup(members, group_stats.filter(rest_blocks > 0), ["group"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn("tile", tile)
    )


def find_components_within_groups(
    members: DataFrame, features: DataFrame, linker: Linker, block_weight: int
) -> DataFrame:
    """Return the ``component`` (minimum reachable ID) of every ``id`` that matches another.

    ``members`` has ``group``, ``id`` and a positive ``weight``, and is scanned several times. Each
    tile holds its members' ``features`` and weighs at most about ``2 * block_weight``.
    """
    group_stats = members.groupBy("group").agg(
        F.min("id").alias("first"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    large_groups = Dimension.store(group_stats.filter("blocks > 1"), ["group"])
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_block = _assign_block("blocks")
    blocks = F.when(F.col("id") == F.col("first"), all_blocks).otherwise(
        F.array(hashed_block)
    )
    members_with_stats = large_groups.join(members, "left")
    tile_assignments = members_with_stats.withColumn(
        "block", F.explode(blocks)
    ).withColumns({"tile": F.xxhash64("group", "block"), "component": F.col("id")})
    labels = label_connected_components(_link_tiles(tile_assignments, features, linker))

    if large_groups.size_bytes:
        labelled = large_groups.join(members).join(labels, "id", "left")
        labelled = store(
            labelled.withColumn("component", F.coalesce("component", "id"))
        )
        edges = _link_tiles(_remaining_tiles(labelled, block_weight), features, linker)
        labels = label_connected_components(edges.union(labels))
        release(labelled)
    return labels
