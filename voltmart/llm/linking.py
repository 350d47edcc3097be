"""Cluster similar items into connected components by join key, without materialising all pairs in a cluster.

A similarity join assigns keys to each item so that similar items share at least one. ``shared_keys`` finds the items
that share any key, without shuffling their content. ``cluster_similar_items`` then compares only those candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from voltmart.llm.rows import map_wide
from voltmart.operators.graph import connected_components
from voltmart.operators.joins import lookup_join
from voltmart.scratch import ScratchDir

PART_ITEMS = 256
PART_BYTES = 16 * 2**20
_LINKS_PER_TASK = 500_000


class Matcher(Protocol):
    """Compares the items of one tile, identified by their index in the tile."""

    def plausible(self, item: int, others: np.ndarray) -> np.ndarray:
        """Return a cheap prefilter mask over ``others`` with no false negatives."""

    def similar(self, item: int, other: int) -> bool:
        """Return whether the two items pass the exact similarity check."""


MatcherFactory = Callable[[list[dict]], Matcher]


def cluster_similar_items(
    memberships_df: DataFrame,
    items_df: DataFrame,
    matcher_factory: MatcherFactory,
    scratch: ScratchDir,
    part_items: int = PART_ITEMS,
) -> DataFrame:
    """Cluster similar items that share a key. Returns ``node`` and ``component`` for the items with a link.

    ``memberships_df`` has ``key``, ``node``, ``rank`` (lowest for the most representative item) and the item's size in
    ``bytes``. ``items_df`` has one row per ``node``, with the columns that the matcher reads.

    The lowest-ranked item of each key is its centre. Keys with the same centre form one candidate group, so items that
    share many keys are compared once. Each group is hash-partitioned into parts of bounded size, with the centre
    replicated to every part; that alone connects a large cluster of near-duplicates. Only the items outside a group's
    largest component are then compared with its other parts. Tasks skip pairs already known to be connected and emit
    spanning links, which preserves connectivity without materialising all pairs.
    """
    groups_df = scratch.store(_build_candidate_groups(memberships_df, part_items))
    links_df = scratch.store(
        _compare_tiles(_within_part_tiles(groups_df), items_df, matcher_factory)
    )
    components_df = scratch.store(components_from_links(links_df))
    multipart_df = groups_df.filter("parts > 1")
    if multipart_df.isEmpty():
        return components_df
    labelled_df = lookup_join(multipart_df, components_df, "node").withColumn(
        "label", coalesce("component", "node")
    )
    cross_links_df = scratch.store(
        _compare_tiles(
            _cross_part_tiles(scratch.store(labelled_df)), items_df, matcher_factory
        )
    )
    return (
        components_df
        if cross_links_df.isEmpty()
        else scratch.store(components_from_links(links_df.union(cross_links_df)))
    )


def _build_candidate_groups(memberships_df: DataFrame, part_items: int) -> DataFrame:
    """Return each ``centre`` with its ``node``s, the fraction of a part each fills, and its number of ``parts``."""
    centres_df = memberships_df.groupBy("key").agg(
        expr("min(struct(rank, node)).node as centre"), count("*").alias("n")
    )
    members_df = lookup_join(memberships_df, centres_df.filter("n > 1"), "key", "inner")
    fill_ratio = least(
        greatest(col("bytes") / PART_BYTES, lit(1 / part_items)), lit(1.0)
    )
    members_df = members_df.select(
        "centre", "node", fill_ratio.alias("fill")
    ).distinct()
    return lookup_join(
        members_df,
        members_df.groupBy("centre").agg(ceil(F.sum("fill")).alias("parts")),
        "centre",
        "inner",
    )


def _assign_part(n_parts_col: str) -> Column:
    return pmod(xxhash64("centre", "node"), col(n_parts_col))


def _all_part_ids(n_parts_col: str) -> Column:
    return sequence(lit(0), col(n_parts_col) - 1)


def _within_part_tiles(groups_df: DataFrame) -> DataFrame:
    """Build tiles that compare the items of a part with each other and with the group's centre."""
    part_ids = when(col("node") == col("centre"), _all_part_ids("parts")).otherwise(
        array(_assign_part("parts"))
    )
    tiles_df = groups_df.withColumn("part", explode(part_ids))
    return tiles_df.selectExpr(
        "centre", "part", "0L as visit", "node", "node as label", "false as visitor"
    )


def _cross_part_tiles(labelled_df: DataFrame) -> DataFrame:
    """Build tiles that each compare a bounded batch of probe items with one part of their group.

    Probes are the items outside the group's largest component. ``visitor`` flags them, and ``visit`` is the batch id.
    """
    component_sizes_df = labelled_df.groupBy("centre", "label").agg(
        F.sum("fill").alias("fill")
    )
    groups_df = component_sizes_df.groupBy("centre").agg(
        expr("max(struct(fill, label)).label as largest"),
        expr("ceil(sum(fill) - max(fill)) as visits"),
    )
    members_df = lookup_join(
        labelled_df, groups_df.filter("visits > 0"), "centre", "inner"
    )

    def build_tile(part: Column, batch_id: Column, is_probe: bool) -> Column:
        return struct(
            part.alias("part"), batch_id.alias("visit"), lit(is_probe).alias("visitor")
        )

    own_part_tiles = transform(
        _all_part_ids("visits"),
        lambda batch_id: build_tile(_assign_part("parts"), batch_id, False),
    )
    probe_tiles = transform(
        _all_part_ids("parts"),
        lambda part: build_tile(part, _assign_part("visits"), True),
    )
    tiles = when(col("label") == col("largest"), own_part_tiles).otherwise(
        concat(own_part_tiles, probe_tiles)
    )
    return members_df.select("centre", "node", "label", inline(tiles))


def _compare_tiles(
    tiles_df: DataFrame, items_df: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    tile_columns = ("centre", "part", "visit")

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, PART_ITEMS)
            for batch in batches
            for start in range(0, len(batch), PART_ITEMS)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        rows_by_tile = groupby(rows, itemgetter(*tile_columns))
        links = (
            link
            for _, tile in rows_by_tile
            for link in _find_spanning_links(list(tile), matcher_factory)
        )
        while link_batch := list(islice(links, 10_000)):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), names=["a", "b"]
            )

    tile_items_df = lookup_join(tiles_df, items_df, "node", "inner").repartition(
        *tile_columns
    )
    sorted_df = tile_items_df.sortWithinPartitions(
        *tile_columns, desc("visitor"), col("node") != col("centre"), "node"
    )
    return sorted_df.transform(map_wide, find_links, "a bigint, b bigint")


def _find_spanning_links(
    tile: list[dict], matcher_factory: MatcherFactory
) -> Iterator[tuple[int, int]]:
    """Yield spanning links from a tile's probes (sorted first) to its other items, or among all items if no probes."""
    matcher = matcher_factory(tile)
    labels = np.array([item["label"] for item in tile])
    n_probes = sum(item["visitor"] for item in tile)
    for item in range(n_probes or len(tile) - 1):
        start = n_probes or item + 1
        others = start + np.flatnonzero(labels[start:] != labels[item])
        for other in others[matcher.plausible(item, others)] if len(others) else ():
            if labels[other] != labels[item] and matcher.similar(item, other):
                labels[labels == labels[other]] = labels[item]
                yield tile[item]["node"], tile[other]["node"]


def components_from_links(links_df: DataFrame) -> DataFrame:
    """Return the ``node`` and connected ``component`` of every endpoint in the edge list ``a``, ``b``."""
    nodes_df = links_df.select(explode(array("a", "b"))).distinct()
    # Larger partitions let tasks merge most of their links locally, which saves passes over the graph.
    coalesced_df = links_df.coalesce(links_df.count() // _LINKS_PER_TASK + 1)
    return connected_components(nodes_df, coalesced_df).select("node", "component")
