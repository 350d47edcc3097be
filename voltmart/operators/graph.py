"""Find connected components and hierarchy roots in a number of iterations logarithmic in the longest path."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from voltmart.operators.joins import lookup_join
from voltmart.scratch import ScratchDir

MAX_COMBINED_EDGES = 2_000_000


def connected_components(
    nodes_df: DataFrame,
    input_edges_df: DataFrame,
    max_local_edges: int = MAX_COMBINED_EDGES,
) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    ``nodes_df`` has one column of distinct integers, and ``input_edges_df`` has two integer columns. Returns ``node``,
    ``component`` and the component's ``size``.

    Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), as aggregations and lookup joins so that a high-degree node's neighbours are never collected.
    Tasks also contract their edges locally, ``max_local_edges`` at a time, which eliminates most iterations.
    """
    scratch = ScratchDir(nodes_df.sparkSession, "components")
    edges_df = input_edges_df.toDF("a", "b").filter("a != b")
    edges_df = edges_df.selectExpr(
        "bigint(greatest(a, b)) as node", "bigint(least(a, b)) as parent"
    )
    edges_df = scratch.store(_contract_edges_locally(edges_df, max_local_edges))
    while not _is_star_forest(edges_df):
        edges_df = scratch.store(
            _contract_edges_locally(_small_star(_large_star(edges_df)), max_local_edges)
        )

    labelled_df = lookup_join(nodes_df.toDF("node"), edges_df, "node").selectExpr(
        "node", "coalesce(parent, node) as component"
    )
    child_counts_df = edges_df.groupBy(col("parent").alias("component")).agg(
        count("*").alias("others")
    )
    return lookup_join(labelled_df, child_counts_df, "component").selectExpr(
        "node", "component", "coalesce(others, 0) + 1 as size"
    )


def _min_parent_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined_df = lookup_join(
        edges_df, _min_parent_per_node(edges_df).toDF("parent", "smallest"), "parent"
    )
    return joined_df.selectExpr("node", "coalesce(smallest, parent) as parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and attach its other parents to that parent."""
    joined_df = lookup_join(edges_df, _min_parent_per_node(edges_df), "node", "inner")
    return joined_df.selectExpr(
        "if(parent = smallest, node, parent) as node", "smallest as parent"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) as (id, as_child)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        bool_or("as_child").alias("as_child"), count("*").alias("edges")
    )
    return degrees_df.filter("as_child and edges > 1").isEmpty()


def _contract_edges_locally(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Contract the edges within each partition into stars, preserving connectivity."""

    # Nested functions are serialized by value, so executors don't need this package installed.
    def contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch.column(side).to_numpy() for side in (0, 1) for batch in batches]
        )
        node_ids, node_indices = np.unique(endpoints, return_inverse=True)
        edges = node_indices.reshape(2, -1)
        roots = np.arange(len(node_ids))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_child = node_ids[roots] != node_ids
        return pa.record_batch(
            {"node": node_ids[is_child], "parent": node_ids[roots][is_child]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered_edges = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, max_edges):
                buffer.append(batch.slice(offset, max_edges))
                num_buffered_edges += buffer[-1].num_rows
                if num_buffered_edges >= max_edges:
                    yield contract_to_stars(buffer)
                    buffer, num_buffered_edges = [], 0
        if buffer:
            yield contract_to_stars(buffer)

    return edges_df.mapInArrow(contract_partition, "node bigint, parent bigint")


def find_roots_and_depths(parents_df: DataFrame) -> DataFrame:
    """Find the root and depth of each node in a parent-child hierarchy.

    ``parents_df`` has one row per node: the node and its parent, which is null for roots. Returns ``node``, ``parent``,
    ``root`` and ``depth``; the last two are null if the ancestor chain leads to a cycle.

    Uses pointer jumping: each iteration doubles the jump distance of the unresolved nodes and writes only those nodes.
    If an iteration resolves none, all remaining nodes lead to cycles.
    """
    scratch = ScratchDir(parents_df.sparkSession, "ancestors")
    parents_df = scratch.store(parents_df.toDF("node", "parent"))
    resolved_df = parents_df.filter("parent is null").selectExpr(
        "node", "node as ahead", "0L as steps", "true as done"
    )
    unresolved_df = parents_df.filter("parent is not null").selectExpr(
        "node", "parent as ahead", "1L as steps", "false as done"
    )
    while True:
        ancestors_df = resolved_df.unionByName(unresolved_df).toDF(
            "ahead", "further", "more_steps", "arrived"
        )
        jump_exprs = (
            "node",
            "further as ahead",
            "steps + more_steps as steps",
            "arrived as done",
        )
        updated_df = scratch.store(
            lookup_join(unresolved_df, ancestors_df, "ahead", "inner").selectExpr(
                *jump_exprs
            )
        )
        if updated_df.filter("done").isEmpty():
            break
        resolved_df = resolved_df.unionByName(updated_df.filter("done"))
        unresolved_df = updated_df.filter("not done")
    return parents_df.join(
        resolved_df.selectExpr("node", "ahead as root", "int(steps) as depth"),
        "node",
        "left",
    )
