"""Connected components by iterative contraction, for skewed graphs where one node may have a third of the edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.batches import mix64
from tickspark.llm.scratch import Workspace, saved

EDGE_SCHEMA = "node long, other long"


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to ``n_nodes`` - 1."""
    parent = np.arange(n_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def components(
    edges: DataFrame, workspace: Workspace, links_per_task: int = 500_000
) -> DataFrame:
    """Label every node in a (``node``, ``other``) edge list with the ``root`` of its connected component.

    Each task computes local components on an arbitrary partition of the edges, so high-degree nodes cause no skew.
    When tasks assign different roots to a node, those roots are connected in a contracted graph that is solved
    recursively. Roots are chosen in hash order, so a chain shrinks by at least a third per iteration.
    """
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    star_edges = (
        edges.select("node", "other")
        .repartition(n_partitions)
        .mapInArrow(_build_local_star_edges, "node long, root long")
    )
    star_edges = workspace.table(star_edges)
    roots = star_edges.groupBy("node").agg(
        F.min("root").alias("other"), F.max("root").alias("last")
    )
    conflicts = (
        roots.filter("other != last").join(star_edges, "node").filter("root != other")
    )
    contracted_edges = workspace.table(
        conflicts.select(F.col("root").alias("node"), "other").distinct()
    )
    if contracted_edges.isEmpty():
        return roots.select("node", F.col("other").alias("root"))
    merged = components(contracted_edges, workspace, links_per_task).withColumnRenamed(
        "node", "other"
    )
    return workspace.table(
        roots.join(merged, "other", "left").select(
            "node", F.coalesce("root", "other").alias("root")
        )
    )


def with_component_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id per ``root``, and a ``kept`` flag marking the rows with that id."""
    component_ids = saved(
        df.groupBy("root").agg(F.min(id_column).alias("component_id"))
    )
    return df.join(component_ids, "root").withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )


def _build_local_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        endpoints = np.concatenate(endpoints).ravel()
        _, first_indices, inverse = np.unique(
            mix64(endpoints), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_component_roots(len(nodes), inverse[::2], inverse[1::2])
                ],
            }
        )
