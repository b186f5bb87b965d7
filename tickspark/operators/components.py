"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.session import materialize_with_metrics, unique_name


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    return edges.select(F.inline(both_directions))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.withColumn(
        "smallest", F.least("node", F.min("other").over(Window.partitionBy("node")))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration reconnects nodes to their smallest known neighbour, so even
    a long chain converges in a logarithmic number of iterations. Iteration stops when the edges no longer change.
    """
    edges = edges.toDF("node", "other")
    signature = None
    scratch = unique_name("components")
    for iteration in itertools.count():
        larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
            F.col("other") > F.col("node")
        )
        large_star = larger_neighbours.select(
            F.col("other").alias("node"), F.col("smallest").alias("other")
        ).distinct()
        source_node = F.when(
            F.col("other") == F.col("smallest"), F.col("node")
        ).otherwise(F.col("other"))
        small_star = (
            _with_min_neighbour(large_star)
            .select(source_node.alias("node"), F.col("smallest").alias("other"))
            .distinct()
        )
        previous_signature = signature
        edges, signature = materialize_with_metrics(
            small_star,
            f"{scratch}/{iteration % 2}",
            size=F.count("*"),
            hash=F.bit_xor(F.xxhash64("node", "other")),
        )
        if signature == previous_signature or not signature["size"]:
            return edges.toDF("node", "root")
