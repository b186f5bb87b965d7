"""Test cross-polytope LSH embedding matches against the full cosine similarity matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    reference_component_roots,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tickspark.llm.polytope import CrossPolytopeLSH, hadamard

SCHEMA = "vec_id long, embedding array<float>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    rows = np.arange(16)
    assert np.array_equal(
        hadamard(np.eye(16)), (-1.0) ** np.bitwise_count(rows[:, None] & rows)
    )


def test_pairs_at_threshold_collide_and_multiprobe_improves_recall():
    rng = np.random.default_rng(0)
    queries = unit(rng.normal(size=(2_000, 64)))
    query_buckets, neighbor_buckets = (
        CrossPolytopeLSH().buckets(vectors)
        for vectors in (queries, make_vectors_at_cosine(queries, 0.95, rng))
    )
    hits = query_buckets == neighbor_buckets[:, :, :1]
    assert hits.any(axis=(1, 2)).mean() >= 0.998
    assert hits.any(axis=2).mean() > 1.5 * hits[:, :, 0].mean()


@pytest.mark.parametrize("depth", [3, 4, 5])
def test_calibration_preserves_recall_at_each_hash_depth(depth):
    rng = np.random.default_rng(depth)
    queries = unit(rng.normal(size=(500, 64)))
    lsh = CrossPolytopeLSH(hashes_per_table=depth).calibrated(64, max_missed=1e-4)
    query_buckets, neighbor_buckets = (
        lsh.buckets(vectors)
        for vectors in (queries, make_vectors_at_cosine(queries, 0.95, rng))
    )
    assert (query_buckets == neighbor_buckets[:, :, :1]).any(
        axis=(1, 2)
    ).mean() >= 0.998


def test_hash_depth_scales_with_row_count_unless_overridden(spark):
    def get_hash_depth(n_vectors: int, **options) -> int:
        vectors = spark.range(n_vectors).selectExpr(
            "array_repeat(1.0, 64) AS embedding"
        )
        return CrossPolytopeLSH.sized_for(vectors, **options).hashes_per_table

    assert [get_hash_depth(n) for n in (0, 10_000, 1_000_000, 10_000_000)] == [
        3,
        3,
        4,
        5,
    ]
    assert get_hash_depth(1_000_000, hash_depth=2) == 2


@pytest.mark.parametrize(
    "block, depth, tables", [(512, 3, 16), (20, 3, 16), (512, 5, 48)]
)
def test_groups_match_brute_force_with_skewed_cluster_sizes(
    spark, block, depth, tables
):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(150, 48)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 120, axis=0), rng.uniform(0.97, 1, (120, 1)), rng
    )
    neighbors = make_vectors_at_cosine(
        base_vectors[1:61], rng.uniform(0.93, 0.97, (60, 1)), rng
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, 7 * neighbors, base_vectors[[0, 0, 3, 99]]])
    ).astype(np.float32)
    adjacency = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.95
    roots = reference_component_roots(len(vectors), np.argwhere(adjacency))
    lsh = CrossPolytopeLSH(tables=tables, hashes_per_table=depth, block_vectors=block)
    groups = lsh.groups(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    assert collect_sorted_tuples(groups) == [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]


def test_invalid_vectors_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e30, 2e30]),
        (21, [1.0, 2.0, 0.0]),
        (22, [-1.0, -2.0]),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame([*enumerate(invalid_vectors), *valid_rows], SCHEMA)
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 21, 22)]
    assert collect_sorted_tuples(CrossPolytopeLSH().groups(vectors)) == [
        (None, 2, 20, False),
        *singletons[:12],
        *[(20, 2, 20, True)] * 2,
        *singletons[12:],
    ]
    assert collect_sorted_tuples(
        CrossPolytopeLSH.sized_for(vectors).groups(vectors)
    ) == collect_sorted_tuples(CrossPolytopeLSH().groups(vectors))
    assert CrossPolytopeLSH().groups(spark.createDataFrame([], SCHEMA)).count() == 0
