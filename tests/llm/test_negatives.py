"""Test hard negative mining against a brute-force search. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpora import collect_sorted_tuples, with_conflicting_columns
from tickspark.llm import plans
from tickspark.llm.negatives import HardNegativeMiner, SortedListIndex

SCHEMA = "vec_id long, embedding array<double>, label int"
COLUMNS = [
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
]


def brute_force_negatives(
    rows, anchor_interval: int, miner: HardNegativeMiner
) -> list[tuple]:
    valid_rows = {}
    for vec_id, values, label in rows:
        if None not in (vec_id, values, label) and all(
            value is not None and math.isfinite(value) for value in values
        ):
            row = (label, [math.floor(miner.scale * value) for value in values])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor_id in (vec_id for vec_id in valid_rows if vec_id % anchor_interval == 0):
        anchor_label, anchor = valid_rows[anchor_id]
        scores = {
            vec_id: sum(x * y for x, y in zip(anchor, vector))
            for vec_id, (_, vector) in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        for positive in [
            vec_id for vec_id in ranked if valid_rows[vec_id][0] == anchor_label
        ][: miner.n_positives]:
            low, high = (
                miner.min_percent * scores[positive],
                miner.max_percent * scores[positive],
            )
            negatives = [
                vec_id
                for vec_id in ranked
                if valid_rows[vec_id][0] != anchor_label
                and low <= 100 * scores[vec_id] <= high
            ]
            triplets += [
                (
                    anchor_id,
                    positive,
                    rank,
                    negative,
                    scores[positive],
                    scores[negative],
                )
                for rank, negative in enumerate(negatives[: miner.n_negatives], 1)
            ]
    return sorted(triplets)


def run_miner(
    spark, rows, anchor_interval: int, miner: HardNegativeMiner
) -> list[tuple]:
    return collect_sorted_tuples(
        miner.mine(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
            F.col("vec_id") % anchor_interval == 0,
        )
    )


def make_random_rows(n_rows: int, n_dims: int, seed: int) -> list[tuple]:
    """Generate random embedding rows, skewed so that about half have label 0."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(1, 6, n_rows) * rng.integers(0, 2, n_rows)
    return list(
        zip(
            range(-20, n_rows - 20),
            rng.normal(0, 0.3, (n_rows, n_dims)).tolist(),
            labels.tolist(),
        )
    )


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 60), st.integers(1, 4), st.integers(1, 4))
def test_search_matches_full_sort(data, n_rows, n_dims, k):
    vectors = data.draw(arrays(np.int64, (n_rows, n_dims), elements=st.integers(-3, 3)))
    anchor = data.draw(arrays(np.int64, n_dims, elements=st.integers(-2, 2)))
    eligible = data.draw(arrays(bool, n_rows))
    windows = np.sort(
        data.draw(arrays(np.int64, (3, 2), elements=st.integers(-12, 12)))
    )
    scores = vectors @ anchor
    ranked = sorted(np.flatnonzero(eligible), key=lambda row: (-scores[row], row))
    for (low, high), (rows, actual_scores) in zip(
        windows, SortedListIndex(vectors).search(anchor, eligible, windows, k)
    ):
        assert (
            rows.tolist() == [row for row in ranked if low <= scores[row] <= high][:k]
        )
        assert actual_scores.tolist() == scores[rows].tolist()


def test_search_terminates_early():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    anchor = np.array([5, -3, 0])
    index = SortedListIndex(vectors)
    [(_, scores)] = index.search(
        anchor, np.ones(len(vectors), bool), np.array([[0, 10**6]]), 10
    )
    assert scores.tolist() == sorted(vectors @ anchor, reverse=True)[:10]
    assert index.rows_scored < len(vectors) / 5


@pytest.mark.parametrize("sign", [1, -1])
def test_search_continues_when_threshold_equals_kth_score(sign):
    index = SortedListIndex(np.full((500, 1), 7 * sign))
    [(rows, _)] = index.search(
        np.array([sign]), np.ones(500, bool), np.array([[0, 100]]), 3
    )
    assert rows.tolist() == [0, 1, 2]
    assert index.rows_scored == 500


@pytest.mark.parametrize(
    "miner",
    [
        HardNegativeMiner(shard_rows=40, block_anchors=7),
        HardNegativeMiner(scale=3, shard_rows=64, n_negatives=4),
    ],
    ids=["many tiles", "many ties"],
)
def test_triplets_match_brute_force(spark, miner):
    rows = make_random_rows(400, 6, seed=miner.scale)
    expected = brute_force_negatives(rows, 10, miner)
    assert len(expected) > 500
    assert run_miner(spark, rows, 10, miner) == expected


def test_score_window_bounds_are_inclusive(spark):
    scores = [
        (0, 1, 0),
        (1, 100, 0),
        (2, 91, 1),
        (3, 90, 1),
        (4, 30, 2),
        (5, 29, 2),
        (6, 90, 2),
    ]
    rows = [(vec_id, [float(score)], label) for vec_id, score, label in scores]
    assert run_miner(spark, rows, 10, HardNegativeMiner(scale=1)) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 6, 100, 90),
        (0, 1, 3, 4, 100, 30),
    ]


def test_edge_case_rows_match_brute_force(spark):
    regular_rows = make_random_rows(60, 3, seed=5)
    valid_vector = [0.3, 0.3, 0.3]
    edge_case_rows = [
        (None, valid_vector, 0),
        (100, None, 0),
        (110, valid_vector, None),
        (120, [0.3, None, 0.3], 0),
        *(
            (vec_id, [0.3, value, 0.3], 1)
            for vec_id, value in ((130, math.nan), (140, math.inf), (150, -math.inf))
        ),
        (160, [], 0),
        (170, [0.0, 0.0, 0.0], 1),
        (180, [0.5], 0),
        (190, [0.1] * 5_000, 2),
        (200, valid_vector, 77),
        (210, valid_vector, 3),
        (210, [-0.3, 0.2, 0.1], 2),
        (220, [0.5, 0.5, 0.5], 88),
        (221, [-0.5, -0.5, -0.5], 88),
        *regular_rows[:30],
    ]
    miner = HardNegativeMiner(shard_rows=16, block_anchors=4)
    actual = run_miner(spark, regular_rows + edge_case_rows, 10, miner)
    assert actual == brute_force_negatives(regular_rows + edge_case_rows, 10, miner)
    assert {anchor for anchor, *_ in actual if anchor >= 100} == {
        160,
        170,
        180,
        190,
        210,
    }


def test_empty_input_returns_no_triplets(spark):
    result_df = HardNegativeMiner().mine(spark.createDataFrame([], SCHEMA), F.lit(True))
    assert result_df.columns == COLUMNS
    assert result_df.count() == 0


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(PySparkException, match="smaller scale"):
        run_miner(spark, [(0, [1e30], 0), (1, [1e30], 0)], 10, HardNegativeMiner())


def test_plan_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = plans.read_table(spark, sample_dir, "embeddings").collect()
    result_df = plans.hard_negatives(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "int" if name == "rank" else "bigint") for name in COLUMNS
    ]
    assert collect_sorted_tuples(result_df) == brute_force_negatives(
        rows, plans.ANCHOR_INTERVAL, HardNegativeMiner()
    )
