"""Hard negative mining for contrastive training with the threshold algorithm (Fagin, Lotem and Naor 2001).

Vectors are quantized to integers so that scores and ties are exact. Candidates are hash-partitioned into shards and
anchors into blocks, both of bounded size, and each task searches one shard for one block (a tile). The task builds
one sorted list per dimension. For each anchor, it scans each list in descending order if the anchor's component is
positive and ascending order if it is negative, computing the full score of every row it visits. The values at the
current depth give an upper bound on the score of all unvisited rows, so a score window is final once that threshold
is strictly below its k-th score; at equality an unvisited row could still win the tie-break. Per-shard results are
merged with a top-k that Spark also applies before the shuffle.

The result is exact. Early termination depends on the data: a search stops quickly if a few dimensions dominate the
score, but scans nearly every row if many dimensions contribute equally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickspark.llm.columns import div
from tickspark.llm.scratch import Workspace, saved
from tickspark.operators.lookup import LookupTable
from tickspark.operators.series import top_n_per_key

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_TILE_KEYS = ("pool", "shard", "block")
_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


@dataclass(frozen=True)
class HardNegativeMiner:
    """For each anchor and each of its top positives, finds the top rows with a different label in a score window.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    Rows rank by descending score, then ascending id. The window spans ``min_percent`` to ``max_percent`` of the
    positive's score, inclusive: rows above it are probably mislabelled, and rows below it add little training signal.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated
    by id, keeping the minimum by label and vector. Shorter vectors, including empty ones, are zero-padded.
    Anchors without positives and positives with a negative score produce no rows. Other columns are ignored, and
    empty input gives empty output. If a score could overflow 64 bits, an error is raised instead of wrapping around.
    Each task holds about ``shard_rows + block_anchors`` vectors in memory, at 24 bytes per component.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    shard_rows: int = 8192
    block_anchors: int = 4096

    def __post_init__(self) -> None:
        if (
            not 0 <= self.min_percent < self.max_percent
            or min(self.n_positives, self.n_negatives) < 1
        ):
            raise ValueError(
                "Ask for at least one positive and one negative, in a window of rising percentages."
            )

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine hard negatives from the vec_id, embedding and label columns.

        Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
        """
        with Workspace(embeddings.sparkSession) as workspace:
            candidates = workspace.table(self._quantized(embeddings, is_anchor))
            anchors = candidates.filter("is_anchor")
            windows = workspace.table(
                anchors.join(
                    self._windows(self._positives(candidates, anchors)), "vec_id"
                )
            )
            return saved(self._negatives(candidates, windows))

    def _quantized(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        is_finite = F.forall(
            values, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
        )
        vector = F.transform(values, lambda value: F.floor(value * self.scale))
        row = F.struct(
            "label",
            vector.alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        valid_df = embeddings.filter(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
        )
        keyed_df = valid_df.select(
            F.col("vec_id").cast("long").alias("vec_id"), row.alias("row")
        )
        return (
            keyed_df.groupBy("vec_id")
            .agg(F.min("row").alias("row"))
            .select("vec_id", "row.*")
        )

    def _positives(self, candidates: DataFrame, anchors: DataFrame) -> DataFrame:
        """Find each anchor's top positives. Each label is a separate pool, split into shards and blocks by size."""
        partition_counts = LookupTable(
            candidates.groupBy("label")
            .agg(
                F.min("vec_id").alias("pool"),
                F.ceil(F.count("*") / self.shard_rows).alias("n_shards"),
                F.ceil(F.count_if("is_anchor") / self.block_anchors).alias("n_blocks"),
            )
            .filter("n_blocks > 0")
        )
        unbounded = F.array(
            F.array(*(F.lit(value).cast("long") for value in (_LOWEST, _HIGHEST, 0, 0)))
        )
        candidates, anchors = (
            partition_counts.joined_to(df, ["label"]) for df in (candidates, anchors)
        )
        return self._search(
            candidates,
            anchors.withColumn("windows", unbounded),
            self.n_positives,
            same_label=True,
        )

    def _windows(self, positives: DataFrame) -> DataFrame:
        """Collect each anchor's score windows, one per positive: [min score, max score, positive id, positive score]."""
        score = F.col("score").cast("decimal(19,0)")
        window = F.array(
            div(score * self.min_percent + 99, 100),
            div(score * self.max_percent, 100),
            "vec_id",
            "score",
        )
        windows = (
            positives.filter("score >= 0")
            .groupBy("anchor_id")
            .agg(F.collect_list(window).alias("windows"))
        )
        return windows.withColumnRenamed("anchor_id", "vec_id")

    def _negatives(self, candidates: DataFrame, anchors: DataFrame) -> DataFrame:
        tiling = {
            "pool": F.lit(0),
            "n_shards": F.lit(math.ceil(candidates.count() / self.shard_rows) or 1),
            "n_blocks": F.lit(math.ceil(anchors.count() / self.block_anchors) or 1),
        }
        hits = self._search(
            candidates.withColumns(tiling),
            anchors.withColumns(tiling),
            self.n_negatives,
            same_label=False,
        )
        return hits.select(
            "anchor_id",
            "positive_id",
            F.col("place").alias("rank"),
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )

    def _search(
        self, candidates: DataFrame, anchors: DataFrame, k: int, *, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` candidates per anchor and score window, with their rank in ``place``."""
        shards = _group_by_tile(candidates, "shard", "block")
        blocks = _group_by_tile(anchors, "block", "shard", "windows")
        schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        hits = shards.cogroup(blocks).applyInArrow(
            partial(_search_tile, k, same_label), schema
        )
        return top_n_per_key(
            hits, ["anchor_id", "positive_id"], [F.desc("score"), "vec_id"], k
        )


def _group_by_tile(
    df: DataFrame, partition_key: str, replication_key: str, *extra_columns: str
) -> GroupedData:
    """Group rows by tile, hashing ids into ``partition_key`` and replicating across the pool's ``replication_key``."""
    tiles = df.select(
        F.col("pool").cast("long").alias("pool"),
        F.pmod(F.xxhash64("vec_id"), F.col(f"n_{partition_key}s")).alias(partition_key),
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"n_{replication_key}s") - 1)
        ).alias(replication_key),
        *(
            F.col(name).alias(name)
            for name in ("vec_id", "label", "vector", *extra_columns)
        ),
    )
    return tiles.groupBy(*_TILE_KEYS)


class SortedListIndex:
    """Index over one shard's integer vectors, with a list of row indices per dimension sorted by ascending value."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._lists = np.argsort(vectors.T, axis=1).astype(np.int32)
        self.rows_scored = 0

    def search(
        self, anchor: np.ndarray, eligible: np.ndarray, windows: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` eligible rows and their scores per (min, max) window, breaking ties by lowest index."""
        n_rows = len(self._vectors)
        desc_dims = np.flatnonzero(anchor > 0)
        asc_dims = np.flatnonzero(anchor < 0)
        if not anchor.any():
            asc_dims = np.array([0])
        top_k = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(windows)
        min_scores = windows[:, 0].copy()
        unvisited = eligible.copy()
        depth = 0
        threshold = _HIGHEST
        while (
            unvisited.any()
            and (active_windows := np.flatnonzero(min_scores <= threshold)).size
        ):
            start, depth = depth, min(n_rows, 2 * depth + 4)
            desc_rows = self._lists[desc_dims, n_rows - depth : n_rows - start]
            asc_rows = self._lists[asc_dims, start:depth]
            in_batch = np.zeros(n_rows, bool)
            in_batch[desc_rows] = in_batch[asc_rows] = True
            rows = np.flatnonzero(in_batch & unvisited)
            unvisited[rows] = False
            scores = self._vectors[rows] @ anchor
            self.rows_scored += len(rows)
            for window in active_windows:
                in_range = (scores >= min_scores[window]) & (
                    scores <= windows[window, 1]
                )
                merged_rows, merged_scores = map(
                    np.concatenate,
                    zip(top_k[window], (rows[in_range], scores[in_range])),
                )
                top_indices = np.lexsort((merged_rows, -merged_scores))[:k]
                top_k[window] = merged_rows[top_indices], merged_scores[top_indices]
                if len(top_indices) == k:
                    min_scores[window] = merged_scores[top_indices[-1]]
            threshold = (
                self._vectors[desc_rows[:, 0], desc_dims] @ anchor[desc_dims]
                + self._vectors[asc_rows[:, -1], asc_dims] @ anchor[asc_dims]
            )
        return top_k


def _pad_vectors(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_tile(
    k: int, same_label: bool, shard: pa.Table, block: pa.Table
) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if shard.num_rows and block.num_rows:
        shard = shard.sort_by("vec_id")
        n_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (shard, block)
            ),
        )
        vectors = _pad_vectors(shard["vector"], n_dims)
        anchors = _pad_vectors(block["vector"], n_dims)
        if (
            np.abs(anchors.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
        ).max() >= 2**62:
            raise OverflowError(
                "Inner products of these vectors may not fit 64 bits; choose a smaller scale."
            )
        index = SortedListIndex(vectors)
        ids = shard["vec_id"].to_numpy()
        unique_labels = pc.unique(shard["label"])
        labels, anchor_labels = (
            pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
            for table in (shard, block)
        )
        queries = zip(
            block["vec_id"].to_pylist(),
            anchors,
            anchor_labels,
            map(np.array, block["windows"].to_pylist()),
        )
        for anchor_id, anchor, label, windows in queries:
            eligible = ids != anchor_id if same_label else labels != label
            for positive, (rows, scores) in zip(
                windows[:, 2:], index.search(anchor, eligible, windows[:, :2], k)
            ):
                hits.append(
                    np.array(
                        np.broadcast_arrays(anchor_id, *positive, ids[rows], scores)
                    )
                )
    return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits, axis=1))))
