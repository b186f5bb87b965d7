"""Near-duplicate embedding detection using multiprobe cross-polytope LSH (Andoni et al. 2015) and exact verification.

Each vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to the nearest
signed axis. Several such hashes determine its home bucket in each table, where it is indexed (a *resident*). It also
probes nearby buckets as a query (a *visitor*). A bucket's query and indexed vectors are compared by exact cosine
similarity in tiles of bounded size. A tile emits neighbour counts and a spanning forest instead of all pairs, and a
pair counts only in the first table that finds it. Identical vectors are deduplicated and carry a copy count.

Vectors that are null, empty or zero, or have a null or non-finite component, never match. Vectors of different
dimensions never match each other. Duplicate rows count as copies, and a null id is never a component's minimum id.
Extra columns are ignored, and empty input yields empty output.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.batches import to_list_array, mix64, align_batches_to_groups
from tickspark.llm.linking import components, find_component_roots, with_component_ids
from tickspark.llm.scratch import Workspace, saved

_ROTATION_ROUNDS = 3
_MIN_DIMENSIONS = 16
_MAX_BATCH_VALUES = 2**18
_CALIBRATION_PAIRS = 1_000
_TILE_KEYS = ("table", "bucket", "visitor_block", "resident_block")


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape, half = values.shape, len(values) // 2
    for _ in range(half.bit_length()):
        values = np.stack(
            [values[:half] + values[half:], values[:half] - values[half:]], axis=1
        ).reshape(shape)
    return values


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Links vectors whose double-precision cosine similarity is at least ``min_cosine``.

    The defaults miss about one in 10,000 pairs of 64-dimensional vectors at a similarity of exactly 0.95.
    Each extra hash per table shrinks buckets by a factor of about twice the dimension, and requires more tables for
    the same recall. With a fixed number of hashes, random collisions grow quadratically with the vector count, so
    :meth:`sized_for` derives both settings from the input.
    """

    min_cosine: float = 0.95
    tables: int = 16
    hashes_per_table: int = 3
    probes: int = 4
    block_vectors: int = 512
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        vectors: DataFrame,
        min_cosine: float = 0.95,
        hash_depth: int | None = None,
        max_missed: float = 1e-4,
    ) -> CrossPolytopeLSH:
        """Choose settings from the vector count and most common dimension, keeping recall constant across sizes.

        Unless ``hash_depth`` is given, use the fewest hashes per table that give at most one expected random
        collision per vector, assuming uniformly distributed directions.
        """
        lengths = vectors.select(F.array_size("embedding").alias("length")).filter(
            "length > 0"
        )
        n_vectors, dimensions = lengths.agg(
            F.count("*"), F.mode("length", deterministic=True)
        ).first()
        dimensions = max(dimensions or 0, _MIN_DIMENSIONS)
        for depth in itertools.count(hash_depth or cls.hashes_per_table):
            settings = cls(min_cosine, hashes_per_table=depth).calibrated(
                dimensions, max_missed
            )
            if (
                hash_depth
                or n_vectors * settings.tables * settings.probes
                <= (2 * dimensions) ** depth
            ):
                return settings

    def calibrated(self, dimensions: int, max_missed: float) -> CrossPolytopeLSH:
        """Return a copy with enough tables for a false negative rate of ``max_missed`` at exactly ``min_cosine``.

        The rotations are random, so the per-table hit rate can be measured on random pairs and holds for any data.
        """
        rng, hits = np.random.RandomState(self.seed), []
        batch_size = max(1, _MAX_BATCH_VALUES // (dimensions * self.tables))
        for _ in range(math.ceil(_CALIBRATION_PAIRS / batch_size)):
            queries, orthogonal = np.linalg.qr(
                rng.standard_normal((batch_size, dimensions, 2))
            ).Q.transpose(2, 0, 1)
            neighbours = (
                self.min_cosine * queries
                + math.sqrt(1 - self.min_cosine**2) * orthogonal
            )
            hits.append(
                (self.buckets(queries) == self.buckets(neighbours)[:, :, :1]).any(
                    axis=2
                )
            )
        hit_rate = (np.sum(hits) + 0.5) / (np.size(hits) + 1)
        return replace(
            self, tables=math.ceil(math.log(max_missed) / math.log1p(-hit_rate))
        )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return vec_id, n_links, component_id (the smallest reachable id) and kept per (vec_id, embedding) row."""
        inputs = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
        id_type = inputs.schema["vec_id"].dataType.simpleString()
        schema = (
            f"vec_id {id_type}, digest binary, unit array<double>, buckets array<long>"
        )
        with Workspace(vectors.sparkSession) as workspace:
            hashed = workspace.table(
                inputs.mapInArrow(self._hash, schema).withColumn(
                    "row", F.monotonically_increasing_id()
                )
            )
            dedup_aggs = [
                F.min("row").alias("node"),
                F.count("*").alias("copies"),
                *(F.first(c).alias(c) for c in ("unit", "buckets")),
            ]
            distinct = workspace.table(
                hashed.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
            )
            tiles = self._tiles(distinct, workspace).join(
                distinct.drop("digest"), "node"
            )
            # Tiles only check whether an earlier table found a pair, so the upper 32 bits of each bucket id suffice.
            prior_buckets = F.slice(
                "buckets", 1, F.col("table") * self._visits_per_table
            )
            tiles = tiles.withColumn(
                "buckets",
                F.transform(prior_buckets, lambda x: F.shiftright(x, 32).cast("int")),
            )
            tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
            edges = workspace.table(
                tiles.mapInArrow(self._verify, "node long, other long, n_links long")
            )
            roots = components(edges.filter("node != other"), workspace)
            link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            node_stats = (
                distinct.join(link_counts, "node", "left")
                .join(roots, "node", "left")
                .select(
                    "digest",
                    (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                        "n_links"
                    ),
                    F.coalesce("root", "node").alias("root"),
                )
            )
            rows = hashed.join(node_stats, "digest", "left").fillna({"n_links": 0})
            rows = saved(
                rows.select(
                    "vec_id", "n_links", F.coalesce("root", "row").alias("root")
                )
            )
        return with_component_ids(rows, "vec_id").select(
            "vec_id", "n_links", "component_id", "kept"
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the probes per vector and table: the home bucket, then those most likely to hold a near neighbour.

        Extra probes use the second-nearest axis for some hashes, ordered by total squared gap to the nearest axes.
        """
        n, dimensions = unit_vectors.shape
        width = max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())
        n_hashes = self.tables * self.hashes_per_table
        signs = np.random.RandomState(self.seed).choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, width, n_hashes, 1)
        )
        rotated = np.pad(
            unit_vectors.T.astype(np.float32), [(0, width - dimensions), (0, 0)]
        )[:, None]
        for flips in signs:
            rotated = hadamard(rotated * flips)
        magnitudes = np.abs(rotated)
        vertices = []
        top_magnitudes = []
        for _ in range(2):
            axis = magnitudes.argmax(axis=0)[None]
            vertices.append(2 * axis[0] + (np.take_along_axis(rotated, axis, 0)[0] < 0))
            top_magnitudes.append(np.take_along_axis(magnitudes, axis, 0)[0])
            np.put_along_axis(magnitudes, axis, -1, 0)
        table_shape = (self.tables, 1, self.hashes_per_table, n)
        hash_offsets = (
            (dimensions * n_hashes + np.arange(n_hashes)[:, None]) * 2 * width
        )
        nearest, second_nearest = (
            mix64(hash_offsets + vertex).reshape(table_shape) for vertex in vertices
        )
        swaps = np.array(
            list(itertools.product([False, True], repeat=self.hashes_per_table))
        )
        # A set of swaps costs more than any of its subsets, so large sets never rank in the top probes.
        swaps = swaps[2 ** swaps.sum(axis=1) <= self.probes][:, :, None]
        costs = (
            swaps
            * np.square(top_magnitudes[0] - top_magnitudes[1]).reshape(table_shape)
        ).sum(axis=2)
        probe_order = costs.argsort(axis=1, kind="stable")[:, : self.probes]
        probe_buckets = np.take_along_axis(
            np.where(swaps, second_nearest, nearest).sum(axis=2), probe_order, 1
        )
        return probe_buckets.transpose(2, 0, 1).view(np.int64)

    @property
    def _visits_per_table(self) -> int:
        return min(self.probes, 2**self.hashes_per_table)

    def _tiles(self, distinct: DataFrame, workspace: Workspace) -> DataFrame:
        """Assign nodes to tiles, one tile per pair of query (visitor) and index (resident) blocks in a bucket.

        Only ids are shuffled to find candidate buckets, where some query node has a lower id than an indexed node.
        Every vector also probes its own home bucket.
        """
        probes_per_table = self._visits_per_table
        probes = distinct.select(
            "node", F.posexplode("buckets").alias("place", "bucket")
        ).select(
            "node",
            "bucket",
            (F.col("place") / probes_per_table).cast("int").alias("table"),
            (F.col("place") % probes_per_table == 0).alias("resides"),
        )
        bucket_stats = probes.groupBy("table", "bucket").agg(
            F.ceil(F.count("*") / self.block_vectors).alias("visitor_blocks"),
            F.ceil(F.count_if("resides") / self.block_vectors).alias("resident_blocks"),
            F.min("node").alias("first_visitor"),
            F.max(F.when(F.col("resides"), F.col("node"))).alias("last_resident"),
        )
        candidate_buckets = workspace.table(
            bucket_stats.filter("first_visitor < last_resident")
        )
        candidate_probes = probes.join(candidate_buckets, ["table", "bucket"]).filter(
            "node <= last_resident"
        )
        query_block, index_block = (
            F.pmod(F.xxhash64("node"), count_column)
            for count_column in ("visitor_blocks", "resident_blocks")
        )

        def make_tile(row_block: Column, col_block: Column) -> Column:
            return F.struct(
                row_block.alias("visitor_block"), col_block.alias("resident_block")
            )

        query_tiles = F.transform(
            F.sequence(F.lit(0), F.col("resident_blocks") - 1),
            lambda block: make_tile(query_block, block),
        )
        index_tiles = F.transform(
            F.sequence(F.lit(0), F.col("visitor_blocks") - 1),
            lambda block: make_tile(block, index_block),
        )
        tiles = F.when(
            F.col("resides"), F.array_union(query_tiles, index_tiles)
        ).otherwise(query_tiles)
        return candidate_probes.withColumn("seat", F.explode(tiles)).select(
            "node",
            "table",
            "bucket",
            "seat.*",
            (F.col("seat.visitor_block") == query_block).alias("visits"),
            (F.col("resides") & (F.col("seat.resident_block") == index_block)).alias(
                "hosts"
            ),
        )

    def _hash(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(
                pc.list_value_length(batch["embedding"]), 0
            ).to_numpy()
            valid_mask = np.zeros(batch.num_rows, bool)
            for length in np.unique(lengths[lengths > 0]).tolist():
                rows = np.flatnonzero(lengths == length)
                n_chunks = 1 + len(rows) * length * self.tables // _MAX_BATCH_VALUES
                for chunk in np.array_split(rows, min(len(rows), n_chunks)):
                    values = (
                        batch["embedding"]
                        .take(chunk)
                        .flatten()
                        .to_numpy(zero_copy_only=False)
                        .reshape(-1, length)
                    )
                    max_abs = np.abs(values).max(axis=1, keepdims=True)
                    valid_mask[chunk] = is_valid = (
                        np.isfinite(max_abs) & (max_abs > 0)
                    ).ravel()
                    if is_valid.any():
                        unit_vectors = values[is_valid] / max_abs[is_valid]
                        unit_vectors /= np.linalg.norm(
                            unit_vectors, axis=1, keepdims=True
                        )
                        yield pa.record_batch(
                            {
                                "vec_id": batch["vec_id"].take(chunk[is_valid]),
                                "digest": [
                                    xxhash.xxh3_128_digest(vector)
                                    for vector in unit_vectors
                                ],
                                "unit": to_list_array(unit_vectors),
                                "buckets": to_list_array(
                                    self.buckets(unit_vectors).reshape(
                                        len(unit_vectors), -1
                                    )
                                ),
                            }
                        )
            invalid_ids = batch["vec_id"].filter(~valid_mask)
            null_fields = {
                "digest": pa.binary(),
                "unit": pa.list_(pa.float64()),
                "buckets": pa.list_(pa.int64()),
            }
            yield pa.record_batch(
                {
                    "vec_id": invalid_ids,
                    **{
                        name: pa.nulls(len(invalid_ids), dtype)
                        for name, dtype in null_fields.items()
                    },
                }
            )

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in align_batches_to_groups(batches, _TILE_KEYS):
            nodes, copies, tables = (
                batch[name].to_numpy() for name in ("node", "copies", "table")
            )
            is_query, is_indexed = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("visits", "hosts")
            )
            buckets = batch["buckets"].values.to_numpy()
            bucket_offsets = batch["buckets"].offsets.to_numpy()
            values = batch["unit"].values.to_numpy()
            vector_offsets = batch["unit"].offsets.to_numpy()
            n_links = np.zeros(batch.num_rows, np.int64)
            roots = np.arange(batch.num_rows)
            for start, stop in itertools.pairwise(tile_offsets.tolist()):
                tile = slice(start, stop)
                unit_vectors = values[
                    vector_offsets[start] : vector_offsets[stop]
                ].reshape(stop - start, -1)
                left, right = is_query[tile].nonzero()[0], is_indexed[tile].nonzero()[0]
                is_match = unit_vectors[left] @ unit_vectors[right].T >= self.min_cosine
                is_match &= nodes[tile][left, None] < nodes[tile][right]
                left, right = (
                    side[index]
                    for side, index in zip((left, right), is_match.nonzero())
                )
                prior_buckets = buckets[bucket_offsets[start] : bucket_offsets[stop]]
                for probes in prior_buckets.reshape(
                    stop - start, tables[start], self._visits_per_table
                ).swapaxes(0, 1):
                    if not len(left):
                        break
                    is_new_pair = (probes[left] != probes[right, :1]).all(axis=1)
                    left, right = left[is_new_pair], right[is_new_pair]
                if len(left):
                    np.add.at(n_links[tile], left, copies[tile][right])
                    np.add.at(n_links[tile], right, copies[tile][left])
                    roots[tile] = start + find_component_roots(
                        stop - start, left, right
                    )
            linked = n_links > 0
            yield pa.record_batch(
                {
                    "node": nodes[linked],
                    "other": nodes[roots][linked],
                    "n_links": n_links[linked],
                }
            )
