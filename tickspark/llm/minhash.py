"""Near-duplicate detection with circulant MinHash (Li and Li 2022), LSH banding and exact Jaccard verification.

One permutation randomizes a document's shingles, and a second one, circularly shifted by one position per
coordinate, produces the full signature. Documents that match on a band share a bucket. Candidate pairs are
never materialized: documents are partitioned into bounded-size tiles, and each tile compares their exact
shingles and emits a spanning forest of the matches.

1. Identical texts are deduplicated first, so exact duplicates add no further cost.
2. Each shingle set is assigned to the tile of the first set it collides with (its ``home``). This resolves
   almost all near-duplicate groups in linear time, regardless of their size.
3. Buckets that still span several components are compared exhaustively in tiles, skipping only pairs within
   the largest component. Every pair that shares a band is therefore either connected or rejected.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width yields
one shingle containing all its words. Null and blank texts have no shingles and match nothing. Repeated rows count
as duplicates, and a null id is never a group's minimum. Other columns are ignored, and empty input gives empty output.
Each text is processed whole, using about fifteen times its size in memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.batches import (
    ascii_lower,
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    mix64,
    split_batches_by_size,
    align_batches_to_groups,
    find_word_spans,
)
from tickspark.llm.columns import document_key, text_bytes, row_struct
from tickspark.llm.linking import (
    EDGE_SCHEMA,
    components,
    find_component_roots,
    with_component_ids,
)
from tickspark.llm.scratch import Workspace, saved

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_N_SLOTS = 2**20
_SHINGLE_CHUNK_SIZE = 512
_COLUMN_CHUNK_SIZE = 4096
_TILE_KEYS = ("home", "left", "right")


@dataclass(frozen=True)
class CirculantMinHash:
    """Groups documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    With 40 bands of 6 rows, the false negative rate at exactly 80% similarity is about five in a million. A tile
    holds two blocks, each sized for ``block_documents`` documents and ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    rows_per_band: int = 6
    block_documents: int = 128
    block_shingles: int = 500_000
    seed: int = 0

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, n_shingles, component_id (its group's minimum id) and kept (true for that id)."""
        return with_component_ids(self._rooted(docs), "doc_id").select(
            "doc_id", "n_shingles", "component_id", "kept"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row of ``docs`` per near-duplicate group, choosing a row with the group's minimum id."""
        canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
        canonical_keys = (
            self._rooted(docs).groupBy("root").agg(canonical["key"].alias("key"))
        )
        distinct_docs = docs.select(
            document_key().alias("key"), row_struct()
        ).dropDuplicates(["key"])
        return distinct_docs.join(canonical_keys, "key", "left_semi").select("row.*")

    def _rooted(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, key, n_shingles and a ``root`` that uniquely identifies its group."""
        texts = docs.select(
            "doc_id",
            document_key().alias("key"),
            text_bytes(F.col("text")).alias("data"),
        )
        id_type = docs.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, key binary, digest binary, n_shingles long, buckets array<long>"
        with Workspace(docs.sparkSession) as workspace:
            hashed_docs = workspace.table(
                texts.mapInArrow(self._sign, schema).withColumn(
                    "row", F.monotonically_increasing_id()
                )
            )
            first_value_aggs = [
                F.first(name).alias(name) for name in ("key", "n_shingles", "buckets")
            ]
            nodes = workspace.table(
                hashed_docs.filter("n_shingles > 0")
                .groupBy("digest")
                .agg(F.min("row").alias("node"), *first_value_aggs)
            )
            roots = components(self._links(nodes, texts, workspace), workspace)
            labels = nodes.join(roots, "node", "left").select(
                "digest", F.coalesce("root", "node").alias("root")
            )
            labelled_docs = hashed_docs.join(labels, "digest", "left")
            return saved(
                labelled_docs.select(
                    "doc_id",
                    "key",
                    "n_shingles",
                    F.coalesce("root", "row").alias("root"),
                )
            )

    def _links(
        self, nodes: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        node_buckets = nodes.select(
            "node", "n_shingles", F.explode("buckets").alias("bucket")
        )
        collisions = (
            node_buckets.groupBy("bucket")
            .agg(F.min("node").alias("first"), F.count("*").alias("n"))
            .filter("n > 1")
        )
        members = workspace.table(
            node_buckets.join(workspace.table(collisions.drop("n")), "bucket")
        )
        candidates = nodes.join(members.select("node").distinct(), "node").select(
            "key", "node"
        )
        texts = workspace.table(
            texts.dropDuplicates(["key"]).join(candidates, "key").select("node", "data")
        )
        initial_edges = workspace.table(
            self._verified(self._home_tiles(members, workspace), texts)
        )
        labelled = members.join(
            components(initial_edges, workspace), "node", "left"
        ).withColumn("root", F.coalesce("root", "node"))
        remaining_edges = self._verified(
            self._open_tiles(workspace.table(labelled.drop("first")), workspace), texts
        )
        return initial_edges.unionByName(workspace.table(remaining_edges))

    def _n_blocks(self, n_docs: Column, n_shingles: Column) -> Column:
        return F.least(
            n_docs,
            F.ceil(
                F.greatest(
                    n_docs / self.block_documents, n_shingles / self.block_shingles
                )
            ),
        )

    def _home_tiles(self, members: DataFrame, workspace: Workspace) -> DataFrame:
        """Assign first-pass tiles. If a ``home`` spans several blocks, hash each node to two so they overlap."""
        assignments = members.groupBy("node", "n_shingles").agg(
            F.min("first").alias("home")
        )
        sizes = (
            assignments.groupBy("home")
            .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("load"))
            .filter("n > 1")
        )
        n_blocks = self._n_blocks(F.col("n"), F.col("load"))
        blocks = F.array_distinct(
            F.array(
                *(
                    F.pmod(F.xxhash64("node", F.lit(salt)), n_blocks)
                    for salt in range(2)
                )
            )
        )
        return assignments.join(workspace.table(sizes), "home").select(
            "node", "home", F.explode(blocks).alias("left"), F.lit(0).alias("right")
        )

    def _open_tiles(self, members: DataFrame, workspace: Workspace) -> DataFrame:
        """Assign second-pass tiles for buckets that still span several components.

        Blocks of a bucket's largest component are numbered last and paired only with blocks outside that component.
        """
        component_stats = members.groupBy("bucket", "root").agg(
            F.count("*").alias("n"),
            F.sum("n_shingles").alias("load"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.max(F.struct("n", "load", "root")).alias("main"),
            F.sum("n").alias("n"),
            F.sum("load").alias("load"),
            F.bit_xor("roster").alias("roster"),
        )
        unresolved_buckets = (
            bucket_stats.filter("n > main.n")
            .dropDuplicates(["roster"])
            .select(
                "bucket",
                F.col("main.root").alias("main_root"),
                self._n_blocks(F.col("main.n"), F.col("main.load")).alias("inner"),
                self._n_blocks(
                    F.col("n") - F.col("main.n"), F.col("load") - F.col("main.load")
                ).alias("outer"),
            )
        )
        in_largest = F.col("root") == F.col("main_root")
        node_hash = F.xxhash64("node")
        n_outer = F.col("outer")
        block = F.when(in_largest, n_outer + F.pmod(node_hash, "inner")).otherwise(
            F.pmod(node_hash, n_outer)
        )
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(in_largest, n_outer).otherwise(n_outer + F.col("inner")) - 1,
        )
        block_pairs = members.join(
            workspace.table(unresolved_buckets), "bucket"
        ).select(
            "node", "bucket", block.alias("own"), F.explode(paired_blocks).alias("met")
        )
        return block_pairs.filter("own != met").select(
            "node",
            F.col("bucket").alias("home"),
            F.least("own", "met").alias("left"),
            F.greatest("own", "met").alias("right"),
        )

    def _verified(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        tile_texts = (
            tiles.join(texts, "node")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
        )
        return tile_texts.mapInArrow(self._verify, EDGE_SCHEMA)

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(self.bands * self.rows_per_band, self.seed)
        multipliers = mix64(np.arange(1, hasher.length + 1)) | 1
        for batch in split_batches_by_size(
            batches, "data", 2**20, row_bytes=hasher.length
        ):
            shingle_sets = build_shingle_sets(batch["data"], self.shingle_words)
            signatures = np.array(
                [hasher.signature(shingles) for shingles in shingle_sets], np.uint64
            )
            buckets = (
                ((signatures + 1) * multipliers)
                .reshape(len(shingle_sets), self.bands, -1)
                .sum(axis=2)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "digest": [
                        xxhash.xxh3_128_digest(text.lower())
                        for text in batch["data"].to_pylist()
                    ],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "buckets": to_list_array(buckets.view(np.int64)),
                }
            )

    def _verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, _TILE_KEYS):
            nodes = batch["node"].to_numpy()
            roots = np.arange(batch.num_rows)
            for start, stop in itertools.pairwise(offsets):
                shingle_sets = build_shingle_sets(
                    batch["data"][start:stop], self.shingle_words, exact=True
                )
                roots[start:stop] = start + find_component_roots(
                    len(shingle_sets),
                    *find_similar_pairs(shingle_sets, self.min_percent),
                )
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "other": nodes[roots][is_non_root]}
            )


class MinHasher:
    """Computes circulant MinHash signatures.

    Coordinate ``k`` is the minimum of ``second[(first[slot] + k) mod slots]`` over a shingle set's slots.
    """

    def __init__(self, length: int, seed: int):
        rng = np.random.RandomState(seed)
        self.length = length
        self.first = rng.permutation(_N_SLOTS).astype(np.int32)
        self.second = rng.permutation(_N_SLOTS).astype(np.int32)
        self._shifts = sliding_window_view(
            np.append(self.second, self.second[: length - 1]), length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        slots = self.first[shingles % _N_SLOTS]
        minima = np.full(self.length, _N_SLOTS, np.int32)
        for start in range(0, len(slots), _SHINGLE_CHUNK_SIZE):
            np.minimum(
                minima,
                self._shifts[slots[start : start + _SHINGLE_CHUNK_SIZE]].min(axis=0),
                out=minima,
            )
        return minima


def build_shingle_sets(
    texts: pa.Array, width: int, *, exact: bool = False
) -> list[np.ndarray]:
    """Return each text's distinct shingles as a sorted array of 64-bit integers.

    By default the values are hashes that are stable across tasks. With ``exact``, they are collision-free ids
    that are only comparable within a single call.
    """
    data, offsets = flatten_binary_array(texts)
    starts, stops = find_word_spans(data, offsets, _IS_WORD_BYTE)
    words_and_separators = to_binary_array(
        ascii_lower(data), np.append(np.column_stack([starts, stops]), len(data))
    )
    encoded_words = words_and_separators.take(
        np.arange(0, len(words_and_separators), 2)
    ).dictionary_encode()
    word_indices = encoded_words.indices.to_numpy()
    base = len(encoded_words.dictionary) + 1
    if exact:
        word_ids = word_indices.astype(np.uint64) + 1
    else:
        vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            word_indices
        ]
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    words_remaining = np.repeat(word_offsets[1:], word_counts) - np.arange(
        len(word_ids)
    )
    shingles = word_ids
    for shift in range(1, width):
        next_word_ids = np.roll(word_ids, -shift) * (words_remaining > shift)
        if exact and shingles.max(initial=0) >= 2**63 // base:
            shingles = np.unique(shingles, return_inverse=True)[1].astype(np.uint64)
        shingles = (
            shingles * base + next_word_ids
            if exact
            else mix64(shingles * 3 + next_word_ids)
        )
    shingle_sets = []
    for start, count in zip(word_offsets[:-1].tolist(), word_counts.tolist()):
        sorted_ids = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))]
        )
        shingle_sets.append(
            np.concatenate(
                [sorted_ids[:1], sorted_ids[1:][sorted_ids[1:] != sorted_ids[:-1]]]
            )
        )
    return shingle_sets


def find_similar_pairs(
    shingle_sets: list[np.ndarray], min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of a tile's shingle sets whose exact Jaccard similarity is at least ``min_percent``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values = np.concatenate(shingle_sets)
    order = np.argsort(values)
    is_repeat = np.append(False, np.diff(values[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)[order][is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    # Prune sets that share too few shingles with the rest of the tile to reach the threshold.
    candidates = (
        100 * np.bincount(set_ids, minlength=len(shingle_sets)) >= min_percent * sizes
    )
    set_ids, columns = (np.cumsum(candidates) - 1)[
        set_ids[candidates[set_ids]]
    ], columns[candidates[set_ids]]
    candidates, sizes = np.flatnonzero(candidates), sizes[candidates]
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_CHUNK_SIZE):
        low, high = np.searchsorted(columns, [start, start + _COLUMN_CHUNK_SIZE])
        incidence = np.zeros(
            (len(sizes), columns[low:high].max(initial=start) - start + 1), np.float32
        )
        incidence[set_ids[low:high], columns[low:high] - start] = 1
        overlaps += incidence @ incidence.T
    left, right = np.nonzero(
        np.triu(100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps), 1)
    )
    return candidates[left], candidates[right]
