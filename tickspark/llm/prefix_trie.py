"""Conversation prefix trie, built as a burst trie (Heinz, Zobel and Williams 2002).

Conversations with a common prefix can share computation for those turns, in both training and serving. Each distinct
prefix of turns is a node, which records how many conversations pass through it and how much prefix sharing saves.

1. Hash each turn to a 16-byte id to avoid shuffling text, and deduplicate identical conversations, keeping a count.
2. Start with the root as the only head (an access trie node). Under a head, suffixes with the same next turn form a
   container. An oversized container bursts: it becomes a head, and its suffixes are regrouped by their next turn id.
3. Repartition and sort the remaining small containers, then build their nodes with a stack-based scan.
4. Aggregate each head's metrics from the containers below it, so no single task has to hold all its conversations.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.scratch import Workspace, saved
from tickspark.operators.lookup import LookupTable

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)

_ID_BYTES = 16
_EMPTY_ENDS_SHA256 = hashlib.sha256().hexdigest()
_CHUNK_BITS = 12
_FIRST_STRIDE, _LONGEST_STRIDE = 2, 256
_ROWS_PER_BATCH = 8192


@dataclass(frozen=True)
class BurstTrie:
    """Builds a conversation trie from rows of conv_id, turn, role and text.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text counts as empty,
    duplicate rows count as separate turns, and rows with a null conv_id are dropped. Extra columns are ignored, and
    empty input yields no nodes, not even a root. Each text, whatever its length, is read once in its input partition.

    A container holds at most ``container_turns`` turns, excluding its longest suffix. Each conversation is a single
    record of 20 bytes per turn; each of its nodes uses about 200 bytes while the subtree is being built.
    """

    container_turns: int = 2**16

    def nodes(
        self, turns: DataFrame, conversations: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per node. ``conversations`` may list extra conv_ids; those without turns end at the root.

        A node is keyed by depth and conv_id, its smallest conversation id. parent_conv_id is the parent's conv_id.
        n_convs counts the node's conversations, n_children its children and n_leaves the leaves in its subtree.
        saved_tokens is the subtree sum of each node's ``n_convs - 1`` times its last turn's length in code points.
        ends_sha256 hashes the ids of the conversations that end at the node, sorted ascending and comma-separated.
        """
        with Workspace(turns.sparkSession) as workspace:
            sequences = workspace.table(
                _deduplicate_sequences(
                    workspace.table(_build_sequences(turns, conversations))
                )
            )
            visits = self._burst(sequences, workspace)
            container_nodes = saved(_swept(sequences, visits))
            head_nodes = saved(
                _aggregate_heads(visits, sequences, container_nodes.filter("is_top"))
            )
        return head_nodes.unionByName(container_nodes.select(*NODE_COLUMNS))

    def _burst(self, sequences: DataFrame, workspace: Workspace) -> DataFrame:
        """Burst oversized containers and return one row per sequence and head on its path.

        Each iteration checks several levels at once, since a container can be oversized only if its parent is.
        A long common prefix therefore takes a few iterations rather than one per turn.
        """
        members = sequences.withColumn("head", F.lit(b""))
        min_conv_id, total_convs = sequences.agg(
            F.min("conv_id"), F.sum("n_convs")
        ).first()
        root = {
            "head_id": F.lit(min_conv_id).cast("long"),
            "head_convs": F.lit(total_convs).cast("long"),
        }
        visits = members.selectExpr(
            "conv_id", "n_convs", "n_turns", "head", "0 depth", "0 size"
        ).withColumns(root)
        depth, stride = 0, _FIRST_STRIDE
        while True:
            steps = _expand_next_nodes(members, depth, stride)
            oversized = LookupTable(
                _weighed(steps)
                .filter(F.col("load") > self.container_turns)
                .drop("load")
            )
            if not oversized.count:
                return visits
            new_visits = workspace.table(oversized.joined_to(steps, ["head"]))
            visits = visits.unionByName(new_visits)
            depth = depth + stride
            stride = min(2 * stride, _LONGEST_STRIDE)
            members = sequences.join(
                new_visits.filter(F.col("depth") == depth).select("conv_id", "head"),
                "conv_id",
            )


def _digest(*parts: Column) -> Column:
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 2 * _ID_BYTES))


def _turn_ids(first: Column | int, count: Column | int) -> Column:
    """Slice ``count`` turn ids from a sequence, starting at zero-based offset ``first``."""
    return F.substring(
        "turn_ids", F.lit(first) * _ID_BYTES + 1, F.lit(count) * _ID_BYTES
    )


def _build_sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's concatenated turn ids, its text lengths, and ``path``, a digest of the ids."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, "turn", role, text).filter("conv_id IS NOT NULL")
    turn_id = _digest(
        F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")
    )
    keyed_turns = rows.withColumn("place", F.struct("conv_id", "turn"))
    ties = LookupTable(
        keyed_turns.groupBy("place")
        .agg((F.count("*") > 1).alias("is_tied"))
        .filter("is_tied")
    )
    # Shuffle role and text only for duplicate turn numbers, where they are needed to break ties.
    tiebreaker = F.when(F.col("is_tied"), F.struct("role", "text"))
    entry = F.struct(
        "turn",
        tiebreaker.alias("words"),
        turn_id.alias("id"),
        F.length("text").alias("size"),
    )
    entries = ties.joined_to(keyed_turns, ["place"], "left").select(
        "conv_id", entry.alias("entry")
    )
    if conversations is not None:
        entries = entries.unionByName(
            conversations.select(conv_id).dropna().distinct(), allowMissingColumns=True
        )
    grouped = entries.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    turn_ids = F.unhex(F.array_join(F.transform("entries.id", lambda x: F.hex(x)), ""))
    packed = grouped.select(
        "conv_id", turn_ids.alias("turn_ids"), F.col("entries.size").alias("sizes")
    )
    return packed.withColumn("path", _digest(F.col("turn_ids")))


def _deduplicate_sequences(sequences: DataFrame) -> DataFrame:
    """Deduplicate conversations, keeping each group's smallest id, its count and a digest of all its ids.

    The digest is order-sensitive, so ids are sorted and concatenated into chunks in parallel. Only the resulting
    chunk strings are streamed through the hash.
    """
    sorted_ids = sequences.select("path", "conv_id").sort("path", "conv_id")
    chunked_ids = sorted_ids.withColumn(
        "chunk", F.shiftright(F.monotonically_increasing_id(), _CHUNK_BITS)
    )
    chunks = chunked_ids.groupBy("path", "chunk").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids"),
    )
    sorted_chunks = (
        chunks.drop("chunk").repartition("path").sortWithinPartitions("path", "conv_id")
    )
    end_digests = sorted_chunks.mapInArrow(
        _digest_ends, "conv_id long, n_convs long, ends_sha256 string"
    )
    return (
        sequences.join(end_digests, "conv_id")
        .withColumn("n_turns", F.size("sizes"))
        .drop("path")
    )


def _expand_next_nodes(members: DataFrame, depth: int, stride: int) -> DataFrame:
    """Explode each sequence under a head at ``depth`` into its next ``stride`` nodes.

    Each node is keyed by a digest of that head and the turns leading from it to the node.
    """
    next_depth = F.explode(
        F.sequence(F.lit(depth + 1), F.least("n_turns", F.lit(depth + stride)))
    )
    steps = members.filter(F.col("n_turns") > depth).withColumn("depth", next_depth)
    head = _digest(F.col("head"), _turn_ids(depth, F.col("depth") - depth))
    size = F.element_at("sizes", F.col("depth"))
    return steps.select(
        "conv_id", "n_convs", "n_turns", head.alias("head"), "depth", size.alias("size")
    )


def _weighed(steps: DataFrame) -> DataFrame:
    """Return each node's minimum conv_id, conversation count, and container turns excluding the longest suffix."""
    suffix_length = F.col("n_turns") - F.col("depth") + 1
    return steps.groupBy("head").agg(
        F.min("conv_id").alias("head_id"),
        F.sum("n_convs").alias("head_convs"),
        (F.sum(suffix_length) - F.max(suffix_length)).alias("load"),
    )


def _swept(sequences: DataFrame, visits: DataFrame) -> DataFrame:
    """Build the nodes inside each container. ``is_top`` marks the direct children of a head."""
    last_head_aggs = F.max("depth").alias("depth"), F.max_by("head_id", "depth").alias(
        "head_id"
    )
    deepest_heads = visits.groupBy("conv_id").agg(*last_head_aggs)
    suffix_length = F.col("n_turns") - F.col("depth")
    suffixes = (
        sequences.join(deepest_heads, "conv_id")
        .filter(suffix_length > 0)
        .select(
            "head_id",
            "depth",
            _turn_ids(F.col("depth"), 1).alias("next_turn"),
            _turn_ids(F.col("depth"), suffix_length).alias("suffix"),
            F.slice("sizes", F.col("depth") + 1, suffix_length).alias("sizes"),
            "conv_id",
            "n_convs",
            "ends_sha256",
        )
    )
    container_keys = ("head_id", "depth", "next_turn")
    schema = (
        ", ".join(f"{name} long" for name in NODE_COLUMNS[:-1])
        + ", ends_sha256 string, is_top boolean"
    )
    return (
        suffixes.repartition(*container_keys)
        .sortWithinPartitions(*container_keys, "suffix")
        .mapInArrow(_build_subtrees, schema)
    )


def _aggregate_heads(
    visits: DataFrame, sequences: DataFrame, subtree_roots: DataFrame
) -> DataFrame:
    """Sum each head's subtree metrics over its conversations, counting each node only under its smallest conv_id."""
    subtree_roots = subtree_roots.select(
        "conv_id", "is_top", "n_leaves", F.col("saved_tokens").alias("saved_below")
    )
    end_digests = sequences.select("conv_id", "ends_sha256")
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    is_min_conv_id = F.col("conv_id") == F.col("head_id")
    node_savings = F.when(
        is_min_conv_id, (F.col("head_convs") - 1) * F.col("size")
    ).otherwise(0)
    contributions = (
        visits.join(end_digests, "conv_id")
        .join(subtree_roots, "conv_id", "left")
        .withColumns(
            {
                "parent_id": F.lead("head_id").over(bottom_up_window),
                "opens_child": F.coalesce(
                    F.lag(is_min_conv_id).over(bottom_up_window), "is_top"
                ),
                "saved": F.sum(node_savings).over(bottom_up_window)
                + F.coalesce("saved_below", F.lit(0)),
            }
        )
    )
    node_end_digest = F.max(
        F.when(F.col("n_turns") == F.col("depth"), F.col("ends_sha256"))
    )
    return contributions.groupBy(
        F.col("head_id").alias("conv_id"), F.col("depth").cast("long").alias("depth")
    ).agg(
        F.min("parent_id").alias("parent_conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.count_if("opens_child").alias("n_children"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
        F.coalesce(node_end_digest, F.lit(_EMPTY_ENDS_SHA256)).alias("ends_sha256"),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterator[tuple], names: Iterable[str]
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            {name: pa.array(values) for name, values in zip(names, zip(*batch_rows))}
        )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> tuple[int, int, str]:
        _, min_conv_id, total_convs, ids = next(chunks)
        digest = hashlib.sha256(ids.encode())
        for _, _, count, ids in chunks:
            digest.update(f",{ids}".encode())
            total_convs += count
        return min_conv_id, total_convs, digest.hexdigest()

    paths = itertools.groupby(_iter_rows(batches), itemgetter(0))
    yield from _to_record_batches(
        (hash_chunks(chunks) for _, chunks in paths),
        ("conv_id", "n_convs", "ends_sha256"),
    )


@dataclass(slots=True)
class _Node:
    parent: _Node | None
    depth: int
    size: int
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str = _EMPTY_ENDS_SHA256


def _build_container_nodes(
    head_id: int, head_depth: int, suffixes: Iterable[tuple]
) -> Iterator[tuple]:
    """Build a container's nodes from its sorted suffixes, then aggregate their metrics bottom-up.

    Each suffix reuses the nodes of its common prefix with the previous suffix and adds nodes for the remaining turns.
    """
    nodes: list[_Node] = []
    path: list[_Node] = []
    prev_suffix = b""
    for *_, suffix, sizes, conv_id, n_convs, ends_sha256 in suffixes:
        offset = 0
        while offset < len(prev_suffix) and suffix.startswith(
            prev_suffix[offset : offset + _ID_BYTES], offset
        ):
            offset += _ID_BYTES
        del path[offset // _ID_BYTES :]
        for size in sizes[len(path) :]:
            path.append(
                _Node(
                    path[-1] if path else None,
                    head_depth + len(path) + 1,
                    size,
                    conv_id,
                )
            )
            nodes.append(path[-1])
        path[-1].n_convs, path[-1].ends_sha256, prev_suffix = (
            n_convs,
            ends_sha256,
            suffix,
        )
    for node in reversed(nodes):
        node.n_leaves = node.n_leaves or 1
        node.saved_tokens += (node.n_convs - 1) * node.size
        if parent := node.parent:
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
    for node in nodes:
        metrics = (
            node.n_convs,
            node.n_children,
            node.n_leaves,
            node.saved_tokens,
            node.ends_sha256,
        )
        yield node.conv_id, node.depth, (
            node.parent.conv_id if node.parent else head_id
        ), *metrics, not node.parent


def _build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    containers = itertools.groupby(_iter_rows(batches), itemgetter(0, 1, 2))
    nodes = (
        node
        for (*head, _), suffixes in containers
        for node in _build_container_nodes(*head, suffixes)
    )
    yield from _to_record_batches(nodes, (*NODE_COLUMNS, "is_top"))
