"""Test the burst trie against a brute-force dictionary of all prefixes. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import in_order, collect_sorted_tuples, with_conflicting_columns
from tickspark.llm import plans, prefix_trie
from tickspark.llm.prefix_trie import NODE_COLUMNS, BurstTrie

SCHEMA = "conv_id long, turn long, role string, text string"


def hash_ids(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(rows, turnless=()) -> list[tuple]:
    turns_by_conv = {conv_id: () for conv_id in turnless}
    for conv_id, _, role, text in in_order(
        (c, turn, role or "", text or "") for c, turn, role, text in rows
    ):
        if conv_id is not None:
            turns_by_conv[conv_id] = (*turns_by_conv.get(conv_id, ()), (role, text))
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in turns_by_conv.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_chars = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )
    return in_order(
        (
            min(ids),
            len(node),
            min(ids_by_prefix[node[:-1]]) if node else None,
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_chars[node],
            hash_ids(conv_id for conv_id in ids if turns_by_conv[conv_id] == node),
        )
        for node, ids in ids_by_prefix.items()
    )


def make_conversations(*conversations: str, first_id: int = 0) -> list[tuple]:
    """Build turn rows, treating each string as a conversation and each word as a turn."""
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for conv_id, words in enumerate(conversations, first_id)
        for turn, text in enumerate(words.split())
    ]


def make_random_conversations(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = (
        rng.choices(["hi", "héllo", "😀"], [6, 2, 1], k=rng.randint(1, 9))
        for _ in range(count)
    )
    rows = make_conversations(*map(" ".join, words), first_id=-count // 3)
    return rng.sample(rows, len(rows))


def test_small_trie_matches_hand_computed_nodes(spark):
    turns = spark.createDataFrame(
        make_conversations(
            "hello you bye", "hello you", "hello me", "hello you", first_id=8
        ),
        SCHEMA,
    )
    assert collect_sorted_tuples(BurstTrie().nodes(turns)) == [
        (8, 0, None, 4, 1, 2, 21, hash_ids([])),
        (8, 1, 8, 4, 2, 2, 21, hash_ids([])),
        (8, 2, 8, 3, 1, 1, 6, hashlib.sha256(b"9,11").hexdigest()),
        (8, 3, 8, 1, 0, 1, 0, hash_ids([8])),
        (10, 2, 8, 1, 0, 1, 0, hash_ids([10])),
    ]


@pytest.mark.parametrize(
    "container_turns", [0, 25, 10**6], ids=["all burst", "some burst", "none bursts"]
)
def test_nodes_are_independent_of_burst_threshold(spark, container_turns):
    rows = make_random_conversations(300, seed=1)
    assert collect_sorted_tuples(
        BurstTrie(container_turns).nodes(spark.createDataFrame(rows, SCHEMA))
    ) == brute_force_trie(rows)


def test_long_common_prefix_bursts_into_small_containers_in_few_iterations(
    spark, monkeypatch
):
    prefix = [f"w{index}" for index in range(25)]
    partial_conversations = [" ".join(prefix[:length]) for length in range(1, 25)]
    rows = make_conversations(
        *partial_conversations,
        *(" ".join([*prefix, f"x{index % 9}", f"y{index}"]) for index in range(60)),
    )
    iterations = []
    container_nodes = []
    original_weighed = prefix_trie._weighed
    original_swept = prefix_trie._swept
    monkeypatch.setattr(
        prefix_trie,
        "_weighed",
        lambda steps: iterations.append(1) or original_weighed(steps),
    )
    monkeypatch.setattr(
        prefix_trie,
        "_swept",
        lambda *args: container_nodes.extend(original_swept(*args).collect())
        or original_swept(*args),
    )
    assert collect_sorted_tuples(
        BurstTrie(20).nodes(spark.createDataFrame(rows, SCHEMA))
    ) == brute_force_trie(rows)
    assert len(iterations) <= 6
    assert {node.depth for node in container_nodes if node.is_top} == {26}
    assert max(node.n_convs for node in container_nodes) == 7


def test_ids_of_many_duplicate_conversations_are_hashed_in_numeric_order(spark):
    ids = range(-9_000, 60_000, 3)
    turns = spark.range(ids.start, ids.stop, ids.step).selectExpr(
        "id AS conv_id", "0 turn", "'user' role", "'hi' text"
    )
    assert collect_sorted_tuples(BurstTrie().nodes(turns.repartition(5))) == [
        (ids[0], 0, None, len(ids), 1, 1, 2 * len(ids) - 2, hash_ids([])),
        (ids[0], 1, ids[0], len(ids), 0, 1, 2 * len(ids) - 2, hash_ids(ids)),
    ]


@pytest.mark.parametrize("container_turns", [0, 10**6])
def test_edge_case_rows_match_brute_force(spark, container_turns):
    long_text = "é" * 1_000_000
    rows = [
        (None, 0, "user", "no conversation"),
        *[
            (1, None, "user", "b"),
            (1, None, "user", "a"),
            (1, -5, None, None),
            (1, 2, "user", long_text),
        ],
        *[
            (2, 0, "user", "a"),
            (2, 1, "user", "b"),
            (2, 2, "", ""),
            (2, 3, "user", long_text),
        ],
        *[(3, 0, "user", "a"), (3, 0, "user", "a"), (3, 0, "assistant", "z")],
        *[
            (4, 0, "us", "era"),
            (5, 0, "usera", ""),
            (6, 7, "user", "A"),
            (2**63 - 1, 0, "user", "a"),
        ],
    ]
    conv_ids = spark.createDataFrame([(0,), (1,), (9,), (9,), (None,)], "conv_id long")
    nodes = BurstTrie(container_turns).nodes(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)),
        with_conflicting_columns(conv_ids),
    )
    assert collect_sorted_tuples(nodes) == brute_force_trie(rows, turnless=[0, 9])


def test_empty_turns_produce_root_only_if_conversations_exist(spark):
    empty_turns = spark.createDataFrame([], SCHEMA)
    assert BurstTrie().nodes(empty_turns).count() == 0
    conv_ids = spark.range(3).select(F.col("id").alias("conv_id"))
    assert collect_sorted_tuples(BurstTrie().nodes(empty_turns, conv_ids)) == [
        (0, 0, None, 3, 0, 1, 0, hash_ids([0, 1, 2]))
    ]


def test_prefix_plan_matches_brute_force_on_sample(spark, sample_dir):
    nodes = plans.conversation_prefixes(spark, sample_dir)
    assert nodes.dtypes == [
        (name, "string" if name == "ends_sha256" else "bigint") for name in NODE_COLUMNS
    ]
    assert collect_sorted_tuples(nodes) == brute_force_trie(
        plans.read_table(spark, sample_dir, "conversations").collect()
    )
