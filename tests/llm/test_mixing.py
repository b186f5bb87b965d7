"""Test source mixing targets against hand-computed values and check the schedule's invariants."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    collect_sorted_tuples,
)
from tickspark.llm.mixing import (
    select_with_position,
    mix_sources,
    weights_by_name,
    round_robin_weights,
)
from tickspark.llm.scratch import saved
from tickspark.session import overridden

BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def docs(spark):
    """Documents from sources of 100, 1,000, 3,000 and 900 words. The largest has over a third of the rows."""
    sources = ["B"] * 10 + ["a"] * 100 + ["é"] * 300 + [None] * 90
    return documents(spark, [prose(seed, 10) for seed in range(500)], source=sources)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs,
        round_robin_weights([5, 2, 1]),
        total_share=1.5,
        max_epochs=2,
        block_words=BLOCK_WORDS,
    )


def test_redistributes_excess_budget_from_capped_sources(mix):
    assert collect_sorted_tuples(mix.sources, "source", "weight", "target") == [
        (None, 5, 1_800),
        ("B", 5, 200),
        ("a", 2, 2_000),
        ("é", 1, 3_500),
    ]


def test_sources_meet_targets_within_max_epochs(mix):
    sampled_words = Counter()
    for row in mix.usage().collect():
        assert row.size == 10 and 10 <= row.taken <= 20
        sampled_words[row.source, row.target] += row.taken
    assert all(n_words == target for (_, target), n_words in sampled_words.items())


def test_blocks_have_equal_size_and_every_prefix_preserves_source_proportions(mix):
    slots = defaultdict(list)
    for segment in mix.pieces.orderBy("slot", "position").collect():
        assert segment.position == sum(
            previous.n_words for previous in slots[segment.slot]
        )
        slots[segment.slot].append(segment)
    assert all(
        len({segment.source for segment in segments}) == 1
        for segments in slots.values()
    )
    assert (
        sum(
            sum(segment.n_words for segment in segments) != BLOCK_WORDS
            for segments in slots.values()
        )
        <= 4
    )
    order = [segments[0].source for segments in slots.values()]
    for source, n_blocks in Counter(order).items():
        for length in range(1, len(order)):
            assert (
                abs(order[:length].count(source) - length * n_blocks / len(order))
                <= math.log2(len(order)) / 2
            )


def test_slots_match_reference_van_der_corput_schedule(mix):
    targets = {"B": 200, "a": 2_000, "é": 3_500, None: 1_800}
    block_sources = [
        source
        for source, target in targets.items()
        for _ in range(math.ceil(target / BLOCK_WORDS))
    ]
    expected = defaultdict(set)
    actual = defaultdict(set)
    for slot in range(512):
        source = block_sources[int(f"{slot:09b}"[::-1], 2) * len(block_sources) // 512]
        if len(expected[source]) < block_sources.count(source):
            expected[source].add(slot)
    for row in mix.usage().collect():
        actual[row.source].update(row.slots)
    assert actual == expected


def test_saved_mix_preserves_source_proportions_in_every_prefix(spark, docs, mix):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        saved_df = saved(mix.take(docs))
    positions, order = zip(
        *collect_sorted_tuples(
            select_with_position(saved_df, "source"), "position", "source"
        )
    )
    assert len(saved_df.inputFiles()) > 1
    assert positions == tuple(range(750))
    for source, count in Counter(order).items():
        assert all(
            abs(order[:length].count(source) - length * count / 750) <= 9
            for length in range(750)
        )


def test_mix_is_deterministic_after_repartitioning(docs, mix):
    repartitioned_mix = mix_sources(
        docs.repartition(7), round_robin_weights([5, 2, 1]), 1.5, 2, BLOCK_WORDS
    )
    columns = ("slot", "position", "doc_id", "epoch", "first_word", "n_words")
    assert collect_sorted_tuples(
        repartitioned_mix.pieces, *columns
    ) == collect_sorted_tuples(mix.pieces, *columns)


def test_excludes_unlisted_sources_and_emits_documents_once_per_epoch(docs):
    mixed_df = mix_sources(
        docs, weights_by_name({"B": 1, "a": 1}), total_share=0.14
    ).take(docs)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_tuples(mixed_df.groupBy("source").count()) == [
        ("B", 20),
        ("a", 50),
    ]


def test_mix_accounts_for_all_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mix = mix_sources(docs, round_robin_weights([1]), total_share=2)
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(mix.usage(), "doc_id", "size", "taken") == in_order(
        (doc_id, n, 2 * n) for doc_id, n in word_counts
    )
    assert collect_sorted_tuples(mix.take(docs), "doc_id") == in_order(
        (doc_id,) for doc_id, n in word_counts * 2 if n
    )


def test_empty_or_blank_input_returns_empty_mix(spark):
    assert (
        mix_sources(make_empty_documents(spark), round_robin_weights([1]))
        .usage()
        .count()
        == 0
    )
    blank_mix = mix_sources(documents(spark, [None, " "]), round_robin_weights([1]))
    assert collect_sorted_tuples(blank_mix.usage(), "doc_id", "target", "taken") == [
        (0, 0, 0),
        (1, 0, 0),
    ]
