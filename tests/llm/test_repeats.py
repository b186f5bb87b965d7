"""Test suffix arrays against naive sorting, and substring deduplication against brute-force window counts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    collect_sorted_tuples,
)
from tickspark.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from tickspark.llm.repeats import SubstringDeduplicator, remaining_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(pattern, n_repeats):
    text = pattern * n_repeats
    suffix_array = build_suffix_array(np.array(text, np.int16))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    neighbors, lcp = compute_permuted_lcp(np.array(text, np.int16), suffix_array)
    assert lcp.tolist() == [
        len(os.path.commonprefix([text[start:], text[neighbor:]]))
        for start, neighbor in enumerate(neighbors)
    ]


@pytest.mark.parametrize(
    "text",
    [prose("long", 1_500) * 2, "ab" * 4_000, "a" * 5_000],
    ids=["prose", "pair", "run"],
)
def test_suffix_array_matches_naive_sort_on_long_texts(text):
    data = text.encode()
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def brute_force_repeats(texts: list[str | None], window: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_repeated in zip(data, mask) if not is_repeated),
            )
        )
    return results


def found(deduplicator: SubstringDeduplicator, docs) -> list[tuple]:
    rows = (
        deduplicator.with_spans(docs)
        .select("doc_id", "spans", remaining_bytes(F.col("text"), F.col("spans")))
        .collect()
    )
    return in_order(
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in rows
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 2_000])
def test_spans_match_brute_force_even_with_shard_overflow(spark, shard_bytes):
    rng = random.Random(3)
    frequent_passage = prose("hot", 14)
    texts = [
        f"{prose(seed, seed % 9)} {frequent_passage} {prose(-seed, seed % 7)}"
        for seed in range(60)
    ]
    texts += [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(30, 300))) for _ in range(40)
    ]
    texts += [
        f"{size}{prose(size, 30)[:size]}{suffix}"
        for size in range(44, 50)
        for suffix in "<>"
    ]
    texts += [prose(seed, 50) for seed in range(100, 150)] + [prose("copy", 40)] * 3
    texts += [
        "z" * 48,
        "y" * 49,
        f"{prose('own', 20)}|{prose('own', 20)}",
        "q" * 30,
        "q" * 30,
        "q" * 30,
        None,
        "",
    ]
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(brute_force_repeats(texts, 48))
    ]
    assert (
        found(SubstringDeduplicator(48, shard_bytes), documents(spark, texts))
        == expected
    )


def test_handles_edge_case_rows_with_default_window_size(spark):
    expected = zip(
        EDGE_CASE_ROWS, brute_force_repeats([row[1] for row in EDGE_CASE_ROWS], 400)
    )
    assert found(SubstringDeduplicator(), make_edge_case_documents(spark)) == in_order(
        (row[0], *result) for row, result in expected
    )
    assert SubstringDeduplicator().with_spans(make_empty_documents(spark)).count() == 0


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = prose("passage", 20)
    docs = documents(
        spark,
        [f"one é{passage}é two", f"three ©{passage}è four", passage, "clean", None],
    )
    deduplicated = SubstringDeduplicator(60).remove(
        docs.withColumn("spans", F.lit("other")), drop_emptied=True
    )
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "spans") == [
        (0, "one  two", "other"),
        (1, "three  four", "other"),
        (3, "clean", "other"),
        (4, None, "other"),
    ]
