"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    reference_component_roots,
    collect_sorted_tuples,
)
from tickspark.llm.linking import components
from tickspark.llm.minhash import CirculantMinHash, MinHasher, build_shingle_sets
from tickspark.llm.scratch import Workspace


def reference_shingle_sets(texts: list[str | None], width: int) -> list[set]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, min(len(words), 1)))
            }
        )
    return sets


def brute_force_dedup(texts: list[str | None], width: int) -> list[tuple]:
    sets = reference_shingle_sets(texts, width)
    pairs = itertools.combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return [
        (n, len(sets[n]), root, n == root)
        for n, root in enumerate(reference_component_roots(len(sets), edges))
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Corpus of one-third near-duplicates of one text (some borderline), a chain, shared passages and short texts."""
    base_text = prose("hot", 150)
    chain_words = prose("chain", 400).split()
    passage = prose("passage", 80)
    corpus = [apply_random_edits(base_text, seed, seed % 9) for seed in range(100)]
    corpus += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    corpus += [f"{passage} {prose(seed, 2 + seed % 30)}" for seed in range(60)]
    corpus += [prose(seed, 60) for seed in range(90)]
    corpus += [
        None,
        None,
        "",
        " ",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "b a",
        "a\tb\n",
        "a a a a a a a",
        "a a a a a a",
    ]
    corpus += ["1 2 3 4 5", "1 2 3 4 5 6", "p q r s", "p q r s t"]
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize(("width", "block"), [(2, 128), (2, 5), (5, 16)])
def test_groups_match_brute_force_across_block_sizes(spark, texts, width, block):
    groups_df = CirculantMinHash(shingle_words=width, block_documents=block).groups(
        documents(spark, texts)
    )
    assert collect_sorted_tuples(groups_df) == brute_force_dedup(texts, width)


def test_polynomial_hash_collisions_do_not_merge_groups(spark):
    word, complement = (
        "".join(letters[n.bit_count() % 2] for n in range(1_024))
        for letters in ("ab", "ba")
    )
    texts = [word, complement, f"{word} x {complement} x"]
    assert collect_sorted_tuples(
        CirculantMinHash(shingle_words=2).groups(documents(spark, texts))
    ) == brute_force_dedup(texts, 2)


@pytest.mark.parametrize("width", [1, 2, 5, 40])
def test_exact_shingle_ids_preserve_intersection_sizes(texts, width):
    data = [(text or "").encode() for text in texts[:80]]
    id_sets = [
        set(ids.tolist())
        for ids in build_shingle_sets(pa.array(data), width, exact=True)
    ]
    for (a, a_ids), (b, b_ids) in itertools.combinations_with_replacement(
        zip(reference_shingle_sets(texts, width), id_sets), 2
    ):
        assert len(a & b) == len(a_ids & b_ids)


def test_signature_uses_circulant_permutation_and_estimates_jaccard_similarity():
    hasher = MinHasher(240, seed=0)
    shingles = np.random.default_rng(0).integers(0, 2**63, 1_200).astype(np.uint64)
    indices = hasher.first[shingles % len(hasher.first)]
    assert hasher.signature(shingles).tolist() == [
        np.roll(hasher.second, -k)[indices].min() for k in range(240)
    ]
    similarity = np.mean(
        hasher.signature(shingles[:1_000]) == hasher.signature(shingles[200:])
    )
    assert similarity == pytest.approx(800 / 1_200, abs=0.1)


def test_finds_connected_components_of_chain_and_star_across_tasks(spark):
    edges = [*itertools.pairwise(range(60)), *((100, leaf) for leaf in range(101, 160))]
    with Workspace(spark) as workspace:
        roots = dict(
            collect_sorted_tuples(
                components(
                    spark.createDataFrame(edges, "node long, other long"),
                    workspace,
                    links_per_task=30,
                )
            )
        )
    assert len(roots) == 120
    assert {(node < 100, root) for node, root in roots.items()} == {
        (True, roots[0]),
        (False, roots[100]),
    }
    assert roots[0] != roots[100]


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    ids = [None, 0, 1, 2, 3, 5, 5, 6, 6, 7, 8, 9]
    assert collect_sorted_tuples(
        CirculantMinHash().groups(docs), "doc_id", "component_id", "kept"
    ) == [(n, n, True) for n in ids]
    deduplicated_df = CirculantMinHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (n,) for n in ids[:5] + ids[6:]
    ]


def test_empty_input_returns_no_groups(spark):
    assert CirculantMinHash().groups(make_empty_documents(spark)).count() == 0
