"""Test n-best segmentation against exhaustive enumeration, and check lossless encode/decode round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    collect_sorted_tuples,
)
from tickspark.llm.lattice import BackwardSearch, Lattice, Trie, Vocabulary
from tickspark.llm.pieces import (
    DEFAULT_MODEL,
    decode,
    encode,
    load_vocabulary,
    explode_segmentations,
)

# Synthetic vocabulary with tied scores, a piece spanning a space, and one whose first character is out of vocabulary.
PIECES = {
    " ": -2,
    "a": -3,
    "b": -3,
    " a": -4,
    "ab": -6,
    "ba": -4.5,
    "aa": -5,
    "aba": -7.25,
    "b a": -6,
    "é": -4,
    "üa": -5,
}
FALLBACK_SCORE = -20
SMALL_VOCABULARY = Vocabulary(
    spellings=[
        *(bytes([byte]) for byte in range(256)),
        *(piece.encode() for piece in PIECES),
    ],
    scores=[FALLBACK_SCORE] * 256 + list(PIECES.values()),
    ordinary=range(256, 256 + len(PIECES)),
    byte_ids=range(256),
)


def enumerate_segmentations(text: str) -> dict[tuple, float]:
    if not text:
        return {(): 0}
    prefixes = [
        ((256 + n,), score, len(piece))
        for n, (piece, score) in enumerate(PIECES.items())
        if text.startswith(piece)
    ]
    if text[0] not in PIECES:
        prefixes.append(
            (tuple(text[0].encode()), FALLBACK_SCORE * len(text[0].encode()), 1)
        )
    return {
        ids + suffix_ids: score + suffix_score
        for ids, score, n in prefixes
        for suffix_ids, suffix_score in enumerate_segmentations(text[n:]).items()
    }


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_segmentations_match_exhaustive_enumeration(spark, n_best):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("ab éü😀", [8, 5, 3, 1, 1, 1], k=rng.randint(0, 16)))
        for _ in range(200)
    ]
    actual = collect_sorted_tuples(
        explode_segmentations(encode(documents(spark, texts), SMALL_VOCABULARY, n_best))
    )
    for index, text in enumerate(texts):
        expected_scores = enumerate_segmentations(text and f" {text}")
        paths = [
            (tuple(ids), score) for doc_id, _, score, ids in actual if doc_id == index
        ]
        assert [score for _, score in paths] == sorted(
            expected_scores.values(), reverse=True
        )[:n_best]
        assert len(dict(paths)) == len(paths) and all(
            expected_scores[ids] == score for ids, score in paths
        )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_all_segmentations_of_edge_case_texts_round_trip(spark, vocabulary):
    encoded_df = encode(make_edge_case_documents(spark), vocabulary)
    assert collect_sorted_tuples(encoded_df, "doc_id", "restored") == in_order(
        (row[0], None if row[1] is None else True) for row in EDGE_CASE_ROWS
    )
    assert collect_sorted_tuples(decode(encoded_df, vocabulary)) == in_order(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert set(
        collect_sorted_tuples(decode(explode_segmentations(encoded_df), vocabulary))
    ) == {row[:2] for row in EDGE_CASE_ROWS[1:]}
    assert encode(make_empty_documents(spark), vocabulary).count() == 0


def test_ids_decode_with_sentencepiece_and_token_counts_are_comparable(
    spark, vocabulary
):
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    texts = [
        "The quick brown fox jumps over the lazy dog.\n\n  Indented: 42 €",
        prose("plain", 500),
    ]
    for (_, ids), text in zip(
        collect_sorted_tuples(
            encode(documents(spark, texts), vocabulary), "doc_id", "ids"
        ),
        texts,
    ):
        assert model.decode(ids) == text
        assert len(ids) <= 1.05 * len(model.encode(text))


def test_search_memory_is_bounded_on_long_repeated_character_run(vocabulary):
    size = 20_000
    lattice = Lattice(Trie(vocabulary), pa.array([b"-" * size]))
    tracemalloc.start()
    paths = list(BackwardSearch(lattice).paths(0, 0, 4))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100 * size
    assert len({tuple(ids) for _, [ids] in paths}) == 4
    assert all(
        b"".join(vocabulary.spellings[piece_id] for piece_id in ids) == b"-" * size
        for _, [ids] in paths
    )


def test_load_vocabulary_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_vocabulary()


def test_decode_skips_null_and_out_of_range_ids(spark):
    encoded_df = spark.createDataFrame(
        [(0, [256, 257, None, -1, 10**6, 258]), (1, [0xC3]), (2, [])],
        "doc_id long, ids array<int>",
    )
    assert collect_sorted_tuples(decode(encoded_df, SMALL_VOCABULARY)) == [
        (0, "ab"),
        (1, "�"),
        (2, ""),
    ]
