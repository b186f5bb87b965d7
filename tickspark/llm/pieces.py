"""SentencePiece n-best encoding of whole texts, and decoding.

A text's lattice splits into short independent units, so the forward pass runs once per distinct unit in a batch.
The n best segmentations can differ from the best path only in the n - 1 units with the smallest score gap between
their top two paths, so the backward A* search covers only those units. The result is exact for any text length.

Texts are not normalized, so encoding is lossless with byte fallback. A null text yields null and an empty text yields
no pieces. Rows are processed independently, so null ids and duplicate rows need no special handling. Extra columns
are ignored, and empty input yields empty output. Ties for the best segmentation go to the one with the shorter piece
at the last position where they differ; tied alternatives are returned in search order.
Memory use is about 25 times the text's byte size. A long run with no split point needs about 150 times, and is slow.
"""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    slices,
    split_batches_by_size,
)
from tickspark.llm.columns import text_bytes
from tickspark.llm.lattice import BackwardSearch, Lattice, Trie, Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_FALLBACK_PENALTY = 10.0
_MAX_LATTICE_BYTES = 2**17
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct(
        [
            ("score", pa.float64()),
            ("start", pa.int32()),
            ("stop", pa.int32()),
            ("ids", pa.list_(pa.int32())),
        ]
    )
)


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model on the driver only. Defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    Unigram scores are already log-probabilities. A BPE model stores integer merge ranks instead, which are converted
    to log-probabilities using Zipf's law; its best path is a valid encoding, but may differ from the result of
    greedy merging. Without byte fallback, each byte of an out-of-vocabulary character maps to the unknown piece.
    """
    from sentencepiece import SentencePieceProcessor

    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model's path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}."
        )
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece for piece in ids if not any(check(piece) for check in special_checks)
    ]
    scores = {piece: model.get_score(piece) for piece in normal_ids}
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(
                sorted(scores, key=scores.get, reverse=True), 1
            )
        }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    piece_bytes = {
        piece: model.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
        for piece in normal_ids
    }
    piece_bytes |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)} | {
        model.unk_id(): "�".encode()
    }
    fallback_score = min(scores.values()) - _FALLBACK_PENALTY
    return Vocabulary(
        spellings=[piece_bytes.get(piece, b"") for piece in ids],
        scores=[scores.get(piece, fallback_score) for piece in ids],
        ordinary=normal_ids,
        byte_ids=byte_ids,
        leading_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Encode each text, returning doc_id, the best ``ids``, their ``score``, ``alternatives`` and ``restored``.

    There are up to ``n_best`` - 1 alternatives, best first. Each stores its score and the ``ids`` that replace the best
    path from ``start`` to ``stop``; :func:`explode_segmentations` expands them into full sequences.
    ``restored`` is true if the ids decode back to the original text.
    """
    prefix = F.when(
        F.col("text") != "", F.lit(b" " * vocabulary.leading_space)
    ).otherwise(F.lit(b""))
    texts = docs.select(
        "doc_id",
        F.col("text").isNull().alias("missing"),
        F.concat(prefix, text_bytes(F.col("text"))).alias("data"),
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, missing boolean, ids array<int>, score double,"
        " alternatives array<struct<score double, start int, stop int, ids array<int>>>, restored boolean"
    )
    encoded = texts.mapInArrow(
        partial(_encode_batches, vocabulary=vocabulary, n_best=n_best), schema
    )
    return encoded.select(
        "doc_id",
        *(
            F.when(~F.col("missing"), F.col(name)).alias(name)
            for name in encoded.columns[2:]
        ),
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode the output of :func:`encode` to one row per segmentation: doc_id, zero-based rank, score and full ids."""

    def expand_alternative(alt: Column) -> Column:
        prefix = F.slice("ids", 1, alt["start"])
        suffix = F.slice("ids", alt["stop"] + 1, F.size("ids"))
        return F.struct(
            alt["score"].alias("score"),
            F.concat(prefix, alt["ids"], suffix).alias("ids"),
        )

    ranked = F.array_prepend(
        F.transform("alternatives", expand_alternative), F.struct("score", "ids")
    )
    return encoded.select("doc_id", F.posexplode(ranked).alias("rank", "path")).select(
        "doc_id", "rank", "path.*"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, returning doc_id and ``text``.

    Control, null and out-of-range ids are skipped, invalid UTF-8 becomes U+FFFD, and a null array yields null.
    """
    inputs = encoded.select(
        "doc_id",
        F.col("ids").isNull().alias("missing"),
        F.coalesce("ids", F.array()).alias("ids"),
    )
    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, missing boolean, data binary"
    text = F.make_valid_utf8(F.col("data").cast("string"))
    text = F.regexp_replace(text, "^ ", "") if vocabulary.leading_space else text
    decoded = inputs.mapInArrow(partial(_decode_batches, vocabulary=vocabulary), schema)
    return decoded.select("doc_id", F.when(~F.col("missing"), text).alias("text"))


def _ids_to_bytes(
    piece_bytes: pa.Array, ids: np.ndarray, row_offsets: np.ndarray
) -> pa.Array:
    data, byte_offsets = flatten_binary_array(piece_bytes.take(ids))
    return to_binary_array(data, byte_offsets[row_offsets]).cast(pa.binary())


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    piece_bytes = pa.array([*vocabulary.spellings, b""], pa.large_binary())
    empty_id = len(vocabulary.spellings)
    for batch in batches:
        ids = pc.fill_null(batch["ids"].flatten(), empty_id).to_numpy()
        row_offsets = np.append(
            0, np.cumsum(pc.list_value_length(batch["ids"]).to_numpy())
        )
        data = _ids_to_bytes(
            piece_bytes,
            np.where((ids < 0) | (ids > empty_id), empty_id, ids),
            row_offsets,
        )
        yield batch.select(["doc_id", "missing"]).append_column("data", data)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, n_best: int
) -> Iterator[pa.RecordBatch]:
    trie = Trie(vocabulary)
    piece_bytes = pa.array(vocabulary.spellings, pa.large_binary())
    for batch in split_batches_by_size(batches, "data", 2**22, row_bytes=256 * n_best):
        data, offsets = flatten_binary_array(batch["data"])
        unit_offsets = trie.unit_offsets(data, offsets)
        units, bounds = to_binary_array(
            data, unit_offsets
        ).dictionary_encode(), np.searchsorted(unit_offsets, offsets)
        paths, scores, gaps = _find_best_paths(trie, units.dictionary)
        unit_codes = units.indices.to_numpy()
        unit_paths = paths.take(unit_codes)
        ids, id_offsets = unit_paths.flatten().to_numpy(), unit_paths.offsets.to_numpy()
        doc_scores = np.diff(np.append(0, np.cumsum(scores[unit_codes]))[bounds])
        candidates = [
            start + _smallest_gap_indices(gaps[unit_codes[start:stop]], n_best - 1)
            for start, stop in itertools.pairwise(bounds)
        ]
        search = BackwardSearch(
            Lattice(trie, units.dictionary.take(unit_codes[np.concatenate(candidates)]))
        )
        first_units = itertools.accumulate(map(len, candidates), initial=0)
        alternatives = [
            _find_alternatives(
                search,
                first_unit,
                id_offsets[idx] - base,
                id_offsets[idx + 1] - base,
                ids[base:],
                score,
                n_best,
            )
            for first_unit, idx, base, score in zip(
                first_units, candidates, id_offsets[bounds], doc_scores.tolist()
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "missing": batch["missing"],
                "ids": pa.ListArray.from_arrays(id_offsets[bounds], ids),
                "score": doc_scores,
                "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
                "restored": pc.equal(
                    _ids_to_bytes(piece_bytes, ids, id_offsets[bounds]),
                    batch["data"].cast(pa.binary()),
                ),
            }
        )


def _find_best_paths(
    trie: Trie, units: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each unit's best path, its score, and the score gap to the second-best path."""
    paths = [pa.array([], pa.list_(pa.int32()))]
    scores = [[]]
    gaps = [[]]
    for start, stop in slices(pc.binary_length(units).to_numpy(), _MAX_LATTICE_BYTES):
        lattice = Lattice(trie, units[start:stop])
        paths.append(lattice.best_paths())
        scores.append(lattice.best[lattice.last])
        gaps.append(scores[-1] - lattice.second[lattice.last])
    return pa.concat_arrays(paths), np.concatenate(scores), np.concatenate(gaps)


def _smallest_gap_indices(gaps: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of up to ``count`` smallest finite gaps, in text order. Ties go to the lower index."""
    threshold = np.partition(gaps, count)[count] if count < len(gaps) else np.inf
    candidates = np.flatnonzero((gaps <= threshold) & (gaps < np.inf))
    return np.sort(candidates[np.argsort(gaps[candidates], kind="stable")[:count]])


def _find_alternatives(
    search: BackwardSearch,
    first_unit: int,
    starts: np.ndarray,
    stops: np.ndarray,
    ids: np.ndarray,
    best_score: float,
    n_best: int,
) -> list[dict]:
    """Return the next-best segmentations of one text.

    Its candidate units begin at ``first_unit`` in ``search``; ``starts`` and ``stops`` are their offsets in ``ids``.
    """
    alternatives = []
    best_paths = [ids[start:stop].tolist() for start, stop in zip(starts, stops)]
    for score_gap, path in (
        search.paths(first_unit, first_unit + len(best_paths) - 1, n_best)
        if best_paths
        else ()
    ):
        if changed := [
            unit for unit in range(len(best_paths)) if path[unit] != best_paths[unit]
        ]:
            replacement = list(path[changed[0]])
            for prev_unit, unit in itertools.pairwise(changed):
                replacement += (
                    ids[stops[prev_unit] : starts[unit]].tolist() + path[unit]
                )
            start, stop = int(starts[changed[0]]), int(stops[changed[-1]])
            alternatives.append(
                {
                    "score": best_score - score_gap,
                    "start": start,
                    "stop": stop,
                    "ids": replacement,
                }
            )
            if len(alternatives) == n_best - 1:
                break
    return alternatives
