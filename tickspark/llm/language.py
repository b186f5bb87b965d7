"""Language identification using error-correcting output codes (Dietterich and Bakiri 1995).

Each language has a codeword, and each bit is predicted by a binary classifier on the byte n-grams of the full
text. Decoding is loss-weighted (Escalera, Pujol and Radeva 2010): the distance to a codeword is the sum of the
per-bit losses, each weighted by its classifier's accuracy on that language. This tolerates a few bit errors.

A text that is null or has no letters is labelled ``und`` with score 0 and flagged ambiguous, as is every text if
the training set was empty. Training excludes such texts and unlabelled rows, and deduplicates identical texts.
Ties go to the language that sorts first. Other columns are ignored, and empty input produces empty output. Long
texts are processed in chunks without truncation, using about ten bytes of memory per input byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.batches import (
    ascii_lower,
    flatten_binary_array,
    to_list_array,
    to_matrix,
    split_batches_by_size,
)
from tickspark.llm.columns import text_bytes
from tickspark.llm.linear import LogisticModel, bounded_sample

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_MAX_BATCH_BYTES = 2**17
# Digits, punctuation and whitespace carry little language signal, so normalize them all to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or bytes([byte]).isalpha() else 0x20 for byte in range(256)],
    np.uint32,
)


def build_codewords(n_languages: int, min_order: int = 32) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language. Any two rows differ in at least half of their bits.

    Rows come from the smallest Hadamard matrix of order at least ``min_order`` that has enough rows, with constant and
    duplicate columns removed. Row indices with the lowest popcount are used first, as they preserve the most columns.
    """
    indices = np.arange(2 ** (max(n_languages, min_order) - 1).bit_length())
    row_indices = np.argsort(np.bitwise_count(indices), kind="stable")[
        :n_languages, None
    ]
    code_bits = np.unique(
        np.bitwise_count(row_indices & indices).astype(int) & 1, axis=1
    )
    return 1 - 2 * code_bits[:, code_bits.any(axis=0)]


def compute_ngram_profiles(texts: pa.Array, feature_bits: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its hashed 1- to 3-byte n-grams."""
    data, offsets = flatten_binary_array(texts)
    data = np.insert(ascii_lower(data), np.repeat(offsets, 2)[1:-1], 0x20)
    counts = np.zeros(len(texts) << feature_bits, np.int64)
    row_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 2)
    for start in range(0, len(data), _MAX_BATCH_BYTES):
        chunk = slice(start, start + _MAX_BATCH_BYTES + _MAX_NGRAM_LENGTH - 1)
        symbols = _BYTE_NORMALIZATION_TABLE.take(data[chunk])
        chunk_row_ids = row_ids[chunk]
        ngrams, blank_ngram = np.zeros_like(symbols), 0
        for shift in range(_MAX_NGRAM_LENGTH):
            ngrams = ngrams[: len(symbols) - shift] << 8 | symbols[shift:]
            blank_ngram = blank_ngram << 8 | 0x20
            is_valid = (
                (ngrams != blank_ngram)
                & (chunk_row_ids[: len(ngrams)] == chunk_row_ids[shift:])
            )[:_MAX_BATCH_BYTES]
            feature_indices = (
                ngrams * np.uint32(0x9E3779B1) >> 32 - feature_bits
            ).astype(np.int32)
            flat_indices = feature_indices + (
                chunk_row_ids[: len(ngrams)] << feature_bits
            )
            counts += np.bincount(
                flat_indices[:_MAX_BATCH_BYTES][is_valid], minlength=len(counts)
            )
    counts = counts.reshape(len(texts), -1).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the sorted languages, their codewords, the bit classifiers and the decoding weights."""

    languages: tuple[str, ...]
    code: np.ndarray
    bits: LogisticModel
    trust: np.ndarray
    feature_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_rows: int = 3000,
        feature_bits: int = 12,
        steps: int = 150,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``. Only about ``sample_rows`` n-gram profiles are collected to the driver."""
        labelled_df = docs.select("text", F.col("lang").cast("string")).filter(
            F.col("lang").isNotNull() & _has_letter()
        )
        data_col = text_bytes(F.col("text")).alias("data")
        sample_df = bounded_sample(labelled_df, "lang", sample_rows).select(
            "lang", "draw", data_col
        )
        profiles_df = sample_df.mapInArrow(
            partial(_add_profiles, feature_bits=feature_bits),
            "lang string, draw double, profile array<float>",
        )
        table = profiles_df.toArrow().sort_by(
            [("lang", "ascending"), ("draw", "ascending")]
        )
        languages, labels = np.unique(
            np.array(table["lang"].to_pylist(), object), return_inverse=True
        )
        codewords = build_codewords(len(languages))
        if len(languages) < 2:
            empty_model = LogisticModel(np.zeros((2**feature_bits, 0)), np.zeros(0))
            return cls(
                tuple(languages), codewords, empty_model, codewords, feature_bits
            )
        features = to_matrix(table["profile"].combine_chunks())
        bit_classifiers = LogisticModel.fit(
            features, codewords[labels] > 0, penalty=1e-5, steps=steps
        )
        is_correct = bit_classifiers.margins(features) * codewords[labels] > 0
        accuracy = (
            np.array(
                [
                    is_correct[labels == label].mean(axis=0)
                    for label in range(len(languages))
                ]
            )
            + 1e-6
        )
        return cls(
            tuple(languages),
            codewords,
            bit_classifiers,
            accuracy / accuracy.sum(axis=1, keepdims=True),
            feature_bits,
        )

    def predict(self, docs: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Return doc_id, lang_pred, a ``score`` in [0, 1] and an ``ambiguous`` flag for each row.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``.
        """
        texts = docs.select(
            "doc_id",
            _has_letter().alias("readable"),
            text_bytes(F.col("text")).alias("data"),
        )
        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, lead double"
        predictions = texts.mapInArrow(self._predict, schema)
        return predictions.select(
            "doc_id",
            "lang_pred",
            "score",
            (F.col("lead") < min_score_gap).alias("ambiguous"),
        )

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Convert bit margins to language probabilities via a softmax over the negated, weighted logistic losses."""
        distances = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        distances += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        exp_scores = np.exp(
            (distances.min(axis=1, keepdims=True) - distances) * self.code.shape[1] / 2
        )
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def _predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_names = pa.array([UNDETERMINED, *self.languages])
        for batch in _split_profile_batches(batches, self.feature_bits):
            probs = np.zeros((batch.num_rows, len(self.languages) + 2))
            if self.languages:
                probs[:, 1:-1] = self.shares(
                    self.bits.margins(
                        compute_ngram_profiles(batch["data"], self.feature_bits)
                    )
                )
                probs *= batch["readable"].to_numpy(zero_copy_only=False)[:, None]
            second_score, top_score = np.sort(probs, axis=1)[:, -2:].T
            columns = {
                "lang_pred": class_names.take(probs.argmax(axis=1)),
                "score": top_score,
                "lead": top_score - second_score,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _split_profile_batches(
    batches: Iterator[pa.RecordBatch], feature_bits: int
) -> Iterator[pa.RecordBatch]:
    return split_batches_by_size(
        batches, "data", _MAX_BATCH_BYTES, row_bytes=2**feature_bits // 4
    )


def _add_profiles(
    batches: Iterator[pa.RecordBatch], feature_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_profile_batches(batches, feature_bits):
        profiles = to_list_array(compute_ngram_profiles(batch["data"], feature_bits))
        yield batch.select(["lang", "draw"]).append_column("profile", profiles)
