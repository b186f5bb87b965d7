"""Multi-label toxicity classification with a chain of linear classifiers (Read et al. 2011).

Each category has a logistic regression on the terms of the whole text and on the probabilities of the preceding
categories. Training uses out-of-fold probabilities, so each classifier learns how reliable its predecessors are on
unseen text rather than on their training data. Terms are words and their byte prefixes, which lets the model
generalize across inflections and compounds. A text is represented as a sparse vector over term hashes, each scaled by
the strength of its association with a category (Wang and Manning 2012). The vocabulary size is not capped.

A null or empty text has no words and gets each category's baseline probability for such texts. Texts are never
truncated, and memory use is proportional to the word count. Rows with a null id or label are excluded from training,
a document with conflicting labels counts as positive, and identical texts are deduplicated. Terms with equal counts
get equal scales, so no tie-breaking is needed. A category without positive examples gets no classifier: it is never
predicted and its probability is null. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.batches import (
    flatten_binary_array,
    to_list_array,
    to_matrix,
    mix64,
    split_batches_by_size,
    word_hashes,
    find_word_spans,
)
from tickspark.llm.columns import text_bytes
from tickspark.llm.linear import LogisticModel, SparseRows, bounded_sample, sigmoid
from tickspark.llm.scratch import Workspace

SAMPLE_ROWS = 12_000

_IS_WORD_BYTE = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)
_STEM_BYTES = (4, 6, 8)
_PENALTY = 2e-5
_PRIOR_TEXTS = 3
_CLUSTERING_STARTS = 10
_CLUSTERING_STEPS = 15


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Sample about ``sample_rows`` labelled documents, returning ``text`` and a binary label per category.

    Ids are sampled first, balanced between documents with and without a positive label and capped at twice
    ``sample_rows``. They are broadcast to avoid shuffling the text.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in categories))
        .dropna()
    )
    flagged = doc_labels.withColumn("_any", F.array_max(F.array(*categories)) > 0)
    sample = bounded_sample(flagged, "_any", sample_rows, by="doc_id")
    sampled_labels = (
        sample.orderBy("draw").limit(2 * sample_rows).select("doc_id", *categories)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


@dataclass(frozen=True)
class TermScales:
    """Sorted term hashes and their non-zero scales, normalized to a maximum of 1."""

    hashes: np.ndarray
    scales: np.ndarray

    def features(self, texts: pa.Array) -> SparseRows:
        """Vectorize texts, weighting each term by ``scale * sqrt(min(occurrences per 100 words, 1))``.

        Frequent terms get their full weight, while a single mention in a long text contributes little.
        """
        hashes, rows, n_words = _extract_terms(texts)
        matches = np.flatnonzero(
            np.isin(hashes & 0xFFFFF, self.hashes & 0xFFFFF, kind="table")
        )
        matches = matches[np.isin(hashes[matches], self.hashes)]
        flat_indices = rows[matches] * len(self.hashes) + np.searchsorted(
            self.hashes, hashes[matches]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, len(self.hashes))
        values = self.scales[columns] * np.sqrt(
            np.minimum(100 * counts / n_words[rows], 1)
        )
        return SparseRows(rows, columns, values, (len(texts), len(self.hashes)))


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain: ordered categories, term scales, and a model for each category with positive examples."""

    categories: tuple[str, ...]
    terms: TermScales
    links: Mapping[str, LogisticModel]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        categories: Sequence[str],
        n_kinds: int = 0,
        sample_rows: int = SAMPLE_ROWS,
        max_p_value: float = 0.01,
        folds: int = 4,
        steps: int = 300,
    ) -> ToxicityChain:
        """Fit the chain on a sample of about ``sample_rows`` rows with ``text`` and a binary label per category.

        The sample is balanced between texts with and without a positive label. Terms are counted in Spark, and only
        the sparse vectors are collected. If the labels have no subcategories, set ``n_kinds`` to cluster the positive
        texts by vocabulary. The clusters come first in the chain as ``kind_1`` (the largest), ``kind_2`` and so on.
        """
        names = (*(f"kind_{i + 1}" for i in range(n_kinds)), *categories)
        label_array = F.array(*((F.col(name) > 0).cast("int") for name in categories))
        examples = labelled.dropna(subset=list(categories)).select(
            "text", label_array.alias("marks")
        )
        sample = bounded_sample(
            examples.withColumn("any", F.array_max("marks")), "any", sample_rows
        )
        with Workspace(labelled.sparkSession) as workspace:
            sample = workspace.table(
                sample.select("any", "draw", "marks", _lower_bytes().alias("data"))
            )
            terms = _fit_term_scales(sample, max_p_value)
            schema = "any int, draw double, marks array<int>, columns array<int>, values array<float>"
            table = sample.mapInArrow(
                partial(_with_features, terms=terms), schema
            ).toArrow()
        if not table.num_rows:
            return cls(names, terms, {})
        table = table.sort_by([("any", "ascending"), ("draw", "ascending")])
        labels, columns, values = (
            table[name].combine_chunks() for name in ("marks", "columns", "values")
        )
        coo_arrays = (
            array.to_numpy()
            for array in (
                columns.value_parent_indices(),
                columns.flatten(),
                values.flatten(),
            )
        )
        features = SparseRows(*coo_arrays, (table.num_rows, len(terms.hashes)))
        targets = to_matrix(labels)
        clusters = np.full(len(targets), -1)
        is_positive = targets.any(axis=1)
        if n_kinds and is_positive.any():
            clusters[is_positive] = cluster_by_vocabulary(
                features[is_positive], n_kinds
            )
        targets = np.hstack([clusters[:, None] == np.arange(n_kinds), targets])
        has_examples = targets.any(axis=0)
        models = fit_chain(features, targets[:, has_examples], folds, steps)
        return cls(
            names, terms, dict(zip(itertools.compress(names, has_examples), models))
        )

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's doc_id with a boolean prediction and a probability ``p_<category>`` per category."""
        texts = docs.select("doc_id", _lower_bytes().alias("data"))
        scored = texts.mapInArrow(
            self._predict,
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, p array<double>",
        )
        model_probs = {name: F.col("p")[i] for i, name in enumerate(self.links)}
        probs = {
            name: model_probs.get(name, F.lit(None).cast("double"))
            for name in reversed(self.categories)
        }
        return scored.select(
            "doc_id",
            *(
                F.coalesce(prob >= threshold, F.lit(False)).alias(name)
                for name, prob in probs.items()
            ),
            *(prob.alias(f"p_{name}") for name, prob in probs.items()),
        )

    def _predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_batches(batches):
            features = self.terms.features(batch["data"])
            probs = np.zeros((batch.num_rows, len(self.links)))
            for i, model in enumerate(self.links.values()):
                probs[:, i] = sigmoid(model.margins(features)).ravel()
                features = features.with_column(probs[:, i])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "p": to_list_array(probs)}
            )


def fit_chain(
    features: SparseRows, targets: np.ndarray, folds: int, steps: int
) -> tuple[LogisticModel, ...]:
    """Fit one model per column of ``targets``, adding earlier columns' out-of-fold probabilities as features."""
    fold_ids = np.arange(len(features)) % folds
    models = []
    for target in targets.T[:, :, None]:
        models.append(LogisticModel.fit(features, target, _PENALTY, steps))
        if len(models) < targets.shape[1]:
            oof_probs = np.zeros((len(features), 1), np.float32)
            for holdout in (fold_ids == fold for fold in range(folds)):
                if holdout.any() and not holdout.all():
                    fold_model = LogisticModel.fit(
                        features[~holdout], target[~holdout], _PENALTY, steps
                    )
                    oof_probs[holdout] = sigmoid(fold_model.margins(features[holdout]))
            features = features.with_column(oof_probs)
    return tuple(models)


def cluster_by_vocabulary(features: SparseRows, n_clusters: int) -> np.ndarray:
    """Cluster rows with spherical k-means (Dhillon and Modha 2001), keeping the best of several seeded runs.

    Clusters are numbered in descending order of size. A row that shares no term with any cluster gets -1.
    """
    unit_vectors = features.unit_rows()
    rng = np.random.RandomState(0)

    def run_kmeans(clusters: np.ndarray) -> tuple[float, np.ndarray]:
        for _ in range(_CLUSTERING_STEPS):
            centroids = (clusters == np.arange(n_clusters)[:, None]) @ unit_vectors
            similarities = unit_vectors @ (
                centroids.T / np.maximum(np.linalg.norm(centroids, axis=1), 1e-12)
            )
            clusters = np.where(
                similarities.any(axis=1), similarities.argmax(axis=1), -1
            )
        return similarities.max(axis=1).sum(), clusters

    initial_clusters = (
        rng.permutation(len(unit_vectors)) % n_clusters
        for _ in range(_CLUSTERING_STARTS)
    )
    _, clusters = max(map(run_kmeans, initial_clusters), key=lambda result: result[0])
    by_size = np.argsort(
        -np.bincount(clusters[clusters >= 0], minlength=n_clusters), kind="stable"
    )
    return np.append(np.argsort(by_size), -1)[clusters]


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, the row index of each hash, and the word count of each text."""
    data, offsets = flatten_binary_array(texts)
    starts, stops = find_word_spans(data, offsets, _IS_WORD_BYTE)
    n_words = np.diff(np.searchsorted(starts, offsets))
    hashes = [word_hashes(data, starts, stops)]
    rows = [np.repeat(np.arange(len(texts)), n_words)]
    prefixes = sliding_window_view(np.pad(data, (0, 8)), 8)[starts].view("<u8").ravel()
    for length in _STEM_BYTES:
        long_enough = stops - starts >= length
        hashes.append(mix64(prefixes[long_enough] & np.uint64(256**length - 1)))
        rows.append(rows[0][long_enough])
    return np.concatenate(hashes).view(np.int64), np.concatenate(rows), n_words


def _lower_bytes() -> Column:
    return text_bytes(F.lower("text"))


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return split_batches_by_size(batches, "data", 2**20, row_bytes=512)


def _fit_term_scales(sample: DataFrame, max_p_value: float) -> TermScales:
    """Scale each term by the log of its maximum lift across categories, with additive smoothing of both rates.

    The scale is zero unless the Chernoff bound on the term's count of positive texts is below ``max_p_value``.
    """
    partial_counts = sample.mapInArrow(
        _term_presence, "term long, category int, texts long, marked long"
    )
    counts = partial_counts.groupBy("term", "category").agg(
        F.sum("texts").alias("texts"), F.sum("marked").alias("marked")
    )
    by_category = sample.select(
        F.posexplode("marks").alias("category", "mark")
    ).groupBy("category")
    base_rates = by_category.agg(F.avg("mark").alias("rate"))
    n_texts = F.col("texts")
    n_positive = F.col("marked")
    rate = F.col("rate")

    def kl_term(observed: Column, expected_rate: Column) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(F.try_divide(observed, n_texts * expected_rate)),
        ).otherwise(0.0)

    is_significant = kl_term(n_positive, rate) + kl_term(
        n_texts - n_positive, 1 - rate
    ) > -math.log(max_p_value)
    lift = (n_positive + _PRIOR_TEXTS) / (
        (n_texts - n_positive) * F.try_divide(rate, 1 - rate) + _PRIOR_TEXTS
    )
    selected = (
        counts.filter(n_positive > 1)
        .join(F.broadcast(base_rates), "category")
        .filter(is_significant & (lift > 1))
    )
    scale_table = (
        selected.groupBy("term")
        .agg(F.log(F.max(lift)).alias("scale"))
        .toArrow()
        .sort_by("term")
    )
    scales = scale_table["scale"].to_numpy()
    return TermScales(scale_table["term"].to_numpy(), scales / scales.max(initial=0))


def _term_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "data", 2**22):
        hashes, rows, _ = _extract_terms(batch["data"])
        terms, term_idx = np.unique(hashes, return_inverse=True)
        unique_pairs = np.unique(term_idx * batch.num_rows + rows)
        term_idx, row_idx = np.divmod(unique_pairs, batch.num_rows)
        n_texts = np.bincount(term_idx, minlength=len(terms))
        for category, labels in enumerate(to_matrix(batch["marks"]).T):
            n_positive = np.bincount(
                term_idx[labels[row_idx] > 0], minlength=len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "category": np.full(len(terms), category, np.int32),
                    "texts": n_texts,
                    "marked": n_positive,
                }
            )


def _with_features(
    batches: Iterator[pa.RecordBatch], terms: TermScales
) -> Iterator[pa.RecordBatch]:
    for batch in _text_batches(batches):
        features = terms.features(batch["data"])
        offsets = np.searchsorted(features.rows, np.arange(batch.num_rows + 1)).astype(
            np.int32
        )
        columns = pa.ListArray.from_arrays(offsets, features.columns.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, features.values.astype(np.float32))
        yield batch.drop_columns("data").append_column(
            "columns", columns
        ).append_column("values", values)
