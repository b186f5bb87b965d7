"""Test quality metrics and the binomial bound against exact references, and the held-out false rejection guarantee."""

from __future__ import annotations

import random
import re
from collections import Counter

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
from tickspark.llm import quality

LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\t", "b\n", "\n", " \r\n", "😀#", "<é>\x0b", " "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 9)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    texts += [row[1] for row in EDGE_CASE_ROWS] + [
        "x " * 8,
        "x " * 9,
        f"{prose(1, 8)} {prose(2, 40)} {prose(1, 8)}",
    ]
    actual = collect_sorted_tuples(
        quality.with_counts(documents(spark, texts)),
        "doc_id",
        *quality.COUNTS[:5],
        "base_failed",
    )
    assert actual == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_allowed_failures_match_exact_binomial_bound(spark):
    def compute_exact_bound(n: int) -> int:
        tail, mass, total = 0, 19**n, 20**n
        for k in range(n + 1):
            tail = tail + mass
            mass = mass * (n - k) // (19 * (k + 1))
            if 100 * tail > total:
                return k - 1
        return -1

    trials = [0, 1, 89, 90, 130, 1_000, 20_000]
    df = spark.createDataFrame([(n,) for n in trials], "n long")
    assert collect_sorted_tuples(
        df.select("n", quality.allowed_failures(F.col("n"), 0.05, 0.01))
    ) == [(n, compute_exact_bound(n)) for n in trials]


def test_per_stratum_thresholds_retain_good_documents(spark):
    """Good code has more symbols than bad prose, so no global threshold works. The rare stratum is too small to calibrate."""
    symbol_counts = {
        ("prose", 1): 0,
        ("prose", 0): 8,
        ("code", 1): 15,
        ("code", 0): 90,
        ("rare", 1): 0,
        ("rare", 0): 90,
    }
    doc_specs = [
        spec for spec in symbol_counts for _ in range(6 if spec[0] == "rare" else 240)
    ]
    texts = [
        prose(doc_id, 60) + " x" + "#" * (symbol_counts[spec] + doc_id % 3)
        for doc_id, spec in enumerate(doc_specs)
    ]
    docs = documents(spark, texts, lang=[lang for lang, _ in doc_specs])
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, (_, label) in enumerate(doc_specs) if doc_id % 2],
        LABEL_SCHEMA,
    )
    decisions = collect_sorted_tuples(
        quality.score_quality(docs, labels), "doc_id", "kept"
    )
    assert decisions == [
        (doc_id, bool(label) or lang == "rare")
        for doc_id, (lang, label) in enumerate(doc_specs)
    ]
    assert collect_sorted_tuples(quality.keep_good(docs, labels), "doc_id") == [
        (doc_id,) for doc_id, is_kept in decisions if is_kept
    ]


def test_pooling_small_strata_is_opt_in(spark):
    """The threshold pooled across thirty small language strata rejects every document in a symbol-heavy language."""
    doc_specs = (
        [(f"small {n % 30}", 0, 1) for n in range(600)]
        + [("small 0", 9, 0)] * 60
        + [("symbolic", 12, 1)] * 3
    )
    texts = [
        prose(doc_id, 60) + " x" + "#" * n_symbols
        for doc_id, (_, n_symbols, _) in enumerate(doc_specs)
    ]
    docs = documents(spark, texts, lang=[lang for lang, *_ in doc_specs])
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, (*_, label) in enumerate(doc_specs)], LABEL_SCHEMA
    )
    assert quality.score_quality(docs, labels).filter("NOT kept").isEmpty()
    pooled = quality.score_quality(docs, labels, pool_small_strata=True)
    assert collect_sorted_tuples(pooled.filter("NOT kept"), "doc_id") == [
        (doc_id,) for doc_id in range(600, 663)
    ]


def test_false_rejection_bound_holds_with_overlapping_classes(spark):
    rng = random.Random(2)
    is_good = [doc_id % 3 == 0 for doc_id in range(3_000)]
    texts = [
        prose(n, 40) + " x" + "#" * int(rng.lognormvariate(2 if label else 2.5, 0.5))
        for n, label in enumerate(is_good)
    ]
    labels = spark.createDataFrame(
        [(n, int(label)) for n, label in enumerate(is_good) if n % 2], LABEL_SCHEMA
    )
    is_kept = dict(
        collect_sorted_tuples(
            quality.score_quality(documents(spark, texts), labels), "doc_id", "kept"
        )
    )
    rejections_by_label = Counter(
        is_good[n] for n in range(0, 3_000, 2) if not is_kept[n]
    )
    assert rejections_by_label[True] <= 0.05 * 500
    assert rejections_by_label[False] >= 30


def test_edge_case_rows_and_labels_fall_back_to_base_rules(spark):
    labels = spark.createDataFrame(
        [(None, 1), (5, None), (6, 1), (6, 0), (7, 1), (7, 1)], LABEL_SCHEMA
    )
    expected = in_order(
        (doc_id, not reference_quality_metrics(text)[-1])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert (
        collect_sorted_tuples(
            quality.score_quality(make_edge_case_documents(spark), labels),
            "doc_id",
            "kept",
        )
        == expected
    )
    filtered = quality.keep_good(make_edge_case_documents(spark), labels)
    assert collect_sorted_tuples(filtered, "doc_id", "kept") == [
        (doc_id, "other") for doc_id, is_kept in expected if is_kept
    ]
    assert (
        quality.score_quality(make_empty_documents(spark), labels.limit(0)).count() == 0
    )
