"""Test the language and toxicity classifiers on held-out texts. All languages and slurs are synthetic."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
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
from tickspark.llm.language import LanguageModel, build_codewords
from tickspark.llm.linear import SparseRows, bounded_sample
from tickspark.llm.toxicity import ToxicityChain, fit_chain, sample_labelled_texts

LANGUAGES = {
    f"l{index}": tuple(
        "".join(random.Random(f"{index} {n}").choices("abdegiklmnorstuäж", k=2))
        for n in range(14)
    )
    for index in range(8)
}


def make_multilingual_documents(spark, seeds: range, n_languages: int = 8):
    langs = [list(LANGUAGES)[seed % n_languages] for seed in seeds]
    return (
        documents(
            spark,
            [prose(seed, 30, LANGUAGES[lang]) for seed, lang in zip(seeds, langs)],
            lang=langs,
        ),
        langs,
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_multilingual_documents(spark, range(320))[0])


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(n_languages):
    codewords = build_codewords(n_languages)
    assert (
        min((a != b).sum() for a, b in itertools.combinations(codewords, 2))
        >= codewords.shape[1] / 2
    )
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_predicts_language_of_held_out_texts(spark, model):
    docs, langs = make_multilingual_documents(spark, range(1_000, 1_200))
    assert collect_sorted_tuples(
        model.predict(docs), "doc_id", "lang_pred", "ambiguous"
    ) == [(n, lang, False) for n, lang in enumerate(langs)]


def test_decoding_corrects_single_bit_error_and_scores_ties_equally(model):
    margins = 4.0 * model.code
    margins[:, 2] *= -1
    assert model.shares(margins).argmax(axis=1).tolist() == list(range(8))
    first, second, *others = model.shares(2.0 * (model.code[:1] + model.code[1:2]))[0]
    assert first == pytest.approx(second) and max(others) < first / 10


def test_small_language_sets_use_exhaustive_code():
    assert [build_codewords(n).shape for n in (0, 1, 2, 4, 6, 7)] == [
        (0, 0),
        (1, 0),
        (2, 1),
        (4, 7),
        (6, 31),
        (7, 31),
    ]


def test_languages_and_scores_match_reference_decoder(spark, model):
    def reference_decode(text: str) -> tuple[str, float]:
        data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text} ".encode().lower())
        ngrams = [
            data[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(data) - n + 1)
            if data[i : i + n].strip()
        ]
        counts = Counter(
            int.from_bytes(ngram, "big") * 0x9E3779B1 % 2**32 >> 20 for ngram in ngrams
        )
        margins = sum(
            math.sqrt(n / len(ngrams)) * model.bits.weights[bucket]
            for bucket, n in counts.items()
        )
        losses = model.trust * np.log1p(
            np.exp(-model.code * (margins + model.bits.intercepts))
        )
        scores = np.exp(-losses.sum(axis=1) * len(margins) / 2)
        return model.languages[scores.argmax()], pytest.approx(
            scores.max() / scores.sum(), abs=1e-3
        )

    texts = [
        f"{prose(n, 3, LANGUAGES['l1']).title()}, 7 {prose(n, 3, LANGUAGES['l5'])}!"
        for n in range(40)
    ]
    actual = collect_sorted_tuples(
        model.predict(documents(spark, texts)), "doc_id", "lang_pred", "score"
    )
    assert actual == [(n, *reference_decode(text)) for n, text in enumerate(texts)]


def test_language_prediction_uses_full_text_not_prefix(spark, model):
    text = prose(1, 2_000, LANGUAGES["l1"]) + " " + prose(2, 40_000, LANGUAGES["l2"])
    assert collect_sorted_tuples(
        model.predict(documents(spark, [text])), "lang_pred"
    ) == [("l2",)]


def test_predicts_und_for_texts_without_letters_and_untrained_models(spark, model):
    actual = collect_sorted_tuples(
        model.predict(make_edge_case_documents(spark)), "doc_id", "lang_pred", "score"
    )
    assert [row for row in actual if row[1] == "und"] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in actual
    )
    docs = documents(spark, ["text", "12 34"])
    assert (
        collect_sorted_tuples(
            LanguageModel.fit(make_empty_documents(spark)).predict(docs), "lang_pred"
        )
        == [("und",)] * 2
    )
    assert collect_sorted_tuples(
        LanguageModel.fit(docs).predict(docs), "lang_pred", "score"
    ) == [("en", 1), ("und", 0)]
    assert LanguageModel.fit(make_edge_case_documents(spark)).languages == ("de", "en")
    assert model.predict(make_empty_documents(spark)).count() == 0


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    texts = (
        [f"text {n}" for n in range(3_000)]
        + ["copy"] * 1_500
        + [f"rare {n}" for n in range(20)]
    )
    docs = documents(spark, texts, lang=["common"] * 4_500 + ["rare"] * 20)
    assert collect_sorted_tuples(
        bounded_sample(docs, "lang", 400).groupBy("lang").count()
    ) == [("common", pytest.approx(200, abs=45)), ("rare", 20)]


def make_forum_posts(spark, seeds: range):
    """Return posts and their labels. Every fifth post is rude and every seventh menacing; either counts as toxic."""
    flags = [(seed % 5 == 0, seed % 7 == 0) for seed in seeds]
    texts = [
        prose(seed, 60) + f" Gronk{seed % 3}!" * rude + f" smite{seed % 2}" * menacing
        for seed, (rude, menacing) in zip(seeds, flags)
    ]
    labels = [
        (n, rude, menacing, rude or menacing)
        for n, (rude, menacing) in enumerate(flags)
    ]
    return documents(spark, texts), labels


CATEGORIES = ["rude", "menacing", "toxic"]
LABEL_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = make_forum_posts(spark, range(700))
    labels_df = spark.createDataFrame(
        [tuple(map(int, row)) for row in labels], LABEL_SCHEMA
    )
    return ToxicityChain.fit(
        sample_labelled_texts(docs, labels_df, CATEGORIES), CATEGORIES
    )


def test_predicts_categories_of_held_out_posts(spark, chain):
    docs, expected = make_forum_posts(spark, range(1_000, 1_300))
    assert collect_sorted_tuples(chain.predict(docs), "doc_id", *CATEGORIES) == expected
    assert (chain.links["toxic"].weights[-2:] > 0).all()


def test_overfit_classifier_does_not_leak_labels_downstream():
    labels = np.random.default_rng(5).integers(0, 2, (120, 1))
    one_hot_features = SparseRows(
        np.arange(120), np.arange(120), np.ones(120), (120, 120)
    )
    first, second = fit_chain(
        one_hot_features, np.hstack([labels, labels]), folds=4, steps=300
    )
    assert ((first.margins(np.eye(120)) > 0) == labels).all()
    assert second.weights[-1, 0] <= 0


def test_labels_are_sampled_before_joining_texts(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labelled_df = sample_labelled_texts(
        docs, docs.selectExpr("doc_id", "int(doc_id % 50 = 0) AS toxic"), ["toxic"], 400
    )
    assert collect_sorted_tuples(labelled_df.groupBy("toxic").count()) == [
        (0, pytest.approx(200, abs=50)),
        (1, 100),
    ]
    assert (
        "SortMergeJoin"
        not in labelled_df._jdf.queryExecution().executedPlan().toString()
    )


def test_chain_probabilities_match_reference_implementation(spark, chain):
    def reference_probabilities(text: str) -> list[float]:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
        counts = np.bincount(
            chain.terms.features(pa.array(words)).columns,
            minlength=len(chain.terms.scales),
        )
        features = [
            scale * math.sqrt(min(100 * n / len(words), 1))
            for scale, n in zip(chain.terms.scales, counts)
        ]
        for classifier in chain.links.values():
            features.append(
                1
                / (
                    1
                    + math.exp(
                        -np.dot(features, classifier.weights[:, 0])
                        - classifier.intercepts[0]
                    )
                )
            )
        return features[-len(CATEGORIES) :]

    texts = [
        prose(n, 20 * n + 1) + " Gronk1" * (n % 3) + " smite0," * (n % 4)
        for n in range(24)
    ]
    actual = collect_sorted_tuples(
        chain.predict(documents(spark, texts)),
        "doc_id",
        *(f"p_{name}" for name in CATEGORIES),
    )
    assert actual == [
        pytest.approx((n, *reference_probabilities(text)), abs=1e-6)
        for n, text in enumerate(texts)
    ]


def test_detects_every_slur_in_large_vocabulary(spark):
    slurs = [
        f"q{first}{second}"
        for first, second in itertools.product("abcdefghijklmnopqrstuvw", repeat=2)
    ]
    rows = [
        (prose(n, 20) + f" {slurs[n // 2 % len(slurs)]}" * (n % 2), n % 2)
        for n in range(16 * len(slurs))
    ]
    chain = ToxicityChain.fit(
        spark.createDataFrame(rows, "text string, toxic int"), ["toxic"]
    )
    texts = [f"{prose(slur, 20)} {slur}" for slur in slurs] + [
        prose(f"clean {n}", 20) for n in range(200)
    ]
    actual = collect_sorted_tuples(
        chain.predict(documents(spark, texts)), "doc_id", "toxic"
    )
    assert actual == [(n, n < len(slurs)) for n in range(len(texts))]


def test_discovers_toxicity_subtypes_and_predicts_them_on_held_out_texts(spark):
    def make_posts(seeds: range) -> list[tuple[str, int]]:
        subtypes = [(1, 1, 1, 2, 2, 3, 0, 0, 0, 0, 0, 0)[seed % 12] for seed in seeds]
        slur_ids = [random.Random(seed).sample(range(6), 3) for seed in seeds]
        slurs = [
            " ".join(f"q{subtype}{n}" for n in ids)
            for ids, subtype in zip(slur_ids, subtypes)
        ]
        return [
            (f"{prose(seed, 40)} {suffix * (subtype > 0)}", subtype)
            for seed, suffix, subtype in zip(seeds, slurs, subtypes)
        ]

    chain = ToxicityChain.fit(
        spark.createDataFrame(make_posts(range(600)), "text string, toxic int"),
        ["toxic"],
        n_kinds=3,
    )
    texts, subtypes = zip(*make_posts(range(1_000, 1_120)))
    assert collect_sorted_tuples(
        chain.predict(documents(spark, texts)),
        "doc_id",
        "kind_1",
        "kind_2",
        "kind_3",
        "toxic",
    ) == [
        (n, subtype == 1, subtype == 2, subtype == 3, subtype > 0)
        for n, subtype in enumerate(subtypes)
    ]


def test_skips_classifier_for_category_without_positive_examples(spark):
    docs, labels = make_forum_posts(spark, range(200))
    labels_df = spark.createDataFrame(
        [(n, int(rude), 0, int(rude)) for n, rude, *_ in labels], LABEL_SCHEMA
    )
    chain = ToxicityChain.fit(
        sample_labelled_texts(docs, labels_df, CATEGORIES), CATEGORIES
    )
    assert list(chain.links) == ["rude", "toxic"]
    actual = collect_sorted_tuples(
        chain.predict(docs), "doc_id", "toxic", "menacing", "p_menacing"
    )
    assert actual == [(n, rude, False, None) for n, rude, *_ in labels]


@pytest.mark.parametrize(
    "rows", [[("gronk", 1)], [("gronk", 1), (None, 1), ("kind words", 0)]]
)
def test_skips_subtypes_with_too_few_toxic_texts(spark, rows):
    chain = ToxicityChain.fit(
        spark.createDataFrame(rows, "text string, toxic int"), ["toxic"], n_kinds=3
    )
    assert list(chain.links) == ["toxic"]
    assert collect_sorted_tuples(
        chain.predict(documents(spark, ["gronk"])), "kind_1", "p_kind_1"
    ) == [(False, None)]


def test_chain_handles_edge_case_rows_and_labels(spark, chain):
    expected = in_order((row[0], False) for row in EDGE_CASE_ROWS)
    assert (
        collect_sorted_tuples(
            chain.predict(make_edge_case_documents(spark)), "doc_id", "toxic"
        )
        == expected
    )
    assert chain.predict(make_empty_documents(spark)).count() == 0
    for rows in (
        [],
        [(None, 1, 1, 1), (0, 0, 0, 0), (5, 0, 0, 0), (5, 0, 0, 0), (6, 1, None, 1)],
    ):
        labelled_df = sample_labelled_texts(
            make_edge_case_documents(spark),
            spark.createDataFrame(rows, LABEL_SCHEMA),
            CATEGORIES,
        )
        predictions_df = ToxicityChain.fit(labelled_df, CATEGORIES).predict(
            make_edge_case_documents(spark)
        )
        assert collect_sorted_tuples(predictions_df, "doc_id", "toxic") == expected
