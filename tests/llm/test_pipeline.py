"""Test pipeline stages on synthetic and edge-case data, and predefined plans on the sample corpus."""

from __future__ import annotations

import hashlib
import zlib

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
    collect_sorted_tuples,
)
from tickspark.llm import plans
from tickspark.llm.scratch import saved


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    passage = prose("passage", 51)
    original = prose("original", 300)
    texts = [prose(doc_id, 100) for doc_id in range(300)]
    texts += [prose(doc_id, 100).replace(" ", "### ") for doc_id in range(300, 340)]
    texts += [original, original, original + " more", "too short", None]
    texts += [
        f"{prose(marker * 5, 100)} {marker}{passage}{marker} end" for marker in "12"
    ]
    documents(spark, texts, source=["a", "b", "c"] * 120).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id < 300), 0) for doc_id in range(0, 340, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def compute_outputs(spark, docs, folder: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := saved(stage(spark, docs, folder)))
    return results


def test_each_stage_handles_target_cases_and_preserves_clean_documents(spark, folder):
    docs = plans.read_table(spark, folder, "documents")
    filtered, deduplicated, trimmed, mixed, encoded = compute_outputs(
        spark, docs, folder
    )
    assert all(
        result.dtypes == docs.dtypes
        for result in (filtered, deduplicated, trimmed, mixed)
    )
    assert collect_sorted_tuples(filtered, "doc_id") == [
        (n,) for n in (*range(300), 340, 341, 342, 345, 346)
    ]
    assert collect_sorted_tuples(deduplicated, "doc_id") == [
        (n,) for n in (*range(300), 340, 345, 346)
    ]
    assert collect_sorted_tuples(
        trimmed.where("doc_id < 345")
    ) == collect_sorted_tuples(deduplicated.where("doc_id < 345"))
    expected_texts = [
        f"{prose(marker * 5, 100)} {marker}{marker} end" for marker in "12"
    ]
    assert collect_sorted_tuples(
        trimmed.where("doc_id >= 345"), "text", "n_chars"
    ) == sorted((text, len(text)) for text in expected_texts)
    assert mixed.count() == pytest.approx(1.5 * trimmed.count(), abs=6)
    assert collect_sorted_tuples(encoded, "doc_id", "restored") == [
        (n, True) for (n,) in collect_sorted_tuples(mixed, "doc_id")
    ]
    columns = ("position", "doc_id", "ids")
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder), *columns
    ) == collect_sorted_tuples(encoded, *columns)
    scheduled = collect_sorted_tuples(
        plans.training_mix(trimmed).pieces.where("first_word = 0"),
        "slot",
        "position",
        "doc_id",
    )
    assert collect_sorted_tuples(encoded, "position", "doc_id") == [
        (n, doc_id) for n, (*_, doc_id) in enumerate(scheduled)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
    rows = result.collect()
    assert {7} <= {row.doc_id for row in rows}
    assert name == corpus_pipeline.STAGES[-1][0] or {
        row[column] for row in rows for column in CONFLICTING_COLUMNS
    } == {"other"}
    assert stage(spark, make_empty_documents(spark), folder).count() == 0


def test_checksums_match_document_text(spark, folder):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in collect_sorted_tuples(
            plans.read_table(spark, folder, "documents"), "doc_id", "text"
        )
    }
    shards = collect_sorted_tuples(
        plans.document_shards(spark, folder),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert shards == [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in texts.items()
    ]
    passages = collect_sorted_tuples(plans.repeated_passages(spark, folder))
    assert passages[0] == (
        0,
        len(texts[0]),
        0,
        0,
        hashlib.sha256(texts[0]).hexdigest(),
        texts[0].decode(),
        [],
        False,
    )
    assert passages[342][:5] == (
        342,
        len(texts[342]),
        len(texts[340]),
        1,
        hashlib.sha256(b" more").hexdigest(),
    )
    assert passages[342][5:] == (" more", [(0, len(texts[340]))], True)
    assert [row[0] for row in passages if row[-1]] == [340, 341, 342, 345, 346]
    assert passages[345][2:4] == (0, 0)


def test_language_prediction_accuracy_on_held_out_sample(spark, sample_dir):
    predictions = plans.predicted_languages(spark, sample_dir).join(
        plans.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = collect_sorted_tuples(predictions, "doc_id", "held_out", "lang_pred", "lang")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    correct = [predicted == lang for _, held_out, predicted, lang in rows if held_out]
    assert sum(correct) >= 0.98 * len(correct)


@pytest.mark.parametrize(
    "plan", [plans.source_mix, plans.document_shards, plans.quality_verdicts]
)
def test_native_plans_avoid_python_udfs_and_cross_joins(spark, folder, plan):
    physical_plan = plan(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in physical_plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
