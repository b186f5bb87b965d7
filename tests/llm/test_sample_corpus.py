"""Test predefined plans on the sample corpus against reference SQL, brute-force results and held-out labels."""

from __future__ import annotations

import hashlib
import shutil
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import in_order, collect_sorted_tuples
from tests.llm.test_repeats import brute_force_repeats
from tickspark.llm import plans
from tickspark.llm.__main__ import main
from tickspark.llm.specifications import (
    EMBEDDING_DUPLICATES_SQL,
    NEAR_DUPLICATE_GROUPS_SQL,
)
from tickspark.llm.toxicity import ToxicityChain, sample_labelled_texts


def query(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return in_order(connection.sql(sql).fetchall())


@pytest.fixture(scope="module")
def folder_with_near_copies(sample_dir, tmp_path_factory):
    """Add synthetic neighbors above and below the similarity threshold, since the sample embeddings are all far apart."""
    data_dir = tmp_path_factory.mktemp("near")
    rng = np.random.default_rng(1)
    shutil.copy(f"{sample_dir}/documents.parquet", data_dir)
    originals = np.stack(
        pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_numpy()
    )
    perturbed = originals[rng.integers(100, size=300)]
    perturbed = perturbed + rng.normal(
        size=perturbed.shape
    ) * originals.std() * rng.uniform(0, 0.5, (300, 1))
    vectors = np.vstack([originals, perturbed]).tolist()
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors}),
        data_dir / "embeddings.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.near_duplicate_groups, NEAR_DUPLICATE_GROUPS_SQL),
        (plans.embedding_duplicates, EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["texts", "embeddings"],
)
def test_near_duplicates_match_all_pairs_sql(spark, folder_with_near_copies, plan, sql):
    expected = query(folder_with_near_copies, sql)
    assert collect_sorted_tuples(plan(spark, folder_with_near_copies)) == expected
    assert not all(is_kept for *_, is_kept in expected)


def test_repeated_passages_match_brute_force(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    ids, texts = zip(*query(data_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (doc_id, len(spans), hashlib.sha256(remaining).hexdigest(), spans)
        for doc_id, (spans, remaining) in zip(ids, brute_force_repeats(texts, 400))
    ]
    actual = collect_sorted_tuples(
        plans.repeated_passages(spark, data_dir),
        "doc_id",
        "n_spans",
        "kept_sha256",
        "spans",
        "text",
    )
    assert [row[:-1] for row in actual] == expected
    assert any(n_spans for _, n_spans, *_ in expected)
    for text, (*_, spans, cleaned) in zip(texts, actual):
        bounds = [0, *(offset for span in spans for offset in span), None]
        assert cleaned == "".join(
            text.encode()[start:end].decode(errors="ignore")
            for start, end in zip(bounds[::2], bounds[1::2])
        )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        plans.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    training_data = sample_labelled_texts(
        docs, labels.filter("doc_id % 3 != 0"), ["toxic"]
    )
    predictions = ToxicityChain.fit(
        training_data, ["toxic"], n_kinds=plans.N_TOXICITY_CATEGORIES
    ).predict(docs)
    held_out = labels.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "toxic > 0 AS truth"
    )
    outcomes = collect_sorted_tuples(
        predictions.join(held_out, "doc_id"), "truth", "toxic"
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(True, True), (True, False), (False, True)]
    )
    assert (
        true_positives >= 9 * false_negatives
        and true_positives >= 9 * false_positives
        and true_positives > 0
    )
    category_columns = [
        name for name in predictions.columns if name.startswith("kind_")
    ]
    ground_truth, *flags = np.array(
        collect_sorted_tuples(
            predictions.join(held_out, "doc_id"), "truth", *category_columns
        )
    ).T
    assert len(flags) == plans.N_TOXICITY_CATEGORIES and all(
        flag.sum() >= 10 and ground_truth[flag].mean() >= 0.9 for flag in flags
    )


def test_cli_writes_plan_result(spark, sample_dir, tmp_path):
    main(
        ["document_shards", "--data", sample_dir, "--result", str(tmp_path / "shards")],
        spark,
    )
    shards = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(shards, "doc_id") == query(
        sample_dir, "SELECT doc_id FROM documents"
    )
    assert shards.select("shard").distinct().count() == plans.N_SHARDS
