"""Test that shards are balanced, are ordered by key and have contiguous slots, regardless of key skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    in_order,
    make_empty_documents,
    make_edge_case_documents,
    collect_sorted_tuples,
)
from tickspark.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(df) -> None:
    for shard, slots in (
        df.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    ):
        assert slots == list(range(len(slots))), shard


@pytest.fixture(scope="module")
def assigned(spark):
    """Shard skewed rows of 1 to 200 bytes, with a third in one group and the rest in groups of up to three."""
    group = F.when(F.col("id") % 3 == 0, 0).otherwise(
        F.xxhash64(F.floor(F.col("id") / 4))
    )
    records = spark.range(30_000).withColumns(
        {"group": group, "bytes": F.pmod(F.hash("id"), F.lit(200)) + 1}
    )
    return assign_shards(
        records,
        F.col("group"),
        F.col("id"),
        F.col("bytes"),
        n_shards=8,
        ranges_per_shard=32,
    )


def test_shard_sizes_are_balanced_despite_key_skew(assigned):
    sizes = [
        size
        for _, size in collect_sorted_tuples(assigned.groupBy("shard").sum("bytes"))
    ]
    assert len(sizes) == 8
    assert all(abs(size * 8 / sum(sizes) - 1) <= 2 / 32 for size in sizes)


def test_assignments_follow_key_order_with_contiguous_slots(assigned):
    assignments = [
        row[2:]
        for row in collect_sorted_tuples(assigned, "group", "id", "shard", "slot")
    ]
    assert assignments == sorted(assignments)
    assert_contiguous_slots(assigned)


def test_small_groups_are_not_split_across_shards(assigned):
    split_groups = (
        assigned.groupBy("group")
        .agg(F.count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert collect_sorted_tuples(split_groups, "group") == [(0,)]


def test_shards_round_trip_through_parquet(spark, assigned, tmp_path):
    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=1_000)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 8
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *assigned.columns
    ) == collect_sorted_tuples(assigned)


def test_assigns_slots_to_all_edge_case_rows(spark):
    assigned = assign_shards(
        make_edge_case_documents(spark),
        F.xxhash64("text"),
        F.col("doc_id"),
        F.length("text"),
        n_shards=3,
    )
    assert collect_sorted_tuples(assigned, "doc_id", "text", "key") == in_order(
        (*row[:2], "other") for row in EDGE_CASE_ROWS
    )
    assert assigned.filter("shard NOT BETWEEN 0 AND 2").isEmpty()
    assert_contiguous_slots(assigned)


def test_shard_boundaries_approximate_equal_size_split_of_sorted_rows(assigned):
    rows = collect_sorted_tuples(assigned, "group", "id", "bytes", "shard")
    target_size = sum(size for _, _, size, _ in rows) / 8
    offset = 0
    for _, _, size, shard in rows:
        assert (
            shard - 1 / 32 <= offset / target_size
            and (offset + size) / target_size <= shard + 1 + 1 / 32
        )
        offset += size


def test_preserves_input_columns_that_collide_with_internal_names(spark):
    names = [*CONFLICTING_COLUMNS, "range", "_shard_key", "_shard_range"]
    records = spark.range(9).selectExpr(
        "id", *(f"'other' AS `{name}`" for name in names)
    )
    assigned = assign_shards(records, F.col("id"), F.lit(0), F.lit(1), n_shards=3)
    assert assigned.columns == records.columns
    assert [row.asDict() for row in assigned.orderBy("id").collect()] == [
        {**dict.fromkeys(names, "other"), "id": n, "shard": n // 3, "slot": n % 3}
        for n in range(9)
    ]


def test_handles_empty_input_and_identical_keys(spark):
    assert (
        assign_shards(
            make_empty_documents(spark), F.col("doc_id"), F.lit(0), F.lit(1), 4
        ).count()
        == 0
    )
    assert_contiguous_slots(
        assign_shards(spark.range(50), F.lit(1), F.lit(1), F.lit(None), 4)
    )
