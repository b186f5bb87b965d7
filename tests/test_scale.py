"""Tests that skew handling preserves results and that physical plans have the expected shape."""

from __future__ import annotations

import itertools
import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    frame,
    query_recording,
    collect_sorted_rows,
)
from tickspark import session
from tickspark.operators import comovement, lookup, series
from tickspark.operators.components import connected_components
from tickspark.operators.ranks import exact_percentiles
from tickspark.operators.series import Series
from tickspark.plans.catalog import all_plans
from tickspark.plans.specifications import load_specification
from tickspark.sources.tables import RAW_TICKS

PLANS = all_plans()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tiny_limits(monkeypatch):
    monkeypatch.setattr(series, "CROWDED_ROWS", 8)
    monkeypatch.setattr(series, "SERIAL_BLOCK_BITS", 3)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(comovement, "TILE_SYMBOLS", 5)
    monkeypatch.setattr(comovement, "MINUTES_PER_PRODUCT", 17)


@pytest.mark.parametrize(
    "name", ["hourly_dollar_turnover", "max_drawdown", "return_correlations"]
)
def test_results_match_spec_when_size_thresholds_are_exceeded(
    spark, awkward_dir, tiny_limits, name
):
    assert_same_rows(
        PLANS[name](spark, awkward_dir).toArrow(),
        query_recording(awkward_dir, load_specification(name)),
    )


def test_sliced_series_matches_unsliced_window_with_skewed_timestamps(
    spark, tiny_limits
):
    rng = random.Random(1)
    timestamps = [
        (
            at(90)
            if index % 3 == 0
            else at(seconds=rng.choice([3, 70, 9_000]) * rng.random())
        )
        for index in range(300)
    ]
    ticks_df = frame(
        spark,
        RAW_TICKS,
        [
            (index, rng.choice("AAAB"), index, index % 7, ts)
            for index, ts in enumerate(timestamps)
        ],
    )
    sliced = Series.of_ticks(ticks_df)
    sliced = Series(
        session.materialize(sliced.rows), sliced.keys, sliced.order, sliced.slices
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_timestamp", "id")

    assert (
        sliced.rows.groupBy(*sliced.group).count().agg(F.max("count")).first()[0] <= 8
    )
    lagged_df = sliced.own_rows(
        sliced.with_lead_in(3).withColumn("seen", F.lag("price", 3).over(sliced.window))
    )
    assert collect_sorted_rows(lagged_df, "id", "seen") == collect_sorted_rows(
        ticks_df.select("id", F.lag("price", 3).over(symbol_window).alias("seen"))
    )
    running_sum_df = sliced.with_running(
        "seen", F.sum, F.col("quantity"), inclusive=True
    )
    assert collect_sorted_rows(running_sum_df, "id", "seen") == collect_sorted_rows(
        ticks_df.select("id", F.sum("quantity").over(symbol_window).alias("seen"))
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    fact_df = spark.range(50).withColumn("key", F.col("id") % 5)
    lookup_df = spark.range(3).toDF("key").withColumn("figure", F.lit(1))
    broadcast_join_df = lookup.LookupTable(lookup_df).joined_to(
        fact_df, ["key"], "left"
    )
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10)
    with session.overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_df = lookup.LookupTable(lookup_df).joined_to(
            fact_df, ["key"], "left"
        )
        assert "Broadcast" in get_physical_plan(broadcast_join_df)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
            shuffle_join_df
        )


def test_percentiles_are_exact_in_groups_larger_than_their_sketch(spark):
    group_size = 300_007
    df = spark.range(group_size, numPartitions=7).select(
        F.explode(F.array(F.lit("spread"), F.lit("tied"))).alias("group"),
        ((F.col("id") * 7_919) % group_size).alias("value"),
    )
    df = df.withColumn(
        "value",
        F.when(F.col("group") == "tied", F.least("value", F.lit(5))).otherwise(
            F.col("value")
        ),
    )
    percentiles_df = exact_percentiles(
        df, ["group"], "value", {"p1": 1, "p50": 50, "p100": 100}
    )
    assert collect_sorted_rows(percentiles_df, "group", "p1", "p50", "p100") == [
        ("spread", 3_000, 150_003, group_size - 1),
        ("tied", 5, 5, 5),
    ]


def test_connected_components_handles_long_shuffled_chain(spark):
    nodes = [f"n{index:03}" for index in range(120)]
    random.Random(2).shuffle(nodes)
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(nodes), ("x", "y"), ("y", "z"), ("z", "x")],
        "a string, b string",
    )
    expected = [(node, "n000") for node in sorted(nodes)[1:]] + [("y", "x"), ("z", "x")]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


@pytest.mark.parametrize("name", ["decode_trade_messages", "parse_exchange_frames"])
def test_json_is_parsed_once_and_in_the_jvm(spark, sample_dir, name):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    type_mismatch_fallbacks = 1
    assert len(re.findall(r"from_json\(", plan)) == 1 + type_mismatch_fallbacks
    assert "Python" not in plan


def test_latest_baseline_stats_limits_rows_before_shuffle_and_prunes_columns(
    spark, sample_dir
):
    plan = get_physical_plan(PLANS["latest_baseline_stats"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("Exchange") == 1
    assert "open_price" not in plan


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        session.shared_folder(
            SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )


def test_cleanup_scratch_removes_only_current_process_tables(spark, tmp_path):
    (tmp_path / "tickspark" / "run-of-another-process").mkdir(parents=True)
    spark_stub = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        _jvm=spark._jvm,
        _jsparkSession=spark._jsparkSession,
    )
    spark.range(3).write.parquet(session.new_scratch_path(spark_stub, "table"))
    session.cleanup_scratch(spark_stub)
    assert [entry.name for entry in (tmp_path / "tickspark").iterdir()] == [
        "run-of-another-process"
    ]


def test_local_mode_does_not_require_checkpoint_dir():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    shared_dir = session.shared_folder(
        SimpleNamespace(conf={}, sparkContext=spark_context)
    )
    assert Path(shared_dir.removeprefix("file://")).is_dir()
