"""Streaming market metrics computed from ticks. By default, late ticks are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, notional, safe_divide
from tickspark.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    bucket_number,
    shift_timestamp,
    utc_day,
)
from tickspark.operators.runs import across_days, daily_runs, near_midnight
from tickspark.operators.ticks import (
    TICK_ORDER,
    filter_complete_ticks,
    filter_positive_ticks,
)
from tickspark.session import materialize, unique_name
from tickspark.sources.store import Store, count_rows_by_day, anti_join_on_key
from tickspark.sources.tables import CANDLE_KEY, Table
from tickspark.streaming.meter import WATERMARK_SHIFT
from tickspark.streaming.runner import (
    Batch,
    StreamJob,
    count_late,
    union_with_deadlines,
    with_shifted_watermark,
)

SLIDING_VWAP = Table(
    "sliding_vwap",
    {
        "symbol": "string",
        "window_start": "timestamp",
        "trade_count": "bigint",
        "volume": TOTAL_TYPE,
        "vwap": "double",
    },
    key=CANDLE_KEY,
    time_column="window_start",
)
TICKER = Table(
    "ticker",
    {
        "symbol": "string",
        "last_at": "timestamp",
        **dict.fromkeys(
            ("last_price", "last_quantity", "day_open", "day_high", "day_low"),
            AMOUNT_TYPE,
        ),
        "day_volume": TOTAL_TYPE,
        "day_trades": "bigint",
    },
    key=("symbol",),
)
TICK_RUNS = Table(
    "tick_runs",
    {
        "symbol": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "trade_count": "bigint",
        "high_price": AMOUNT_TYPE,
        "low_price": AMOUNT_TYPE,
        "volume": TOTAL_TYPE,
        "written_by": "string",
    },
    key=("symbol", "first_at"),
    time_column="first_at",
)

BURST_MAX_GAP = 2 * SECOND
_RUN_AGGREGATIONS = {
    "trade_count": F.sum,
    "high_price": F.max,
    "low_price": F.min,
    "volume": F.sum,
}


def sliding_vwap_job(
    ticks: DataFrame,
    store: Store,
    progress: str,
    width: str = "5 minutes",
    slide: str = "1 minute",
    lateness: str | None = None,
) -> StreamJob:
    """Build a job that upserts the volume-weighted average price per symbol and sliding window.

    Setting ``lateness`` adds a watermark to bound the state. Each batch then reports a ``late`` count of the trades
    dropped from at least one of their windows.
    """
    store.create(SLIDING_VWAP)
    trades = filter_positive_ticks(ticks).withColumn("value", notional())
    trades = (
        with_shifted_watermark(trades, "trade_timestamp", lateness)
        if lateness
        else trades
    )
    windows = trades.groupBy("symbol", F.window("trade_timestamp", width, slide)).agg(
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        safe_divide(F.sum("value"), F.sum("quantity")).alias("vwap"),
    )
    window_start = shift_timestamp("window.start", -WATERMARK_SHIFT if lateness else 0)
    stream = windows.withColumn("window_start", window_start).drop("window")

    def upsert_batch(batch: Batch) -> dict[str, int]:
        return {
            "windows": store.upsert(
                SLIDING_VWAP, batch.rows.filter(F.col("window_start").isNotNull())
            )
        }

    if not lateness:
        return StreamJob(stream, progress, upsert_batch, mode="update")
    stream = union_with_deadlines(
        stream, filter_positive_ticks(ticks), F.window("trade_timestamp", slide)["end"]
    )
    return StreamJob(
        stream, progress, upsert_batch, count_late, mode="update", measured=True
    )


def ticker_job(ticks: DataFrame, store: Store, progress: str) -> StreamJob:
    """Build a job that upserts one row per symbol with its latest trade and that UTC day's statistics.

    Late data for an earlier day never overwrites a newer row.
    """
    store.create(TICKER)
    scratch_name = unique_name("ticker")
    sort_key = F.struct(*TICK_ORDER)
    daily_stats = (
        filter_complete_ticks(ticks)
        .groupBy("symbol", utc_day("trade_timestamp").alias("day"))
        .agg(
            F.max("trade_timestamp").alias("last_at"),
            F.max_by("price", sort_key).alias("last_price"),
            F.max_by("quantity", sort_key).alias("last_quantity"),
            F.min_by("price", sort_key).alias("day_open"),
            F.max("price").alias("day_high"),
            F.min("price").alias("day_low"),
            F.sum("quantity").alias("day_volume"),
            F.count("*").alias("day_trades"),
        )
    )

    def upsert_batch(batch: Batch) -> dict[str, int]:
        agg_exprs = (
            F.max_by(name, "last_at").alias(name)
            for name in TICKER.columns
            if name != "symbol"
        )
        existing = store.read(TICKER).select(
            "symbol", F.col("last_at").alias("shown_at")
        )
        latest = (
            batch.rows.groupBy("symbol")
            .agg(*agg_exprs)
            .join(existing, "symbol", "left")
        )
        updates = latest.filter(
            F.col("shown_at").isNull() | (F.col("last_at") >= F.col("shown_at"))
        )
        return {"symbols": store.upsert(TICKER, materialize(updates, scratch_name))}

    return StreamJob(daily_stats, progress, upsert_batch, mode="update", cache=False)


def _aggregate_tick_spans(ticks: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate ticks into time buckets no longer than ``pause``, so each bucket belongs to a single run."""
    buckets = (bucket_number("trade_timestamp", width) for width in (DAY, pause))
    return ticks.groupBy("symbol", *buckets).agg(
        F.min("trade_timestamp").alias("first_at"),
        F.max("trade_timestamp").alias("last_at"),
        F.count("*").alias("trade_count"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("quantity").alias("volume"),
    )


def _explode_minutes(spans: DataFrame, margin: int) -> DataFrame:
    """Return one row for each minute a span overlaps after padding both ends by ``margin``."""
    bounds = (
        bucket_number(shift_timestamp(name, shift), MINUTE)
        for name, shift in (("first_at", -margin), ("last_at", margin))
    )
    return spans.withColumn("minute", F.explode(F.sequence(*bounds)))


def burst_job(
    ticks: DataFrame, store: Store, progress: str, pause: int = BURST_MAX_GAP
) -> StreamJob:
    """Build a job that sessionizes ticks into runs with gaps of at most ``pause``, for :func:`get_trade_bursts`.

    A late tick can extend a run or bridge two, so each batch merges its ticks with adjacent stored runs and
    upserts the result. A run merged into another is soft-deleted by setting its trade count to zero. Rows are
    tagged with the batch that wrote them, which makes replays idempotent.
    """
    store.create(TICK_RUNS)
    scratch_name = unique_name("bursts")

    def upsert_batch(batch: Batch) -> dict[str, int]:
        batch_tag = f"{progress}#{batch.number}"
        spans = materialize(
            _aggregate_tick_spans(batch.rows, pause).select(
                "symbol", "first_at", "last_at", *_RUN_AGGREGATIONS
            ),
            f"{scratch_name}/spans",
        )
        existing = store.read(
            TICK_RUNS, list(count_rows_by_day(spans, "first_at"))
        ).filter(F.col("trade_count") > 0)
        if (
            not batch.is_new
            and not existing.filter(F.col("written_by") == batch_tag).isEmpty()
        ):
            return {"runs": 0}
        adjacent = _explode_minutes(existing, 0).join(
            _explode_minutes(spans, pause), ["symbol", "minute"], "left_semi"
        )
        adjacent = adjacent.select(*spans.columns).distinct()
        runs = materialize(
            daily_runs(
                spans.unionByName(adjacent), ["symbol"], pause, _RUN_AGGREGATIONS
            ),
            f"{scratch_name}/runs",
        )
        tombstones = anti_join_on_key(adjacent, runs, TICK_RUNS.key).withColumn(
            "trade_count", F.lit(0)
        )
        return {
            "runs": store.upsert(
                TICK_RUNS,
                runs.unionByName(tombstones).withColumn("written_by", F.lit(batch_tag)),
            )
        }

    return StreamJob(filter_complete_ticks(ticks), progress, upsert_batch, cache=False)


def get_trade_bursts(
    store: Store, min_ticks: int = 5, pause: int = BURST_MAX_GAP
) -> DataFrame:
    """Merge the runs from :func:`burst_job` across day boundaries and return those with at least ``min_ticks``."""
    has_min_ticks = F.col("trade_count") >= min_ticks
    candidates = (
        store.read(TICK_RUNS)
        .filter(F.col("trade_count") > 0)
        .filter(has_min_ticks | near_midnight(pause))
    )
    return across_days(candidates, ["symbol"], pause, _RUN_AGGREGATIONS).filter(
        has_min_ticks
    )
