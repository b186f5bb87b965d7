"""Data quality checks for the feed, the topic, the tick log and the candle table."""

from __future__ import annotations

import string
from collections.abc import Sequence
from decimal import Decimal

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.amounts import exact_subtract
from tickspark.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    bucket_number,
    bucket_start,
    elapsed,
    floor_div,
    shift_timestamp,
    offset_in_bucket,
    utc_day,
)
from tickspark.operators.candles import build_candles
from tickspark.operators.frames import parse_frames
from tickspark.operators.messages import filter_valid, decode_messages
from tickspark.operators.ranks import exact_percentiles
from tickspark.operators.series import Series
from tickspark.operators.ticks import TICK_ORDER, filter_complete_ticks
from tickspark.session import materialize
from tickspark.sources.tables import CANDLE_KEY, OHLCV_COLUMNS, PRICE_COLUMNS


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total ``row_count`` and the ``null_count`` of each given column, computed in a single pass."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.struct(*(F.count(name).alias(name) for name in columns)).alias("filled"),
    )
    per_column = (
        F.struct(
            F.lit(name).alias("column_name"),
            "row_count",
            (F.col("row_count") - F.col("filled")[name]).alias("null_count"),
        )
        for name in columns
    )
    return counts.select(F.inline(F.array(*per_column)))


def _symbol_lookup(pairs: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    return pairs.select(F.col("symbol").alias(key_col), F.lit(True).alias(flag_col))


def find_ohlcv_violations(candles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per candle and violated OHLCV rule. Comparisons with null do not count as violations."""
    high = F.col("high_price")
    low = F.col("low_price")
    body = ("open_price", "close_price")
    rules = {
        "missing_value": F.greatest(*(F.col(name).isNull() for name in OHLCV_COLUMNS)),
        "high_below_low": high < low,
        "outside_range": (F.greatest(*body) > high) | (F.least(*body) < low),
        "non_positive_price": F.least(*PRICE_COLUMNS) <= 0,
        "non_positive_volume": F.col("volume") <= 0,
        "unaligned_start": offset_in_bucket("window_start", MINUTE) != 0,
        "unlisted_symbol": F.col("listed").isNull(),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    joined = candles.join(_symbol_lookup(pairs, "symbol", "listed"), "symbol", "left")
    return joined.select(*CANDLE_KEY, F.explode(violations).alias("rule_name")).filter(
        F.col("rule_name").isNotNull()
    )


def _cumulative_active_minutes(candles: DataFrame) -> DataFrame:
    """Return every possible gap boundary with the number of earlier minutes that have at least one candle."""
    endpoints = F.array(
        F.struct(F.col("window_start").alias("at"), F.lit(1).alias("traded")),
        F.struct(
            shift_timestamp("window_start", MINUTE).alias("at"),
            F.lit(0).alias("traded"),
        ),
    )
    boundaries = (
        candles.select(F.inline(endpoints))
        .groupBy("at")
        .agg(F.max("traded").alias("traded"))
    )
    boundaries = materialize(boundaries.withColumn("day", bucket_number("at", DAY)))
    daily_totals = (
        boundaries.groupBy("day")
        .agg(F.sum("traded").alias("minutes"))
        .toArrow()
        .sort_by("day")
    )
    cumulative_totals = candles.sparkSession.createDataFrame(
        daily_totals.set_column(
            1, "through", pc.cumulative_sum(daily_totals["minutes"])
        )
    )
    remaining_in_day = F.sum("traded").over(
        Window.partitionBy("day").orderBy(F.desc("at"))
    )
    return boundaries.join(cumulative_totals, "day").select(
        "at", F.col("through") - remaining_in_day
    )


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Find gaps in each symbol's candle history and report whether any other symbol traded during each gap."""
    gaps = (
        Series.of_minutes(candles.select(*CANDLE_KEY))
        .with_previous("window_start")
        .select(
            "symbol",
            shift_timestamp("previous_window_start", MINUTE).alias("gap_start"),
            F.col("window_start").alias("gap_end"),
        )
        .filter(F.col("gap_start") < F.col("gap_end"))
    )
    cumulative_minutes = _cumulative_active_minutes(candles)
    market_minutes = F.col("before_end") - F.col("before_start")
    return (
        gaps.join(cumulative_minutes.toDF("gap_start", "before_start"), "gap_start")
        .join(cumulative_minutes.toDF("gap_end", "before_end"), "gap_end")
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            floor_div(elapsed("gap_start", "gap_end") + MINUTE - 1, MINUTE).alias(
                "missing_minutes"
            ),
            market_minutes.alias("market_minutes"),
            (market_minutes == 0).alias("feed_outage"),
        )
    )


def _collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate a timestamp aggregate and return it as a literal to enable predicate pushdown."""
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(aggregate)).first()[0]).cast("bigint")
    )


def reconcile(candles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare stored candles with those rebuilt from ticks, over the period that both cover."""
    valid_ticks = filter_complete_ticks(ticks)
    first = _collect_timestamp_literal(
        valid_ticks, bucket_start(F.min("trade_timestamp"), MINUTE)
    )
    last = _collect_timestamp_literal(candles, F.max("window_start"))
    rebuilt = build_candles(
        valid_ticks.filter(
            F.col("trade_timestamp")
            < shift_timestamp(bucket_start(last, MINUTE), MINUTE)
        ),
        TICK_ORDER,
    )
    stored = candles.filter(F.col("window_start") >= first).select(
        *CANDLE_KEY, F.struct(*OHLCV_COLUMNS).alias("stored")
    )
    is_equal = F.least(
        *(F.col("stored")[name].eqNullSafe(F.col(name)) for name in OHLCV_COLUMNS)
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("trade_count").isNull(), "unbacked")
        .when(is_equal, "equal")
        .otherwise("differs")
    )
    return stored.join(rebuilt, list(CANDLE_KEY), "full").select(
        *CANDLE_KEY,
        status.alias("status"),
        exact_subtract("stored.close_price", "close_price").alias("close_diff"),
        exact_subtract("stored.volume", "volume").alias("volume_diff"),
        F.coalesce("trade_count", F.lit(0)).alias("trade_count"),
    )


def arrival_order_drift(ticks: DataFrame) -> DataFrame:
    """Find candles whose open or close changes when trades are ordered by arrival instead of trade time."""
    bucketed_ticks = filter_complete_ticks(ticks).select(
        "symbol",
        bucket_start("trade_timestamp", MINUTE).alias("window_start"),
        *TICK_ORDER,
        "price",
    )
    trade_time_order = F.struct(*TICK_ORDER)
    return (
        Series.of_serials(bucketed_ticks, CANDLE_KEY, "id")
        .with_running("latest_before", F.max, F.col("trade_timestamp"))
        .groupBy(*CANDLE_KEY)
        .agg(
            F.min_by("price", trade_time_order).alias("open_price"),
            F.max_by("price", trade_time_order).alias("close_price"),
            F.min_by("price", "id").alias("arrival_open"),
            F.max_by("price", "id").alias("arrival_close"),
            F.count("*").alias("trade_count"),
            F.count_if(F.col("trade_timestamp") < F.col("latest_before")).alias(
                "out_of_order"
            ),
        )
        .filter(
            (F.col("open_price") != F.col("arrival_open"))
            | (F.col("close_price") != F.col("arrival_close"))
        )
    )


def _find_sequence_gaps(
    df: DataFrame, key_col: str, sequence_col: str, time_col: str
) -> DataFrame:
    """Find gaps in each key's distinct sequence numbers, with the timestamps of the rows on either side."""
    previous_seq = F.col(f"previous_{sequence_col}")
    current_seq = F.col(sequence_col)
    return (
        Series.of_serials(
            df.select(key_col, sequence_col, time_col), [key_col], sequence_col
        )
        .with_previous(sequence_col, time_col)
        .filter(previous_seq + 1 < current_seq)
        .select(
            key_col,
            (previous_seq + 1).alias("first_missing"),
            (current_seq - 1).alias("last_missing"),
            (current_seq - 1 - previous_seq).alias("missing_count"),
            F.col(f"previous_{time_col}").alias("before_at"),
            F.col(time_col).alias("after_at"),
        )
    )


def trade_id_gaps(frames: DataFrame) -> DataFrame:
    """Find per-symbol trade id gaps (trades lost between exchange and receiver). Late trades count as received."""
    trades = parse_frames(frames, "symbol", "trade_id").dropna(
        subset=["symbol", "trade_id"]
    )
    deduplicated = materialize(
        trades.groupBy("symbol", "trade_id").agg(
            F.min("received_at").alias("received_at")
        )
    )
    return (
        _find_sequence_gaps(deduplicated, "symbol", "trade_id", "received_at")
        .drop("before_at")
        .withColumnRenamed("after_at", "noticed_at")
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find offset gaps in each topic partition. A stream that tolerates data loss skips these silently."""
    return _find_sequence_gaps(
        messages, "topic_partition", "topic_offset", "appended_at"
    )


def lateness_profile(
    messages: DataFrame, allowed_lateness: int = 2 * MINUTE
) -> DataFrame:
    """Summarise trade-to-topic latency per symbol and arrival day, with exact percentiles."""
    delay = F.col("delay_ms")
    delays = materialize(
        filter_valid(decode_messages(messages)).select(
            "symbol",
            utc_day("appended_at").alias("arrival_day"),
            (
                bucket_number("appended_at", MILLISECOND)
                - F.unix_millis("trade_timestamp")
            ).alias("delay_ms"),
            (
                bucket_number("appended_at", MINUTE)
                > bucket_number("trade_timestamp", MINUTE)
            ).alias("revising"),
        )
    )
    profile = exact_percentiles(
        delays,
        ["symbol", "arrival_day"],
        "delay_ms",
        {"p50_delay_ms": 50, "p99_delay_ms": 99},
        early_count=F.count_if(delay < 0),
        over_2m_count=F.count_if(delay > allowed_lateness // MILLISECOND),
        revising_count=F.count_if("revising"),
        max_delay_ms=F.max(delay),
    )
    counts = (
        F.col("row_count").alias("message_count"),
        "early_count",
        "over_2m_count",
        "revising_count",
    )
    return profile.select(
        "symbol", "arrival_day", *counts, "p50_delay_ms", "p99_delay_ms", "max_delay_ms"
    )


def find_bad_prints(
    ticks: DataFrame, threshold: Decimal = Decimal("0.05")
) -> DataFrame:
    """Find ticks priced above both adjacent ticks, or below both, by more than the relative ``threshold``."""
    series = Series.of_ticks(
        ticks.filter(F.col("symbol").isNotNull() & (F.col("price") > 0)).drop(
            "quantity"
        )
    )
    # Evaluate each tick on the row that follows it, so that no lookahead is needed.
    with_neighbours = series.with_lead_in(2).withColumns(
        {
            "next_price": F.col("price"),
            "previous_price": F.lag("price", 2).over(series.window),
            **{
                name: F.lag(name).over(series.window)
                for name in ("id", "trade_timestamp", "price")
            },
        }
    )
    price = F.col("price")
    neighbours = ("previous_price", "next_price")
    is_up = price > F.greatest(*neighbours) * (1 + threshold)
    is_down = price < F.least(*neighbours) * (1 - threshold)
    direction = F.when(is_up, "up").when(is_down, "down")
    return (
        series.own_rows(with_neighbours)
        .filter(F.col("previous_price").isNotNull())
        .select(
            "id",
            "symbol",
            "trade_timestamp",
            "price",
            *neighbours,
            direction.alias("direction"),
        )
        .filter(F.col("direction").isNotNull())
    )


def daily_tick_profile(ticks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count null and non-positive values, unlisted symbols and duplicate trades per UTC day."""

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    per_symbol = (
        ticks.groupBy("symbol", "price", "quantity", "trade_timestamp")
        .agg(F.count("*").alias("copies"))
        .groupBy(utc_day("trade_timestamp").alias("trade_day"), "symbol")
        .agg(
            F.sum("copies").alias("ticks"),
            sum_if(F.col("price").isNull(), "copies").alias("null_prices"),
            sum_if(F.col("quantity").isNull(), "copies").alias("null_quantities"),
            sum_if(F.least("price", "quantity") <= 0, "copies").alias("non_positive"),
            F.sum(F.col("copies") - 1).alias("repeated"),
        )
        .withColumn(
            "tidied",
            F.translate(
                F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
            ),
        )
        .join(_symbol_lookup(pairs, "symbol", "listed"), "symbol", "left")
        .join(_symbol_lookup(pairs, "tidied", "listed_once_tidied"), "tidied", "left")
    )
    is_unlisted = F.col("symbol").isNotNull() & F.col("listed").isNull()
    return per_symbol.groupBy("trade_day").agg(
        F.sum("ticks").alias("tick_count"),
        F.count("symbol").alias("symbol_count"),
        sum_if(F.col("symbol").isNull(), "ticks").alias("null_symbols"),
        *(
            F.sum(name).alias(name)
            for name in ("null_prices", "null_quantities", "non_positive")
        ),
        sum_if(is_unlisted, "ticks").alias("unlisted"),
        sum_if(is_unlisted & F.col("listed_once_tidied"), "ticks").alias("respelt"),
        F.sum("repeated").alias("repeated"),
    )


def subscription_freshness(
    pairs: DataFrame, candles: DataFrame, stale_after_minutes: int = 5
) -> DataFrame:
    """Report how far each subscribed pair lags behind the latest candle in the table."""
    latest_start = _collect_timestamp_literal(candles, F.max("window_start"))
    activity = candles.groupBy("symbol").agg(
        F.max("window_start").alias("last_candle_at"),
        F.count_if(elapsed("window_start", latest_start) < HOUR).alias(
            "candles_last_hour"
        ),
    )
    lag_minutes = floor_div(elapsed("last_candle_at", latest_start), MINUTE)
    return (
        pairs.filter("subscribed")
        .join(activity, "symbol", "left")
        .select(
            "symbol",
            "last_candle_at",
            lag_minutes.alias("minutes_behind"),
            F.coalesce("candles_last_hour", F.lit(0)).alias("candles_last_hour"),
            F.when(lag_minutes.isNull(), "never")
            .when(lag_minutes > stale_after_minutes, "stale")
            .otherwise("fresh")
            .alias("status"),
        )
    )
