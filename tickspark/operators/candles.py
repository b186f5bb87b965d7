"""OHLCV candles: aggregation from trades, revision handling and resampling.

Candles are built and resampled with plain aggregations. Partial aggregation reduces each task's rows to one
per candle before the shuffle, so heavily traded symbols do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.amounts import TOTAL_TYPE, exact_subtract
from tickspark.functions.clock import (
    HOUR,
    MINUTE,
    bucket_start,
    elapsed,
    floor_div,
    shift_timestamp,
    offset_in_bucket,
)
from tickspark.operators.messages import MESSAGE_ORDER
from tickspark.operators.series import Series
from tickspark.sources.tables import CANDLE_KEY, OHLCV_COLUMNS, PRICE_COLUMNS

CANDLE_WIDTH = "1 minute"
CHART_WIDTHS = (5, 15, 240, 1440)

_PARTITION_BITS = 36


def _sort_key(order_cols: Sequence[str]) -> Column:
    """Build a single sort key from a timestamp and its tie-breakers.

    A numeric key lets Spark use hash aggregation, whereas a struct forces it to sort every trade. A timestamp and
    one 64-bit sequence number fit in a decimal; additional tie-breakers require a struct.
    """
    if len(order_cols) != 2:
        return F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    return F.unix_micros(order_cols[0]).cast("decimal(18,0)") * F.lit(
        Decimal(2**64)
    ) + F.col(order_cols[1])


def _message_sort_key_in_minute() -> Column:
    """Build a numeric equivalent of :func:`_sort_key` for ``MESSAGE_ORDER``, valid within a single minute.

    The time within the minute, partition and offset fit in one decimal. Broker partition numbers are 32-bit;
    values beyond 36 bits would be clamped, with the resulting ties broken by offset.
    """
    partition_bound = 2 ** (_PARTITION_BITS - 1)
    partition = F.greatest(
        F.least("topic_partition", F.lit(partition_bound - 1)), F.lit(-partition_bound)
    )
    high_bits = (
        F.shiftleft(offset_in_bucket("trade_timestamp", MINUTE), _PARTITION_BITS)
        + partition
    )
    return high_bits.cast("decimal(19,0)") * F.lit(Decimal(2**64)) + F.col(
        "topic_offset"
    )


def ohlcv_of_trades(
    order_cols: Sequence[str], *, one_minute: bool = False
) -> list[Column]:
    """Return OHLCV aggregate expressions for a group of trades. ``order_cols`` determines the open and close."""
    sort_key = (
        _message_sort_key_in_minute()
        if one_minute and tuple(order_cols) == MESSAGE_ORDER
        else _sort_key(order_cols)
    )
    return [
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.sum("quantity").alias("volume"),
        F.count("*").alias("trade_count"),
    ]


def ohlcv_of_candles(time_col: str) -> list[Column]:
    """Return OHLCV aggregate expressions for a group of candles. A null first open or last close stays null."""
    return [
        F.min_by("open_price", time_col).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", time_col).alias("close_price"),
        F.sum("volume").alias("volume"),
    ]


def build_candles(
    trades: DataFrame,
    order_cols: Sequence[str],
    *extra: Column,
    width: str = CANDLE_WIDTH,
) -> DataFrame:
    """Aggregate batch or streaming trades into one candle per symbol and tumbling ``trade_timestamp`` window."""
    aggregates = ohlcv_of_trades(order_cols, one_minute=width == CANDLE_WIDTH)
    candles = trades.groupBy("symbol", F.window("trade_timestamp", width)).agg(
        *aggregates, *extra
    )
    return candles.select(
        "symbol", F.col("window.start").alias("window_start"), *candles.columns[2:]
    )


def hourly_candles(candles: DataFrame, *extra: Column) -> DataFrame:
    """Roll minute candles up to UTC hours. Partial hours are included and empty hours are omitted."""
    hour_start = bucket_start("window_start", HOUR).alias("hour_start")
    return candles.groupBy("symbol", hour_start).agg(
        *ohlcv_of_candles("window_start"), *extra
    )


def hour_positions(candles: DataFrame) -> DataFrame:
    """Rank each candle from the start and the end of its UTC hour. Rank 1 gives the hour's open or close."""
    hour_window = Window.partitionBy("symbol", "hour_start").orderBy("window_start")
    candle_count = F.count("*").over(
        hour_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return candles.withColumn("hour_start", bucket_start("window_start", HOUR)).select(
        *CANDLE_KEY,
        "hour_start",
        F.row_number().over(hour_window).alias("from_start"),
        (candle_count + 1 - F.row_number().over(hour_window))
        .cast("int")
        .alias("from_end"),
        "open_price",
        "close_price",
    )


def resample_candles(
    candles: DataFrame, widths: Sequence[int] = CHART_WIDTHS
) -> DataFrame:
    """Resample minute candles to several widths in minutes, all of which must be multiples of the smallest.

    The table is scanned once, and wider candles are aggregated from those of the smallest width.
    """
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError(
            f"Every width must be a multiple of the smallest, but got {list(widths)}."
        )
    base_candles = candles.groupBy(
        "symbol", bucket_start("window_start", min_width * MINUTE).alias("start")
    ).agg(*ohlcv_of_candles("window_start"), F.count("*").alias("candle_count"))
    buckets = F.array(
        *(
            F.struct(
                F.lit(width).alias("width_minutes"),
                bucket_start("start", width * MINUTE).alias("bucket_start"),
            )
            for width in widths
        )
    )
    return (
        base_candles.select("*", F.inline(buckets))
        .groupBy("symbol", "width_minutes", "bucket_start")
        .agg(*ohlcv_of_candles("start"), F.sum("candle_count").alias("candle_count"))
    )


def fill_gaps(candles: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Forward-fill gaps between candles with zero-volume candles at the previous close.

    Candles with a null close are dropped first. At most ``max_minutes`` candles are added per gap.
    """
    series = Series.of_minutes(candles.filter(F.col("close_price").isNotNull()))
    missing_minutes = floor_div(
        elapsed("previous_window_start", "window_start") - 1, MINUTE
    )
    fill_count = F.least(
        F.coalesce(missing_minutes, F.lit(0)), F.lit(max_minutes)
    ).cast("int")
    fill_offset = F.col("minutes_carried")

    def fill_column(name: str, fill_value: Column) -> Column:
        return F.when(fill_offset == 0, F.col(name)).otherwise(fill_value).alias(name)

    return (
        series.with_previous("window_start", "close_price")
        .withColumn("minutes_carried", F.explode(F.sequence(F.lit(0), fill_count)))
        .select(
            "symbol",
            fill_column(
                "window_start",
                shift_timestamp(
                    "previous_window_start", fill_offset.cast("bigint") * MINUTE
                ),
            ),
            *(
                fill_column(name, F.col("previous_close_price"))
                for name in PRICE_COLUMNS
            ),
            fill_column("volume", F.lit(0)).cast(TOTAL_TYPE).alias("volume"),
            "minutes_carried",
        )
    )


def get_latest_revisions(updates: DataFrame) -> DataFrame:
    """Return each candle's latest update by ``batch_id``, with that ID as ``last_batch_id``."""
    grouped = updates.filter(F.col("symbol").isNotNull()).groupBy(*CANDLE_KEY)
    return grouped.agg(
        *(F.max_by(name, "batch_id").alias(name) for name in OHLCV_COLUMNS),
        F.max("batch_id").alias("last_batch_id"),
    )


def upsert_candles(candles: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``candles`` by candle key, replacing matching rows and inserting the rest."""
    return candles.join(updates, list(CANDLE_KEY), "left_anti").unionByName(
        updates.select(*candles.columns)
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per candle version and the batch range in which it was valid."""
    revision_window = Window.partitionBy(*CANDLE_KEY).orderBy("batch_id")
    ohlcv = F.struct(*OHLCV_COLUMNS)
    version = F.row_number().over(revision_window)
    return (
        updates.filter(F.col("symbol").isNotNull())
        .select(*CANDLE_KEY, "batch_id", *OHLCV_COLUMNS)
        .distinct()
        .withColumn("unchanged", F.lag(ohlcv).over(revision_window).eqNullSafe(ohlcv))
        .filter(~F.col("unchanged"))
        .select(
            *CANDLE_KEY,
            version.alias("version"),
            F.col("batch_id").alias("valid_from_batch"),
            F.lead("batch_id").over(revision_window).alias("valid_to_batch"),
            *PRICE_COLUMNS,
            F.col("volume").cast(TOTAL_TYPE),
            exact_subtract("volume", F.lag("volume", 1, 0).over(revision_window)).alias(
                "volume_added"
            ),
        )
    )
