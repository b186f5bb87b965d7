"""Command-line interface. See ``python -m tickspark --help``.

Secrets are read only from environment variables so they don't appear in process listings.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.clock import MINUTE, shift_timestamp
from tickspark.jobs import backfill, loading, models
from tickspark.jobs.chain import run_incremental_pipeline
from tickspark.jobs.digests import deliver_digests
from tickspark.jobs.outbox import Outbox
from tickspark.jobs.redrive import redrive_messages
from tickspark.jobs.review import list_days_between, review_anomalies
from tickspark.jobs.serial_log import IdsExhausted
from tickspark.jobs.tick_log import expire_ticks
from tickspark.operators.detector import DEFAULT_RULE, DetectionRule
from tickspark.operators.messages import APPEND_ORDER, MESSAGE_ORDER, encode_ticks
from tickspark.operators.ticks import filter_complete_ticks, validate_ticks
from tickspark.plans.catalog import all_plans
from tickspark.session import build_session, cleanup_scratch
from tickspark.sources.catalog_store import CatalogStore
from tickspark.sources.recording import RECORDED_TO_STORED_TABLES, read_table
from tickspark.sources.sinks import SINK_NAMES, open_store
from tickspark.sources.store import SchemaMismatchError, Store
from tickspark.sources.tables import (
    ANOMALIES,
    CANDLES,
    FEED_FRAMES,
    RAW_TICKS,
    TICK_LOG,
    TRADE_MESSAGES,
    TRADING_PAIRS,
)
from tickspark.sources.topics import KAFKA_PACKAGE, read_parquet_stream, open_topic
from tickspark.sources.transports import Transport, open_transport
from tickspark.streaming import (
    alerting,
    backlog,
    candles,
    detection,
    ingest,
    market,
    monitoring,
    recovery,
)
from tickspark.streaming.runner import StreamJob, resolve_checkpoint_dir

_log = logging.getLogger(__name__)

Options = argparse.Namespace

# Environment variables.
SINK_ENV_VAR = "TICKSPARK_SINK"
STORE_ENV_VAR = "TICKSPARK_STORE"
WEBHOOK_ENV_VAR = "TICKSPARK_WEBHOOK"
JDBC_ENV_VARS = {"user": "TICKSPARK_DB_USER", "password": "TICKSPARK_DB_PASSWORD"}

# Auxiliary streaming jobs: name -> (source table, job factory).
MONITORS = {
    "unique-trades": (FEED_FRAMES, ingest.deduplicator),
    "candle-audit": (TRADE_MESSAGES, candles.audited_candle_job),
    "candle-revisions": (TRADE_MESSAGES, candles.revision_logger),
    "closed-candles": (TRADE_MESSAGES, candles.closed_candle_job),
    "finished-candle-anomalies": (RAW_TICKS, detection.finished_candle_detector),
    "sliding-vwap": (RAW_TICKS, market.sliding_vwap_job),
    "bursts": (RAW_TICKS, market.burst_job),
    "ticker": (RAW_TICKS, market.ticker_job),
    "anomaly-summary": (ANOMALIES, alerting.summary_job),
    "confirmations": (ANOMALIES, alerting.confirmation_job),
    "cooldown": (ANOMALIES, alerting.cooldown_job),
}

# Monitors that bound their state with a configurable watermark delay.
WATERMARKED_MONITORS = ("closed-candles", "sliding-vwap", "confirmations")

# Readers for the per-batch metrics and offsets that a stream can record.
RECORD_READERS = {
    "measurements": monitoring.recorded_measurements,
    "offsets": backlog.consumed_offsets,
}

# Data and usage errors, logged without a stack trace.
HANDLED_ERRORS = (
    models.ModelTestFailure,
    loading.ConstraintViolation,
    SchemaMismatchError,
    IdsExhausted,
    backlog.RateLimitConflictError,
)


def _store(spark: SparkSession, options: Options) -> Store:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in JDBC_ENV_VARS.items()
        if env_var in os.environ
    }
    column_names = dict(options.column)
    column_types = dict(options.column_type)
    return open_store(
        spark,
        options.sink,
        options.store,
        column_names,
        properties=credentials,
        column_types=column_types,
    )


def _output_result(result_df: DataFrame, options: Options) -> None:
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(options.rows, truncate=False)


def _transport(spark: SparkSession) -> Transport | None:
    address = os.environ.get(WEBHOOK_ENV_VAR)
    return open_transport(spark, address) if address else None


def _rule(options: Options) -> DetectionRule:
    return DetectionRule(options.lookback, options.min_history, options.threshold)


def _build_subscription(spark: SparkSession, options: Options) -> DataFrame:
    if options.pairs:
        return spark.read.schema(TRADING_PAIRS.schema).parquet(options.pairs)
    symbols = F.explode(F.lit(sorted(set(options.symbols))))
    return spark.range(1).select(
        symbols.alias("symbol"), F.lit(True).alias("subscribed")
    )


def _read_message_stream(
    spark: SparkSession, address: str, options: Options
) -> DataFrame:
    return open_topic(spark, address, **dict(options.read_option)).follow()


def _progress(spark: SparkSession, options: Options) -> str:
    return resolve_checkpoint_dir(spark, options.progress, fresh=options.fresh)


def _run_streaming_job(options: Options, job: StreamJob) -> None:
    if options.once:
        job.catch_up()
    else:
        job.start(processingTime=options.every).awaitTermination()


def init(spark: SparkSession, options: Options) -> None:
    """Create any missing tables in the store and optionally load a recording into them."""
    store = _store(spark, options)
    loading.create_tables(store)
    if options.recording:
        for source_table, target_table in RECORDED_TO_STORED_TABLES:
            added_count = loading.load_table(
                store, target_table, read_table(spark, options.recording, source_table)
            )
            _log.info("Added %d rows to %s.", added_count, target_table.name)


def publish(spark: SparkSession, options: Options) -> None:
    """Convert exchange frames to trade messages for the subscribed pairs and publish them."""
    frames_df = read_parquet_stream(spark, options.frames, FEED_FRAMES)
    topic = open_topic(spark, options.topic)
    pairs_df = _build_subscription(spark, options)
    store = _store(spark, options)
    _run_streaming_job(
        options,
        ingest.build_publisher_job(
            frames_df, pairs_df, topic, store, _progress(spark, options)
        ),
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Consume the topic to upsert candles, log anomalies and send alerts."""
    if options.recover and not options.fresh:
        raise SystemExit("--recover is a kind of fresh start; give --fresh too.")
    store = _store(spark, options)
    checkpoint_dir = _progress(spark, options)
    transport = _transport(spark)
    seed = recovery.RecoverySeed(store, checkpoint_dir)
    seed = seed.prepare() if options.recover or seed.exists() else None
    topic = open_topic(spark, options.topic, **dict(options.read_option))
    feed = backlog.open_feed(
        topic, checkpoint_dir, options.batch_limit, from_start=seed is not None
    )
    companions = [recovery.TickLogger(store)] if options.log_ticks else []
    companions += (
        [backlog.OffsetTracker(store, checkpoint_dir)] if options.batch_limit else []
    )
    companions += (
        [monitoring.StateMonitor(store, checkpoint_dir)] if options.measure else []
    )
    job = candles.build_candle_job(
        seed.beyond(feed.stream) if seed else feed.stream,
        store,
        checkpoint_dir,
        detection.LiveAnomalyDetector(
            store, _rule(options), once_per_candle=options.once_per_candle
        ),
        lateness=options.lateness,
        order=APPEND_ORDER if options.arrival_order else MESSAGE_ORDER,
        seed=seed.trades() if seed else None,
        companions=companions,
    )
    delivery_jobs = (
        [detection.build_delivery_job(store, transport, f"{checkpoint_dir}/delivery")]
        if transport
        else []
    )
    if not options.once:
        feed.follow(job, options.every, *delivery_jobs)
        return
    feed.work_off(job)
    for delivery_job in delivery_jobs:
        delivery_job.catch_up()


def archive(spark: SparkSession, options: Options) -> None:
    """Consume the topic and append its trades to the tick log."""
    messages_df = _read_message_stream(spark, options.topic, options)
    _run_streaming_job(
        options,
        ingest.build_tick_archive_job(
            messages_df, _store(spark, options), _progress(spark, options)
        ),
    )


def monitor(spark: SparkSession, options: Options) -> None:
    """Run an auxiliary streaming job on the topic or on a directory of frames, ticks or anomalies."""
    table, job_factory = MONITORS[options.name]
    is_topic = table is TRADE_MESSAGES
    source_df = (
        _read_message_stream(spark, options.source, options)
        if is_topic
        else read_parquet_stream(spark, options.source, table)
    )
    if options.lateness and options.name not in WATERMARKED_MONITORS:
        raise SystemExit(
            f"--lateness applies to {', '.join(WATERMARKED_MONITORS)} only."
        )
    job_kwargs = {"lateness": options.lateness} if options.lateness else {}
    _run_streaming_job(
        options,
        job_factory(
            source_df, _store(spark, options), _progress(spark, options), **job_kwargs
        ),
    )


def run_models(spark: SparkSession, options: Options) -> None:
    """Publish and/or test the two models. Catalog stores use persistent views. Exit with status 1 if a test fails."""
    store = _store(spark, options)
    if options.action in ("build", "all"):
        models.publish_models(store)
        if options.database:
            models.register_models(store, options.database)
    if options.action in ("test", "all"):
        results_df = models.check_models(store)
        results_df.show(truncate=False)
        models.require_checks_passed(results_df)


def show_model(spark: SparkSession, options: Options) -> None:
    """Read a published model by name, optionally filtered to a date range."""
    store = _store(spark, options)
    table = models.MODELS[options.name].table
    _output_result(
        store.read(
            table, list_days_between(store, table, options.first_day, options.last_day)
        ),
        options,
    )


def query(spark: SparkSession, options: Options) -> None:
    """Run a SQL query against the tables and models of a catalog store."""
    spark.catalog.setCurrentDatabase(CatalogStore(spark, options.store).database)
    _output_result(spark.sql(options.text), options)


def review(spark: SparkSession, options: Options) -> None:
    """List the anomalies in a date range joined to their candles, and flag broken references."""
    _output_result(
        review_anomalies(_store(spark, options), options.first_day, options.last_day),
        options,
    )


def status(spark: SparkSession, options: Options) -> None:
    """Show a stream's recorded metrics or offsets, latest batch first. Safe to use while the stream is running."""
    batches_df = RECORD_READERS[options.what](
        _store(spark, options), resolve_checkpoint_dir(spark, options.progress)
    )
    _output_result(batches_df.orderBy(F.desc("batch")), options)


def expire(spark: SparkSession, options: Options) -> None:
    """Persist the candles for expired days of the tick log, delete those days' ticks, and compact the rest."""
    expire_ticks(_store(spark, options), options.keep_days)


def redrive(spark: SparkSession, options: Options) -> None:
    """Repair quarantined messages that have only formatting errors, and correct the affected candles."""
    result = redrive_messages(_store(spark, options))
    print(f"Recovered {result.recovered} messages and left {result.left}.")


def compact(spark: SparkSession, options: Options) -> None:
    """Compact recent upserts into the candle table's daily partitions so other engines can read them."""
    _store(spark, options).compact(CANDLES)


def run_backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild candles from the tick log, log the rolling detector's anomalies, or restate them from cleaned ticks."""
    store = _store(spark, options)
    if options.what == "candles":
        backfill.backfill_candles(store, store.read(TICK_LOG))
    elif options.what == "restatement":
        backfill.restate_anomalies(store, store.read(RAW_TICKS), _rule(options))
    else:
        backfill.backfill_anomalies(store, store.read(CANDLES), _rule(options))


def replay(spark: SparkSession, options: Options) -> None:
    """Republish the tick log as trade messages."""
    store = _store(spark, options)
    loading.quarantine_rejected_rows(
        store, RAW_TICKS, validate_ticks(store.read(RAW_TICKS))
    )
    open_topic(spark, options.topic).publish(
        encode_ticks(filter_complete_ticks(store.read(RAW_TICKS)))
    )


def deliver(spark: SparkSession, options: Options) -> None:
    """Send pending alerts from the outbox, optionally grouping stale alerts into one digest per symbol."""
    transport = _transport(spark)
    if transport is None:
        raise SystemExit(f"Set {WEBHOOK_ENV_VAR} to the webhook's address.")
    store = _store(spark, options)
    if options.digest_after is not None:
        cutoff = shift_timestamp(F.current_timestamp(), -options.digest_after * MINUTE)
        if deliver_digests(store, transport, cutoff).pending:
            raise SystemExit(
                "Some digests could not be sent, so the other alerts wait as well."
            )
    Outbox(store).deliver(transport)


def chain(spark: SparkSession, options: Options) -> None:
    """Run the batch pipeline on a directory of frames to store candles, anomalies and tested models."""
    frames_df = (
        spark.read.schema(FEED_FRAMES.schema)
        .option("recursiveFileLookup", "true")
        .parquet(options.frames)
    )
    run_incremental_pipeline(
        _store(spark, options),
        frames_df,
        _build_subscription(spark, options),
        _rule(options),
    ).show(truncate=False)


def run(spark: SparkSession, options: Options) -> None:
    """Run a built-in plan on a recording and show or save the result."""
    plan = all_plans()[options.plan]
    writes_tables = "out_dir" in inspect.signature(plan).parameters
    _output_result(
        plan(
            spark,
            options.recording,
            **({"out_dir": options.tables} if writes_tables else {}),
        ),
        options,
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


_SETTING_ARG_KWARGS = {
    "type": _parse_setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def build_session_settings(options: Options) -> dict[str, str]:
    """Build the Spark config for a command. A Kafka address adds the Kafka connector unless ``--packages`` is set."""
    addresses = (getattr(options, name, None) or "" for name in ("topic", "source"))
    needs_kafka = any(address.startswith("kafka://") for address in addresses)
    packages = (
        options.packages
        if options.packages is not None
        else KAFKA_PACKAGE if needs_kafka else ""
    )
    return ({"spark.jars.packages": packages} if packages else {}) | dict(options.conf)


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = ("store", "topic", "stream", "rule", "feed", "days", "result")
    parsers = {name: argparse.ArgumentParser(add_help=False) for name in names}

    store_parser = parsers["store"]
    location = os.environ.get(STORE_ENV_VAR)
    store_parser.add_argument(
        "--sink",
        default=os.environ.get(SINK_ENV_VAR, SINK_NAMES[0]),
        help=f"one of {', '.join(SINK_NAMES)}",
    )
    store_parser.add_argument(
        "--store",
        default=location,
        required=not location,
        help="folder, catalog database or JDBC URL",
    )
    store_parser.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("OURS", "THEIRS"),
        help="a column's name in an existing table",
    )
    store_parser.add_argument(
        "--column-type",
        **_SETTING_ARG_KWARGS,
        help="a database's type for a Spark type, like string=LONGTEXT",
    )

    parsers["topic"].add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )

    stream_parser = parsers["stream"]
    stream_parser.add_argument(
        "--progress",
        required=True,
        help="shared folder for the stream's saved progress",
    )
    stream_parser.add_argument(
        "--fresh",
        action="store_true",
        help="start with empty progress; tables are kept",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    stream_parser.add_argument(
        "--read-option",
        **_SETTING_ARG_KWARGS,
        help="an option of the topic's reader, like maxOffsetsPerTrigger=1000000",
    )
    stream_parser.add_argument(
        "--every", default="20 seconds", help="time between batches"
    )

    parsers["rule"].add_argument(
        "--lookback",
        type=int,
        default=DEFAULT_RULE.lookback,
        help="candles in a baseline",
    )
    parsers["rule"].add_argument(
        "--min-history",
        type=int,
        default=DEFAULT_RULE.min_history,
        help="candles needed for a score",
    )
    parsers["rule"].add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_RULE.threshold,
        help="score an anomaly must exceed",
    )

    parsers["feed"].add_argument(
        "--frames",
        required=True,
        help="folder in which captured frames land as Parquet",
    )
    subscription_group = parsers["feed"].add_mutually_exclusive_group(required=True)
    subscription_group.add_argument("--symbols", nargs="+", help="the symbols to keep")
    subscription_group.add_argument(
        "--pairs", help="Parquet listing whose subscribed symbols to keep"
    )

    parsers["days"].add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="the first UTC day, like 2025-01-31",
    )
    parsers["days"].add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="the last UTC day, which is included",
    )

    parsers["result"].add_argument(
        "--result", help="new folder to save the whole result in as Parquet"
    )
    parsers["result"].add_argument(
        "--rows", type=int, default=20, help="rows to show if it is not saved"
    )
    return parsers


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickspark", description="Trade candles and anomaly detection on Spark."
    )
    parser.add_argument("--master", help="the Spark master's address")
    parser.add_argument("--conf", **_SETTING_ARG_KWARGS, help="a Spark setting")
    parser.add_argument(
        "--packages",
        help="Maven coordinates of connectors and JDBC drivers, separated by commas",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None], *groups: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[parent_parsers[group] for group in groups],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("init", init, "store").add_argument(
        "--recording", help="folder of recorded tables to load"
    )
    add_command("publish", publish, "feed", "topic", "store", "stream")
    stream_parser = add_command("stream", stream, "topic", "store", "stream", "rule")
    stream_parser.add_argument(
        "--lateness", help='how late a trade may be, like "1 hour"; bounds the state'
    )
    stream_parser.add_argument(
        "--arrival-order",
        action="store_true",
        help="open and close by arrival, not trade time",
    )
    stream_parser.add_argument(
        "--once-per-candle",
        action="store_true",
        help="don't alert again on a candle's revisions",
    )
    stream_parser.add_argument(
        "--batch-limit",
        type=int,
        help="most messages per batch; also records the offsets read",
    )
    stream_parser.add_argument(
        "--measure",
        action="store_true",
        help="record each batch's watermark, state and duration",
    )
    stream_parser.add_argument(
        "--log-ticks",
        action="store_true",
        help="also append the trades to the tick log",
    )
    stream_parser.add_argument(
        "--recover",
        action="store_true",
        help="with --fresh: start from the tick log, not empty",
    )
    add_command("archive", archive, "topic", "store", "stream")
    monitor_parser = add_command("monitor", monitor, "store", "stream")
    monitor_parser.add_argument("name", choices=list(MONITORS))
    monitor_parser.add_argument(
        "--source",
        required=True,
        help="the topic, or the folder of Parquet files to follow",
    )
    monitor_parser.add_argument(
        "--lateness",
        help=f"how late a row may be, for {', '.join(WATERMARKED_MONITORS)}",
    )
    models_parser = add_command("models", run_models, "store")
    models_parser.add_argument("action", choices=["build", "test", "all"])
    models_parser.add_argument(
        "--database",
        help="for other sinks: a database of Spark's catalog to copy the models to",
    )
    add_command("show", show_model, "store", "days", "result").add_argument(
        "name", choices=list(models.MODELS)
    )
    add_command("sql", query, "store", "result").add_argument("text", help="the query")
    add_command("review", review, "store", "days", "result")
    status_parser = add_command("status", status, "store", "result")
    status_parser.add_argument("what", choices=list(RECORD_READERS))
    status_parser.add_argument(
        "--progress", required=True, help="the stream's progress folder"
    )
    expire_parser = add_command("expire", expire, "store")
    expire_parser.add_argument(
        "--keep-days",
        type=int,
        required=True,
        help="how many of the latest days with ticks stay",
    )
    add_command("redrive", redrive, "store")
    add_command("compact", compact, "store")
    backfill_parser = add_command("backfill", run_backfill, "store", "rule")
    backfill_parser.add_argument(
        "what", choices=["candles", "anomalies", "restatement"]
    )
    add_command("replay", replay, "topic", "store")
    deliver_parser = add_command("deliver", deliver, "store")
    deliver_parser.add_argument(
        "--digest-after",
        type=int,
        metavar="MINUTES",
        help="sum up the alerts that are older",
    )
    add_command("chain", chain, "feed", "store", "rule")
    run_parser = add_command("run", run, "result")
    run_parser.add_argument(
        "plan", choices=list(all_plans()), metavar="plan", help="one of %(choices)s"
    )
    run_parser.add_argument(
        "--recording",
        required=True,
        help="folder of recorded tables, or a Parquet store",
    )
    run_parser.add_argument(
        "--tables", help="folder for the tables that the plan writes"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status. Clean up scratch tables unless the caller supplied the session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    session = spark or build_session(options.master, build_session_settings(options))
    try:
        options.command(session, options)
    except HANDLED_ERRORS as exc:
        _log.error("%s", exc)
        return 1
    finally:
        if spark is None:
            cleanup_scratch(session)
    return 0
