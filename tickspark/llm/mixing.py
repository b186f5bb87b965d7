"""Mix sources to target weights with a low-discrepancy schedule, using only built-in DataFrame functions.

Each source is a stream of documents, reshuffled every epoch and split into blocks of equal word count.
Slot ``i`` of the mix selects a source by mapping the ``i``-th van der Corput point through the cumulative
source weights, and the slot's rank within that source selects the block. Any contiguous range of the mix
therefore closely matches the target proportions.

Null is treated as a separate source. Null and empty texts have size 0 and are never selected. Duplicate rows and
rows with a null id are treated as regular documents. Other columns are ignored, and empty input gives an empty mix.
Ties in the shuffle order are broken by row hash. Each text, however long, is tokenized once to count its words.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.columns import (
    constant,
    div,
    document_key,
    row_struct,
    with_exclusive_prefix_sum,
    words,
)
from tickspark.llm.scratch import saved
from tickspark.operators.lookup import LookupTable

# Bin size, in blocks, used to turn the range join between points and source intervals into an equi-join.
_BLOCKS_PER_CELL = 256


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default`` for unlisted or null sources."""
    return F.coalesce(
        F.try_element_at(constant(dict(weights), "map<string,double>"), "source"),
        F.lit(default),
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted in code-point order with nulls last."""
    return constant(list(weights), "array<double>")[F.col("source_rank") % len(weights)]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix of sources.

    ``documents`` has one row per input row: row_id, key, doc_id, source, size. ``sources`` has source,
    source_size, weight and target. ``pieces`` defines the mix when sorted by ``slot`` and ``position``:
    each row selects ``n_words`` words of a document, starting at ``first_word``, for the given ``epoch``.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, sampled word count and assigned ``slots``."""
        slots = F.sort_array(F.collect_set("slot")).alias("slots")
        doc_totals = self.pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken"), slots
        )
        df = _join_sources(self.documents, self.sources).join(
            doc_totals, "row_id", "left"
        )
        df = df.withColumns(
            {
                "taken": F.coalesce("taken", F.lit(0)),
                "slots": F.coalesce("slots", F.array()),
            }
        )
        return df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "slots"
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the selected documents in mix order, once for each epoch that includes them.

        Documents are returned whole at their start position, so a source exceeds its target by less than one document.
        """
        start_positions = self.pieces.filter("first_word = 0").select(
            "key", "slot", "position"
        )
        distinct_docs = docs.select(
            _mixing_key().alias("key"), row_struct()
        ).dropDuplicates(["key"])
        return (
            distinct_docs.join(start_positions, "key")
            .sort("slot", "position")
            .select("row.*")
        )


def select_with_position(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a Parquet table and add each row's zero-based ``position`` in the table.

    Spark writes sorted output in order but may read the files back in any order. This recovers the order of a mix.
    """
    docs = docs if docs.inputFiles() else saved(docs)
    metadata = docs.metadataColumn("_metadata")
    df = docs.select(
        *columns,
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("position"),
    )
    file_row_counts = df.groupBy("file").agg((F.max("position") + 1).alias("n"))
    file_offset = F.sum("n").over(Window.orderBy(F.length("file"), "file")) - F.col("n")
    offset_df = LookupTable(
        file_row_counts.select("file", file_offset.alias("before"))
    ).joined_to(df, ["file"])
    return offset_df.select(
        *columns, (F.col("before") + F.col("position")).alias("position")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
    tokenizer: Callable[[Column], Column] = words,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus size from the doc_id, text and source columns.

    ``weight`` is an expression over source, source_rank and source_size. Each source is capped at ``max_epochs``
    times its size, and the excess is redistributed to the others by weight. Each source contributes exactly its
    target, rounded down to whole words, so only its last block may be partial. The plan is deterministic.
    """
    doc_sizes = docs.select(
        _mixing_key().alias("key"),
        "doc_id",
        "source",
        F.size(tokenizer(F.col("text"))).cast("long").alias("size"),
    )
    documents = saved(doc_sizes.withColumn("row_id", F.monotonically_increasing_id()))
    sources = saved(_allocate_targets(documents, weight, total_share, max_epochs))
    slots = _schedule_blocks(sources, block_words)
    pieces = _split_into_blocks(documents, sources, block_words, seed).join(
        slots, ["source_rank", "block"]
    )
    columns = (
        "slot",
        "position",
        "source",
        "row_id",
        "key",
        "doc_id",
        "epoch",
        "first_word",
        "n_words",
    )
    return MixPlan(documents, sources, pieces.select(*columns))


def _mixing_key() -> Column:
    return F.unhex(
        F.md5(F.concat(document_key(), F.to_json(F.struct("source")).cast("binary")))
    )


def _join_sources(documents: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "listed")
    return documents.join(sources, F.col("source").eqNullSafe(F.col("listed"))).drop(
        "listed"
    )


def _allocate_targets(
    documents: DataFrame, weight: Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate word targets by water-filling over one row per source, redistributing the excess of capped sources."""
    global_window = Window.partitionBy()
    sources = (
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn(
            "source_rank",
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "room",
            F.when(
                F.col("weight") > 0, F.col("source_size") * float(max_epochs)
            ).otherwise(0.0),
        )
    )
    saturation_window = Window.orderBy(F.try_divide("room", "weight"), "source_rank")
    allocated = F.sum("room").over(saturation_window) - F.col("room")
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * float(total_share) - allocated,
        remaining_weight,
    )
    return (
        sources.withColumn("level", level)
        .withColumn(
            "target",
            F.least("room", F.max("level").over(global_window) * F.col("weight")),
        )
        .withColumn("quota", F.floor("target"))
        .drop("room", "level")
    )


def _reverse_bits(index: Column, n_bits: int) -> Column:
    shifted_bits = (
        F.shiftleft(F.getbit(index, F.lit(bit)).cast("long"), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    return functools.reduce(operator.add, shifted_bits)


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign every block of every source to a slot in the mix.

    A full period of the sequence places at least as many points in a source's interval as the source has blocks.
    Surplus slots are left empty and all fall at the end of the mix.
    """
    block_counts = sources.filter("quota > 0").select(
        "source_rank",
        div(F.col("quota") + block_words - 1, block_words).alias("blocks"),
    )
    total_blocks = block_counts.agg(F.sum("blocks")).first()[0] or 0
    n_bits = max(1, (total_blocks - 1).bit_length())
    upper_bound = F.sum("blocks").over(Window.orderBy("source_rank"))
    intervals = block_counts.withColumn("upper", upper_bound).withColumn(
        "lower", F.col("upper") - F.col("blocks")
    )
    bins = F.sequence(
        div(F.col("lower"), _BLOCKS_PER_CELL), div(F.col("upper") - 1, _BLOCKS_PER_CELL)
    )
    point = div(
        _reverse_bits(F.col("slot"), n_bits).cast("decimal(19,0)") * total_blocks,
        2**n_bits,
    )
    points = (
        sources.sparkSession.range(2**n_bits).toDF("slot").withColumn("point", point)
    )
    slots = (
        points.withColumn("cell", div(F.col("point"), _BLOCKS_PER_CELL))
        .join(intervals.withColumn("cell", F.explode(bins)), "cell")
        .filter("point >= lower AND point < upper")
        .select("slot", "source_rank", "blocks")
    )
    bucket = div(F.col("slot"), math.isqrt(2**n_bits))
    ranked_slots = with_exclusive_prefix_sum(
        slots, "block", F.lit(1), "source_rank", bucket, ["slot"]
    )
    return ranked_slots.filter("block < blocks").select("source_rank", "block", "slot")


def _split_into_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate at its quota and split at block boundaries."""
    last_epoch = div(F.col("quota") - 1, F.col("source_size"))
    epoch_df = (
        _join_sources(documents.filter("size > 0"), sources.filter("quota > 0"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    )
    n_buckets = F.ceil(F.sqrt("source_rows"))
    bucket = F.col("epoch") * n_buckets + F.pmod("draw", n_buckets)
    offset_df = with_exclusive_prefix_sum(
        epoch_df,
        "offset",
        F.col("size"),
        "source_rank",
        bucket,
        ["draw", "key", "row_id"],
    )
    offset = F.col("offset")
    stop = F.least(F.col("offset") + F.col("size"), F.col("quota"))
    pieces = offset_df.filter(offset < stop).withColumn(
        "block",
        F.explode(F.sequence(div(offset, block_words), div(stop - 1, block_words))),
    )
    block_start = F.col("block") * block_words
    start = F.greatest(offset, block_start)
    return pieces.withColumns(
        {
            "position": start - block_start,
            "first_word": start - offset,
            "n_words": F.least(stop, block_start + block_words) - start,
        }
    )
