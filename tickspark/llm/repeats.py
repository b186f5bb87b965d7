"""Exact substring deduplication of a corpus, using suffix arrays over content-addressed shards.

A window is any ``min_bytes`` consecutive bytes of a text, and its anchor (minimizer) is the smallest hash among its
substrings of a fixed shorter length. Consecutive windows with the same anchor form a segment. Identical windows have
identical anchors, so partitioning segments by anchor co-locates all copies of a window. Each shard builds a suffix
array by induced sorting and flags windows whose longest common prefix (LCP) with an adjacent suffix is long enough.

Segments whose anchor occurs once in the corpus cannot repeat, so their bytes are never sent to a shard. Identical
segments are deduplicated and sent once with a count. A hot anchor with too many distinct segments for one shard, such
as that of a very common passage, has them repartitioned by longer anchors, and finally by the full windows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.batches import (
    flatten_binary_array,
    rolling_hashes,
    split_batches_by_size,
    align_batches_to_groups,
)
from tickspark.llm.columns import (
    WHITESPACE_CHARS,
    bind,
    document_key,
    text_bytes,
    row_struct,
)
from tickspark.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from tickspark.llm.scratch import Workspace, saved

_WINDOWS_PER_BATCH = 2**16
_SEPARATOR = 256


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Finds every byte covered by a substring of ``min_bytes`` that also occurs elsewhere, in the same text or another.

    All occurrences are flagged, including the first, and matches never cross document boundaries. A null text is
    treated as empty, and a text shorter than ``min_bytes`` is unchanged. A duplicate row counts as a second occurrence
    of its text. Null ids are allowed, other columns pass through unless they share a name with an output column, and
    empty input gives empty output. Texts are hashed in chunks, so task memory is a few copies of the longest text.
    """

    min_bytes: int = 400
    shard_bytes: int = 2**20

    def with_spans(self, docs: DataFrame, flag_bytes: int | None = None) -> DataFrame:
        """Add ``spans``: the maximal runs to remove, as byte offsets ``start`` and ``stop`` into the UTF-8 text.

        If ``flag_bytes`` (at most ``min_bytes``) is set, also add ``has_repeat``: whether a string that long repeats.
        """
        if flag_bytes is None:
            return self._marked(docs.drop("spans")).select("row.*", "spans")
        if flag_bytes > self.min_bytes:
            raise ValueError(
                f"Repeats of {flag_bytes} bytes are among the spans already."
            )
        flagged = (
            replace(self, min_bytes=flag_bytes)
            ._runs(_encode_texts(docs))
            .select("key", F.lit(True).alias("flag"))
        )
        # Every long repeat contains a short one, so only the flagged texts need the second pass.
        with Workspace(docs.sparkSession) as workspace:
            runs = self._runs(
                workspace.table(_encode_texts(docs).join(flagged, "key", "left_semi"))
            )
        annotated = _with_spans(
            docs.drop("spans", "has_repeat"), saved(flagged.join(runs, "key", "left"))
        )
        return annotated.select(
            "row.*", "spans", F.col("flag").isNotNull().alias("has_repeat")
        )

    def remove(self, docs: DataFrame, drop_emptied: bool = False) -> DataFrame:
        """Remove duplicate spans, expanded to character boundaries, from ``text``. Texts without spans are unchanged.

        With ``drop_emptied``, drop documents that the removal leaves empty or whitespace-only.
        """
        annotated = self._marked(docs)
        text = remaining_text(F.col("row.text"), F.col("spans"))
        if drop_emptied:
            annotated = annotated.filter(
                (F.size("spans") == 0) | text.rlike(f"[^{WHITESPACE_CHARS}]")
            )
        return annotated.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _marked(self, docs: DataFrame) -> DataFrame:
        return _with_spans(docs, self._runs(_encode_texts(docs)))

    def _runs(self, texts: DataFrame) -> DataFrame:
        """Return the ``runs`` of duplicated bytes for each ``key`` that has any."""
        anchor_lengths = sorted(
            {
                max(1, self.min_bytes // 3),
                self.min_bytes - self.min_bytes // 16,
                self.min_bytes,
            }
        )
        with Workspace(texts.sparkSession) as workspace:
            runs = self._repeated_windows(texts, anchor_lengths, workspace)
            return saved(
                _merge_runs_per_key(
                    runs.withColumn("stop", F.col("stop") + self.min_bytes - 1)
                )
            )

    def _repeated_windows(
        self, texts: DataFrame, anchor_lengths: Sequence[int], workspace: Workspace
    ) -> DataFrame:
        """Return, per text ``key``, the runs of offsets from ``start`` to ``stop`` where a repeated window begins."""
        occurrences = self._shared_stretches(texts, anchor_lengths[0], workspace)
        first_values = [
            F.first(name).alias(name) for name in ("anchor", "length", "data")
        ]
        by_content = occurrences.groupBy(F.col("digest").alias("key"))
        segments = workspace.table(
            by_content.agg(F.count("*").alias("copies"), *first_values)
        )
        bytes_per_anchor = segments.groupBy("anchor").agg(F.sum("length").alias("load"))
        max_load = self.shard_bytes if len(anchor_lengths) > 1 else math.inf
        hot_anchors = workspace.table(
            bytes_per_anchor.filter(F.col("load") > max_load).select("anchor")
        )
        runs = self._sorted_in_shards(
            segments.join(hot_anchors, "anchor", "left_anti"), segments, workspace
        )
        if not hot_anchors.isEmpty():
            # Two copies of a segment are enough to show that all its windows repeat.
            copy = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(2))))
            skewed = workspace.table(
                segments.join(hot_anchors, "anchor")
                .select("key", "data", copy)
                .select("key", "data")
            )
            skewed_runs = _merge_runs_per_key(
                self._repeated_windows(skewed, anchor_lengths[1:], workspace)
            )
            runs = workspace.table(
                runs.unionByName(skewed_runs.select("key", F.inline("runs")))
            )
        matches = occurrences.select("key", "digest", "offset").join(
            runs.withColumnRenamed("key", "digest"), "digest"
        )
        return matches.select(
            "key",
            *(
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("start", "stop")
            ),
        )

    def _shared_stretches(
        self, texts: DataFrame, anchor_bytes: int, workspace: Workspace
    ) -> DataFrame:
        """Return segments whose anchor occurs more than once, with their bytes. Counting anchors shuffles no text."""
        split_texts = partial(
            _split_by_anchor, window=self.min_bytes, anchor_bytes=anchor_bytes
        )
        schema = "key binary, offset int, length int, anchor long, occurrences int"
        segments = workspace.table(texts.mapInArrow(split_texts, schema))
        anchor_counts = segments.groupBy("anchor").agg(F.sum("occurrences").alias("n"))
        shared = workspace.table(anchor_counts.filter("n > 1").select("anchor"))
        loc = F.struct("offset", "length", "anchor")
        locations = workspace.table(
            segments.join(shared, "anchor")
            .groupBy("key")
            .agg(F.collect_set(loc).alias("wanted"))
        )

        def attach_bytes(data: Column) -> Column:
            return F.transform(
                "wanted",
                lambda x: x.withField(
                    "data", data.substr(x["offset"] + 1, x["length"])
                ),
            )

        joined = texts.join(
            locations.withColumn("wanted", F.sort_array("wanted")), "key"
        )
        occurrences = joined.select("key", F.inline(bind(F.col("data"), attach_bytes)))
        return workspace.table(occurrences.withColumn("digest", F.unhex(F.md5("data"))))

    def _sorted_in_shards(
        self, segments: DataFrame, all_segments: DataFrame, workspace: Workspace
    ) -> DataFrame:
        n_shards = math.ceil(
            (all_segments.agg(F.sum("length")).first()[0] or 1) / self.shard_bytes
        )
        shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard")
        sharded = segments.select(shard, "anchor", "key", "copies", "data").repartition(
            "shard"
        )
        find_repeats = partial(_find_repeats_in_shards, window=self.min_bytes)
        shard_runs = sharded.sortWithinPartitions("shard").mapInArrow(
            find_repeats, "key binary, start int, stop int"
        )
        n_windows = F.col("length") - self.min_bytes + 1
        duplicate_runs = segments.filter("copies > 1").select(
            "key", F.lit(0).alias("start"), n_windows.alias("stop")
        )
        return workspace.table(shard_runs.unionByName(duplicate_runs))


def _encode_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("key"), text_bytes(F.col("text")).alias("data")
    )


def _with_spans(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``spans``."""
    joined = docs.select(document_key().alias("key"), row_struct()).join(
        runs, "key", "left"
    )
    return joined.withColumn("spans", F.coalesce("runs", F.array()))


def remaining_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of the text that fall outside the spans."""

    def remove_spans(data: Column) -> Column:
        def align_offset(offset: Column, direction: int) -> Column:
            def skip_continuation(pos: Column, _: Column) -> Column:
                is_continuation = data.substr(pos + 1, F.lit(1)).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                )
                return F.when(is_continuation & (pos > 0), pos + direction).otherwise(
                    pos
                )

            return (
                F.aggregate(F.array_repeat(F.lit(0), 3), offset, skip_continuation)
                if whole_characters
                else offset
            )

        starts = F.array_prepend(
            F.transform(spans, lambda span: align_offset(span["stop"], 1)), 0
        )
        stops = F.array_append(
            F.transform(spans, lambda span: align_offset(span["start"], -1)),
            F.length(data),
        )
        parts = F.zip_with(
            starts,
            stops,
            lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
        )
        return F.concat_ws("", parts).cast("binary")

    return bind(text_bytes(text), remove_spans)


def remaining_text(text: Column, spans: Column) -> Column:
    """Return the text outside the spans, which are expanded to character boundaries. Without spans it is unchanged."""
    return F.when(
        F.size(spans) > 0,
        remaining_bytes(text, spans, whole_characters=True).cast("string"),
    ).otherwise(text)


def _merge_runs_per_key(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into sorted ``runs`` per ``key``. Intervals must not be nested."""
    grouped = df.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("runs")
    )
    runs = F.col("runs")
    first_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            F.get(runs, i - 1)["stop"] < run["start"], F.lit(True)
        ),
    )
    last_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run["stop"] < F.get(runs, i + 1)["start"], F.lit(True)
        ),
    )
    merged = F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("stop", last["stop"])
    )
    return grouped.withColumn("runs", merged)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into segments that share an anchor. Every window belongs to exactly one segment."""
    position_bits = (_WINDOWS_PER_BATCH + window).bit_length()
    for batch in split_batches_by_size(batches, "data", 2**22):
        data, offsets = flatten_binary_array(batch["data"])
        # Offsets of each text's first window and of the first window that would extend past its end.
        bounds = np.union1d(offsets, offsets - window + 1)
        segment_chunks = []
        for base in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
            hashes = rolling_hashes(
                data[base : base + _WINDOWS_PER_BATCH + window - 1], anchor_bytes
            )
            packed_hashes = hashes >> position_bits << position_bits | np.arange(
                len(hashes), dtype=np.uint64
            )
            minima = _sliding_minimum(packed_hashes, window - anchor_bytes + 1)
            low, high = np.searchsorted(bounds, [base, base + len(minima)])
            splits = np.union1d(
                np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1),
                bounds[low:high] - base,
            )
            anchor = hashes[minima[splits] & (2**position_bits - 1)].view(np.int64)
            row = np.searchsorted(offsets, base + splits, "right") - 1
            offset = base + splits - offsets[row]
            in_bounds = base + splits + window <= offsets[row + 1]
            # Periodic text repeats the same anchor many times; merge those windows, up to a bounded length.
            starts = np.flatnonzero(
                np.append(
                    True,
                    np.diff([anchor, row, in_bounds, offset // window]).any(axis=0),
                )
            )
            length = np.diff(splits[starts], append=len(minima)) + window - 1
            columns = [
                row[starts],
                offset[starts],
                length,
                anchor[starts],
                np.diff(starts, append=len(splits)),
            ]
            segment_chunks.append(np.array(columns)[:, in_bounds[starts]])
        if segment_chunks:
            row, offset, length, anchor, occurrences = np.concatenate(
                segment_chunks, axis=1
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row),
                    "offset": offset.astype(np.int32),
                    "length": length.astype(np.int32),
                    "anchor": anchor,
                    "occurrences": occurrences.astype(np.int32),
                }
            )


def _find_repeats_in_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in single-copy segments. Others are indexed only if they share an anchor with one."""
    for batch, bounds in align_batches_to_groups(batches, ["shard"]):
        for start, stop in itertools.pairwise(bounds):
            shard = batch.slice(start, stop - start)
            anchors = shard["anchor"].to_numpy()
            shard = shard.filter(
                np.isin(anchors, anchors[shard["copies"].to_numpy() == 1])
            )
            if shard.num_rows:
                yield _find_repeated_runs(shard, window)


def _find_repeated_runs(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(shard["data"])
    symbols = np.insert(data.astype(np.int16), offsets[1:], _SEPARATOR)
    offsets = offsets + np.arange(len(offsets))
    adjacent_suffix, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))
    is_repeated = lcp >= window
    is_repeated[adjacent_suffix[is_repeated]] = True
    is_repeated &= np.repeat(shard["copies"].to_numpy() == 1, np.diff(offsets))
    is_repeated &= np.arange(len(symbols)) + window < np.repeat(
        offsets[1:], np.diff(offsets)
    )
    start, stop = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    row = np.searchsorted(offsets, start, "right") - 1
    start, stop = ((bound - offsets[row]).astype(np.int32) for bound in (start, stop))
    return pa.record_batch(
        {"key": shard["key"].take(row), "start": start, "stop": stop}
    )
