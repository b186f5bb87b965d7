"""Alert throttling: an alert is sent only if the cooldown since its channel's last sent alert has elapsed.

Each decision depends on the previous one. To parallelize the work, each channel is split into time slices:

1. Compute each slice's candidate *entry points*: its timestamps up to and including the first one at least a
   cooldown after its first row. Regardless of earlier slices, the slice's first alert is one of these.
   For each candidate, compute the slice's resulting last alert.
2. Scan only the channel's candidates, slice by slice, to find the actual entry points.
3. Throttle each slice independently, starting from its actual entry point.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.clock import bucket_number
from tickspark.operators.lookup import LookupTable
from tickspark.session import materialize

CHANNEL_KEY = ("symbol", "anomaly_type")
COOLDOWNS_PER_SLICE = 64

_SLICE_KEY = (*CHANNEL_KEY, "slice")


def throttle_detections(
    detections: DataFrame,
    cooldown_state: DataFrame,
    cooldown: int,
    slot: str | None = None,
) -> DataFrame:
    """Return the detections to send, with ``held_back`` counting those suppressed since the previous alert.

    The result also has one state row per channel, with a null id, the time of the last alert and the number
    suppressed since. Pass these rows as ``cooldown_state`` with the next batch. Among detections with the same
    timestamp, only the smallest id can be sent. Detections older than a channel's last alert are suppressed.
    """
    cooldown = max(cooldown, 1)
    rows = _build_time_slices(
        detections,
        cooldown_state,
        COOLDOWNS_PER_SLICE * cooldown,
        slot and f"{slot}/since",
    )
    entry_points = rows.groupBy(*_SLICE_KEY).applyInArrow(
        lambda group: _compute_entry_points(group, cooldown), rows.schema.toNullable()
    )
    resolved_entries = materialize(
        _apply_cooldown(entry_points, CHANNEL_KEY, cooldown), slot and f"{slot}/chained"
    )
    entry_times = resolved_entries.filter("id IS NOT NULL").select(
        *_SLICE_KEY, F.col("at").alias("entered_at")
    )
    eligible_rows = rows.join(entry_times, list(_SLICE_KEY), "left").filter(
        "resumes OR at >= entered_at"
    )
    remaining_alerts = _apply_cooldown(eligible_rows, _SLICE_KEY, cooldown).filter(
        "id IS NOT NULL AND (resumes OR at > entered_at)"
    )
    throttled = resolved_entries.unionByName(remaining_alerts.drop("entered_at"))
    return throttled.select(
        "id",
        *CHANNEL_KEY,
        F.timestamp_micros("at").alias("detected_at"),
        "z_score",
        "held_back",
    )


def _build_time_slices(
    detections: DataFrame, cooldown_state: DataFrame, width: int, slot: str | None
) -> DataFrame:
    """Deduplicate detections by channel and timestamp, and assign them to time slices.

    The slice containing a channel's saved state is flagged with ``resumes`` and also receives late-arriving rows.
    """
    deduplicated = detections.groupBy(*CHANNEL_KEY, "detected_at").agg(
        F.min("id").alias("id"),
        F.min_by("z_score", "id").alias("z_score"),
        (F.count("*") - 1).alias("held_back"),
    )
    saved_slices = LookupTable(
        cooldown_state.select(
            *CHANNEL_KEY, bucket_number("detected_at", width).alias("saved_slice")
        ),
        slot,
    )
    rows = saved_slices.joined_to(
        deduplicated.unionByName(cooldown_state), CHANNEL_KEY, "left"
    )
    slice_id = F.greatest(bucket_number("detected_at", width), "saved_slice")
    at = F.unix_micros("detected_at")
    slice_cols = {
        "slice": slice_id,
        "resumes": slice_id.eqNullSafe(F.col("saved_slice")),
        "at": at,
    }
    return rows.withColumns({**slice_cols, "last_at": at, "passed": F.expr("0L")}).drop(
        "detected_at", "saved_slice"
    )


def _apply_cooldown(rows: DataFrame, keys: Sequence[str], cooldown: int) -> DataFrame:
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(
        *keys, F.col("id").isNotNull(), "at"
    )
    return sorted_rows.mapInArrow(
        lambda batches: _throttle_batches(batches, keys, cooldown),
        rows.schema.toNullable(),
    )


def _with_columns(
    rows: pa.RecordBatch | pa.Table, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch | pa.Table:
    for name, values in columns.items():
        rows = rows.set_column(
            rows.schema.get_field_index(name), rows.schema.field(name), pa.array(values)
        )
    return rows


def _compute_entry_points(slice_rows: pa.Table, cooldown: int) -> pa.Table:
    """Return a slice's candidate entry points, whose counts together cover all of its detections.

    ``last_at`` is the time of the slice's last alert when starting from that entry point, and ``passed`` is the
    number of detections from the entry point up to, but excluding, that alert.
    """
    slice_rows = slice_rows.take(
        np.lexsort(
            (slice_rows["at"].to_numpy(), pc.is_valid(slice_rows["id"]).to_numpy())
        )
    )
    at = np.maximum.accumulate(slice_rows["at"].to_numpy())
    next_idx = np.searchsorted(at, at + cooldown)
    last_idx = np.where(next_idx < len(at), next_idx, np.arange(len(at)))
    while not np.array_equal(jump_idx := last_idx[last_idx], last_idx):
        last_idx = jump_idx
    num_entries = (
        1 if slice_rows["resumes"][0].as_py() else min(next_idx[0] + 1, len(at))
    )
    prefix_counts = np.append(0, np.cumsum(slice_rows["held_back"].to_numpy() + 1))
    return _with_columns(
        slice_rows[:num_entries],
        last_at=at[last_idx[:num_entries]],
        passed=prefix_counts[last_idx[:num_entries]] - prefix_counts[:num_entries],
        held_back=np.diff(prefix_counts[:num_entries], append=prefix_counts[-1]) - 1,
    )


def _select_sent_rows(
    is_group_start: np.ndarray, at: np.ndarray, expires_at: np.ndarray
) -> np.ndarray:
    """Return the indices of the rows to send. The input must be sorted by group and time.

    Each row points to the first row outside its cooldown, or to the next group's first row if there is
    none. The chain from row 0 is then traversed by pointer doubling.
    """
    unique_times, ranks = np.unique([at, expires_at], return_inverse=True)
    event_ranks, expiry_ranks = ranks.reshape(2, -1) + np.cumsum(is_group_start) * len(
        unique_times
    )
    jump_idx = np.append(
        np.searchsorted(np.maximum.accumulate(event_ranks), expiry_ranks), len(at)
    )
    sent_idx = np.zeros(1, np.int64)
    while sent_idx[-1] < len(at):
        sent_idx = np.append(sent_idx, jump_idx[sent_idx])
        jump_idx = jump_idx[jump_idx]
    return sent_idx[sent_idx < len(at)]


def _throttle_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], cooldown: int
) -> Iterator[pa.RecordBatch]:
    """Throttle record batches sorted by key and time, yielding the alerts and a final state row per group.

    Each input row represents ``held_back`` + 1 detections. A row with a null id holds saved cooldown state.
    """
    pending_state = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_state is None
            else pa.concat_batches([pending_state, batch])
        )
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
            for name in keys
        ]
        is_group_start = np.append(True, np.any(key_changes, axis=0))
        sent_idx = _select_sent_rows(
            is_group_start,
            batch["at"].to_numpy(),
            batch["last_at"].to_numpy() + cooldown,
        )
        suppressed_after = (
            np.add.reduceat(batch["held_back"].to_numpy() + 1, sent_idx)
            - batch["passed"].to_numpy()[sent_idx]
            - 1
        )
        alerts = _with_columns(
            batch.take(sent_idx),
            held_back=np.where(
                is_group_start[sent_idx], 0, np.roll(suppressed_after, 1)
            ),
        )
        yield alerts.filter(pc.is_valid(alerts["id"]))
        is_last = np.append(is_group_start[sent_idx[1:]], True)
        last_alerts = batch.take(sent_idx[is_last])
        suppressed_counts = suppressed_after[is_last]
        null_ids = pa.nulls(len(last_alerts), pa.int64())
        cooldown_state = _with_columns(
            last_alerts,
            id=null_ids,
            at=last_alerts["last_at"],
            held_back=suppressed_counts,
            passed=np.zeros_like(suppressed_counts),
        )
        yield cooldown_state[:-1]
        pending_state = cooldown_state[-1:]
    if pending_state is not None:
        yield pending_state
