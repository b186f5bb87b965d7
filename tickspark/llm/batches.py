"""NumPy views and byte hashing utilities for the Arrow batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_HASH_CHUNK_SIZE = 2**18


def slices(sizes: np.ndarray, max_total: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most ``max_total``. An oversized item gets its own range."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_total, "right")),
        )
        yield start, stop
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the binary ``column``, plus ``row_bytes`` of overhead per row, fits in ``max_bytes``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + row_bytes
        for start, stop in slices(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches sorted by ``keys`` to group boundaries, yielding each batch with its groups' row offsets.

    This avoids the per-group round trip of ``applyInArrow``, which is costly when most groups are small.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.append(0, np.flatnonzero(key_changed) + 1)
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
        remainder = batch.slice(offsets[-1])
    if remainder is not None and remainder.num_rows:
        yield remainder, np.array([0, remainder.num_rows])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix. Inverse of :func:`to_list_array`."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _polynomial_prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return prefix sums and scales such that ``(sums[j] - sums[i]) * scales[i]`` depends only on ``data[i:j]``."""
    terms = mix64(np.arange(1, 257)).take(data)
    terms *= np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return sums, np.cumprod(np.full(len(data), _HASH_BASE_INVERSE, np.uint64))


def rolling_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` bytes."""
    sums, scales = _polynomial_prefix_hashes(data)
    return (sums[window_size:] - sums[:-window_size]) * scales[
        : len(data) - window_size + 1
    ]


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of each run of bytes flagged by ``is_word_byte``. Runs never cross text boundaries."""
    word_mask = is_word_byte.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span found by :func:`find_word_spans`."""
    hashes = np.empty(len(starts), np.uint64)
    for lo, hi in slices(np.diff(stops, prepend=0), _HASH_CHUNK_SIZE):
        sums, scales = _polynomial_prefix_hashes(data[starts[lo] : stops[hi - 1]])
        local_starts = starts[lo:hi] - starts[lo]
        local_stops = stops[lo:hi] - starts[lo]
        hashes[lo:hi] = (sums[local_stops] - sums[local_starts]) * scales[local_starts]
    return mix64(hashes)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)
