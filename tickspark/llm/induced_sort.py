"""Per-shard suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan 2009), and their permuted LCP arrays."""

from __future__ import annotations

import numpy as np

_PENDING = -1
# Suffixes are scanned in vectorized blocks. Below the minimum size, NumPy overhead makes a plain loop faster.
_SHORTEST_BLOCK, _LONGEST_BLOCK = 96, 2**15
_LOOK_AHEAD = 1024


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a non-negative integer sequence, in lexicographic order."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text position's predecessor in the suffix array and their longest common prefix (LCP) length.

    When both suffixes are preceded by the same symbol, the LCP is that of the previous position minus one
    (Kärkkäinen, Manzini and Puglisi 2009), so only the remaining pairs are compared. The predecessor of the
    smallest suffix is the empty suffix.
    """
    n = len(symbols)
    predecessors = np.full(n, n, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded = np.concatenate([[-2], symbols, [-1]], dtype=np.int32)
    active = np.flatnonzero((padded[:n] != padded[predecessors]) | (predecessors == n))
    match_ends = np.zeros(n, np.int64)
    pos = active
    predecessor_pos = predecessors[active]
    text = padded[1:]
    while len(active):
        match_ends[active] = pos
        matches = np.flatnonzero(text[pos] == text[predecessor_pos])
        active = active[matches]
        pos = pos[matches] + 1
        predecessor_pos = predecessor_pos[matches] + 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(n)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array with SA-IS. ``text`` must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    diffs = np.append(np.diff(text), 1)
    run_ends = np.flatnonzero(diffs)
    is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type)
    initial_order = sorter.induce(lms_positions[np.argsort(text[lms_positions])])
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _name_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms) - 1)[sorted_lms]
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return sorter.induce(sorted_lms)


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sort_order: np.ndarray
) -> np.ndarray:
    """Dense-rank the leftmost S-type (LMS) substrings given their ``sort_order``. Ranks are returned in text order."""
    starts = lms_positions[sort_order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[sort_order]
    is_equal = lengths[1:] == lengths[:-1]
    active_pairs, offset = np.flatnonzero(is_equal), 0
    while len(active_pairs):
        matches = (
            text[starts[active_pairs] + offset]
            == text[starts[active_pairs + 1] + offset]
        )
        is_equal[active_pairs[~matches]] = False
        active_pairs = active_pairs[matches & (lengths[active_pairs] > offset)]
        offset = offset + 1
    ranks = np.zeros(len(sort_order), np.int32)
    ranks[sort_order[1:]] = np.cumsum(~is_equal)
    return ranks


class _InducedSorter:
    """Induced sorter for one text. Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        counts = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        bucket_sizes = counts[::2] + counts[1::2]
        self.text = text
        self.ends = np.cumsum(bucket_sizes)
        self.starts = self.ends - bucket_sizes
        self.holds_smaller = np.repeat(
            np.tile([False, True], len(bucket_sizes)), counts
        )
        self.larger_before = np.append(np.int32(-1), np.where(is_s_type, -1, text)[:-1])
        self.smaller_before = np.append(
            np.int32(-1), np.where(is_s_type, text, -1)[:-1]
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Place sorted LMS suffixes at their bucket ends, then induce L-type suffixes forwards and S-type backwards."""
        n, symbols = len(self.text), self.text[sorted_lms]
        # Suffix 0 has no preceding symbol, so it serves as a placeholder in slots that the forward scan must skip.
        suffix_array = np.where(self.holds_smaller, np.int32(0), np.int32(_PENDING))
        suffix_array[
            self.ends[symbols]
            - np.cumsum(np.bincount(symbols))[symbols]
            + np.arange(len(sorted_lms))
        ] = sorted_lms
        _induce_pass(suffix_array, self.larger_before, self.starts.copy())
        suffix_array[self.holds_smaller] = _PENDING
        suffix_array[0] = n - 1
        _induce_pass(suffix_array[::-1], self.smaller_before, n - self.ends)
        return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Append each suffix's predecessor in the text to its bucket. All suffixes before the next pending slot are ready."""
    pos = 0
    n_ready = 0
    views = [memoryview(array) for array in (suffix_array, prev_symbols, bucket_heads)]
    while pos < len(suffix_array):
        block = suffix_array[pos : pos + min(2 * n_ready + _LOOK_AHEAD, _LONGEST_BLOCK)]
        first_pending = int((block == _PENDING).argmax())
        n_ready = first_pending if block[first_pending] == _PENDING else len(block)
        if n_ready < _SHORTEST_BLOCK:
            _induce_sequential(views[0][pos : pos + _SHORTEST_BLOCK], *views)
        else:
            _induce_vectorized(
                block[:n_ready], suffix_array, prev_symbols, bucket_heads
            )
        pos += max(n_ready, _SHORTEST_BLOCK)


def _induce_sequential(
    block: memoryview,
    suffix_array: memoryview,
    prev_symbols: memoryview,
    bucket_heads: memoryview,
) -> None:
    """Induce one suffix at a time. ``block`` is a view of ``suffix_array``, so pending slots are filled before use."""
    for suffix in block:
        if (symbol := prev_symbols[suffix]) >= 0:
            suffix_array[bucket_heads[symbol]] = suffix - 1
            bucket_heads[symbol] += 1


def _induce_vectorized(
    block: np.ndarray,
    suffix_array: np.ndarray,
    prev_symbols: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    symbols = prev_symbols.take(block)
    source_indices = (symbols >= 0).nonzero()[0]
    sort_keys = symbols.take(source_indices).astype(np.int64) << 32 | source_indices
    sort_keys.sort()
    symbols = sort_keys >> 32
    indices = np.arange(len(sort_keys))
    run_start = indices.copy()
    run_start[1:] *= symbols[1:] != symbols[:-1]
    slots = bucket_heads.take(symbols) + indices - np.maximum.accumulate(run_start)
    suffix_array[slots] = block.take(sort_keys & 0xFFFFFFFF) - 1
    bucket_heads[symbols] = slots + 1
