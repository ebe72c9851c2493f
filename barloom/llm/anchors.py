"""Minimizers: identical text windows get the same key, and adjacent windows usually do too.

The *anchor* of a window is the smallest hash among its substrings of half its length. See Roberts
et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004).
"""

from typing import NamedTuple

import numpy as np

from barloom.llm.suffix_arrays import leading_bytes, to_uint64_words

_CACHED_WINDOWS = 1 << 15
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within one text that share an anchor."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    text: np.ndarray


def anchor_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> AnchorRuns:
    """Group all ``length``-byte windows into runs. ``bounds`` delimits the texts in ``data``."""
    stops = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    split_points = np.union1d(bounds, stops)
    num_windows = max(0, len(data) - length + 1)
    anchor_chunks = [np.empty(0, np.uint64)]
    start_chunks = [np.empty(0, np.int64)]
    for chunk_start in range(0, num_windows, _CACHED_WINDOWS):
        chunk_end = min(chunk_start + _CACHED_WINDOWS, num_windows)
        anchors = _compute_anchors(data[chunk_start : chunk_end + length - 1], length)
        run_starts = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        run_starts[
            split_points[
                slice(*np.searchsorted(split_points, [chunk_start, chunk_end]))
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(run_starts)
        # Minimum hashes skew small; mixing redistributes them over the full 64-bit range.
        anchor_chunks.append(_mix_bits(anchors[run_starts]))
        start_chunks.append(run_starts + chunk_start)
    anchors = np.concatenate(anchor_chunks)
    starts = np.concatenate(start_chunks)
    run_lengths = np.diff(starts, append=num_windows)
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < stops[text_ids]
    return AnchorRuns(
        anchors[in_bounds],
        starts[in_bounds],
        run_lengths[in_bounds],
        text_ids[in_bounds],
    )


def window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte window at each start offset."""
    return _hash_words(to_uint64_words(data), starts, length)


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    ngram_size = (length + 1) // 2
    min_hashes = _hash_words(
        to_uint64_words(data), slice(len(data) - ngram_size + 1), ngram_size
    )
    span, target_span = 1, length - ngram_size + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _hash_words(
    words: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    state = _MULTIPLIER
    for offset in range(0, length, 8):
        state = _mix_bits(
            state + leading_bytes(words[offset:][starts], length - offset)
        )
    return state


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
