"""Sort suffixes and compute their longest previous factors (LPF) within a single task.

See Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications" (2008):
among earlier suffixes, the nearest one on either side in suffix order has the longest common
prefix (LCP).
"""

import numpy as np

_BYTE_STEPS = 256 ** np.arange(8, dtype=np.uint64)


def to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian sort key, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def leading_bytes(words: np.ndarray, num_bytes: int) -> np.ndarray:
    """Zero all but the first ``num_bytes`` bytes of each word."""
    return (
        words if num_bytes >= 8 else words & ~np.uint64((1 << 8 * (8 - num_bytes)) - 1)
    )


def suffix_order(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, eight bytes per pass.

    Returns the sort order and each suffix's LCP length with its predecessor, capped at ``depth``.
    """
    words = to_uint64_words(data)
    order = np.argsort(leading_bytes(words[starts], depth))
    lcp = np.zeros(len(starts), np.int32)
    is_tied = np.arange(len(starts)) > 0
    for offset in range(0, depth, 8):
        key = leading_bytes(words[offset:][starts[order]], depth - offset)
        inversions = np.flatnonzero(is_tied[1:] & (key[1:] < key[:-1]))
        if len(inversions):
            group = np.cumsum(~is_tied)
            unsorted_idx = np.flatnonzero(
                np.isin(group, group[inversions], kind="table")
            )
            sorted_idx = unsorted_idx[
                np.lexsort((key[unsorted_idx], group[unsorted_idx]))
            ]
            order[unsorted_idx], key[unsorted_idx] = order[sorted_idx], key[sorted_idx]
        split_idx = np.flatnonzero(is_tied[1:] & (key[1:] != key[:-1])) + 1
        unmatched_bytes = np.searchsorted(
            _BYTE_STEPS, key[split_idx] ^ key[split_idx - 1], "right"
        )
        lcp[split_idx], is_tied[split_idx] = offset + 8 - unmatched_bytes, False
    lcp[is_tied] = depth
    return order, lcp


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, ordinals: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's maximum LCP with a suffix of smaller ordinal, capped at ``depth``."""
    order, lcp = suffix_order(data, starts, depth)
    ordinals = ordinals[order]
    left_lcp = _lcp_with_previous_smaller(ordinals, lcp)
    right_lcp = _lcp_with_previous_smaller(ordinals[::-1], np.roll(lcp[::-1], 1))[::-1]
    lpf = np.empty_like(lcp)
    lpf[order] = np.maximum(left_lcp, right_lcp)
    return lpf


def _lcp_with_previous_smaller(ordinals: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the LCP with the nearest preceding suffix of smaller ordinal, or 0 if none exists."""
    min_lcp = lcp.copy()
    _move_left(ordinals, lcp, ordinals, np.arange(len(ordinals)), min_lcp)
    return min_lcp


def _move_left(
    min_ordinals: np.ndarray,
    lcp: np.ndarray,
    thresholds: np.ndarray,
    cursors: np.ndarray,
    min_lcp: np.ndarray,
) -> None:
    """Move each cursor left past all entries greater than or equal to its threshold.

    Updates ``cursors`` and the running minimum ``min_lcp`` in place. Cursors on a pair boundary
    recurse into the array of pairwise minima, so even the longest scan takes O(log n) steps.
    """

    def step_left(active: np.ndarray) -> None:
        active = active[min_ordinals[cursors[active] - 1] >= thresholds[active]]
        cursors[active] = new_positions = cursors[active] - 1
        min_lcp[active] = np.minimum(min_lcp[active], lcp[new_positions])

    step_left(np.flatnonzero(cursors & 1 == 1))
    aligned = np.flatnonzero((cursors & 1 == 0) & (cursors > 0))
    if len(aligned):
        pair_minima = (
            np.minimum(values[:-1:2], values[1::2]) for values in (min_ordinals, lcp)
        )
        pair_cursors = cursors[aligned] >> 1
        pair_min_lcp = min_lcp[aligned]
        _move_left(*pair_minima, thresholds[aligned], pair_cursors, pair_min_lcp)
        cursors[aligned], min_lcp[aligned] = pair_cursors << 1, pair_min_lcp
        step_left(aligned[pair_cursors > 0])
