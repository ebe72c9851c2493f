"""Self-join 64-bit fingerprints within a Hamming distance by traversing pairs of trie nodes."""

from typing import NamedTuple

import numpy as np

from barloom.operators.components import local_components

_PAIRS_PER_STEP = 1 << 16


class Tries(NamedTuple):
    """Path-compressed binary tries. Leaves are stored first, in sorted order.

    A node covers the leaves ``first`` to ``last``; ``settled`` is their common prefix bitmask.
    """

    settled: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray


def build_tries(fingerprints: np.ndarray, trie_ids: np.ndarray) -> Tries:
    """Build one trie per trie id. Fingerprints must be sorted and distinct within each trie."""
    num_leaves = len(fingerprints)
    # Each pair of adjacent leaves diverges at one internal node, at their highest differing bit.
    splits = np.flatnonzero(trie_ids[1:] == trie_ids[:-1])
    suffix_masks = fingerprints[splits] ^ fingerprints[splits + 1]
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_masks |= suffix_masks >> shift
    heights = np.bitwise_count(suffix_masks)
    first = np.arange(num_leaves + len(splits))
    last = np.arange(num_leaves + len(splits))
    children = np.zeros((len(first), 2), np.int64)
    starting_at = np.arange(num_leaves)
    ending_at = np.arange(num_leaves)
    for height in np.unique(heights):
        inner = np.flatnonzero(heights == height)
        left = ending_at[splits[inner]]
        right = starting_at[splits[inner] + 1]
        node = inner + num_leaves
        children[node, 0], children[node, 1] = left, right
        first[node], last[node] = first[left], last[right]
        starting_at[first[node]] = ending_at[last[node]] = node
    return Tries(
        ~np.concatenate([np.zeros(num_leaves, np.uint64), suffix_masks]),
        first,
        last,
        children,
    )


def link_classes(
    fingerprints: np.ndarray, trie_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each leaf with the first leaf of its connected component.

    Leaves of the same trie are linked if their Hamming distance is at most ``max_distance``.
    Traversal starts at the two children of every internal node and expands the higher node of each
    pair. A pair is pruned once the prefix bits fixed in both nodes differ in more than
    ``max_distance`` positions, or when all its leaves are already connected. Depth-first order
    keeps the number of pending pairs small.
    """
    prefix_masks, first, last, children = build_tries(fingerprints, trie_ids)
    num_leaves = len(fingerprints)
    bits = fingerprints[first]
    labels = run_ids = np.arange(num_leaves)
    stack = [children[num_leaves:]]
    while stack:
        pairs = stack.pop()
        if len(pairs) > _PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2)
            continue
        left, right = pairs.T
        distances = np.bitwise_count(
            (bits[left] ^ bits[right]) & prefix_masks[left] & prefix_masks[right]
        )
        left, right = pairs[distances <= max_distance].T
        disconnected = labels[first[left]] != labels[first[right]]
        for node in (left, right):
            disconnected |= run_ids[first[node]] != run_ids[last[node]]
        left = left[disconnected]
        right = right[disconnected]
        higher = np.where(prefix_masks[left] <= prefix_masks[right], left, right)
        lower = left + right - higher
        is_match = higher < num_leaves
        if is_match.any():
            labels = local_components(
                num_leaves, labels[higher[is_match]], labels[lower[is_match]]
            )[labels]
            run_ids = np.cumsum(labels != np.roll(labels, 1))
        if not is_match.all():
            child_nodes = children[higher[~is_match]].ravel()
            stack.append(np.column_stack([child_nodes, np.repeat(lower[~is_match], 2)]))
    return labels
