"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

Each leaf stores ``rank * size + position`` for the pair starting at that position, and each
internal node stores the minimum of its children. The root is therefore the leftmost pair with the
lowest rank. A merge updates three leaves: those of its left token, its right token and the
preceding token.

Positions form a circular linked list whose last entry is always padding, so the boundaries need no
special handling.
"""

from collections.abc import Callable, Mapping

import numpy as np

NO_RANK = 1 << 30
PADDING = -1


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece of ``n`` bytes as token ids in ``O(n log n)`` time."""
    length = len(piece)
    size = 1 << length.bit_length()
    next_pos = list(range(1, size + 1))
    prev_pos = [size - 1, *range(size - 1)]
    sentinel = NO_RANK * size

    def leaf_value(pos: int) -> int:
        if next_pos[pos] >= length:
            return sentinel
        return ranks.get(piece[pos : next_pos[next_pos[pos]]], NO_RANK) * size + pos

    def update(pos: int, value: int) -> None:
        node = size + pos
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    tree = [sentinel] * size + [leaf_value(pos) for pos in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < sentinel:
        pos = tree[1] % size
        right_pos = next_pos[pos]
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        update(right_pos, sentinel)
        update(pos, leaf_value(pos))
        update(prev_pos[pos], leaf_value(prev_pos[pos]))

    ids, pos = [], 0
    while pos < length:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids


def merge_rows(
    byte_ids: np.ndarray, pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply vectorized BPE merges to many short pieces, with one piece and one tree per row.

    The width must be a power of two and every row must end in padding. The right token of each
    merged pair is replaced with padding.
    """
    num_rows, size = byte_ids.shape
    sentinel = NO_RANK * size
    positions = np.arange(size)
    trees = np.full((num_rows, 2 * size), sentinel)
    trees[:, size:-1] = (
        pair_ranks(byte_ids[:, :-1], byte_ids[:, 1:]) * size + positions[:-1]
    )
    for level in size >> np.arange(1, size.bit_length()):
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    ids, trees = byte_ids.flatten(), trees.ravel()
    next_pos, prev_pos = (
        np.tile(np.roll(positions, shift), num_rows) for shift in (-1, 1)
    )

    def update(offsets: np.ndarray, pos: np.ndarray, value: np.ndarray | int) -> None:
        tree_offsets, node = 2 * offsets, size + pos
        for _ in range(size.bit_length()):
            index = tree_offsets + node
            trees[index] = value
            node = node >> 1
            value = np.minimum(value, trees[index ^ 1])

    offsets = np.arange(num_rows) * size
    while len(offsets := offsets[trees[2 * offsets + 1] < sentinel]):
        merged_ids, pos = np.divmod(trees[2 * offsets + 1], size)
        predecessor = prev_pos[offsets + pos]
        right_pos = next_pos[offsets + pos]
        successor = next_pos[offsets + right_pos]
        ids[offsets + pos], ids[offsets + right_pos] = merged_ids, PADDING
        next_pos[offsets + pos], prev_pos[offsets + successor] = successor, pos
        update(offsets, right_pos, sentinel)
        update(
            offsets, pos, pair_ranks(merged_ids, ids[offsets + successor]) * size + pos
        )
        update(
            offsets,
            predecessor,
            pair_ranks(ids[offsets + predecessor], merged_ids) * size + predecessor,
        )
    return ids.reshape(num_rows, size)
