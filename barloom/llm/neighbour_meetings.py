"""Build comparison groups within NN-descent partitions.

A vector is shuffled to a partition once, as one *assignment* row. The task then arranges the rows
into small *comparison groups*, so each extra group costs an index rather than a copy of the vector.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import from_lists, runs

# Partition kinds.
CELL, NEIGHBOURHOODS, HUB = range(3)
CELL_ROWS, SLICE_ROWS = 48, 64
_MAX_BITS = 32

# The concatenated row indices of the groups, and the size of each group.
ComparisonGroups = tuple[np.ndarray, np.ndarray]


def build_comparison_groups(
    assignments: pa.RecordBatch, vectors: np.ndarray, tables: int, seed: int
) -> Iterator[ComparisonGroups]:
    """Yield the comparison groups for each partition kind.

    ``assignments`` must be sorted by ``hall`` and ``id``, and ``vectors`` holds each row's vector.
    A cell is split into finer cells by each of ``tables`` LSH tables, each row with ``hosts`` set
    is grouped with its neighbours, and a hub partition is a single group.
    """
    ids = assignments["id"].to_numpy()
    kind = assignments["kind"].to_numpy()
    _, sizes = runs(assignments["hall"].to_numpy())
    partition = np.repeat(np.arange(len(sizes)), sizes)

    indices = np.flatnonzero(kind == CELL)
    bits = np.ceil(np.log2(np.ceil(sizes / CELL_ROWS)))[partition[indices]]
    cells = assign_lsh_cells(vectors[indices], bits, tables, [seed, 1]).ravel()
    indices = np.repeat(indices, tables)
    yield _split_large_groups(
        indices,
        partition[indices] * (tables << _MAX_BITS) + cells,
        _hash_id_pairs(ids[indices], cells, seed),
    )

    centre, member = _build_neighbourhoods(assignments, ids, partition)
    yield _split_large_groups(
        member, centre, _hash_id_pairs(ids[member], ids[centre], seed)
    )

    indices = np.flatnonzero(kind == HUB)
    yield indices, runs(partition[indices])[1]


def assign_lsh_cells(
    vectors: np.ndarray, bits: np.ndarray, tables: int, seed: int | list[int]
) -> np.ndarray:
    """Return each vector's LSH cell in each table, using ``bits`` random hyperplanes."""
    planes = np.random.default_rng(seed).normal(
        size=(vectors.shape[1], tables * _MAX_BITS)
    )
    signatures = (
        np.packbits(vectors @ planes > 0, axis=1).view(np.uint32).astype(np.int64)
    )
    return (
        signatures & (1 << bits.astype(np.int64)[:, None]) - 1
        | np.arange(tables) << _MAX_BITS
    )


def hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Compute a seeded hash of each id using the SplitMix64 mixing steps."""
    bits = ids.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ bits >> 31) >> 1).astype(np.int64)


def _hash_id_pairs(ids: np.ndarray, other_ids: np.ndarray, seed: int) -> np.ndarray:
    return hash_ids(hash_ids(ids, seed) ^ other_ids, seed)


def _build_neighbourhoods(
    assignments: pa.RecordBatch, ids: np.ndarray, partition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (centre, member) row indices for each row with ``hosts`` set.

    The members are the centre itself, the rows in its ``sample`` (forward neighbours) and the rows
    whose ``sample`` contains it (reverse neighbours).
    """
    sampled_ids, counts = from_lists(assignments["sample"])
    indices = np.arange(len(ids))
    src = np.repeat(indices, counts)
    _, ranks = np.unique(np.concatenate([ids, sampled_ids]), return_inverse=True)
    row_keys, lookup_keys = np.split(
        np.concatenate([partition, partition[src]]) << 32 | ranks, [len(ids)]
    )
    dst = np.searchsorted(row_keys, lookup_keys)
    is_match = row_keys.take(dst, mode="clip") == lookup_keys
    src, dst = src[is_match], dst[is_match]
    centre = np.concatenate([indices, src, dst])
    member = np.concatenate([indices, dst, src])
    is_centre = np.asarray(assignments["hosts"])[centre]
    return np.divmod(
        np.unique(centre[is_centre] * len(ids) + member[is_centre]), len(ids)
    )


def _split_large_groups(
    members: np.ndarray, group_keys: np.ndarray, hashes: np.ndarray
) -> ComparisonGroups:
    """Group members by key, splitting groups larger than ``SLICE_ROWS`` into random slices."""
    order = np.lexsort((hashes, group_keys))
    starts, sizes = runs(group_keys[order])
    rank = np.arange(len(order)) - np.repeat(starts, sizes)
    size = np.repeat(sizes, sizes)
    num_slices = -(-size // SLICE_ROWS)
    return members[order], runs(group_keys[order], rank * num_slices // size)[1]
