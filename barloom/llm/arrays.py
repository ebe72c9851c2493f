"""Task-local helpers for ragged arrays, stored as flat values plus a length per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flattened array, given the row lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum(dtype=np.int64)
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each row; an empty row sums to 0."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows with equal keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value in ascending order, with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    for start, count in zip(*runs(values[order])):
        yield int(values[order[start]]), order[start : start + count]


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``max_size``; an oversized row gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        cutoff = np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and row lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into values and row lengths, treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0)
    return np.asarray(pc.list_flatten(column)), np.asarray(lengths, dtype=np.int64)


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary column from flat bytes and row lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, (offsets, data))]
    )


def from_binary(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row lengths of an Arrow binary column, which must have no nulls."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of vectors to a matrix, zero-padding shorter vectors."""
    values, lengths = from_lists(column)
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix
