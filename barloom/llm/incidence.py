"""Minimal compressed sparse row (CSR) matrices for token alignment."""

from dataclasses import dataclass

import numpy as np

from barloom.llm.arrays import concat_ranges, runs


@dataclass(frozen=True)
class Csr:
    """CSR matrix. Row ``i`` spans ``pointers[i]:pointers[i + 1]`` of ``columns`` and ``values``."""

    pointers: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, lengths: np.ndarray) -> "Csr":
        """Build a span-by-position incidence matrix for contiguous spans, such as tokens."""
        width = int(lengths.sum())
        return cls(
            _row_pointers(lengths), np.arange(width), np.ones(width, np.int32), width
        )

    @classmethod
    def of_members(cls, groups: np.ndarray, width: int) -> "Csr":
        """Build a matrix that one-hot encodes each row's group."""
        return cls(
            np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int32), width
        )

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.pointers) - 1

    @property
    def row_sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.pointers)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.height), self.row_sizes)

    def transposed(self) -> "Csr":
        """Return the transpose of the matrix."""
        order = np.argsort(self.columns, kind="stable")
        pointers = _row_pointers(np.bincount(self.columns, minlength=self.width))
        return Csr(pointers, self.rows[order], self.values[order], self.height)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply using Gustavson's algorithm (1978), summing scaled rows of ``other``.

        All rows are processed at once, so the scaled rows are merged by sorting instead of with a
        dense accumulator. The cost scales with the number of nonzero products.
        """
        sizes = other.row_sizes[self.columns]
        entry_indices = concat_ranges(other.pointers[self.columns], sizes)
        flat_indices = (
            np.repeat(self.rows, sizes) * other.width + other.columns[entry_indices]
        )
        products = np.repeat(self.values, sizes) * other.values[entry_indices]
        order = np.argsort(flat_indices, kind="stable")
        run_starts, _ = runs(flat_indices[order])
        rows, columns = np.divmod(flat_indices[order[run_starts]], max(other.width, 1))
        pointers = _row_pointers(np.bincount(rows, minlength=self.height))
        return Csr(
            pointers, columns, np.add.reduceat(products[order], run_starts), other.width
        )


def _row_pointers(row_sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(row_sizes, dtype=np.int64)])
