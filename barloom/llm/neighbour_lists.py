"""Executor-side NN-descent steps: compare vectors within groups and update neighbour lists."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    from_lists,
    batch_slices,
    positions_by_value,
    concat_ranges,
    runs,
    start_offsets,
    to_lists,
    to_matrix,
)
from barloom.llm.neighbour_meetings import build_comparison_groups, hash_ids

CANDIDATES_SCHEMA = (
    "id long, neighbours array<long>, cosines array<double>, n_links long"
)
NEIGHBOUR_LIST_SCHEMA = f"{CANDIDATES_SCHEMA}, gained boolean, floor double, hub long, sample array<long>, close array<long>"

# Sentinel ``n_links`` value that distinguishes a candidate row from an existing neighbour list.
_OFFERED = -1
# A task merges and flushes its candidates once it has buffered this many entries.
_MAX_BUFFERED_ENTRIES = 1 << 20


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors to a float64 matrix of unit-norm rows."""
    rows = to_matrix(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass(frozen=True)
class NeighbourListBuilder:
    """Builds neighbour lists with an initial capacity of ``size``.

    A neighbour is a link if its cosine similarity is at least ``threshold``. ``tables`` is the
    number of LSH tables used to split a coarse cell's partition into finer cells.
    """

    threshold: float
    size: int
    seed: int
    tables: int = 1

    def join(self, assignments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Run the local join on a batch of partitions and merge the candidates for each vector."""
        ids, id_index = np.unique(assignments["id"].to_numpy(), return_inverse=True)
        buffer, num_entries = [], 0
        for sources, neighbours, cosines in self._compare(assignments):
            buffer.append(
                (id_index[sources] * len(ids) + id_index[neighbours], cosines)
            )
            num_entries += len(cosines)
            if num_entries >= _MAX_BUFFERED_ENTRIES:
                yield self._merged(ids, *map(np.concatenate, zip(*buffer)))
                buffer, num_entries = [], 0
        if num_entries:
            yield self._merged(ids, *map(np.concatenate, zip(*buffer)))

    def update(self, candidates: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Merge candidates into each neighbour list, doubling its capacity while links fill it.

        A list with no new entries has already been joined, so its ``sample`` is empty.
        """
        id_starts, row_counts = runs(ids := candidates["id"].to_numpy())
        input_link_counts = candidates["n_links"].to_numpy()
        ids, prev_link_counts = ids[id_starts], np.maximum.reduceat(
            input_link_counts, id_starts
        ).clip(0)
        neighbour, counts = from_lists(candidates["neighbours"])
        cosine, _ = from_lists(candidates["cosines"])
        src = np.repeat(np.repeat(np.arange(len(ids)), row_counts), counts)
        order = np.lexsort((neighbour, src))
        pair_starts, _ = runs(src[order], neighbour[order])
        cosine = np.maximum.reduceat(cosine[order], pair_starts)
        is_new = np.logical_and.reduceat(
            np.repeat(input_link_counts == _OFFERED, counts)[order], pair_starts
        )
        src, neighbour = src[order[pair_starts]], neighbour[order[pair_starts]]
        order = np.lexsort((-cosine, src))
        neighbour, cosine, is_new = neighbour[order], cosine[order], is_new[order]

        starts, candidate_counts = runs(src)
        rank = np.arange(len(src)) - starts[src]
        link_counts = np.add.reduceat(cosine >= self.threshold, starts, dtype=np.int64)
        capacity = self.size << np.frexp(link_counts // self.size)[1]
        length = np.minimum(candidate_counts, capacity)
        min_cosine = np.where(length == capacity, cosine[starts + length - 1], -np.inf)

        # All lists order their entries by the same hash, so lists in one cluster pick the same hub.
        hashes = hash_ids(neighbour, self.seed)
        min_hash = np.minimum.reduceat(
            np.where(rank < link_counts[src], hashes, hashes.max()), starts
        )
        hub = ids.copy()
        is_hub = (hashes == min_hash[src]) & (hashes < hash_ids(ids, self.seed)[src])
        hub[src[is_hub]] = neighbour[is_hub]
        pool_size = np.minimum(length, link_counts + self.size)[src]
        is_sampled = (rank < pool_size) & (
            hash_ids(hashes ^ ids[src], self.seed) % pool_size < self.size
        )
        has_changed = np.logical_or.reduceat(is_new & (rank < pool_size), starts)
        # Two vectors can only link to a common neighbour if within twice the threshold angle.
        is_close = is_sampled & (cosine >= 2 * max(self.threshold, 0) ** 2 - 1)

        def collect_lists(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
            return to_lists(values[mask], np.bincount(src[mask], minlength=len(ids)))

        entries = (
            collect_lists(values, rank < length[src]) for values in (neighbour, cosine)
        )
        samples = collect_lists(
            neighbour, is_sampled & has_changed[src]
        ), collect_lists(neighbour, is_close)
        hub = pa.array(hub, mask=link_counts < self.size)
        yield _to_record_batch(
            NEIGHBOUR_LIST_SCHEMA,
            ids,
            *entries,
            link_counts,
            link_counts > prev_link_counts,
            min_cosine,
            hub,
            *samples,
        )

    def _compare(self, assignments: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row index pairs and their cosine similarities from each comparison group.

        Includes every link, plus each row's nearest neighbours above its ``floor`` cosine.
        """
        unit_vectors = normalize_rows(assignments["vector"])
        side = assignments["side"].to_numpy()
        min_cosine = assignments["floor"].to_numpy()
        for row_indices, sizes in build_comparison_groups(
            assignments, unit_vectors, self.tables, self.seed
        ):
            starts = start_offsets(sizes)
            for size, groups in positions_by_value(sizes):
                for chunk in batch_slices(
                    np.full(len(groups), size * max(size, unit_vectors.shape[1])),
                    1 << 19,
                ):
                    members = row_indices[starts[groups[chunk], None] + np.arange(size)]
                    vectors = unit_vectors[members]
                    cosines = vectors @ vectors.transpose(0, 2, 1)
                    cosines[side[members][:, :, None] != -side[members][:, None, :]] = (
                        -np.inf
                    )
                    cosines[:, np.arange(size), np.arange(size)] = -np.inf
                    kth_cosine = np.sort(cosines, axis=2)[
                        :, :, -min(self.size, size), None
                    ]
                    is_nearest = (cosines >= kth_cosine) & (
                        cosines > min_cosine[members][:, :, None]
                    )
                    group, src, dst = selected = np.nonzero(
                        is_nearest | (cosines >= self.threshold)
                    )
                    yield members[group, src], members[group, dst], cosines[selected]

    def _merged(
        self, ids: np.ndarray, pair_keys: np.ndarray, cosine: np.ndarray
    ) -> pa.RecordBatch:
        """Build a candidate row per vector: its distinct links and ``size`` nearest non-links."""
        order = np.argsort(pair_keys)
        pair_starts, _ = runs(pair_keys[order])
        cosine = np.maximum.reduceat(cosine[order], pair_starts)
        src, neighbour = np.divmod(pair_keys[order[pair_starts]], len(ids))
        starts, candidate_counts = runs(src)
        link_counts = np.add.reduceat(cosine >= self.threshold, starts, dtype=np.int64)
        counts = np.minimum(candidate_counts, link_counts + self.size)
        selected = np.lexsort((-cosine, src))[concat_ranges(starts, counts)]
        entries = to_lists(ids[neighbour[selected]], counts), to_lists(
            cosine[selected], counts
        )
        return _to_record_batch(
            CANDIDATES_SCHEMA,
            ids[src[starts]],
            *entries,
            np.full(len(starts), _OFFERED),
        )


def _to_record_batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), [field.split()[0] for field in schema.split(", ")]
    )
