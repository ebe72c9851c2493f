"""Measure a neighbour graph's recall against exact search, using one scan of the vectors."""

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import positions_by_value, to_lists
from barloom.llm.neighbour_lists import normalize_rows

_SPACE_COLUMNS = ["space", "room", "bits"]
_NODE_COLUMNS = ["id", *_SPACE_COLUMNS, "vector"]
_BLOCK_ROWS = 1_024
# A probe's cosine similarity exceeds the threshold by this margin so rounding cannot drop its link.
_PROBE_MARGIN = 1e-4


@dataclass(frozen=True)
class Audit:
    """Synthetic ``probes`` with unused ids, and exact link counts by id in ``true_links``."""

    probes: pa.Table
    probe_ids: range
    true_links: dict[int, int]

    @classmethod
    def of(cls, nodes: DataFrame, threshold: float, sample_size: int) -> "Audit":
        """Build an audit of ``sample_size`` nodes and probes derived from as many other nodes.

        Only these sampled nodes are collected to the driver.
        """
        nodes = nodes.select(*_NODE_COLUMNS).withColumn(
            "vector", F.col("vector").cast("array<double>")
        )
        sample = (
            nodes.orderBy(F.xxhash64("id"))
            .limit(2 * sample_size)
            .toArrow()
            .combine_chunks()
        )
        sources = sample.slice(max(0, len(sample) - sample_size))
        probe_ids = _find_unused_ids(nodes, len(sources))
        columns = (
            probe_ids,
            *sources.select(_SPACE_COLUMNS).columns,
            _rotate_to_threshold(sources["vector"], threshold),
        )
        probes = pa.table(dict(zip(_NODE_COLUMNS, columns))).cast(
            _with_float32_vectors(sample.schema)
        )
        audited = pa.concat_tables(
            [sample.slice(0, sample_size), probes.cast(sample.schema)]
        )
        return cls(probes, probe_ids, _true_link_counts(nodes, audited, threshold))

    def with_probes(self, nodes: DataFrame) -> DataFrame:
        """Union the real nodes with the probes to form the input for graph construction."""
        real_nodes = nodes.select(*_NODE_COLUMNS)
        return (
            real_nodes.union(real_nodes.sparkSession.createDataFrame(self.probes))
            if self.probes
            else real_nodes
        )

    def is_real(self, node_id: Column) -> Column:
        """Return a predicate that excludes probe ids."""
        return (node_id < self.probe_ids.start) | (node_id >= self.probe_ids.stop)

    def recall(self, graph: DataFrame) -> float | None:
        """Return the mean recall of ``links`` for the sample or the probes, whichever is lower."""
        if not self.true_links:
            return None
        audited = graph.filter(
            f"id IN ({', '.join(f'{node_id}L' for node_id in self.true_links)})"
        )
        found_counts = dict(audited.select("id", F.size("links")).collect())
        recalls = ([], [])
        for node_id, true_count in self.true_links.items():
            recalls[node_id in self.probe_ids].append(
                min(1.0, found_counts.get(node_id, 0) / true_count)
            )
        return min(sum(group) / len(group) for group in recalls if group)


def _find_unused_ids(nodes: DataFrame, count: int) -> range:
    rng = random.Random(0)
    while True:
        start = rng.getrandbits(62)
        if nodes.filter(F.col("id").between(start, start + count)).isEmpty():
            return range(start, start + count)


def _with_float32_vectors(schema: pa.Schema) -> pa.Schema:
    """Use float32 vectors so that a union with the probes does not widen the vector type."""
    return schema.set(
        schema.get_field_index("vector"), pa.field("vector", pa.list_(pa.float32()))
    )


def _rotate_to_threshold(vectors: pa.ChunkedArray, threshold: float) -> pa.ListArray:
    """Randomly rotate each vector so its cosine with the original is just above ``threshold``."""
    unit_vectors = normalize_rows(vectors)
    dims = np.asarray(pc.list_value_length(vectors), np.int64)
    valid_mask = np.arange(unit_vectors.shape[1]) < dims[:, None]
    orthogonal = np.random.default_rng(0).normal(size=unit_vectors.shape) * valid_mask
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    cosine = np.where(dims > 1, np.clip(threshold + _PROBE_MARGIN, -1, 1), 1)[:, None]
    return to_lists(
        (cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal)[valid_mask], dims
    )


def _true_link_counts(
    nodes: DataFrame, audited: pa.Table, threshold: float
) -> dict[int, int]:
    """Count each audited node's links by blockwise exact search of its space, omitting zeros."""
    ids = audited["id"].to_numpy()
    queries_by_space = {
        space: (query_indices, normalize_rows(audited["vector"].take(query_indices)))
        for space, query_indices in positions_by_value(audited["space"].to_numpy())
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for space, row_indices in positions_by_value(batch["space"].to_numpy()):
                if space not in queries_by_space:
                    continue
                query_indices, query_vectors = queries_by_space[space]
                for start in range(0, len(row_indices), _BLOCK_ROWS):
                    block = batch.take(row_indices[start : start + _BLOCK_ROWS])
                    is_linked = (
                        query_vectors @ normalize_rows(block["vector"]).T >= threshold
                    )
                    link_counts[query_indices] += (
                        is_linked & (ids[query_indices, None] != block["id"].to_numpy())
                    ).sum(axis=1)
        yield pa.record_batch(
            {"id": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    partial_counts = nodes.drop("room", "bits").mapInArrow(
        count_links, "id long, links long"
    )
    return dict(partial_counts.groupBy("id").sum("links").collect())
