"""Find tickers with correlated daily changes.

Each ticker's changes are mean-centred and L2-normalized, so correlation reduces to a dot product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.operators.calendars import collect_distinct_dates
from barloom.operators.components import connected_components, local_components
from barloom.operators.skew import join_lookup_table
from barloom.operators.tiles import (
    BLOCK_KEY,
    assign_blocks,
    is_diagonal,
    get_tile_indices,
)
from barloom.session import materialize

STRONG_CORRELATION = 0.8

# Two tiles of this size produce a 32 MB matrix and roughly balance compute and shuffle cost.
TILE_SIZE = 2_048
# Each vector is shuffled once per tile in its sector, so tiles are large and multiplied in chunks.
SECTOR_TILE_SIZE = 32_768
_CHUNK_SIZE = 512


def build_change_vectors(prices: DataFrame, min_observations: int = 40) -> DataFrame:
    """Build a normalized ``vector`` per code over all dates in ``prices``, zero-filling gaps.

    Tickers with fewer than ``min_observations`` changes or with a constant series are excluded.
    """
    calendar = np.array(collect_distinct_dates(prices), dtype="datetime64[D]").astype(
        np.int64
    )

    def standardize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = batch["changes"].flatten()
            ticker_idx = batch["changes"].value_parent_indices().to_numpy()
            day_idx = np.searchsorted(calendar, changes.field("day").to_numpy())
            series = np.zeros((len(batch), len(calendar)))
            series[ticker_idx, day_idx] = changes.field("chg").to_numpy()
            has_variance = np.ptp(series, axis=1) > 0
            centred = series[has_variance] - series[has_variance].mean(
                axis=1, keepdims=True
            )
            normalized = centred / np.linalg.norm(centred, axis=1, keepdims=True)
            yield pa.record_batch(
                {
                    "code": batch["code"].filter(has_variance),
                    "vector": _to_lists(normalized),
                }
            )

    change = F.struct(
        F.unix_date("date").alias("day"), F.col("chg").cast("double").alias("chg")
    )
    return (
        prices.filter(all_present("chg"))
        .groupBy("code")
        .agg(F.collect_list(change).alias("changes"))
        .filter(F.size("changes") >= min_observations)
        .mapInArrow(standardize, "code string, vector array<double>")
    )


@dataclass(frozen=True)
class LshBands:
    """Random-hyperplane LSH (Charikar, 2002): ``bands`` signatures of ``bits`` sign bits each."""

    bits: int
    bands: int

    @classmethod
    def sized_for(
        cls, num_tickers: int, threshold: float, recall: float, bucket_size: int
    ) -> Self:
        """Choose ``bits`` to keep buckets near ``bucket_size``, and ``bands`` to reach ``recall``.

        ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for
        more strongly correlated pairs.
        """
        bits = max(3, math.ceil(math.log2(max(num_tickers, 1) / bucket_size)))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(bits, math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)))

    def buckets(self, vectors: np.ndarray, seed: int) -> np.ndarray:
        """Return each vector's bucket ID in every band."""
        shape = vectors.shape[1], self.bands * self.bits
        signs = vectors @ np.random.default_rng(seed).standard_normal(shape) > 0
        bit_weights = 1 << np.arange(self.bits, dtype=np.int32)
        return signs.reshape(-1, self.bands, self.bits) @ bit_weights


def find_correlated_pairs(
    vectors: DataFrame,
    threshold: float = STRONG_CORRELATION,
    recall: float = 0.995,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find pairs whose correlation ``r`` exceeds the threshold, using locality-sensitive hashing.

    Only tickers that share a hash bucket are compared, so a few pairs may be missed. Comparisons
    are exact, so there are no false positives. The bucket count grows with the number of tickers,
    and oversized buckets are tiled rather than truncated. To avoid duplicates, a pair is emitted
    only by the first band in which it collides.
    """
    vectors = materialize(vectors)
    lsh = LshBands.sized_for(vectors.count(), threshold, recall, tile_size // 2)

    @F.arrow_udf("array<int>")
    def hash_vectors(vector: pa.Array) -> pa.Array:
        return _to_lists(lsh.buckets(_to_matrix(vector), seed))

    def verify_candidates(block: pa.Table) -> pa.Table:
        left, right, r = _find_block_edges(block, threshold)
        # Rehashing is cheaper than shuffling all earlier bucket IDs with every copy of a vector.
        buckets_by_band = lsh.buckets(
            _to_matrix(block["vector"].combine_chunks()), seed
        ).T
        for bucket_ids in buckets_by_band[: block["band"][0].as_py()]:
            is_new_pair = bucket_ids[left] != bucket_ids[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
            r = r[is_new_pair]
        codes = block["code"]
        return pa.table({"one": codes.take(left), "other": codes.take(right), "r": r})

    hashed = vectors.select(
        "*", F.posexplode_outer(hash_vectors("vector")).alias("band", "bucket")
    )
    pairs = (
        assign_blocks(hashed, ["band", "bucket"], tile_size)
        .groupBy("band", "bucket", *BLOCK_KEY)
        .applyInArrow(verify_candidates, "one string, other string, r double")
    )
    return pairs.select(
        F.least("one", "other").alias("code_a"),
        F.greatest("one", "other").alias("code_b"),
        "r",
    )


def find_correlated_groups(
    vectors: DataFrame,
    sectors: DataFrame,
    threshold: float = STRONG_CORRELATION,
    tile_size: int = SECTOR_TILE_SIZE,
) -> DataFrame:
    """Find the exact connected components of strongly correlated tickers within each sector.

    For each code, returns the ``sector``, the component's smallest code and size, and the node
    degree (``links``). Each block emits a degree and one edge per member instead of every edge, so
    output stays linear in the block size even when all tickers are correlated. Tickers with
    identical vectors are deduplicated before comparison and represented by their smallest code.
    """

    def find_block_components(block: pa.Table) -> pa.Table:
        degrees, root = _compute_degrees_and_components(block, threshold)
        result = {
            "code": block["code"],
            "peer": block["code"].take(root),
            "links": degrees,
        }
        return pa.table(result).filter(degrees > 0)

    members = materialize(vectors.join(sectors.filter(all_present("sector")), "code"))
    content_hash = F.struct(
        *(F.xxhash64(F.lit(seed), "sector", "vector") for seed in range(2))
    )
    by_vector = members.groupBy("sector", "vector")
    deduped = materialize(
        by_vector.agg(F.min("code").alias("code"), F.count("*").alias("copies"))
    )
    edges = materialize(
        assign_blocks(deduped, ["sector"], tile_size)
        .groupBy("sector", *BLOCK_KEY)
        .applyInArrow(find_block_components, "code string, peer string, links long")
    )
    groups = connected_components(edges.select("code", "peer")).toDF(
        "code", "group_code"
    )
    group_lookup = materialize(
        deduped.select("code", "copies", content_hash.alias("content"))
        .join(groups, "code", "left")
        .join(edges.groupBy("code").agg(F.sum("links").alias("links")), "code", "left")
        .withColumn("group_code", F.coalesce("group_code", "code"))
        .withColumn("links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter(F.col("links") > 0)
    )
    group_sizes = group_lookup.groupBy("group_code").agg(
        F.sum("copies").alias("group_size")
    )
    group_lookup = join_lookup_table(
        group_lookup, group_sizes, ["group_code"], "code"
    ).drop("code")
    return join_lookup_table(
        members.withColumn("content", content_hash), group_lookup, ["content"], "code"
    ).select(
        "code",
        "sector",
        F.coalesce("group_code", "code").alias("group_code"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.zeroifnull("links").alias("links"),
    )


def _compute_degrees_and_components(
    block: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's degree within a block, counting duplicates, and its component root."""
    vectors = _to_matrix(block["vector"].combine_chunks())
    counts = block["copies"].to_numpy()
    degrees = np.zeros(len(block), np.int64)
    root = np.arange(len(block))
    row_chunks, col_chunks = (
        np.array_split(tile, len(tile) // _CHUNK_SIZE + 1)
        for tile in get_tile_indices(block)
    )
    chunk_pairs = (
        combinations_with_replacement(row_chunks, 2)
        if is_diagonal(block)
        else product(row_chunks, col_chunks)
    )
    for left, right in chunk_pairs:
        adjacency = vectors[left] @ vectors[right].T > threshold
        adjacency = np.triu(adjacency, 1) if left is right else adjacency
        if adjacency.any():
            degrees[left] += adjacency @ counts[right]
            degrees[right] += counts[left] @ adjacency
            row, column = np.nonzero(adjacency & (root[left, None] != root[right]))
            root = local_components(len(block), root[left[row]], root[right[column]])[
                root
            ]
    return degrees, root


def _find_block_edges(
    block: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and correlation of each unique pair in a block above the threshold."""
    vectors = _to_matrix(block["vector"].combine_chunks())
    rows, columns = get_tile_indices(block)
    r = vectors[rows] @ vectors[columns].T
    row, column = np.nonzero(
        np.triu(r > threshold, 1) if is_diagonal(block) else r > threshold
    )
    return rows[row], columns[column], np.minimum(r[row, column], 1)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_lists(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
