"""Exact top-k maximum inner product search over vectors partitioned by norm.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product"
(2015). A few of the highest-norm vectors give each query a lower bound on its top-k scores. All
vectors are grouped into bands of similar norm, and a query is only routed to bands whose maximum
norm can reach that bound. Within a band, query blocks are cogrouped with vector shards, and
``length_buckets`` prunes further inside each task.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import runs, to_matrix
from barloom.llm.frames import is_finite_vector
from barloom.llm.length_buckets import LOWEST_SCORE, search_top_k, make_buckets
from barloom.session import materialize_as_table

_HIT_FIELDS = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
_SEED_ROWS = 1_024
_NORM_BINS_PER_DOUBLING = 8
# Each side is replicated once per partition of the other, so use the largest partitions that still
# keep all cores busy.
_MIN_TASK_VALUES = 1 << 20


class _NormBand(NamedTuple):
    """The vectors from norm bin ``grade`` up to, but excluding, the previous band."""

    grade: int
    longest: float
    rows: int


def quantize(column: str, scale: float) -> Column:
    """Quantize components to ``floor(scale * x)``, clamped to a long; null unless all finite."""
    scaled = F.transform(
        column, lambda value: F.floor(value.cast("double") * float(scale))
    )
    return F.when(is_finite_vector(column), scaled)


def top_k_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, task_values: int = 1 << 23
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs have a ``vec_id`` and an integer ``embedding``, as produced by ``quantize``. A query
    never matches its own id, and ties go to the smaller id. Scores are exact and saturate at the
    bounds of a long; vectors with fewer dimensions are zero-padded. Rows with a null id, vector or
    component are dropped, and duplicate ids keep the lexicographically smallest vector. A task
    holds up to ``task_values`` components from each side; this does not affect the result.
    """
    vectors = materialize_as_table(_prepare_vectors(candidates), "candidates")
    norm_bins = vectors.groupBy("grade").agg(
        F.max("length"), F.count("*"), F.max(F.size("vector"))
    )
    # Safe to collect: the norms of int64 vectors span fewer than a thousand bins.
    norm_bins = sorted(norm_bins.collect(), reverse=True)
    dim = max([1, *(row[3] for row in norm_bins)])
    num_vectors = sum(row[2] for row in norm_bins)
    values_per_core = (
        num_vectors * dim // vectors.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = max(
        1, min(task_values, max(values_per_core, _MIN_TASK_VALUES)) // dim
    )
    bands = _build_norm_bands(norm_bins, rows_per_task)

    seeds = vectors.orderBy(F.desc("length"), "id").limit(
        min(_SEED_ROWS, rows_per_task) + k
    )
    query_df = _prepare_vectors(queries).withColumn(
        "floor", _score_lower_bound(seeds.toArrow(), k)
    )
    max_norms = F.lit([band.longest * (1 + 1e-9) for band in bands])
    eligible_bands = F.filter(
        max_norms, lambda norm: norm * F.col("length") >= F.col("floor")
    )
    query_df = materialize_as_table(
        query_df.withColumn("bands", F.size(eligible_bands)), "queries"
    )
    fanout_counts = dict(query_df.groupBy("bands").count().collect())
    queries_per_band = [
        sum(n for fanout, n in fanout_counts.items() if fanout > band)
        for band in range(len(bands))
    ]
    num_blocks = F.lit([ceil(count / rows_per_task) for count in queries_per_band])[
        F.col("band")
    ]
    num_shards = F.lit([ceil(band.rows / rows_per_task) for band in bands])[
        F.col("band")
    ]

    higher_bands = F.filter(
        F.lit([band.grade for band in bands]),
        lambda norm_bin: norm_bin > F.col("grade"),
    )
    vectors = vectors.withColumn("band", F.size(higher_bands)).select(
        "id",
        _narrowed(vectors),
        "band",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    query_df = query_df.withColumn(
        "band", _explode_partition_ids(F.col("bands"))
    ).select(
        "id",
        _narrowed(query_df),
        "floor",
        "band",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        lower_bounds = block["floor"].to_numpy()
        query_idx, vec_id, score = _search(
            block["id"], block["vector"], lower_bounds, shard, k
        )
        hits = pa.table(
            [block["id"].take(query_idx), vec_id, score], pa.schema(_HIT_FIELDS)
        )
        return hits.filter(score >= lower_bounds[query_idx])

    cogroup_keys = ["band", "shard", "block"]
    hits = query_df.groupBy(*cogroup_keys).cogroup(vectors.groupBy(*cogroup_keys))
    hits = hits.applyInArrow(search_shard, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda value: value.isNotNull()
    )
    vectors = df.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("id"))
    vectors = vectors.agg(F.min(F.col("embedding").cast("array<long>")).alias("vector"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norm_bin = F.floor(F.log2(F.col("length") + 1) * _NORM_BINS_PER_DOUBLING)
    return vectors.withColumn("length", F.sqrt(squared_norm)).withColumn(
        "grade", norm_bin
    )


def _narrowed(df: DataFrame) -> Column:
    """Downcast ``vector`` to the smallest integer type that holds all its components."""
    bounds = df.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    max_abs = max(abs(bound or 0) for bound in bounds)
    safe_types = (
        dtype
        for dtype, bits in (("byte", 7), ("short", 15), ("int", 31))
        if max_abs < 1 << bits
    )
    return F.col("vector").cast(f"array<{next(safe_types, 'long')}>").alias("vector")


def _build_norm_bands(norm_bins: list[Row], rows_per_task: int) -> list[_NormBand]:
    """Merge consecutive norm bins into bands, highest norm first, while they fit in one task."""
    bands = [_NormBand(0, 0.0, 0)]
    for norm_bin, max_norm, num_rows, _ in norm_bins:
        last = bands[-1]
        if last.rows and last.rows + num_rows > rows_per_task:
            bands.append(_NormBand(norm_bin, max_norm, num_rows))
        else:
            bands[-1] = _NormBand(
                norm_bin, max(last.longest, max_norm), last.rows + num_rows
            )
    return bands


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: Column) -> Column:
    return F.explode(
        F.when(num_partitions > 0, F.sequence(F.lit(0), num_partitions - 1))
    )


def _score_lower_bound(seeds: pa.Table, k: int) -> Column:
    """Return each query's k-th best score among the seeds; candidates below it can be pruned."""

    def compute_kth_score(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        lower_bounds = np.full(len(ids), LOWEST_SCORE)
        query_idx, _, score = _search(ids, vectors, lower_bounds, seeds, k)
        starts, counts = runs(query_idx)
        lower_bounds[query_idx[starts[counts == k]]] = score[
            starts[counts == k] + k - 1
        ]
        return pa.array(lower_bounds)

    return F.arrow_udf(compute_kth_score, "long")("id", "vector")


def _search(
    ids: pa.Array,
    vectors: pa.Array,
    lower_bounds: np.ndarray,
    candidates: pa.Table,
    k: int,
) -> tuple[np.ndarray, ...]:
    if not len(ids) or not len(candidates):
        return (np.empty(0, np.int64),) * 3
    query_matrix = to_matrix(vectors)
    candidate_matrix = to_matrix(candidates["vector"])
    dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
    buckets = make_buckets(candidates["id"].to_numpy(), candidate_matrix[:, :dim])
    return search_top_k(ids.to_numpy(), query_matrix[:, :dim], lower_bounds, buckets, k)
