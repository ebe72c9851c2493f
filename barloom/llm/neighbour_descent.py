"""Detect near-duplicate embeddings using a neighbour graph refined by NN-descent.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011). Each pass shuffles vectors into logical partitions of bounded size, keyed by the
``hall`` column. A task compares them in many small groups and merges the resulting candidates for
each vector. A partition holds one of:

- A coarse locality-sensitive hashing (LSH) cell from newly drawn random hyperplanes. Its finer
  cells seed the graph and help it escape local optima.
- The forward and reverse neighbourhoods of a few thousand vectors, used to compare neighbours of
  neighbours. Only changed lists are included, and large neighbourhoods are split into random
  slices, which is the algorithm's usual sampling step.
- The *hub* of close neighbours whose lists were saturated and enlarged. Neighbourhoods in a dense
  cluster are nearly identical, so they are joined once at the hub, exhaustively, tile by tile.

Passes repeat until lists stop gaining links and an audit against exact search shows enough recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import from_lists, to_lists
from barloom.llm.frames import is_finite_vector
from barloom.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    CANDIDATES_SCHEMA,
    NeighbourListBuilder,
    normalize_rows,
)
from barloom.llm.neighbour_meetings import (
    CELL,
    CELL_ROWS,
    HUB,
    NEIGHBOURHOODS,
    assign_lsh_cells,
)
from barloom.llm.recall_audit import Audit
from barloom.llm.tasks import map_groups, with_tiles
from barloom.operators.components import connected_components, local_components
from barloom.operators.skew import join_lookup_table
from barloom.session import materialize_as_table

# Number of (coarse, fine) LSH tables for the first pass and for later passes.
_SEED_TABLES, _FRESH_TABLES = (4, 10), (2, 4)


@dataclass(frozen=True)
class DescentConfig:
    """Configuration for the NN-descent search.

    The graph has converged when the fraction of linked vectors that gain a link in a pass is at
    most ``tolerance``. The audit compares ``audit_rows`` vectors, sampled by hash, with all others.
    Since the sample may have no links, it also inserts the same number of probes into the graph,
    each just above the similarity threshold to some vector. Recall is the mean fraction of true
    links found, for the sample or for the probes, whichever is lower. An error is raised if it is
    still below ``min_recall`` after ``max_passes``.

    A partition is sized for vectors totalling ``hall_components`` components. Including their
    neighbours, it holds up to ``3 * list_size`` times as many, which bounds task memory.
    """

    list_size: int = 10
    tile_rows: int = 512
    tolerance: float = 0.001
    audit_rows: int = 1_000
    min_recall: float = 0.99
    max_passes: int = 20
    hall_components: int = 1 << 19


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    descent: DescentConfig = DescentConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and the audited ``recall`` per ``vec_id``.

    Two vectors are linked if their cosine similarity is at least ``threshold`` and they have the
    same dimension and the same value in the ``within`` column. The smallest id in each connected
    component is kept. Rows with a null label or a null, zero or non-finite vector are never linked.
    Rows with a null id are dropped, and duplicate ids resolve to the smallest (label, embedding).
    Identical vectors share one graph node. Recall is null only if no vector can be linked at all.
    """
    label = F.col(within) if within else F.lit(0)
    vectors = embeddings.filter(F.col("vec_id").isNotNull())
    vectors = vectors.groupBy(F.col("vec_id").cast("long").alias("id"))
    vectors = vectors.agg(
        F.min(F.struct(label.alias("label"), "embedding")).alias("first")
    )
    vectors = vectors.select(
        "id", "first.label", F.col("first.embedding").alias("vector")
    )
    is_valid = is_finite_vector("vector") & F.exists("vector", lambda value: value != 0)
    content_hash = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "vector") for seed in range(2))
    )
    vectors = vectors.withColumn(
        "content", F.when(F.col("label").isNotNull() & is_valid, content_hash)
    )
    vectors = materialize_as_table(vectors, "vectors")

    nodes = _deduplicate_vectors(vectors, descent.hall_components)
    links, recall = threshold_graph(nodes, threshold, descent)
    with_components = join_lookup_table(
        vectors.select("id", "content"),
        _label_components(nodes, links),
        ["content"],
        "id",
    )
    component = F.coalesce("component", "id")
    return with_components.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
    )


def threshold_graph(
    nodes: DataFrame, threshold: float, descent: DescentConfig
) -> tuple[DataFrame, float | None]:
    """The ``links`` of every ``id`` that has some, and the audited recall."""
    audit = Audit.of(nodes, threshold, descent.audit_rows)
    nodes = audit.with_probes(nodes)
    neighbour_lists, has_hubs = None, False
    for pass_number in count(1):
        coarse_tables, fine_tables = (
            _SEED_TABLES if neighbour_lists is None else _FRESH_TABLES
        )
        assignments = _cell_assignments(nodes, coarse_tables, pass_number)
        if neighbour_lists is not None:
            assignments = assignments.union(
                _neighbourhood_assignments(nodes, neighbour_lists, pass_number)
            )
        if has_hubs:
            assignments = assignments.union(
                _hub_assignments(neighbour_lists, descent.tile_rows)
            )
        builder = NeighbourListBuilder(
            threshold, descent.list_size, pass_number, fine_tables
        )
        neighbour_lists = _refine_neighbour_lists(
            nodes,
            neighbour_lists,
            _assign_partitions(assignments, descent.list_size),
            builder,
        )

        metrics = F.count_if("gained"), F.count_if(F.col("n_links") > 0), F.count("hub")
        num_improved, num_linked, has_hubs = neighbour_lists.agg(*metrics).first()
        if pass_number == 1:
            continue
        links = F.filter(
            F.slice("neighbours", 1, F.col("n_links").cast("int")), audit.is_real
        )
        graph = neighbour_lists.select("id", links.alias("links"))
        recall = audit.recall(graph)
        meets_recall = recall is None or recall >= descent.min_recall
        is_last_pass = pass_number >= descent.max_passes
        if meets_recall and (
            num_improved <= descent.tolerance * num_linked or is_last_pass
        ):
            return (
                graph.filter(audit.is_real(F.col("id")) & (F.size("links") > 0)),
                recall,
            )
        if is_last_pass:
            raise RuntimeError(
                f"the audited recall is only {recall:.3f} after {pass_number} passes"
            )


def _deduplicate_vectors(
    vectors: DataFrame, components_per_partition: int
) -> DataFrame:
    """Deduplicate vectors. Each ``space`` needs 2 ** ``bits`` partitions of ``room`` rows."""
    space = F.xxhash64("label", F.size("vector")).alias("space")
    capacity = F.greatest(
        F.floor(components_per_partition / F.size("vector")), F.lit(CELL_ROWS)
    )
    nodes = vectors.filter(F.col("content").isNotNull()).groupBy(
        "content", space, "vector"
    )
    nodes = nodes.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = materialize_as_table(nodes.withColumn("room", capacity), "nodes")
    bits = F.ceil(F.log2("tiles")).alias("bits")
    return with_tiles(nodes, ["space", "room"], F.col("room")).select(
        *nodes.columns, bits
    )


def _build_assignments(
    df: DataFrame, kind: int, group_key: Column, hosts: Column | bool = False
) -> DataFrame:
    columns = (
        F.lit(kind).alias("kind"),
        group_key.alias("place"),
        F.lit(hosts).alias("hosts"),
    )
    return df.select("id", "room", *columns)


def _cell_assignments(nodes: DataFrame, tables: int, seed: int) -> DataFrame:
    """Assign vectors to coarse LSH cells. A space that fits in one partition is a single cell."""

    def hash_to_cells(vectors: pa.Array, bits: pa.Array) -> pa.Array:
        cell_ids = assign_lsh_cells(
            normalize_rows(vectors), np.asarray(bits), tables, seed
        )
        return to_lists(cell_ids.ravel(), np.full(len(cell_ids), tables))

    cell_id = F.explode(F.arrow_udf(hash_to_cells, "array<long>")("vector", "bits"))
    multi_cell = nodes.filter("bits > 0").withColumn("cell", cell_id)
    single_cell = nodes.filter("bits = 0")
    return _build_assignments(multi_cell, CELL, F.xxhash64("space", "cell")).union(
        _build_assignments(single_cell, CELL, single_cell.space)
    )


def _neighbourhood_assignments(
    nodes: DataFrame, neighbour_lists: DataFrame, seed: int
) -> DataFrame:
    """Assign each vector to its primary partition, where ``hosts`` marks it as a centre.

    Both endpoints of a sampled edge are also assigned, once, to each other's primary partition.
    """

    def primary_partition(node: Column) -> Column:
        return F.xxhash64(
            "space", F.pmod(F.xxhash64(node, F.lit(seed)), F.expr("1L << bits"))
        )

    node_id, group_key = F.col("id"), F.col("place")
    samples = neighbour_lists.select("id", "sample").join(nodes.drop("vector"), "id")
    partitions = F.array_distinct(
        F.transform(F.array_append("sample", node_id), primary_partition)
    )
    forward = samples.select(
        "id",
        "room",
        F.explode(partitions).alias("place"),
        primary_partition(node_id).alias("home"),
    )
    reverse = samples.select(
        F.explode("sample"), "room", primary_partition(node_id), F.lit(None)
    )
    assignments = (
        forward.union(reverse)
        .groupBy("id", "room", "place")
        .agg(F.max("home").alias("home"))
    )
    return _build_assignments(
        assignments,
        NEIGHBOURHOODS,
        group_key,
        hosts=group_key.eqNullSafe(F.col("home")),
    )


def _hub_assignments(neighbour_lists: DataFrame, tile_rows: int) -> DataFrame:
    close_pairs = neighbour_lists.select(
        "id", F.explode(F.array_append("close", F.col("id"))).alias("neighbour")
    )
    hubs = neighbour_lists.filter(F.col("hub").isNotNull()).select(
        F.col("id").alias("neighbour"), "hub"
    )
    hub_members = join_lookup_table(close_pairs, hubs, ["neighbour"], "id").dropna()
    return _build_assignments(
        hub_members.withColumn("room", F.lit(tile_rows)), HUB, F.col("hub")
    ).distinct()


def _assign_partitions(assignments: DataFrame, list_size: int) -> DataFrame:
    """Map assignments to partition keys (``hall``), splitting oversized groups into tiles.

    Every pair of a hub's tiles gets a partition, where only opposite ``side`` values are compared.
    """
    is_hub = F.col("kind") == HUB
    tile = F.col("tile")
    other_tile = F.col("partner")
    max_rows = F.col("room") * F.when(is_hub, 1).otherwise(3 * list_size)
    paired_tiles = F.when(is_hub, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(
        F.array(tile)
    )
    partition_key = F.xxhash64(
        "kind", "place", F.least(tile, other_tile), F.greatest(tile, other_tile)
    )
    side = F.signum(tile - other_tile).cast("byte")
    return (
        with_tiles(
            materialize_as_table(assignments, "visits"),
            ["kind", "place", "room"],
            max_rows,
        )
        .withColumn("partner", F.explode(paired_tiles))
        .select("id", "kind", "hosts", partition_key.alias("hall"), side.alias("side"))
    )


def _refine_neighbour_lists(
    nodes: DataFrame,
    neighbour_lists: DataFrame | None,
    assignments: DataFrame,
    builder: NeighbourListBuilder,
) -> DataFrame:
    if neighbour_lists is None:
        neighbour_lists = nodes.sparkSession.createDataFrame(
            [], NEIGHBOUR_LIST_SCHEMA
        ).limit(0)
    node_state = nodes.select("id", "vector").join(
        neighbour_lists.select("id", "floor", "sample"), "id", "left"
    )
    sample = F.when(F.col("kind") == NEIGHBOURHOODS, F.col("sample"))
    assigned_nodes = (
        assignments.join(node_state, "id")
        .fillna({"floor": -2.0})
        .withColumn("sample", sample)
    )
    candidates = map_groups(
        assigned_nodes, ["hall"], builder.join, CANDIDATES_SCHEMA, order=["id"]
    )
    candidates = candidates.union(neighbour_lists.select(*candidates.columns))
    return materialize_as_table(
        map_groups(candidates, ["id"], builder.update, NEIGHBOUR_LIST_SCHEMA),
        "neighbours",
    )


def _label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` (including exact duplicates) and ``component`` per linked ``content``."""
    node_links = nodes.select("id", "content", "copies").join(links, "id", "left")
    duplicate_links = node_links.filter("copies > 1").select(
        F.explode("links").alias("id"), "copies"
    )
    duplicate_links = duplicate_links.groupBy("id").agg(
        F.sum(F.col("copies") - 1).alias("further")
    )
    components = connected_components(
        links.mapInArrow(_reduce_to_star_edges, "id long, peer long")
    )
    n_links = F.expr(
        "copies - 1 + coalesce(array_size(links), 0) + coalesce(further, 0)"
    )
    return (
        node_links.join(duplicate_links, "id", "left")
        .join(components.toDF("id", "component"), "id", "left")
        .select("content", n_links, F.coalesce("component", "id"))
        .toDF("content", "n_links", "component")
        .filter("n_links > 0")
    )


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's links to one edge per vector, preserving connected components."""
    for batch in batches:
        dst_ids, counts = from_lists(batch["links"])
        src_ids = batch["id"].to_numpy()
        ids = np.union1d(src_ids, dst_ids)
        endpoints = np.repeat(np.searchsorted(ids, src_ids), counts), np.searchsorted(
            ids, dst_ids
        )
        yield pa.record_batch(
            {"id": ids, "peer": ids[local_components(len(ids), *endpoints)]}
        )
