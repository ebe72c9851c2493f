"""Tiling for pairwise comparisons within arbitrarily large groups.

Each group is hash-partitioned by code into *tiles* of bounded size. Each pair of tiles, including
self-pairs, forms a *block*, so every pair of rows is compared in exactly one block. Each block is
computed as a matrix product within a task, which avoids materializing the pairs with a self-join.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.skew import join_lookup_table

BLOCK_KEY = ("row_tile", "column_tile")


def assign_blocks(
    df: DataFrame, group_keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Replicate each row to every block it belongs to, adding ``tile`` and the block key columns.

    A group with at most ``tile_size`` rows fits in a single block and is not replicated.
    """
    tile_counts = df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tiled = join_lookup_table(
        df, tile_counts.filter(F.col("tiles") > 1), group_keys, "code"
    ).select(
        *df.columns,
        F.pmod(F.xxhash64("code"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
    )
    block_columns = F.least("tile", "partner"), F.greatest("tile", "partner")
    return tiled.withColumns(dict(zip(BLOCK_KEY, block_columns))).drop("partner")


def get_tile_indices(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the record indices of a block's row and column tiles, which may be the same tile."""
    tile_ids = block["tile"].to_numpy()
    row_idx, col_idx = (
        np.flatnonzero(tile_ids == block[key][0].as_py()) for key in BLOCK_KEY
    )
    return row_idx, col_idx


def is_diagonal(block: pa.Table) -> bool:
    """Return whether the block compares a tile with itself, so each pair appears twice."""
    return block["row_tile"][0] == block["column_tile"][0]
