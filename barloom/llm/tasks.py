"""Helpers for passing texts and groups of rows to NumPy code in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.llm.arrays import batch_slices, runs
from barloom.llm.frames import text_bytes
from barloom.operators.skew import join_lookup_table

BATCH_BYTES = 4 << 20


def map_texts(func: Callable[[list[bytes]], pa.Array], result_type: str) -> Column:
    """Build a column by applying ``func`` to the texts as bytes, a few megabytes at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in batch_slices(np.asarray(pc.binary_length(texts)), BATCH_BYTES):
                yield func(texts[part].to_pylist())

    return F.arrow_udf(process_batches, result_type)(text_bytes())


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str | StructType,
    order: Sequence[Column | str] = (),
    input_cols: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their integer ``keys`` and ``order``.

    ``func`` receives ``input_cols``, which are evaluated after the shuffle. One call handles
    thousands of small groups. The caller must ensure that no group is large.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows_per_slice = max(1, len(batch) * BATCH_BYTES // max(1, batch.nbytes))
            for start in range(0, len(batch), rows_per_slice):
                buffered = pa.concat_batches(
                    [*carryover, batch.slice(start, rows_per_slice)]
                )
                last_group_start = runs(*(buffered[key].to_numpy() for key in keys))[0][
                    -1
                ]
                carryover = [buffered.slice(last_group_start)]
                if last_group_start:
                    yield from func(buffered.slice(0, last_group_start))
        for buffered in carryover:
            yield from func(buffered)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.select(*input_cols).mapInArrow(process_batches, schema)


def with_tiles(
    df: DataFrame, keys: Sequence[str], rows_per_tile: Column | int
) -> DataFrame:
    """Split groups into ``tiles`` of about ``rows_per_tile`` and hash each ``id`` to a ``tile``."""
    tile_counts_df = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_tile).alias("tiles")
    )
    joined_df = join_lookup_table(
        df, tile_counts_df.filter(F.col("tiles") > 1), keys, "id"
    ).fillna({"tiles": 1})
    return joined_df.withColumn("tile", F.pmod(F.xxhash64("id", *keys), F.col("tiles")))
