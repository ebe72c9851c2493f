"""Align two tokenizations of the same texts and count the aligned id pairs across a corpus.

This is needed to transfer labels, embeddings or teacher model predictions to another vocabulary.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm import token_links
from barloom.llm.arrays import batch_slices
from barloom.llm.frames import text_bytes, unwrap_rows, wrap_rows
from barloom.llm.token_links import COUNT_FIELDS, DETAIL_TYPES
from barloom.llm.tokenizer_files import Tokenizer
from barloom.operators.skew import join_lookup_table
from barloom.session import materialize_as_table

# Chunks are deduplicated within a batch of this size, so repeats are encoded only once.
_BATCH_BYTES = 16 << 20


def align_tokens(
    documents_df: DataFrame,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    details: Sequence[str] = ("a_ids", "b_ids", "links"),
) -> DataFrame:
    """Encode each full text, with a space prepended, using tokenizers A and B and align the tokens.

    A *link* is a pair of overlapping A and B tokens. The token boundaries shared by both tokenizers
    split the text into *groups*, and a *group link* is any pair of A and B tokens in the same
    group. Adds the counts ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``n_group_links``, plus
    the columns requested in ``details``:

    - ``a_ids`` and ``b_ids``: the token ids;
    - ``links``: the zero-based token positions ``a`` and ``b`` and their ``shared`` byte count;
    - ``group_links``: the positions ``a`` and ``b``; grows quadratically with group length;
    - ``groups``: the token ids of each group, formatted as ``a1,a2|b1;a3|b2,b3``;
    - ``id_pairs``: the number of links per id pair, keyed by ``a_id << 32 | b_id``.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
    bytes. Rows are aligned independently, including duplicates. A text is never split across tasks
    and needs about 80 times its size in memory.
    """
    field_types = dict.fromkeys(COUNT_FIELDS, "long") | {
        name: DETAIL_TYPES[name] for name in details
    }

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in batch_slices(np.asarray(pc.binary_length(texts)), _BATCH_BYTES):
                yield from token_links.align(
                    texts[part].cast(pa.binary()), tokenizer_a, tokenizer_b, details
                )

    align_udf = F.arrow_udf(
        align_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in field_types.items()),
    )
    wrapped_df = wrap_rows(documents_df, aligned=align_udf(text_bytes()))
    return unwrap_rows(
        wrapped_df, **{name: F.col("aligned")[name] for name in field_types}
    )


def count_id_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return the ``count`` of rows whose ``id_pairs`` contain each (``a_id``, ``b_id``) pair.

    ``best`` flags the most frequent pair for each A id, including ties. The result size is bounded
    by the vocabularies, and each task pre-aggregates its rows before the shuffle.
    """
    pairs_df = (
        aligned_df.select(F.explode(F.map_keys("id_pairs")).alias("pair"))
        .groupBy("pair")
        .count()
    )
    a_id = F.shiftright("pair", 32)
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    counts_df = pairs_df.select(
        a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "count"
    )
    return counts_df.withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
    )


def with_corpus_support(aligned_df: DataFrame) -> DataFrame:
    """Replace ``id_pairs`` with measures of how common each row's links are across ``aligned_df``.

    ``n_best`` counts the links whose id pair is flagged ``best``, and ``count_sum`` sums the pair
    counts over all links. Both are 0 for rows without links. Duplicate rows count as separate
    documents. All columns are materialized, so drop large ones that are no longer needed first.
    """
    indexed_df = wrap_rows(
        aligned_df, id_pairs=F.col("id_pairs"), number=F.monotonically_increasing_id()
    )
    indexed_df = materialize_as_table(
        indexed_df.withColumn("row", F.col("row").dropFields("id_pairs")), "alignments"
    )
    pair_key = F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")
    counts_df = count_id_pairs(indexed_df).select(
        pair_key.alias("pair"), "count", "best"
    )
    row_pairs_df = indexed_df.select(
        "number", F.explode("id_pairs").alias("pair", "links")
    )
    support_df = join_lookup_table(row_pairs_df, counts_df, ["pair"], "number").groupBy(
        "number"
    )
    support_df = support_df.agg(
        F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"),
        F.sum(F.col("count") * F.col("links")).alias("count_sum"),
    )
    joined_df = indexed_df.drop("id_pairs").join(support_df, "number", "left")
    return unwrap_rows(
        joined_df, n_best=F.zeroifnull("n_best"), count_sum=F.zeroifnull("count_sum")
    )
