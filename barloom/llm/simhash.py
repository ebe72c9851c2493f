"""Detect near-duplicate documents using SimHash fingerprints and a self-join of binary tries.

The 64 bits are split into more bands than the maximum Hamming distance, so two linked fingerprints
match exactly on some bands (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). One
trie is built per combination of bands, with those bands as an exact-match prefix. The subtries
under each prefix are independent, so Spark distributes them and tasks traverse their node pairs.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barloom.llm.arrays import runs
from barloom.llm.frames import unwrap_rows, wrap_rows
from barloom.llm.hamming_trie import link_classes
from barloom.llm.tasks import map_groups, map_texts, with_tiles
from barloom.operators.components import connected_components
from barloom.operators.skew import join_lookup_table
from barloom.session import materialize_as_table

HASH_SEED = 42

_WORD_ALIGNED_CHUNK = re.compile(rb"(?s).{1,262144}\S*")
_SUBTRIE_LEVELS = 7


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        bits = np.array([_majority_bits(text, shingle_words) for text in texts])
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return map_texts(fingerprint_batch, "long")


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts with no words are matched
    like any others. Rows with a null id are never linked and get a null component.

    Fingerprints are deduplicated before the self-join. A subtrie with more than ``tile_rows``
    leaves is processed two tiles at a time, which does not affect the result. Each text is
    fingerprinted by one task and must fit in its memory together with its words.
    """
    doc_id = F.col("doc_id").cast("long")
    fingerprints = documents.select(
        doc_id, fingerprint(shingle_words).alias("fingerprint")
    )
    fingerprints = materialize_as_table(fingerprints, "fingerprints")
    distinct = fingerprints.filter(doc_id.isNotNull()).groupBy("fingerprint")
    distinct = distinct.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    distinct = materialize_as_table(distinct, "leaves")

    links = _spanning_links(
        distinct.select("id", "fingerprint"), max_distance, tile_rows
    )
    components = connected_components(links).toDF("id", "component")
    component_lookup = (
        distinct.join(components, "id", "left")
        .filter((F.col("copies") > 1) | F.col("component").isNotNull())
        .select("fingerprint", F.coalesce("component", "id").alias("component"))
    )
    component_id = F.when(doc_id.isNotNull(), F.coalesce("component", "doc_id"))
    return join_lookup_table(
        fingerprints, component_lookup, ["fingerprint"], "doc_id"
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``simhash_groups``.

    Among rows that share an id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    keep_flags = (
        simhash_groups(documents, shingle_words, max_distance)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"),
            F.count("*"),
        )
        .toDF("doc_id", "kept", "rows")
    )
    duplicates = materialize_as_table(
        keep_flags.filter(~F.col("kept") | (F.col("rows") > 1)), "duplicates"
    )
    keyed = wrap_rows(documents, doc_id=F.col("doc_id").cast("long"))
    flagged = join_lookup_table(keyed, duplicates.drop("rows"), ["doc_id"], "row.text")
    unaffected = unwrap_rows(flagged.filter(F.col("kept").isNull()))
    if duplicates.filter("kept").isEmpty():
        return unaffected
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return unaffected.union(
        unwrap_rows(
            flagged.filter("kept").withColumn("place", row_number).filter("place = 1")
        )
    )


def top_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return each trie's prefix mask, sized to keep subtries small given ``num_fingerprints``."""
    target_prefix_bits = min(32, log2(num_fingerprints + 1) - _SUBTRIE_LEVELS)
    exact_bands = 1
    while 64 * exact_bands / (exact_bands + max_distance) < target_prefix_bits:
        exact_bands += 1
    bounds = [
        64 * band // (exact_bands + max_distance)
        for band in range(exact_bands + max_distance + 1)
    ]
    band_masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [sum(combination) for combination in combinations(band_masks, exact_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _spanning_links(leaves: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Return links that preserve the connected components, at most one per leaf and subtrie."""
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in top_masks(leaves.count(), max_distance))
    )
    subtrie_leaves = leaves.withColumn("mask", F.explode(masks)).withColumn(
        "subtrie", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    tile_pairs = with_tiles(subtrie_leaves, ["subtrie"], tile_rows).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    trie_id = F.xxhash64(
        "subtrie", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    candidates = tile_pairs.filter(
        (F.col("tiles") == 1) | (F.col("tile") != F.col("partner"))
    )

    def find_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        trie_ids, ids, fingerprints = (column.to_numpy() for column in batch.columns)
        fingerprints = fingerprints.view(np.uint64)
        order = np.lexsort((fingerprints, trie_ids))
        order = order[runs(trie_ids[order], fingerprints[order])[0]]
        ids, roots = (
            ids[order],
            ids[order][
                link_classes(fingerprints[order], trie_ids[order], max_distance)
            ],
        )
        yield pa.record_batch({"id": ids[ids != roots], "peer": roots[ids != roots]})

    candidates = candidates.select(trie_id.alias("trie"), "id", "fingerprint")
    return map_groups(candidates, ["trie"], find_links, "id long, peer long")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _WORD_ALIGNED_CHUNK.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        bit_counts += _count_set_bits(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
        num_shingles += max(0, len(words) - shingle_words + 1)
    return (
        _count_set_bits([words]) > 0
        if words and not num_shingles
        else 2 * bit_counts > num_shingles
    )


def _count_set_bits(shingles: Iterator) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
    return bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
