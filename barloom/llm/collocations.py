"""Extract frequent phrases and collocations using a vertically partitioned suffix tree.

Based on Mansour, Allam, Skiadopoulos and Kalnis, "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011), with words as symbols and the tree depth limited to the
maximum phrase length. A prefix whose subtree would exceed the memory budget is extended one word
at a time. Prefixes that fit are packed into groups, and each group's subtrees are built
independently by a single task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm import suffix_subtrees as subtrees
from barloom.llm.arrays import batch_slices
from barloom.llm.frames import text_bytes
from barloom.llm.language_id import UNDETERMINED
from barloom.operators.skew import join_lookup_table, salted_join
from barloom.session import materialize_as_table
from barloom.sources.tables import ensure_parallelism

_PREFIX_KEYS = ["lang", "prefix"]
_BATCH_BYTES = 8 << 20
# Estimated memory needed to build a subtree, per byte of branch data and per branch.
_MEMORY_PER_BYTE, _MEMORY_PER_BRANCH = 20, 100
# Use at least this many groups, unless they would be tiny. This splits heavily skewed words at any
# corpus size, not only once they cause memory pressure.
_FEWEST_GROUPS = 256
_LEAST_GROUP_MEMORY = 16 << 20
# Prefixes below this fraction of a group are hash-partitioned. Larger ones are packed per hash bin.
_LIGHT_SHARE, _GROUPS_PER_BIN = 1 / 32, 1_000
_RANKING_FAN_IN = 16


@dataclass(frozen=True)
class PhraseCounts:
    """Phrase frequencies (``lang``, ``phrase``, ``count``) and word totals (``lang``, ``n``)."""

    phrases: DataFrame
    words: DataFrame


def count_phrases(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    memory_budget: int = 256 << 20,
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` that occur at least ``min_count`` times per ``lang``.

    A-Z are lowercased. Words are delimited by spaces and tabs, and phrases never span a line break
    or any of ``.,;:!?``. Overlapping occurrences and those in duplicate rows are all counted. A
    null language becomes ``und`` and a null text has no words; no other column is read.

    ``memory_budget`` is the memory in bytes a task may use for one group of subtrees; it does not
    affect the result. A single text is never split and needs about 40 times its size in memory.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias(
        "lang"
    )
    texts = ensure_parallelism(documents.select(language, text_bytes().alias("text")))
    branches = _build_branches(
        texts, "text", partial(subtrees.first_branches, depth=max_words)
    )
    word_totals = materialize_as_table(
        branches.groupBy("lang").agg(F.sum("total").alias("n")), "word-totals"
    )

    total_load = _total_load(branches)
    target_load = min(
        memory_budget / 2, max(total_load / _FEWEST_GROUPS, _LEAST_GROUP_MEMORY)
    )
    assigned_branches, upper_nodes = [], []
    for length in range(1, max_words + 1):
        skewed = _find_skewed_prefixes(branches, total_load, target_load)
        routed = join_lookup_table(
            branches, skewed.drop("total", "load"), _PREFIX_KEYS, "tails"
        )
        skewed_load, num_oversized = skewed.agg(
            F.sum("load"), F.count_if("oversized")
        ).first()
        assigned_branches.append(
            _with_groups(
                routed, length, (total_load - (skewed_load or 0)) / target_load
            )
        )
        upper_nodes.append(skewed.filter("oversized").select(*_PREFIX_KEYS, "total"))
        if not num_oversized or length == max_words:
            break
        extend_prefixes = partial(subtrees.longer_branches, depth=max_words)
        branches = _build_branches(
            routed.filter("oversized").select(*_PREFIX_KEYS, "tails"),
            "tails",
            extend_prefixes,
        )
        total_load = _total_load(branches)

    groups = reduce(DataFrame.union, assigned_branches).groupBy("group")
    nodes = groups.applyInArrow(
        lambda group: subtrees.subtree_counts(group, min_count), subtrees.COUNT_SCHEMA
    )
    counts = reduce(DataFrame.union, upper_nodes, nodes).filter(
        F.col("total") >= min_count
    )
    counts = counts.select("lang", F.col("prefix").cast("string"), "total")
    return PhraseCounts(
        materialize_as_table(counts.toDF("lang", "phrase", "count"), "phrases"),
        word_totals,
    )


def collocations(counts: PhraseCounts, subsumed_percent: int = 80) -> DataFrame:
    """Score multi-word phrases by the association strength of their parts.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the parts left and right of a
    split, and ``n`` is the language's word total. ``score`` is the minimum Dice coefficient over
    all splits, in millionths and rounded down exactly; ties go to the first split. A phrase is
    excluded if a longer counted phrase contains it and accounts for at least ``subsumed_percent``
    of its occurrences.
    """
    words = F.col("words")
    num_words = F.size("words")
    split_pos = F.col("cut")
    phrases = counts.phrases.withColumn("words", F.split("phrase", " ")).filter(
        num_words > 1
    )

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    # Checking phrases one word longer is enough: no longer containing phrase can be more frequent.
    subphrase = F.explode(
        F.array(slice_phrase(1, num_words - 1), slice_phrase(2, num_words - 1))
    ).alias("phrase")
    superphrase_counts = phrases.filter(num_words > 2).select(
        "lang", subphrase, "count"
    )
    superphrase_counts = superphrase_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("around")
    )
    not_subsumed = (
        _widen_count(F.zeroifnull("around")) * 100
        < _widen_count(F.col("count")) * subsumed_percent
    )
    candidates = materialize_as_table(
        phrases.join(superphrase_counts, ["lang", "phrase"], "left").filter(
            not_subsumed
        ),
        "candidates",
    )

    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    )
    sides = F.posexplode(
        F.array(slice_phrase(1, split_pos), slice_phrase(split_pos + 1, num_words))
    ).alias("side", "part")
    parts = splits.select("lang", "phrase", F.col("count").alias("a"), "cut", sides)
    part_counts = salted_join(
        parts, counts.phrases.toDF("lang", "part", "f"), ["lang", "part"], "phrase"
    )
    side_aggs = (
        F.max(F.when(F.col("side") == side, F.col("f"))).alias(name)
        for side, name in enumerate("lr")
    )
    splits = part_counts.groupBy("lang", "phrase", "a", "cut").agg(*side_aggs)
    denominator = _widen_count(F.col("l")) + _widen_count(F.col("r"))
    score = F.call_function(
        "div", _widen_count(F.col("a")) * 2_000_000, denominator
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    scored = splits.groupBy("lang", "phrase", "a").agg(weakest_split)
    return join_lookup_table(scored, counts.words, ["lang"], "phrase").select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def rank_top_collocations(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` collocations per language, with ``rank`` by score, count and phrase bytes.

    Each round keeps the top rows per shard and merges them into fewer shards, so no single task
    sorts an entire language.
    """
    ranked = materialize_as_table(scored, "collocations")
    num_shards = math.ceil(ranked.count() / max(top, 1))
    while True:
        num_shards = max(1, math.ceil(num_shards / _RANKING_FAN_IN))
        shard = F.pmod(F.xxhash64("phrase"), F.lit(num_shards))
        window = Window.partitionBy("lang", shard).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", F.row_number().over(window).cast("long"))
        ranked = ranked.filter(F.col("rank") <= top)
        if num_shards == 1:
            return ranked.select("lang", "rank", *scored.drop("lang", "rank").columns)


def _build_branches(
    df: DataFrame, text: str, branch_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Build branches from ``text`` a few megabytes at a time and estimate their memory ``load``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(
                np.asarray(pc.binary_length(batch[text])), _BATCH_BYTES
            ):
                yield branch_fn(batch[chunk])

    size = F.length("prefix").cast("long") + F.length("tails")
    load = size * _MEMORY_PER_BYTE + _MEMORY_PER_BRANCH
    return materialize_as_table(
        df.mapInArrow(process_batches, subtrees.BRANCH_SCHEMA).withColumn("load", load),
        "branches",
    )


def _total_load(branches: DataFrame) -> int:
    return branches.agg(F.sum("load")).first()[0] or 0


def _find_skewed_prefixes(
    branches: DataFrame, total_load: int, target_load: float
) -> DataFrame:
    """Return prefixes too large to hash-partition, either ``oversized`` or ``packed`` into a group.

    A group accepts prefixes until it reaches ``target_load``, so it stays below twice that.
    """
    prefixes = branches.groupBy(*_PREFIX_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("total", "load"))
    )
    load = F.col("load")
    bin_id = F.pmod(
        F.xxhash64(*_PREFIX_KEYS),
        F.lit(1 + int(total_load / target_load / _GROUPS_PER_BIN)),
    )
    packable_load = F.when(load <= target_load, load)
    offset = (
        F.sum(packable_load).over(
            Window.partitionBy(bin_id).orderBy(load.desc(), *_PREFIX_KEYS)
        )
        - load
    )
    columns = {
        "oversized": load > target_load,
        "packed": F.xxhash64(bin_id, F.floor(offset / target_load)),
    }
    return materialize_as_table(
        prefixes.filter(load > target_load * _LIGHT_SHARE).withColumns(columns),
        "prefixes",
    )


def _with_groups(routed: DataFrame, length: int, light_groups: float) -> DataFrame:
    """Drop branches with an oversized prefix and assign a ``group`` to the rest."""
    hash_bucket = F.pmod(F.xxhash64(*_PREFIX_KEYS), F.lit(1 + int(light_groups)))
    group = F.xxhash64(F.lit(length), F.coalesce("packed", hash_bucket)).alias("group")
    return routed.filter(~F.col("oversized").eqNullSafe(True)).select(
        group, *_PREFIX_KEYS, "total", "tails"
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal to avoid overflow in multiplication."""
    return count.cast("decimal(20,0)")
