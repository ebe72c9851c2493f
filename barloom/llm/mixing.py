"""Mix sources to target weights by upsampling and downsampling documents, using only Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.frames import unwrap_rows, wrap_rows
from barloom.operators.skew import join_lookup_table
from barloom.session import materialize_as_table

WORD = r"[^\x20\x09-\x0D]+"

# A document is large if it exceeds 1/N of its source's size, so a source has fewer than N of them.
_MAX_LARGE_DOCUMENTS = 1_000


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def measure_documents(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size``, which defaults to its word count."""
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    return materialize_as_table(
        documents.select("doc_id", "source", size.alias("size")), "sizes"
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    sources = sizes.select("source").distinct().repartitionByRange(order)
    sources = materialize_as_table(
        sources.withColumn("part", F.spark_partition_id()), "sources"
    )
    # Rows are numbered per range partition; the global window sees only one row per partition.
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = sources.groupBy("part").count().select("part", offset.alias("before"))
    index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (index % len(cycle)).cast("int")
    ]
    return sources.join(F.broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-source ``source_size``, ``target`` and ``rate``, plus large-document probabilities."""

    sources: DataFrame
    large_documents: DataFrame
    seed: int

    def with_copies(self, documents: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and the number of ``copies`` of each row in the mix.

        ``copies`` is the integer part of the source's rate, plus one with a probability equal to
        the fractional part. Sampling uses a hash of the id, so it is deterministic, and rows of a
        source with the same id (including null) get the same result. Sources missing from the
        plan get zero copies.
        """
        keyed = wrap_rows(
            documents, key=_source_key(), doc_id=F.col("doc_id").cast("long")
        )
        with_rates = join_lookup_table(keyed, self.sources, ["key"], "doc_id")
        prob = F.coalesce("own_chance", "chance")
        copies = F.floor("rate") + (
            _uniform_hash(F.col("doc_id"), self.seed) < prob
        ).cast("long")
        return unwrap_rows(
            join_lookup_table(
                with_rates, self.large_documents, ["key", "doc_id"], "doc_id"
            ),
            source_size=F.col("source_size"),
            target=F.col("target"),
            copies=F.coalesce(copies, F.lit(0)),
        )

    def emit(self, documents: DataFrame) -> DataFrame:
        """Return each row once per planned copy, with its columns unchanged."""
        with_counts = self.with_copies(
            wrap_rows(documents, doc_id=F.col("doc_id"), source=F.col("source"))
        )
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return unwrap_rows(with_counts.select("row", repeats))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_rate: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``total_ratio`` times the corpus size across sources in proportion to ``weights``.

    ``sizes`` comes from ``measure_documents``. ``weights`` has a ``weight`` per ``source``, with
    null treated as a regular source. A source without a positive weight gets a target of zero.
    Targets are capped at ``max_rate`` times the source size, and the excess is redistributed.

    Each document is sampled once, and gets an extra copy with a probability exactly equal to the
    rate's fractional part. Sampling error from a document larger than 0.1% of its source is offset
    by zero-mean adjustments to the probabilities of smaller documents, so even small sources end
    up close to their targets.
    """
    keyed = sizes.select(
        _source_key().alias("key"), F.col("doc_id").cast("long"), "size"
    )
    weight = F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight")
    sources = (
        keyed.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.groupBy(_source_key().alias("key")).agg(weight), "key", "left")
        .fillna({"weight": 0.0})
        .withColumn("cap", F.col("source_size") * float(max_rate))
    )
    sources = materialize_as_table(sources, "source-sizes")
    target = F.least("cap", F.col("weight") * _share_per_weight(sources, total_ratio))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    sources = sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )

    is_large = F.col("doc_id").isNotNull() & (
        F.col("size") > F.col("source_size") / _MAX_LARGE_DOCUMENTS
    )
    large_docs = join_lookup_table(keyed, sources, ["key"], "doc_id").filter(is_large)
    large_docs = (
        large_docs.groupBy("key", "doc_id")
        .agg(F.sum("size").alias("size"))
        .groupBy("key")
    )
    large_docs = large_docs.agg(
        F.sort_array(F.collect_list(F.struct("size", "doc_id")), False).alias("large")
    )
    source_probs = materialize_as_table(
        sources.join(large_docs, "key", "left").withColumn(
            "drawn", _correlated_poisson_probabilities(seed)
        ),
        "mix",
    )
    prob = F.coalesce("drawn.chance", F.col("rate") % 1).alias("chance")
    doc_probs = source_probs.select(
        "key", F.inline(F.arrays_zip("large.doc_id", "drawn.chances"))
    )
    return MixPlan(
        source_probs.select(*sources.columns, prob),
        doc_probs.toDF("key", "doc_id", "own_chance"),
        seed,
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source")


def _uniform_hash(doc_id: Column, seed: int) -> Column:
    """Hash ``doc_id`` to a uniform value in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), doc_id), 11) / 2.0**53
    )


def _correlated_poisson_probabilities(seed: int) -> Column:
    """Compute probabilities for ``large`` documents (``chances``) and for the rest (``chance``).

    Uses correlated Poisson sampling (Bondesson and Thorburn, 2008) within each source. After each
    draw, the shared probability is adjusted to compensate for the outcome. The adjustment is
    limited so that the probability stays in [0, 1] for either outcome.
    """

    def update_state(state: Column, document: Column) -> Column:
        prob = state["chance"]
        remaining_size = state["left"] - document["size"]
        residual = (_uniform_hash(document["doc_id"], seed) < prob).cast(
            "double"
        ) - prob
        limits = (document["size"], remaining_size), (prob, 1 - prob), (1 - prob, prob)
        adjusted_prob = prob - residual * F.least(
            *(F.try_divide(*ratio) for ratio in limits)
        )
        return build_state(
            adjusted_prob, remaining_size, F.array_append(state["chances"], prob)
        )

    def build_state(prob: Column, remaining_size: Column, probs: Column) -> Column:
        return F.struct(
            prob.alias("chance"), remaining_size.alias("left"), probs.alias("chances")
        )

    initial_state = build_state(
        F.col("rate") % 1, F.col("source_size"), F.array().cast("array<double>")
    )
    return F.aggregate("large", initial_state, update_state)


def _share_per_weight(sources: DataFrame, total_ratio: float) -> float:
    """Find the allocation per unit weight by iteratively redistributing capped sources' excess."""
    share = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * share
        capped_size = F.sum(F.when(is_capped, F.col("cap")).otherwise(0.0))
        remaining_size = F.sum("source_size") * float(total_ratio) - capped_size
        (next_share,) = sources.agg(
            F.try_divide(remaining_size, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_share is None or next_share <= share:
            return share
        share = next_share
