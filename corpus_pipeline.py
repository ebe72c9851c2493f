"""From raw documents to a tokenized training mix, in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns, and all return empty output for empty input. Texts are processed
whole, so several copies of any one text must fit in a task's memory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import bpe, mixing, queries
from barloom.llm.frames import text_bytes, unwrap_rows, wrap_rows
from barloom.llm.repeated_spans import remove_repeats
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.toxicity import drop_toxic, train_toxicity_model
from barloom.llm.vocabulary import Vocabulary
from barloom.session import build_session, materialize_as_table
from barloom.sources.tables import ensure_parallelism

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null texts are kept. Duplicate rows are either all kept or all dropped.
    """
    _limit_arrow_batch_size(spark)
    training_dfs = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(ensure_parallelism(docs), train_toxicity_model(*training_dfs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Null texts and texts without words form a single cluster. Duplicate rows are reduced to one.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and update ``n_chars`` if present.

    A document is dropped if removal leaves only whitespace. Documents with nothing removed, null
    texts and rows without an id pass through unchanged. Duplicate rows are treated identically.
    """
    _limit_arrow_batch_size(spark)
    wrapped_df = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Blank the nested copy of the text so that the text is shuffled only once.
    wrapped_df = wrapped_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduped_df = remove_repeats(wrapped_df, queries.MIN_REPEAT_BYTES)
    is_unchanged = F.size("removed") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unwrap_rows(
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")), **updates
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's target. Copies keep their id.

    A null source is treated as its own source, and a null text has zero words. Duplicate rows are
    all counted and get the same number of copies.
    """
    return queries.training_mix(mixing.measure_documents(docs)).emit(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its text round-trips. Null texts produce no tokens."""
    _limit_arrow_batch_size(spark)
    encoded_df = bpe.encode(
        docs, Vocabulary.read(queries.VOCABULARY_FILE), round_trip=True
    )
    round_trips = (F.col("decoded") == text_bytes()).alias("round_trips")
    return encoded_df.select("doc_id", "source", "n_tokens", "token_ids", round_trips)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed),
    ("byte_bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_BATCH_SETTING, None)
    try:
        for name, stage in STAGES:
            docs = materialize_as_table(stage(spark, docs, sf_dir), name)
    finally:
        if original_batch_bytes is None:
            spark.conf.unset(_BATCH_SETTING)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets one.

    The JVM and Python each hold a batch off-heap, where executor memory is limited. Stages are
    evaluated lazily, so the setting must outlive the stage call and ``run`` unsets it afterwards.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the documents and labels tables")
    parser.add_argument("output", help="new folder for the tokenized mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
