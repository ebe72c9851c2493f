"""Test each stage of the corpus pipeline. All texts, including the toxic example, are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.builders import make_df
from tests.llm.samples import generate_text

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_corpus(spark, corpus_dir, texts: dict[int, str | None]) -> str:
    rows = [
        (
            doc_id,
            text,
            None,
            "ab"[doc_id % 2] if text else None,
            text and len(text) or None,
            "own",
        )
        for doc_id, text in texts.items()
    ]
    make_df(spark, rows, SCHEMA).write.parquet(str(corpus_dir / "documents.parquet"))
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, tokenize):
    shared_passage = generate_text(1, 60)
    texts = {
        1: f"{generate_text(2, 30)}. You are an idiot.",
        2: generate_text(3, 30_000),
        3: f"{generate_text(3, 30_000)} more",
        4: f"{generate_text(4, 90)} {shared_passage}",
        5: f"{generate_text(5, 90)}|{shared_passage}",
        6: shared_passage,
        7: None,
        8: "",
    }
    corpus_dir = write_corpus(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = []
    input_schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == input_schema
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        results.append(docs.collect())

    filtered, doc_deduped, span_deduped, mixed, tokenized = results
    assert sorted(row.doc_id for row in filtered) == [2, 3, 4, 5, 6, 7, 8]
    assert sorted(row.doc_id for row in doc_deduped) == [2, 4, 5, 6, 7]
    expected_texts = {2: texts[2], 4: texts[4], 5: f"{generate_text(5, 90)}|", 7: None}
    assert {row.doc_id: row.text for row in span_deduped} == expected_texts
    assert all(
        row.n_chars == (row.text and len(row.text)) and row.kept == "own"
        for row in span_deduped
    )
    assert set(mixed) <= set(span_deduped) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    for row in tokenized:
        assert row.round_trips and row.token_ids == tokenize(
            expected_texts[row.doc_id] or ""
        )


def test_arrow_batch_size_is_limited_unless_already_configured(spark):
    conf_key = BATCH_SIZE_SETTING
    docs = make_df(spark, [], SCHEMA)
    spark.conf.set(conf_key, "1m")
    corpus_pipeline.tokenized(spark, docs, "")
    configured_size = spark.conf.get(conf_key)
    spark.conf.unset(conf_key)
    corpus_pipeline.tokenized(spark, docs, "")
    assert (configured_size, spark.conf.get(conf_key)) == ("1m", str(8 << 20))


def test_each_stage_handles_duplicate_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        {1: "You are an idiot.", 2: generate_text(1, 40), 4: generate_text(1, 70)},
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered, doc_deduped, span_deduped, mixed, tokenized = (
        Counter(
            row.doc_id for row in stage(spark, docs.union(docs), corpus_dir).collect()
        )
        for _, stage in corpus_pipeline.STAGES
    )
    assert (filtered, doc_deduped) == ({2: 2, 4: 2}, {1: 1, 2: 1, 4: 1})
    assert span_deduped == tokenized == {1: 2, 2: 2, 4: 2}
    assert len(mixed) == 3 and set(mixed.values()) <= {2, 4}


def test_empty_corpus_returns_empty_mix_and_preserves_session_config(spark, tmp_path):
    spark.conf.unset(BATCH_SIZE_SETTING)
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()
    assert spark.conf.get(BATCH_SIZE_SETTING, None) is None
