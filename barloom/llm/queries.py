"""Corpus operators with their production settings, run on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import bpe, mixing, url_filter
from barloom.llm.chat_digests import digest_conversations
from barloom.llm.chat_windows import format_conversations
from barloom.llm.collocations import collocations, count_phrases, rank_top_collocations
from barloom.llm.inner_product_search import quantize, top_k_products
from barloom.llm.language_id import identify_language, train_language_network
from barloom.llm.neighbour_descent import embedding_duplicates
from barloom.llm.repeated_spans import remove_repeats
from barloom.llm.simhash import simhash_groups
from barloom.llm.token_alignment import align_tokens, with_corpus_support
from barloom.llm.tokenizer_files import ByteLevelTokenizer, PieceTokenizer
from barloom.llm.toxicity import score_toxicity, train_toxicity_model
from barloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from barloom.llm.vocabulary import Vocabulary
from barloom.sources.tables import ensure_parallelism

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_REPEAT_BYTES = 50
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Hostname keywords that indicate gambling, adult and pharmacy spam sites.
SPAM_WORDS = (
    "adult bet bets betting casino escort lottery pills poker porn viagra xxx".split()
)

# DuckDB reference queries that the tests use to check URL rule verdicts and source sizes.
URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, r.verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
"""
TOP_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 5) sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), held AS (
    SELECT lang, words[i:j] AS words, f AS around
    FROM counts, range(1, 5) starts(i), range(1, 5) stops(j)
    WHERE i < j AND j <= len(counts.words) AND j - i + 1 < len(counts.words)
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts c
    WHERE NOT EXISTS (
        FROM held h WHERE h.lang = c.lang AND h.words = c.words AND 100 * around >= 80 * f
    )
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r,
        (2000000::HUGEINT * c.f // (head.f + rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_mix(sizes: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus, cycling source weights 3, 1, 2 and upsampling at most 2x."""
    weights = mixing.cyclic_weights(sizes, (3, 1, 2))
    return mixing.plan_mix(sizes, weights, total_ratio=1.5, max_rate=2)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label, linking pairs with cosine similarity of at least 0.93."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each text repeats earlier documents in spans of at least 50 bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start)"
    )
    return remove_repeats(documents, MIN_REPEAT_BYTES).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that each document contributes to the training mix."""
    sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = training_mix(sizes).with_copies(sizes)
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = train_language_network(documents.filter(~is_held_out))
    predictions = identify_language(
        ensure_parallelism(documents.select("doc_id", "text")), model
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL by rule, falling back to a tree-based spam classifier.

    The classifier is trained on ``labelled``, which has ``url`` and ``verdict`` columns. If it is
    omitted, weak labels are derived from spam keywords in the hostnames. The rules would give
    misleading labels, as they target site sections and say nothing about unmatched sites.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    if labelled is None:
        labelled = url_filter.label_by_words(pages, SPAM_WORDS)
    return url_filter.classify_urls(
        pages, url_filter.train_url_model(labelled), URL_RULES
    ).drop("url")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_k_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash, with 4-word shingles and a Hamming distance of up to 4."""
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    groups = simhash_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    encoded = bpe.encode(
        documents, Vocabulary.read(VOCABULARY_FILE), packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(ensure_parallelism(documents), model)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "worst_match"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times."""
    counts = count_phrases(
        read_table(spark, data_dir, "documents"), max_words=4, min_count=30
    )
    return rank_top_collocations(collocations(counts, subsumed_percent=80), top=2_000)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation into 2,048-token training windows and summarise their contents."""
    return digest_conversations(
        format_conversations(conversations, Vocabulary.read(VOCABULARY_FILE))
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and add corpus-wide support counts."""
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    tokenizers = ByteLevelTokenizer.read(BYTE_LEVEL_FILE), PieceTokenizer.read(
        PIECES_FILE
    )
    aligned = align_tokens(documents, *tokenizers, details=("groups", "id_pairs"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with_support = with_corpus_support(
        aligned.withColumn("groups_sha256", digest).drop("text", "groups")
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return with_support.select(
        "doc_id", *count_columns, "groups_sha256", "n_group_links"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
