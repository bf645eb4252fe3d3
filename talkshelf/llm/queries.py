"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from talkshelf.llm.byte_bpe import Vocabulary, encode_texts
from talkshelf.llm.frames import vocabulary_path, sanitize_text
from talkshelf.llm.jaccard_join import jaccard_join
from talkshelf.llm.kd_search import quantize, top_inner_products
from talkshelf.llm.language import fit_dictionaries, identify_language
from talkshelf.llm.license_texts import BASE_PHRASES
from talkshelf.llm.licenses import scan_licenses
from talkshelf.llm.main_text import extract_main_text
from talkshelf.llm.mixing import MixtureConfig, plan_mixture, round_robin_weights
from talkshelf.llm.multiprobe import nearest_by_cosine
from talkshelf.llm.substring_dedup import remove_repeated_passages
from talkshelf.llm.token_counts import count_tokens
from talkshelf.llm.words import normalize_whitespace
from talkshelf.sources.tables import table_path, repartition_if_small

TRAINING_MIXTURE = MixtureConfig(
    round_robin_weights([3, 1, 2]), scale=1.5, max_epochs=2
)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(
        _read_table(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbours of every 100th vector, quantized to 1/1024."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    items = vectors.select("vec_id", quantize("embedding", 1024).alias("embedding"))
    return top_inner_products(items, items.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (Jaccard threshold 0.8, 5-word shingles)."""
    return jaccard_join(_read_table(spark, data_dir, "documents", "doc_id", "text"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mixture, and its source's target."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    plan = plan_mixture(docs, TRAINING_MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    return count_tokens(
        docs, vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    docs = docs.withColumn("held_out", fold == 0)
    predictions = identify_language(docs, fit_dictionaries(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = _read_table(spark, data_dir, "documents", "doc_id", "text")
    vocabulary = Vocabulary.load(
        spark, vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir)
    )
    return encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate 20-word passages, and hash the rest."""
    deduplicated = remove_repeated_passages(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    text_digest = sha2(normalize_whitespace(sanitize_text("text")), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 approximate nearest neighbours of every 50th vector by cosine similarity."""
    items = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_by_cosine(items, items.filter("vec_id % 50 = 0"), k=5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best match score and base phrase positions."""
    scanned = scan_licenses(_read_table(spark, data_dir, "documents", "doc_id", "text"))
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, table)).select(*columns)
    )


def _join_distinct_labels(labels: str) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
