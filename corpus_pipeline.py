"""Corpus pipeline: filter by language, deduplicate documents and passages, mix and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. Its result
is written to Parquet before the next stage starts, so losing an executor only recomputes part of
one stage. Every stage except the last preserves its input columns, and all accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from talkshelf.llm.byte_bpe import Vocabulary, encode_texts
from talkshelf.llm.frames import vocabulary_path
from talkshelf.llm.jaccard_join import drop_near_duplicates
from talkshelf.llm.language import fit_dictionaries, identify_language
from talkshelf.llm.mixing import mix_documents
from talkshelf.llm.queries import TRAINING_MIXTURE, TRAINING_VOCABULARY
from talkshelf.llm.substring_dedup import remove_repeated_passages
from talkshelf.sources.folders import new_unique_path
from talkshelf.sources.tables import table_path, repartition_if_small, write_stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the languages in ``lang``.

    Null texts and texts with no letters are dropped. Unlabeled documents are classified like any
    other, but if no document has a label, there are no known languages and all rows are dropped.
    """
    _set_default_arrow_batch_size(spark)
    classified_df = identify_language(_pack_row_struct(docs), fit_dictionaries(docs))
    return _unpack_row_struct(classified_df.filter("NOT rejected"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents this leaves empty.

    Documents with nothing to remove pass through unchanged, including null and empty ones.
    """
    _set_default_arrow_batch_size(spark)
    deduped_df = remove_repeated_passages(_pack_row_struct(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _update_char_count(_unpack_row_struct(deduped_df))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents so that each source reaches its target share of words.

    A null source also gets a share. Documents with no words are dropped; duplicate rows count once.
    """
    return _update_char_count(mix_documents(docs, TRAINING_MIXTURE))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and ``n_tokens``; null text has no tokens."""
    _set_default_arrow_batch_size(spark)
    vocabulary = Vocabulary.load(spark, vocabulary_path(TRAINING_VOCABULARY))
    encoded_df = encode_texts(docs, vocabulary).drop("text")
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under ``output_dir``."""
    output_path = output_dir or new_unique_path(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_stage(
            stage(spark, repartition_if_small(docs), sf_dir), output_path, name
        )
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB for the rest of the session, unless a size is already configured.

    Every running task buffers several copies of a batch off-heap.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, "8m")


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Pack the non-text values into a struct so that operator output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_row_struct(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
