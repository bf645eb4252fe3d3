"""Jobs that split texts into chunks and count their tokens."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from talkshelf.functions.chunks import (
    TokenBudget,
    chunk_by_boundaries,
    chunk_id,
    chunk_by_word_windows,
)
from talkshelf.functions.embedding import TextModel
from talkshelf.functions.expressions import prevent_filter_pushdown
from talkshelf.functions.subwords import chunk_by_subwords, token_counts
from talkshelf.functions.text import content_hash, has_content
from talkshelf.operators.chunking import chunk_transcripts, explode_chunks
from talkshelf.operators.contracts import chunk_contract, transcript_contract
from talkshelf.operators.dedup import dedup_by_content
from talkshelf.plans.transcripts import build_transcripts
from talkshelf.sources.collections import load_chunks
from talkshelf.sources.folders import checkpoint, new_unique_path
from talkshelf.sources.models import open_tokenizer
from talkshelf.sources.settings import load_tokenizer, page_prefix
from talkshelf.sources.tables import (
    is_write_complete,
    load_table,
    table_path,
    repartition_if_small,
    write_stage,
)

CANDIDATE_CHUNK_SIZES = (128, 256, 512)
CANDIDATE_OVERLAPS = (0, 30, 60)


def build_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = TokenBudget.size,
    overlap: int = TokenBudget.overlap,
    model: TextModel | str | None = None,
) -> DataFrame:
    """Split the saved transcripts into chunks that fit an embedding model, and write them.

    The transcript table is read from ``output_dir``, and built there first if it is missing.
    Contract violations, such as a passage duplicated across talks, only produce a warning. The
    tokenizer comes from ``model`` (a model or its directory) and defaults to ``wordpieces``.
    """
    output_dir = output_dir or new_unique_path(spark)
    transcripts_path = table_path(output_dir, "transcripts")
    if not is_write_complete(spark, output_dir, "transcripts"):
        build_transcripts(spark, data_dir, output_dir)
    transcripts = repartition_if_small(
        spark.read.schema(transcript_contract().schema).parquet(transcripts_path)
    )
    tokenizer = open_tokenizer(spark, data_dir, model)
    chunks = chunk_transcripts(transcripts, tokenizer, TokenBudget(size, overlap))
    chunks = write_stage(chunks, output_dir, "chunks")
    chunk_contract().warn(chunks)
    return chunks


def trial_chunk_run(spark: SparkSession, data_dir: str, records: int = 20) -> DataFrame:
    """Validate all saved records and chunk the first few, to test the settings before a full run.

    Contract violations only produce a warning. Returns the token count, chunk count and largest
    chunk size of each sampled record.
    """
    transcripts = load_table(spark, data_dir, "transcript_input")
    transcript_contract(page_prefix(spark)).warn(
        transcripts.drop("record_id", "saved_at")
    )

    # Sort only the ids, then read the texts with a filter that can be pushed down to the scan.
    first_ids = transcripts.select("record_id").orderBy("record_id").limit(records)
    last_id = first_ids.agg(F.max("record_id")).first()[0]
    sample = transcripts.filter(col("record_id") <= lit(last_id))
    tokenizer = load_tokenizer(spark, data_dir)
    chunks = checkpoint(chunk_transcripts(sample, tokenizer, also=["record_id"]))
    chunk_contract().warn(chunks.drop("record_id"))

    chunk_stats = chunks.groupBy("record_id").agg(
        count("*").alias("chunks_count"), F.max("token_count").alias("largest_chunk")
    )
    tokens = token_counts("transcript", tokenizer)["tokens"]
    return (
        sample.select("record_id", "video_id", tokens.alias("tokens"))
        .join(chunk_stats, "record_id", "left")
        .fillna({"chunks_count": 0})
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    size: int = TokenBudget.size,
    model: TextModel | str | None = None,
) -> DataFrame:
    """Count each stored chunk's tokens with the model's tokenizer, and flag chunks over budget."""
    counts = token_counts("chunk", open_tokenizer(spark, data_dir, model))
    return (
        repartition_if_small(load_chunks(spark, data_dir))
        .select("chunk_id", counts.alias("counts"))
        .select(
            "chunk_id", "counts.*", (col("counts.tokens") > size).alias("over_budget")
        )
    )


def chunk_distinct_documents(
    spark: SparkSession,
    data_dir: str,
    size: int = TokenBudget.size,
    overlap: int = TokenBudget.overlap,
) -> DataFrame:
    """Deduplicate documents by text and split them into fixed-size, overlapping word windows."""
    documents = load_table(spark, data_dir, "documents").filter(has_content("text"))
    deduplicated = dedup_by_content(documents, "text", ["doc_id"])
    return _explode_document_chunks(
        deduplicated, chunk_by_word_windows("text", TokenBudget(size, overlap))
    )


def chunk_documents_for_embedding(
    spark: SparkSession,
    data_dir: str,
    size: int = TokenBudget.size,
    overlap: int = TokenBudget.overlap,
) -> DataFrame:
    """Chunk documents the same way as transcripts, so that one model can embed and search both."""
    chunks = chunk_by_subwords(
        "text", load_tokenizer(spark, data_dir), TokenBudget(size, overlap)
    )
    return _explode_document_chunks(
        repartition_if_small(load_table(spark, data_dir, "documents")), chunks
    )


def chunk_at_boundaries(
    spark: SparkSession,
    data_dir: str,
    size: int = TokenBudget.size,
    overlap: int = TokenBudget.overlap,
) -> DataFrame:
    """Split each saved transcript into overlapping word windows that end at natural boundaries."""
    return explode_chunks(
        repartition_if_small(load_table(spark, data_dir, "transcript_input")),
        chunk_by_boundaries("transcript", TokenBudget(size, overlap)),
        ["record_id", "video_id"],
    ).select(
        "record_id",
        "chunk_number",
        "video_id",
        "chunks_count",
        "first_word",
        "token_count",
        "chunk",
    )


def chunk_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of chunks and tokens to embed for each candidate size and overlap.

    Duplicate transcripts are counted once, and windows are assumed to be full.
    """
    tokens = token_counts("transcript", load_tokenizer(spark, data_dir))["tokens"]
    lengths = (
        repartition_if_small(load_table(spark, data_dir, "transcript_input"))
        .filter(has_content("transcript"))
        .select(
            content_hash("transcript"), prevent_filter_pushdown(tokens).alias("tokens")
        )
        .filter("tokens > 0")
        .distinct()
    )
    costs = [
        _budget_cost_sql(TokenBudget(*params))
        for params in product(CANDIDATE_CHUNK_SIZES, CANDIDATE_OVERLAPS)
    ]
    return lengths.selectExpr(f"array({', '.join(costs)}) AS costs").select(
        inline("costs")
    )


def _explode_document_chunks(documents: DataFrame, chunks: Column) -> DataFrame:
    return explode_chunks(documents, chunks, ["doc_id"]).select(
        "doc_id",
        "chunk_number",
        chunk_id("doc_id").alias("chunk_id"),
        "chunks_count",
        "token_count",
        "chunk",
    )


def _budget_cost_sql(budget: TokenBudget) -> str:
    """Return a SQL struct expression that aggregates ``tokens`` into totals for one budget."""
    extra_chunks = f"(greatest(tokens - {budget.overlap} - 1, 0) div {budget.stride})"
    return f"""struct(
        {budget.size}L AS chunk_size,
        {budget.overlap}L AS overlap,
        count(*) AS transcripts,
        count_if({extra_chunks} > 0) AS split_transcripts,
        coalesce(sum(1 + {extra_chunks}), 0) AS chunks,
        coalesce(sum(tokens + {extra_chunks} * {budget.overlap}), 0) AS tokens
    )"""
