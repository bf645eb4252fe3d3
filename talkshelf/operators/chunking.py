"""Split texts into one row per chunk, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, posexplode_outer

from talkshelf.functions.chunks import TokenBudget, chunk_id
from talkshelf.functions.subwords import chunk_by_subwords
from talkshelf.functions.wordpiece import Tokenizer

# Video metadata copied to every chunk.
VIDEO_METADATA_COLS = ("section", "preacher", "title", "video_url", "mp4_url")


def explode_chunks(
    df: DataFrame, chunks: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``chunks``, an array of structs, into one row each with the parent's ``keep_cols``.

    ``chunk_number`` is 1-based, and ``chunks_count`` is the parent row's total number of chunks.
    """
    return (
        df.select(*keep_cols, chunks.alias("_chunks"))
        .withColumn("chunks_count", array_size("_chunks").cast("long"))
        # A non-outer explode would make Spark chunk every text twice more to filter empty arrays.
        .select(
            *keep_cols,
            "chunks_count",
            posexplode_outer("_chunks").alias("_at", "_chunk"),
        )
        .filter("_at IS NOT NULL")
        .selectExpr(*keep_cols, "_at + 1L AS chunk_number", "chunks_count", "_chunk.*")
    )


def chunk_transcripts(
    transcripts: DataFrame,
    tokenizer: Tokenizer,
    budget: TokenBudget = TokenBudget(),
    also: Sequence[str] = (),
) -> DataFrame:
    """Chunk transcripts by subword tokens. ``also`` lists extra parent columns to include."""
    chunks = chunk_by_subwords("transcript", tokenizer, budget)
    exploded = explode_chunks(
        transcripts, chunks, ["video_id", *VIDEO_METADATA_COLS, *also]
    )
    return exploded.select(
        "video_id",
        "chunk_number",
        chunk_id("video_id").alias("chunk_id"),
        "chunks_count",
        "token_count",
        "chunk",
        *VIDEO_METADATA_COLS,
        *also,
    )
