"""Schemas and readers for the input tables, and the writer for job outputs.

A table named ``name`` in ``folder`` is the Parquet file or directory ``folder/name.parquet``.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from talkshelf.functions.expressions import array_literal
from talkshelf.sources.folders import HadoopPath, new_unique_path

log = logging.getLogger(__name__)

# Parquet's default row group size. A row group is the smallest unit of a file that a task reads.
ROW_GROUP_BYTES = 128 * 2**20

_RESPONSE_SCHEMA = (
    "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, status INT, location STRING, "
    "body STRING, error STRING"
)

SCHEMAS = {
    "archive_addresses": "address_id BIGINT, url STRING",
    "archive_responses": _RESPONSE_SCHEMA,
    "archive_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING",
    "scraped_links": (
        "page_id BIGINT, link_pos BIGINT, section STRING, title STRING, video_url STRING, "
        "scraped_at TIMESTAMP"
    ),
    "responses": _RESPONSE_SCHEMA,
    "transcript_input": (
        "record_id BIGINT, video_id BIGINT, section STRING, preacher STRING, title STRING, "
        "video_url STRING, mp4_url STRING, vtt STRING, transcript STRING, saved_at TIMESTAMP"
    ),
    "caption_cues": (
        "video_id BIGINT, cue_pos BIGINT, start_ms BIGINT, end_ms BIGINT, text STRING, "
        "sent_at TIMESTAMP"
    ),
    "stored_chunks": (
        "chunk_id STRING, video_id BIGINT, section STRING, preacher STRING, title STRING, "
        "video_url STRING, mp4_url STRING, chunk_number BIGINT, chunks_count BIGINT, "
        "token_count BIGINT, chunk STRING, embedding ARRAY<FLOAT>, gibberish BOOLEAN, "
        "written_at TIMESTAMP"
    ),
    "known_ids": "video_id BIGINT",
    "label_rules": "priority BIGINT, kind STRING, pattern STRING, replacement STRING",
    "speaker_aliases": "priority BIGINT, alias STRING, canonical STRING",
    "section_lookup": "section STRING, preacher STRING",
    "wordpieces": "token STRING, embedding ARRAY<FLOAT>",
    "search_requests": (
        "request_id BIGINT, query_text STRING, preacher STRING, section STRING, phrase STRING, "
        "embedding ARRAY<FLOAT>"
    ),
    "documents": "doc_id BIGINT, text STRING",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_archive_urls(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Read ``archive_addresses``, or if ``url`` is given, build a one-row table of that schema."""
    if url is None:
        return load_table(spark, data_dir, "archive_addresses")
    return create_report_df(
        spark, [{"address_id": 1, "url": url}], SCHEMAS["archive_addresses"]
    )


def is_write_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
    return HadoopPath(spark, f"{table_path(folder, name)}/_SUCCESS").exists()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table scan before expensive per-row work if it is too small to use all cores.

    A table with enough files or bytes to use all cores is never shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Keep the list in the JVM; DataFrame.inputFiles would fetch a large table's paths one by one.
    files = df._jdf.inputFiles()
    if len(files) >= cores:
        return df
    total_bytes = sum(HadoopPath(spark, unquote(file)).size() for file in files)
    return df.repartition(cores) if total_bytes < cores * ROW_GROUP_BYTES else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return table


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of records, such as the rows of a report."""
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(records, f"struct<{schema}>"))
    )


def write_stage(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    check: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Write a new table and read it back. ``output_dir`` defaults to a new unique directory.

    ``check`` validates the rows before the write, so a failed validation leaves no partial
    output.
    """
    spark = df.sparkSession
    path = table_path(output_dir or new_unique_path(spark), name)
    if HadoopPath(spark, path).exists():
        raise FileExistsError(f"{path} exists; give each run a folder of its own")
    if check is not None:
        check(df)
    df.write.parquet(path)
    log.info("wrote %s", path)
    return spark.read.schema(df.schema).parquet(path)
