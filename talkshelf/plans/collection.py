"""Jobs that maintain and report on the search collection.

Jobs that modify a collection take its directory as ``collection_dir``. The default is
``data_dir/collection``, which supersedes ``stored_chunks`` as the input of all other jobs. A
collection that does not exist yet is seeded with a copy of the chunks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, count_if, expr, length, lit, trunc

from talkshelf.functions.embedding import TextModel
from talkshelf.functions.times import to_utc_date
from talkshelf.operators.chunking import chunk_transcripts
from talkshelf.operators.collection import (
    audit_sequences,
    has_place_and_text,
    merge_latest_records,
    newly_embedded,
    purge_denied,
    reassemble,
    relabel,
    video_details,
)
from talkshelf.operators.contracts import MIN_TEXT_LENGTH, chunk_contract
from talkshelf.operators.dedup import dedup_by_content, nulls_last
from talkshelf.session import SMALL_ARROW_BATCH_CONF, unless_set
from talkshelf.sources.collections import (
    get_or_seed_collection,
    load_chunks,
    open_named_collection,
    open_as_view,
)
from talkshelf.sources.folders import new_unique_path
from talkshelf.sources.models import open_model
from talkshelf.sources.settings import get_embedding_dim, load_rules, load_settings
from talkshelf.sources.tables import (
    collect_bounded,
    load_table,
    create_report_df,
    write_stage,
)

MAX_MONTHS = 1200


def rebuild_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "talk_chunks",
) -> DataFrame:
    """Rebuild the collection ``name`` from the stored chunks, in monthly batches by write time.

    It is stored under its name in ``output_dir`` or the shared directory, and any existing
    collection there is dropped first. Returns the cumulative counts after each batch.
    """
    month = trunc(to_utc_date("written_at"), "month").cast("string").alias("month")

    def count_by_month(df: DataFrame) -> dict[str, int]:
        counts = collect_bounded(
            df.groupBy(month).count(), MAX_MONTHS, "months of writes"
        )
        return dict(zip(*counts.sort_by("month").to_pydict().values()))

    # Partition by month up front to avoid rescanning the source for every batch.
    chunks = load_chunks(spark, data_dir)
    staging_dir = new_unique_path(spark)
    chunks.select("*", month).write.partitionBy("month").parquet(staging_dir)
    collection = open_named_collection(spark, name, output_dir)
    collection.drop()
    for month_start in count_by_month(chunks):
        collection.append(
            spark.read.schema(chunks.schema).parquet(
                f"{staging_dir}/month={month_start}"
            )
        )

    stored = open_as_view(spark, name, output_dir)
    videos = stored.filter("video_id IS NOT NULL").groupBy("video_id")
    new_videos = count_by_month(videos.agg(F.min("written_at").alias("written_at")))
    batches, total_chunks, total_videos = [], 0, 0
    for month_start, added in count_by_month(stored).items():
        total_chunks = total_chunks + added
        total_videos = total_videos + new_videos.get(month_start, 0)
        batches.append(
            {
                "batch_month": month_start,
                "added": added,
                "chunks": total_chunks,
                "videos": total_videos,
            }
        )
    return create_report_df(
        spark, batches, "batch_month DATE, added BIGINT, chunks BIGINT, videos BIGINT"
    )


def migrate_collection_model(
    spark: SparkSession,
    data_dir: str,
    model: TextModel | str,
    collection_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate the collection to another model: reassemble, re-chunk and re-embed each transcript.

    ``model`` may be a model directory. All rows are replaced atomically, so a search never mixes
    two models. Old chunks missing a video id, chunk number or text go to ``chunk_quarantine`` in
    ``output_dir``. Contract violations in the new chunks only produce a warning.
    """
    model = open_model(spark, data_dir, model)
    collection = get_or_seed_collection(spark, data_dir, collection_dir)
    old_chunks = collection.read()
    write_stage(
        old_chunks.filter(~has_place_and_text()), output_dir, "chunk_quarantine"
    )
    transcripts = reassemble(old_chunks).join(video_details(old_chunks), "video_id")
    rechunked = chunk_transcripts(transcripts, model.tokenizer)
    with unless_set(spark, SMALL_ARROW_BATCH_CONF):
        # Rebalance to avoid skew, so that a long video's chunks are embedded across all executors.
        chunks = write_stage(
            rechunked.hint("rebalance", "chunk_id"), None, "recut_chunks"
        )
        chunk_contract().warn(chunks)
        collection.replace(newly_embedded(chunks, model))
    return collection.read().select(*chunks.columns, "embedding")


def upsert_collection(
    spark: SparkSession, data_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Chunk each video's latest saved record and upsert the result, replacing its older chunks.

    The job is idempotent. New chunks have no embedding until ``embed_chunks`` runs.
    Returns the whole collection, with the merge action for each chunk.
    """
    collection = get_or_seed_collection(spark, data_dir, collection_dir)
    actions = merge_latest_records(
        collection, load_table(spark, data_dir, "transcript_input")
    )
    return (
        collection.read()
        .select(
            "chunk_id", "video_id", "chunk_number", "chunks_count", "title", "chunk"
        )
        .join(actions, "chunk_id", "left")
        .fillna({"action": "kept"})
    )


def relabel_collection(
    spark: SparkSession, data_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Apply the current rules, lookup and aliases to stored chunks, without re-embedding them."""
    collection = get_or_seed_collection(spark, data_dir, collection_dir)
    changed = relabel(collection, load_settings(spark, data_dir))
    return (
        collection.read()
        .select("chunk_id", "section", "preacher", "title")
        .join(changed.withColumn("changed", lit(True)), "chunk_id", "left")
        .fillna({"changed": False})
    )


def purge_denied_sections(
    spark: SparkSession, data_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Delete every video stored under a now-denied section, and return the remaining chunks."""
    collection = get_or_seed_collection(spark, data_dir, collection_dir)
    purge_denied(collection, load_rules(spark, data_dir))
    return collection.read().select("chunk_id", "video_id", "section")


def dedup_chunks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate chunks by text, keeping the first by video id and chunk number, and write them.

    Chunks below the contract's minimum length are dropped. The rest are not renumbered.
    """
    chunks = load_chunks(spark, data_dir)
    deduplicated = dedup_by_content(
        chunks.filter(length("chunk") >= MIN_TEXT_LENGTH),
        "chunk",
        [*nulls_last("video_id"), *nulls_last("chunk_number"), "chunk_id"],
        copies=count("*"),
    )
    return write_stage(deduplicated, output_dir, "stored_chunks").select(
        "chunk_id", "video_id", "chunk_number", "chunk", "copies"
    )


def reconcile_known_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the skip list with the stored data, and write a new one from the collection.

    A ``not_listed`` video would be loaded twice; a ``skipped_but_absent`` one would never be loaded.
    """

    def tag_video_ids(df: DataFrame, source: str) -> DataFrame:
        return df.filter("video_id IS NOT NULL").select(
            "video_id", lit(source).alias("source")
        )

    chunked_ids = tag_video_ids(load_chunks(spark, data_dir), "chunks")
    write_stage(chunked_ids.select("video_id").distinct(), output_dir, "known_ids")
    state_sql = """CASE WHEN chunks > 0 THEN if(known, 'ok', 'not_listed')
                    ELSE if(known, 'skipped_but_absent', 'to_chunk') END"""
    return (
        chunked_ids.unionByName(
            tag_video_ids(load_table(spark, data_dir, "known_ids"), "skip list")
        )
        .unionByName(
            tag_video_ids(load_table(spark, data_dir, "transcript_input"), "records")
        )
        .groupBy("video_id")
        .agg(
            expr("bool_or(source = 'skip list') AS known"),
            expr("count_if(source = 'records') AS records"),
            expr("count_if(source = 'chunks') AS chunks"),
        )
        .withColumn("state", expr(state_sql))
    )


def chunk_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each video for missing chunks, duplicates and stale chunks from an earlier write."""
    return audit_sequences(load_chunks(spark, data_dir))


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chunks, videos and tokens per speaker and section, per speaker, and overall."""
    per_video = (
        load_chunks(spark, data_dir)
        .groupBy("preacher", "section", "video_id")
        .agg(
            count("*").alias("chunks"),
            count_if(array_size("embedding") == get_embedding_dim(spark)).alias(
                "embedded"
            ),
            F.sum("token_count").alias("tokens"),
            count("token_count").alias("counted"),
        )
    )
    # A rollup over empty input has no grand total, so add a placeholder row with zero counts.
    zero_row = spark.sql("SELECT 0L AS chunks, 0L AS embedded")
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'section' WHEN 1 THEN 'preacher' ELSE 'all' END"
    )
    return (
        per_video.unionByName(zero_row, allowMissingColumns=True)
        .rollup("preacher", "section")
        .agg(
            level.alias("level"),
            expr("sum(chunks) AS chunks"),
            expr("count(DISTINCT video_id) AS videos"),
            expr("sum(embedded) AS embedded"),
            expr("coalesce(sum(tokens), 0) AS tokens"),
            expr("try_divide(sum(tokens), sum(counted)) AS mean_tokens"),
        )
        .filter("chunks > 0 OR level = 'all'")
        .selectExpr("level", "* EXCEPT (level)")
    )


def reassemble_transcripts(
    spark: SparkSession, data_dir: str, part_chunks: int | None = None
) -> DataFrame:
    """Reassemble each video's transcript from its overlapping chunks when the source is unavailable.

    With ``part_chunks``, each transcript is returned as numbered parts of that many chunks; join
    them with spaces to get the full text. Use this for videos too long for a single string.
    """
    return reassemble(load_chunks(spark, data_dir), part_chunks=part_chunks)
