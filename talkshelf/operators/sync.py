"""Synchronize a store with the state that a fresh, full load of the site would produce."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct

from talkshelf.functions.expressions import first_matching_condition
from talkshelf.operators.chunking import VIDEO_METADATA_COLS, chunk_transcripts
from talkshelf.operators.contracts import chunk_contract
from talkshelf.operators.joins import lookup_join
from talkshelf.operators.load import IncrementalLoader
from talkshelf.sources.folders import new_unique_path
from talkshelf.sources.store import Store
from talkshelf.sources.tables import write_stage


def sync_store(loader: IncrementalLoader, pages: DataFrame) -> DataFrame:
    """Sync the loader's store to the videos listed in ``pages`` and return each video's ``action``.

    The desired state is loaded and validated in a staging store, without chunks. Only the
    differences are then written, under the next load number, so they become visible atomically
    with that load's ledger. If nothing changed, nothing is written. A run supersedes an
    interrupted one.
    """
    store = loader.store
    load_number = store.last_load() + 1
    store.refuse_if_begun(load_number, by_sync=False)
    staging = Store(store.spark, new_unique_path(store.spark))
    replace(loader, store=staging).run(pages, with_chunks=False)
    transcripts = staging.read(staging.transcripts)
    actions = write_stage(
        _compute_sync_actions(store.read(store.transcripts), transcripts),
        None,
        "actions",
    )
    changes = actions.filter("action != 'unchanged'")
    if changes.isEmpty() and load_number not in store.listings.batches():
        return actions

    def with_load_number(df: DataFrame) -> DataFrame:
        return df.withColumn("load_number", lit(load_number))

    store.listings.replace(
        with_load_number(staging.read(staging.listings)), load_number
    )
    deletes = changes.filter("action = 'removed'")
    upserts = with_load_number(transcripts.join(changes, "video_id"))
    upserts = store.transcripts.merge(upserts, deletes, load_number)
    chunk_upserts, chunk_deletes = _compute_chunk_changes(loader, upserts, changes)
    store.chunks.merge(with_load_number(chunk_upserts), chunk_deletes, load_number)
    store.ledger.replace(with_load_number(staging.read(staging.ledger)), load_number)
    store.transcripts.compact_if_costly()
    store.chunks.compact_if_costly()
    return actions


def _compute_sync_actions(stored: DataFrame, desired: DataFrame) -> DataFrame:
    def select_tracked_columns(transcripts: DataFrame, alias: str) -> DataFrame:
        tracked = struct("transcript_hash", *VIDEO_METADATA_COLS)
        return transcripts.select("video_id", tracked.alias(alias))

    action = first_matching_condition(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "rechunked": expr("old.transcript_hash != new.transcript_hash"),
            "relabelled": expr("old != new"),
            "unchanged": lit(True),
        }
    )
    joined = select_tracked_columns(stored, "old").join(
        select_tracked_columns(desired, "new"), "video_id", "full"
    )
    return joined.select("video_id", action.alias("action"))


def _compute_chunk_changes(
    loader: IncrementalLoader, transcripts: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks to upsert for the changed videos and the IDs of the chunks to delete."""
    stored_chunks = loader.store.read(loader.store.chunks)
    transcripts = transcripts.join(changes, "video_id")
    is_metadata_only = col("action") == "relabelled"

    new_chunks = chunk_transcripts(
        transcripts.filter(~is_metadata_only), loader.tokenizer, loader.budget
    )
    new_chunks = write_stage(new_chunks, None, "new_chunks")
    chunk_contract().warn(new_chunks)
    metadata = transcripts.filter(is_metadata_only).select(
        "video_id", *VIDEO_METADATA_COLS
    )
    relabelled = lookup_join(
        stored_chunks.drop(*VIDEO_METADATA_COLS), metadata, ["video_id"], ["chunk_id"]
    )

    content_changes = changes.filter(~is_metadata_only)
    old_chunks = lookup_join(
        stored_chunks.select("chunk_id", "video_id"),
        content_changes,
        ["video_id"],
        ["chunk_id"],
    )
    return new_chunks.unionByName(
        relabelled.select(*new_chunks.columns)
    ), old_chunks.join(new_chunks, "chunk_id", "left_anti")
