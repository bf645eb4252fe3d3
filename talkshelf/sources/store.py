"""The target store for loads: one table per stage, with one batch per load."""

from pyspark.sql import DataFrame, SparkSession

from talkshelf.operators.contracts import (
    catalog_contract,
    chunk_contract,
    transcript_contract,
)
from talkshelf.sources.stored_table import StoredTable


class Store:
    """The tables under ``folder``, in the order in which a load writes them.

    A load is committed once its ledger batch is written. ``read`` excludes the stages of an
    uncommitted load, so a reader never sees a transcript without its chunks.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark

        def open_table(name: str, schema: str, *key: str) -> StoredTable:
            return StoredTable(
                spark, f"{folder}/{name}", f"{schema}, load_number BIGINT", key
            )

        base_schema = f"{catalog_contract().schema}, page_id BIGINT, link_pos BIGINT"
        self.listings = open_table(
            "listings", f"{base_schema}, verdict STRING, broken_rules ARRAY<STRING>"
        )
        self.catalog = open_table("catalog", base_schema)
        self.media = open_table(
            "media", f"{base_schema}, mp4_url STRING, vtt_url STRING"
        )
        self.captions = open_table(
            "captions",
            "vtt_url STRING, vtt STRING, transcript STRING, transcript_hash STRING, "
            "has_content BOOLEAN",
        )
        self.transcripts = open_table(
            "transcripts", f"{transcript_contract().schema}, page_id BIGINT", "video_id"
        )
        self.chunks = open_table("chunks", chunk_contract().schema, "chunk_id")
        self.ledger = open_table(
            "ledger", "video_id BIGINT, mp4_url STRING, outcome STRING"
        )

    def last_load(self) -> int:
        """Return the number of the last committed load, or 0 if there is none."""
        return max(self.ledger.batches(), default=0)

    def refuse_if_begun(self, load_number: int, by_sync: bool) -> None:
        """Raise if a sync (when ``by_sync``) or a regular load (otherwise) has used this number."""
        if any(
            c.batch == load_number and c.is_append != by_sync
            for c in self.listings.changes()
        ):
            job_type = "synchronization" if by_sync else "load"
            raise RuntimeError(
                f"{job_type} {load_number} was left unfinished; run that again first"
            )

    def read(self, table: StoredTable) -> DataFrame:
        """Read one of the store's tables, including only rows from committed loads."""
        return table.read(through_batch=self.last_load())
