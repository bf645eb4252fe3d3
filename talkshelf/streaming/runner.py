"""Run streaming jobs over a landing directory or the files of an existing table."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from talkshelf.session import unless_set
from talkshelf.sources.folders import new_unique_path
from talkshelf.sources.stored_table import StoredTable
from talkshelf.sources.tables import ROW_GROUP_BYTES, SCHEMAS, table_path

MERGES_BETWEEN_COMPACTIONS = 100

# State never expires, so keep it on disk and checkpoint only the changelog after each batch.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to ``write`` each micro-batch and ``read`` the output.

    Batches are numbered from 1. The checkpoint is stored in ``folder``, next to the job's tables.
    """

    rows: DataFrame
    write: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, batch_id: self.write(batch_df, batch_id + 1))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        spark = self.rows.sparkSession
        # Spark never coalesces state store partitions, so the default of 200 is expensive.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        # A query copies the session config when it starts.
        with unless_set(spark, {**_ROCKSDB_STATE_STORE_CONF, **shuffle_conf}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def upsert(table: StoredTable, rows: DataFrame) -> None:
    """Merge a batch into a table and periodically compact the table."""
    table.merge(rows)
    table.compact(after_merges=MERGES_BETWEEN_COMPACTIONS)


def drop_copies(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key.

    Streaming deduplication runs after the shuffle, so each task first drops exact duplicates
    locally. Otherwise a row resent endlessly by a faulty producer would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(key))


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema.

    Files are read oldest first, regardless of age. Batch size is capped by
    ``spark.talkshelf.triggerBytes`` (default: one row group per core), but a file that exceeds the
    cap is still read as its own batch.
    """
    default_bytes = ROW_GROUP_BYTES * spark.sparkContext.defaultParallelism
    max_bytes = spark.conf.get("spark.talkshelf.triggerBytes", str(default_bytes))
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d").parquet(
        landing_dir
    )


def run_stream(
    spark: SparkSession,
    table: str,
    job: Callable[[DataFrame, str], StreamJob],
    data_dir: str,
    output_dir: str | None,
    landing_dir: str | None,
) -> DataFrame:
    """Run ``job(stream, folder)`` on ``landing_dir`` if given, else on the table in ``data_dir``.

    Input is processed in bounded micro-batches, so a restart replays at most one batch.
    """
    # Spark can only stream a single file through a glob pattern; this one also matches a directory.
    source = landing_dir or table_path(data_dir, f"{{{table}}}")
    return job(
        read_landing_stream(spark, source, table), output_dir or new_unique_path(spark)
    ).catch_up()
