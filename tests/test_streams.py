"""Tests that streaming jobs are independent of arrival order and recover from mid-batch crashes."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from talkshelf.sources.logs import DailyPartitionedLog
from talkshelf.streaming import captions, runner, videos
from tests.support import (
    with_crash_after_write,
    write_rows,
)


@pytest.fixture
def run_roughly(spark, awkward_tables, tmp_path, monkeypatch):
    """Stream a table in three batches, crashing after the second is written so it is replayed."""
    monkeypatch.setattr(runner, "MERGES_BETWEEN_COMPACTIONS", 3)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(table_name, build_job, shuffled=True):
        rows = awkward_tables[table_name]
        if shuffled:
            Random(3).shuffle(rows)
        batch_size = len(rows) // 3 + 1
        job = build_job(
            runner.read_landing_stream(spark, str(landing_dir), table_name),
            str(tmp_path),
        )
        for i in range(3):
            write_rows(
                table_name,
                rows[i * batch_size : (i + 1) * batch_size],
                landing_dir / f"{i}.parquet",
            )
            if i == 1:
                with pytest.raises(StreamingQueryException, match="stopped before"):
                    with_crash_after_write(job).catch_up()
            else:
                job.catch_up()
        return job.read()

    return run


def test_batch_with_late_row_prunes_intermediate_day_partitions(spark, tmp_path):
    log = DailyPartitionedLog(spark, str(tmp_path), "id BIGINT")
    log.append(spark.range(21), col("id"))
    result_df = log.read_around(spark.range(0, 41, 20), col("id"))
    assert (
        sorted(result_df.collect()) == [(0,), (20,)]
        and len(result_df.inputFiles()) == 2
    )
