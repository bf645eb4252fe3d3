"""Tests for stored tables, named collections and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit

from talkshelf.plans import collection, transcripts
from talkshelf.plans.chunks import count_tokens
from talkshelf.sources import collections
from talkshelf.sources.folders import get_shared_folder
from talkshelf.sources.stored_table import StoredTable
from tests.awkward import CUTOVER_TIME
from tests.support import assert_rows_equal, collect_records

SCHEMA = "id BIGINT, text STRING"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])


def make_texts_df(spark, text: str, *ids: int):
    ids_df = spark.range(1, numPartitions=1).select(explode(lit(list(ids))).alias("id"))
    return ids_df.select(lit(text).alias("text"), col("id").cast("long"))


def test_changes_apply_in_order_with_snapshot_isolation(spark, table):
    assert table.read().collect() == []
    table.replace(make_texts_df(spark, "old", 1, 2, 3))
    snapshot_df = table.read()
    upserted_df = table.merge(
        make_texts_df(spark, "new", 2, 4), deletes=make_texts_df(spark, "", 1, 3, 9)
    )
    table.append_once(1, lambda: make_texts_df(spark, "back", 3))
    expected = [(2, "new"), (3, "back"), (4, "new")]
    assert sorted(upserted_df.collect()) == [(2, "new"), (4, "new")]
    assert sorted(table.read().collect()) == expected

    table.compact()
    assert table.changes()[-1].kind == "snapshot"
    assert sorted(table.read().collect()) == expected
    assert sorted(snapshot_df.collect()) == [(1, "old"), (2, "old"), (3, "old")]


def test_append_once_is_atomic_and_idempotent(spark, table):
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "id", "string(assert_true(id < 3)) AS text"
    )
    with pytest.raises(Exception, match="is not true"):
        table.append_once(1, lambda: failing_df)
    assert table.read().isEmpty() and table.read_batch(1) is None

    table.append_once(1, lambda: make_texts_df(spark, "first", 1))
    table.append_once(1, lambda: make_texts_df(spark, "again", 1))
    table.append_once(2, lambda: make_texts_df(spark, "second", 2))
    assert table.read(through_batch=1).collect() == [(1, "first")]
    assert table.read().count() == 2


@pytest.mark.parametrize(
    "job",
    [
        collection.upsert_collection,
        collection.purge_denied_sections,
        transcripts.upsert_transcripts,
    ],
)
def test_upsert_and_purge_jobs_are_idempotent(spark, awkward_tables, tmp_path, job):
    first_run_rows = collect_records(job(spark, awkward_tables.folder, str(tmp_path)))
    second_run_df = job(spark, awkward_tables.folder, str(tmp_path))
    assert_rows_equal(second_run_df.drop("action", "needs_chunking"), first_run_rows)


def test_relabel_preserves_text_and_embeddings(spark, sample_tables, tmp_path):
    collection.relabel_collection(spark, sample_tables.folder, str(tmp_path))
    stored_df = collections.open_collection(spark, str(tmp_path)).read()
    assert_rows_equal(
        stored_df.drop("section", "preacher", "title"), sample_tables["stored_chunks"]
    )


def test_jobs_read_and_update_collection_in_input_dir(spark, make_tables):
    chunks = [
        {"chunk_id": s, "section": s, "written_at": CUTOVER_TIME}
        for s in ("music", "misc")
    ]
    input_dir = make_tables(stored_chunks=chunks).folder
    collection.rebuild_collection(spark, input_dir, input_dir, "collection")
    assert count_tokens(spark, input_dir).count() == 2
    collection.purge_denied_sections(spark, input_dir)
    assert [row.chunk_id for row in count_tokens(spark, input_dir).collect()] == [
        "misc"
    ]


def test_named_collection_persists_across_sessions_and_drop_keeps_files(
    spark, awkward_tables, tmp_path
):
    for _ in range(2):
        collection.rebuild_collection(
            spark, awkward_tables.folder, str(tmp_path), "shelf"
        )
    new_session = spark.newSession()
    assert not new_session.catalog.listTables()
    collections.open_as_view(new_session, "shelf", str(tmp_path))
    assert_rows_equal(
        new_session.sql("FROM shelf").drop("embedding"), awkward_tables["stored_chunks"]
    )

    files_before_drop = set(tmp_path.rglob("*"))
    collections.open_named_collection(new_session, "shelf", str(tmp_path)).drop()
    assert collections.open_as_view(new_session, "shelf", str(tmp_path)).isEmpty()
    assert files_before_drop < set(tmp_path.rglob("*"))


def test_collection_name_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="only letters"):
        collections.open_named_collection(spark, "../elsewhere")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
