"""Tests for the command-line interface."""

import pytest

from talkshelf import cli


def test_every_job_has_help(capsys):
    for argv in (["--help"], *([name, "--help"] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            cli.build_parser().parse_args(argv)
        assert exc_info.value.code == 0
    assert "--store-dir" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(
    spark, make_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    data_dir = make_tables(documents=[{"doc_id": 42, "text": "a b c d e"}]).folder
    options = ["--size", "4", "--overlap", "1", "--result-dir", str(tmp_path)]
    cli.main(["chunk_distinct_documents", data_dir, *options])
    result_df = spark.read.parquet(str(tmp_path / "chunk_distinct_documents.parquet"))
    assert dict(result_df.select("chunk_id", "chunk").collect()) == {
        "42_1": "a b c d",
        "42_2": "d e",
    }
