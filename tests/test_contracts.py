"""Tests that data contracts detect each injected violation and prevent publishing invalid tables."""

import pytest
from pyspark.sql.functions import expr

from talkshelf.functions.urls import PAGE_PREFIX
from talkshelf.operators.contracts import (
    ContractError,
    catalog_contract,
    chunk_contract,
)
from talkshelf.plans import chunks, transcripts, validation
from talkshelf.sources.tables import write_stage

CATALOG_CONTRACT = catalog_contract()


@pytest.fixture
def catalog(spark):
    return spark.range(2, numPartitions=1).selectExpr(
        "id AS video_id",
        "'ééé' AS section",
        "'ada' AS preacher",
        "'talk' AS title",
        f"'{PAGE_PREFIX}' || id AS video_url",
    )


def test_valid_table_has_no_violations(catalog):
    assert not any(finding.violations for finding in CATALOG_CONTRACT.enforce(catalog))


@pytest.mark.parametrize(
    "column, value, named",
    [
        ("video_id", "string(video_id)", "video_id (wrong_type)"),
        ("remark", "1", "remark (extra)"),
        ("title", "if(video_id = 0, NULL, title)", "title.not_null (1)"),
        ("section", "'🙂🙂'", "section.min_length (2)"),
        ("video_id", "7L", "video_id.unique (2)"),
        ("video_url", r"video_url || '\n'", "video_url.pattern (2)"),
    ],
)
def test_error_reports_only_the_violated_rule(catalog, column, value, named):
    with pytest.raises(ContractError) as exc_info:
        CATALOG_CONTRACT.enforce(catalog.withColumn(column, expr(value)))
    assert str(exc_info.value).endswith(f"catalog contract: {named}")


def test_reports_missing_column_that_a_derived_column_depends_on(catalog):
    with pytest.raises(ContractError, match=r"chunk_number \(missing\)"):
        chunk_contract().enforce(catalog)


def test_warn_logs_violations_without_raising(catalog, caplog):
    findings = CATALOG_CONTRACT.warn(catalog.union(catalog))
    assert ("video_url", "unique", 4) in findings
    assert "video_id.unique (4), video_url.unique (4)" in caplog.text


def test_child_contract_overrides_inherited_rules():
    child_fields = {field.name: field for field in chunk_contract().fields}
    assert child_fields["title"].min_length == 3
    assert (
        not child_fields["video_id"].unique
        and child_fields["video_url"].pattern is None
    )


def test_write_stage_rejects_invalid_table_and_never_overwrites(catalog, tmp_path):
    with pytest.raises(ContractError):
        write_stage(
            catalog.union(catalog), str(tmp_path), "catalog", CATALOG_CONTRACT.enforce
        )
    assert not (tmp_path / "catalog.parquet").exists()
    assert (
        write_stage(catalog, str(tmp_path), "catalog", CATALOG_CONTRACT.enforce).count()
        == 2
    )
    with pytest.raises(FileExistsError):
        write_stage(catalog, str(tmp_path), "catalog")


def test_strict_validation_raises_with_findings(spark, awkward_tables, tmp_path):
    with pytest.raises(
        ContractError, match="video_id.not_null.*video_url.unique"
    ) as exc_info:
        validation.validate_catalog(
            spark, awkward_tables.folder, str(tmp_path), strict=True
        )
    assert len(exc_info.value.findings) == 9
    assert not list(tmp_path.iterdir())


def test_valid_links_are_accepted_and_published(spark, make_tables, tmp_path):
    link = {"section": "misc", "title": "talk", "video_url": f"{PAGE_PREFIX}1"}
    data_dir = make_tables(scraped_links=[link]).folder
    report_df = validation.validate_catalog(spark, data_dir, str(tmp_path), strict=True)
    assert {row.accepted for row in report_df.collect()} == {True}
    assert spark.read.parquet(str(tmp_path / "accepted_links.parquet")).count() == 1


def test_check_schemas_reports_missing_and_extra_columns(spark, empty_tables):
    mismatches_df = validation.check_schemas(spark, empty_tables.folder)
    assert set(
        mismatches_df.filter("table_name = 'scraped_links'")
        .drop("table_name")
        .collect()
    ) == {
        *((name, "missing") for name in ("video_id", "preacher")),
        *((name, "extra") for name in ("page_id", "link_pos", "scraped_at")),
    }


def test_transcript_contract_violation_writes_no_output(
    spark, sample_tables, tmp_path, monkeypatch
):
    original_sift_records = transcripts.sift_records
    monkeypatch.setattr(
        transcripts,
        "sift_records",
        lambda *args: original_sift_records(*args).transform(lambda df: df.union(df)),
    )
    with pytest.raises(ContractError, match="vtt.unique.*transcript_hash.unique"):
        transcripts.build_transcripts(spark, sample_tables.folder, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_partially_written_table_is_not_treated_as_complete(
    spark, sample_tables, tmp_path
):
    (tmp_path / "transcripts.parquet").mkdir()
    with pytest.raises(FileExistsError):
        chunks.build_chunks(spark, sample_tables.folder, str(tmp_path))
