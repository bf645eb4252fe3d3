"""Jobs that validate tables against the catalog, transcript and chunk contracts."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from talkshelf.functions.urls import extract_id
from talkshelf.operators.contracts import (
    Contract,
    ContractError,
    RuleResult,
    catalog_contract,
    chunk_contract,
    transcript_contract,
)
from talkshelf.sources.collections import load_chunks
from talkshelf.sources.settings import page_prefix
from talkshelf.sources.tables import (
    load_table,
    create_report_df,
    table_path,
    write_stage,
)

log = logging.getLogger(__name__)


def validate_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report catalog contract violations, and publish the scraped links as is if there are none.

    With ``strict``, a failed validation raises ``ContractError``, which lists every violated rule
    and exposes the report as ``findings``.
    """
    contract = catalog_contract(page_prefix(spark)).without("preacher")
    links = load_table(spark, data_dir, "scraped_links")
    candidate_links = contract.project(
        links.withColumn("video_id", extract_id("video_url"))
    )
    try:
        findings = contract.enforce(candidate_links)
    except ContractError as exc:
        if strict:
            raise
        log.error("not published: %s", exc)
        return _build_violation_report(spark, exc.findings).withColumn(
            "accepted", lit(False)
        )
    write_stage(candidate_links, output_dir, "accepted_links")
    return _build_violation_report(spark, findings).withColumn("accepted", lit(True))


def validate_saved_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved records that violate each transcript contract rule; violations only warn."""
    records = load_table(spark, data_dir, "transcript_input").drop(
        "record_id", "saved_at"
    )
    return _build_violation_report(
        spark, transcript_contract(page_prefix(spark)).warn(records)
    )


def validate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored chunks that violate each chunk contract rule; violations only warn."""
    contract = chunk_contract()
    chunks = contract.project(load_chunks(spark, data_dir))
    return _build_violation_report(spark, contract.warn(chunks))


def check_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List schema mismatches between the saved links, records and chunks and their contracts."""
    return find_schema_mismatches(spark, load_stage_tables(spark, data_dir))


def load_stage_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[DataFrame, Contract]]:
    """Return each stage's table, with the schema inferred from its files, and its contract."""
    contracts = {
        "scraped_links": catalog_contract(),
        "transcript_input": transcript_contract(),
        "stored_chunks": chunk_contract(),
    }
    return {
        name: (spark.read.parquet(table_path(data_dir, name)), contract)
        for name, contract in contracts.items()
    }


def find_schema_mismatches(
    spark: SparkSession, tables: Mapping[str, tuple[DataFrame, Contract]]
) -> DataFrame:
    """Return each table's missing, extra and mistyped columns without reading any rows."""
    mismatches = [
        {"table_name": name, **mismatch._asdict()}
        for name, (df, contract) in tables.items()
        for mismatch in contract.check_schema(df)
    ]
    return create_report_df(
        spark, mismatches, "table_name STRING, column_name STRING, problem STRING"
    )


def _build_violation_report(
    spark: SparkSession, findings: list[RuleResult]
) -> DataFrame:
    rows = (finding._asdict() for finding in findings)
    return create_report_df(
        spark, rows, "column_name STRING, rule STRING, violations BIGINT"
    )
