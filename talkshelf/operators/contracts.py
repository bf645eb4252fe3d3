"""Data contracts: the schema and data quality rules for each stage's table."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnull,
    posexplode,
    when,
)

from talkshelf.functions.chunks import chunk_id
from talkshelf.functions.text import content_hash
from talkshelf.functions.urls import (
    PAGE_PREFIX,
    is_full_match,
    media_url_pattern,
    page_url_pattern,
    sibling_url,
)

log = logging.getLogger(__name__)

MIN_LABEL_LENGTH = 3
MIN_TEXT_LENGTH = 5


@dataclass(frozen=True)
class ContractField:
    """A non-nullable column. If set, ``derived`` computes it from the other columns."""

    name: str
    type: str = "string"
    unique: bool = False
    min_length: int | None = None
    pattern: str | None = None
    derived: Callable[[], Column] | None = None


class RuleResult(NamedTuple):
    """The number of rows that violate one rule on one column."""

    column_name: str
    rule: str
    violations: int


class SchemaMismatch(NamedTuple):
    """A column that is ``missing``, ``extra`` or of the ``wrong_type``."""

    column_name: str
    problem: str


class ContractError(ValueError):
    """A table failed validation. ``findings`` holds every rule's result, if the row checks ran."""

    def __init__(self, message: str, findings: list[RuleResult] | None = None) -> None:
        super().__init__(message)
        self.findings = findings or []


@dataclass(frozen=True)
class Contract:
    """The schema and rules a table must satisfy before downstream stages can use it."""

    name: str
    fields: tuple[ContractField, ...]

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def extend(self, name: str, *fields: ContractField) -> Self:
        """Return a new contract with these fields added, overriding any with the same name."""
        merged = {field.name: field for field in (*self.fields, *fields)}
        return replace(self, name=name, fields=tuple(merged.values()))

    def without(self, *names: str) -> Self:
        """Return a copy of the contract without the given columns."""
        return replace(
            self, fields=tuple(f for f in self.fields if f.name not in names)
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Select the contract's columns in order, computing any missing derived columns."""
        return self.derive(df).selectExpr(*self.columns)

    def derive(self, df: DataFrame) -> DataFrame:
        """Add any derived columns missing from ``df``."""
        missing = [f for f in self.fields if f.derived and f.name not in df.columns]
        return df.withColumns({field.name: field.derived() for field in missing})

    def check_schema(self, df: DataFrame) -> list[SchemaMismatch]:
        """Compare column names and types, ignoring column order and declared nullability."""
        actual = dict(df.dtypes)
        expected = {field.name: field.type for field in self.fields}
        mismatches = [
            SchemaMismatch(name, "extra") for name in actual if name not in expected
        ]
        for name, expected_type in expected.items():
            if actual.get(name) != expected_type:
                mismatches.append(
                    SchemaMismatch(name, "wrong_type" if name in actual else "missing")
                )
        return mismatches

    def broken_rules(self) -> Column:
        """An array such as ``['title.min_length']`` of the rules that a row breaks by itself."""
        rule_names = [
            when(violated, f"{column}.{rule}")
            for column, rule, violated in self._row_rules()
        ]
        return array_compact(array(*rule_names))

    def check_rows(self, df: DataFrame) -> list[RuleResult]:
        """Count the violations of every rule in one scan.

        Nulls violate only ``not_null``, and ``unique`` counts every row whose value occurs more
        than once. A derived column is computed if missing, and otherwise checked against its
        expression. Unique string columns are hashed, so only their digests are shuffled.
        """
        row_rules = [*self._row_rules(), *self._derivation_rules(df)]
        unique_fields = [field for field in self.fields if field.unique]
        rules = [rule[:2] for rule in row_rules] + [
            (field.name, "unique") for field in unique_fields
        ]
        group_keys = [when(violated, "") for _, _, violated in row_rules] + [
            content_hash(f.name) if f.type == "string" else col(f.name).cast("string")
            for f in unique_fields
        ]
        counts = dict(
            self.derive(df)
            .select(posexplode(array(*group_keys)).alias("rule", "mark"))
            .filter("mark IS NOT NULL")
            .groupBy("rule", "mark")
            .count()
            .filter(f"rule < {len(row_rules)} OR count > 1")
            .groupBy("rule")
            .sum("count")
            .collect()
        )
        return [
            RuleResult(*rule, counts.get(position, 0))
            for position, rule in enumerate(rules)
        ]

    def enforce(self, df: DataFrame) -> list[RuleResult]:
        """Validate ``df``, raising ``ContractError`` with all schema mismatches or failed rules."""
        derivable = [
            SchemaMismatch(f.name, "missing") for f in self.fields if f.derived
        ]
        if mismatches := [
            mismatch for mismatch in self.check_schema(df) if mismatch not in derivable
        ]:
            details = ", ".join(
                f"{column} ({problem})" for column, problem in mismatches
            )
            raise ContractError(f"columns break the {self.name} contract: {details}")
        findings = self.check_rows(df)
        if failures := [finding for finding in findings if finding.violations]:
            details = ", ".join(
                f"{column}.{rule} ({count:,})" for column, rule, count in failures
            )
            raise ContractError(
                f"rows break the {self.name} contract: {details}", findings
            )
        return findings

    def warn(self, df: DataFrame) -> list[RuleResult]:
        """Like ``enforce``, but log a warning instead of raising."""
        try:
            return self.enforce(df)
        except ContractError as error:
            log.warning("%s", error)
            return error.findings

    def _row_rules(self) -> Iterator[tuple[str, str, Column]]:
        for field in self.fields:
            name = field.name
            yield name, "not_null", isnull(name)
            if field.min_length is not None:
                yield name, "min_length", expr(f"length(`{name}`) < {field.min_length}")
            if field.pattern is not None:
                yield name, "pattern", ~is_full_match(name, field.pattern)

    def _derivation_rules(self, df: DataFrame) -> Iterator[tuple[str, str, Column]]:
        for field in self.fields:
            if field.derived and field.name in df.columns:
                yield field.name, "derived", col(field.name) != field.derived()


def catalog_contract(page_prefix: str = PAGE_PREFIX) -> Contract:
    """Return the catalog contract: one row per video to load, with its labels and page URL."""
    return Contract(
        "catalog",
        (
            ContractField("video_id", "bigint", unique=True),
            ContractField("section", min_length=MIN_LABEL_LENGTH),
            ContractField("preacher", min_length=MIN_LABEL_LENGTH),
            ContractField("title", min_length=MIN_LABEL_LENGTH),
            ContractField(
                "video_url", unique=True, pattern=page_url_pattern(page_prefix)
            ),
        ),
    )


def transcript_contract(page_prefix: str = PAGE_PREFIX) -> Contract:
    """Return the transcript contract: one row per video, with unique media URLs and text."""

    def sibling_url_field(suffix: str) -> ContractField:
        return ContractField(
            f"{suffix}_url",
            unique=True,
            pattern=media_url_pattern(suffix),
            derived=lambda: sibling_url("mp4_url", suffix),
        )

    return catalog_contract(page_prefix).extend(
        "transcript",
        ContractField("mp4_url", unique=True, pattern=media_url_pattern("mp4")),
        sibling_url_field("mp3"),
        sibling_url_field("vtt"),
        ContractField("vtt", unique=True, min_length=MIN_TEXT_LENGTH),
        ContractField("transcript", min_length=MIN_TEXT_LENGTH),
        ContractField(
            "transcript_hash", unique=True, derived=lambda: content_hash("transcript")
        ),
    )


def chunk_contract() -> Contract:
    """Return the chunk contract: one row per chunk, so video ids and URLs are not unique."""
    return catalog_contract().extend(
        "chunk",
        ContractField("video_id", "bigint"),
        ContractField("video_url"),
        ContractField("mp4_url", pattern=media_url_pattern("mp4")),
        ContractField("chunk_id", unique=True, derived=lambda: chunk_id("video_id")),
        ContractField("chunk_number", "bigint"),
        ContractField("chunks_count", "bigint"),
        ContractField("token_count", "bigint"),
        ContractField("chunk", unique=True, min_length=MIN_TEXT_LENGTH),
    )
