"""A filter pipeline that can report which step rejected each row."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from talkshelf.functions.expressions import first_matching_condition
from talkshelf.operators.dedup import keep_first
from talkshelf.operators.joins import salted_join, skip_known
from talkshelf.sources.folders import checkpoint

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FilterPipeline:
    """The rows ``kept`` by the filters so far, uniquely identified by the ``identity`` columns.

    A job that builds a table reads ``kept`` and incurs no audit overhead. A job that audits the
    table reads ``outcomes()`` of the same pipeline. In that plan all rows pass through every step
    with an ``outcome`` column, set by the first step that rejects the row. A step that reads its
    input more than once checkpoints it first, to truncate the lineage of earlier steps.
    """

    kept: DataFrame
    identity: Sequence[str]
    judged: Callable[[], DataFrame] | None = None

    def transform(self, step: Step) -> Self:
        """Apply a column transformation to the remaining rows."""

        def audit_step(df: DataFrame) -> DataFrame:
            df = checkpoint(df)
            remaining = df.filter("outcome IS NULL")
            rejected = df.filter("outcome IS NOT NULL")
            return step(remaining).unionByName(rejected, allowMissingColumns=True)

        return self._then(step(self.kept), audit_step)

    def reject(self, **conditions: Column) -> Self:
        """Reject rows that match any condition, using the first match's name as the outcome."""
        return self.reject_for(first_matching_condition(conditions))

    def reject_for(self, reason: Column) -> Self:
        """Reject rows with a non-null ``reason``, which becomes their outcome."""
        return self._then(
            self.kept.filter(reason.isNull()), lambda df: _fill_outcome(df, reason)
        )

    def keep_first(self, key: str, order_by: Sequence[str], reason: str) -> Self:
        """Deduplicate by non-null key; duplicates get the kept row's identity as ``lost_to``."""

        def audit_step(df: DataFrame) -> DataFrame:
            df = checkpoint(df)
            row_id = struct(*self.identity)
            first_id = min_by(row_id, struct(*order_by))
            row_count = count("*")
            grouped = df.filter("outcome IS NULL").groupBy(key)
            survivors = grouped.agg(
                when(row_count > 1, first_id).alias("_winner")
            ).dropna()
            is_duplicate = isnull("outcome") & (row_id != col("_winner"))
            df = salted_join(df, survivors, [key], self.identity, "left")
            df = df.withColumn(
                "lost_to", coalesce("lost_to", when(is_duplicate, col("_winner")))
            )
            return _fill_outcome(df, when(is_duplicate, reason)).drop("_winner")

        return self._then(keep_first(self.kept, [key], order_by), audit_step)

    def skip_known(self, known: DataFrame, key: str, reason: str) -> Self:
        """Reject rows whose key exists in ``known``. The remaining rows must be unique by key."""

        def audit_step(df: DataFrame) -> DataFrame:
            # Rejected rows may share a hot key. They need no match, so salt them to avoid skew.
            # Outside a struct, Spark would treat the constant salt as a filter, not a join key.
            salt = when(isnull("outcome"), 0).otherwise(F.hash(*self.identity))
            left_key, right_key = (
                struct(key, value.alias("lane")) for value in (salt, lit(0))
            )
            known_keys = (
                known.filter(isnotnull(key))
                .select(right_key.alias("_known"))
                .distinct()
            )
            df = df.withColumn("_key", left_key).join(
                known_keys, expr("_key = _known"), "left"
            )
            return _fill_outcome(df, when(isnotnull("_known"), reason)).drop(
                "_key", "_known"
            )

        return self._then(skip_known(self.kept, known, key), audit_step)

    def outcomes(self, of_kept: Column) -> DataFrame:
        """Return every input row with its ``outcome`` and its columns as of the deciding step."""
        return _fill_outcome(self._all_rows(), of_kept)

    def _all_rows(self) -> DataFrame:
        if self.judged is not None:
            return self.judged()
        null_id = lit(None).cast(self.kept.select(*self.identity).schema.toNullable())
        return self.kept.withColumns(
            {"outcome": lit(None).cast("string"), "lost_to": null_id}
        )

    def _then(self, kept: DataFrame, audit_step: Step) -> Self:
        return replace(self, kept=kept, judged=lambda: audit_step(self._all_rows()))


def _fill_outcome(df: DataFrame, outcome: Column) -> DataFrame:
    return df.withColumn("outcome", coalesce("outcome", outcome))
