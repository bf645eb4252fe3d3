"""Deduplicate rows by key and flag duplicate values.

These operators use aggregations rather than window functions. Each task partially aggregates its
rows before the shuffle, so even a heavily skewed key sends only one row per task to its reducer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
)

from talkshelf.functions.expressions import ColumnOrName
from talkshelf.functions.text import content_hash


def keep_first(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any named aggregates over the key's rows.

    Rows that tie on ``order_by`` must be exact duplicates. Every column is shuffled, so select only
    the required columns before calling.
    """
    return _keep_one_per_key(df, key, order_by, min_by, aggregates)


def keep_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Like ``keep_first``, but return the last row per key."""
    return _keep_one_per_key(df, key, order_by, max_by, aggregates)


def dedup_by_content(
    df: DataFrame, text_col: str, order_by: Sequence[ColumnOrName], **aggregates: Column
) -> DataFrame:
    """Deduplicate by exact text, applying ``keep_first`` with the content hash as the key."""
    hashed_df = df.withColumn("_content", content_hash(text_col))
    return keep_first(hashed_df, ["_content"], order_by, **aggregates).drop("_content")


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions for ``keep_first`` that order a column's nulls last."""
    return [isnull(column), col(column)]


def flag_duplicate_values(
    df: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_shared`` per string column: whether another row has the same non-null value.

    A unique value maps to exactly one row, so the result is joined back on ``id_col``. This avoids
    a skewed join on values that many rows share.
    """
    unique_cols_df = (
        df.unpivot(id_col, list(columns), "column", "value")
        .groupBy("column", "value")
        .agg(count("*").alias("holders"), F.min(id_col).alias(id_col))
        .filter("holders = 1")
        .groupBy(id_col)
        .agg(collect_list("column").alias("_sole"))
    )
    flags = {
        f"{name}_shared": isnotnull(name)
        & ~array_contains("_sole", name).eqNullSafe(True)
        for name in columns
    }
    return df.join(unique_cols_df, id_col, "left").withColumns(flags).drop("_sole")


def _keep_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    select_fn: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    deduped_df = df.groupBy(*key).agg(
        select_fn(struct(*value_cols), struct(*order_by)).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    columns = [f"`{name}`" if name in key else f"_row.`{name}`" for name in df.columns]
    return deduped_df.selectExpr(*columns, *aggregates)
