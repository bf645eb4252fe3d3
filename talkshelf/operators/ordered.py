"""Skew-resistant window functions for ordered groups that may be too large for one task.

A window partitioned by video processes a continuous live stream on a single core. This module
splits large groups into blocks at boundary rows sampled by hash, which balances block sizes
regardless of the order column's distribution. Windows are evaluated per block, and only state that
crosses a boundary is passed between blocks. Groups of typical size remain a single block, and the
results never depend on where the boundaries fall.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from talkshelf.functions.expressions import ColumnOrName, as_column

# Average rows per block. Blocks grow when a table would otherwise exceed MAX_BOUNDARIES.
BLOCK_ROWS = 10_000
MAX_BOUNDARIES = 65_536

_BLOCK_COL = "_block"
_PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

Aggregate = Callable[[ColumnOrName], Column]


class _BlockBoundaries(NamedTuple):
    """The ordered sort keys of the rows that end a block, and a predicate matching split groups."""

    places: Column
    count: int
    is_cut_group: Column


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null ``key``, with a total ``order`` within each group."""

    blocked: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    cuts: _BlockBoundaries | None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> Self:
        """Detect large groups in one pass over ``df`` and assign block ids to their rows."""
        boundaries = _sample_block_boundaries(df, key, order_by)
        if boundaries is not None:
            df = _assign_block_ids(df, struct(*key, *order_by), boundaries)
        return cls(df, key, order_by, boundaries)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal block id."""
        return self.blocked.drop(_BLOCK_COL)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func`` to add columns, filter or deduplicate rows, preserving the blocks."""
        return replace(self, blocked=func(self.blocked))

    def with_previous(self, **columns: ColumnOrName) -> Self:
        """Add lagged values from the previous row, or null for a group's first row.

        Each boundary row is temporarily copied into the next block, so call this before any filter.
        """
        lagged = {
            name: lag(value).over(self._window()) for name, value in columns.items()
        }
        if self.cuts is None:
            return replace(self, blocked=self.blocked.withColumns(lagged))
        is_boundary = get(self.cuts.places, _BLOCK_COL) == struct(
            *self.key, *self.order
        )
        block_offsets = when(is_boundary, lit([0, 1])).otherwise(lit([0]))
        df = (
            self.blocked.withColumn("_lent", explode(block_offsets))
            .withColumn(_BLOCK_COL, col(_BLOCK_COL) + col("_lent"))
            .withColumns(lagged)
        )
        return replace(self, blocked=df.filter("_lent = 0").drop("_lent"))

    def with_running_sum(self, name: str, value: ColumnOrName) -> Self:
        """Add the cumulative sum of a non-null value within the group, including the current row."""
        return self._running(name, value, F.sum, lambda a, b: a + coalesce(b, lit(0)))

    def with_last_seen(self, name: str, value: ColumnOrName) -> Self:
        """Forward-fill: add the group's last non-null value up to and including the current row."""
        value = as_column(value)
        sortable_value = when(
            value.isNotNull(), struct(*self.order, value.alias("_value"))
        )
        filled = self._running(name, sortable_value, F.max, greatest)
        return filled.transform(lambda df: df.withColumn(name, col(name)["_value"]))

    def concat(
        self,
        name: str,
        text: ColumnOrName,
        texts_per_part: int | None = None,
        **aggregates: tuple[Aggregate, ColumnOrName],
    ) -> DataFrame:
        """Return one row per group, with its non-null texts joined by spaces in order.

        Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with the value to apply it to. Blocks
        are sorted and concatenated in parallel; the final step only concatenates their results. The
        output is a single value, so it cannot exceed Spark's 2 GB string limit.

        If ``texts_per_part`` is set, return one row per ``part`` of that many texts, numbered from
        1. No task then holds an entire group, so groups can be of any size.
        """
        if texts_per_part is not None:
            if texts_per_part < 1:
                raise ValueError(
                    f"a part must hold at least one text, got {texts_per_part}"
                )
            counted_df = self.with_running_sum(
                "part", as_column(text).isNotNull().cast("long")
            ).rows
            part_number = expr(f"greatest(part - 1, 0) div {texts_per_part} + 1")
            parts_df = counted_df.withColumn("part", part_number)
            part_groups = replace(
                self, blocked=parts_df, key=[*self.key, "part"], cuts=None
            )
            return part_groups.concat(name, text, **aggregates)

        def concat_in_order(order_by: Sequence[str], fragment: Column) -> Column:
            sortable_fragment = when(
                fragment.isNotNull(), struct(*order_by, fragment.alias("_piece"))
            )
            fragments = sort_array(collect_list(sortable_fragment))["_piece"]
            return when(F.count(fragment) > 0, array_join(fragments, " ")).alias(name)

        aggregated_df = self.blocked.groupBy(*self._block_key()).agg(
            concat_in_order(self.order, as_column(text)),
            *(
                agg_fn(value).alias(agg_name)
                for agg_name, (agg_fn, value) in aggregates.items()
            ),
        )
        if self.cuts is not None:
            aggregated_df = aggregated_df.groupBy(*self.key).agg(
                concat_in_order([_BLOCK_COL], col(name)),
                *(
                    agg_fn(agg_name).alias(agg_name)
                    for agg_name, (agg_fn, _) in aggregates.items()
                ),
            )
        return aggregated_df.drop(_BLOCK_COL).fillna({name: ""})

    def _block_key(self) -> Sequence[str]:
        return self.key if self.cuts is None else [*self.key, _BLOCK_COL]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._block_key()).orderBy(*self.order)

    def _running(
        self,
        name: str,
        value: ColumnOrName,
        agg_fn: Aggregate,
        combine_fn: Callable[[Column, Column], Column],
    ) -> Self:
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.blocked.withColumn(name, agg_fn(value).over(running_window))
        if self.cuts is None:
            return replace(self, blocked=df)
        prior_blocks_window = (
            Window.partitionBy(*self.key)
            .orderBy(_BLOCK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Safe to broadcast: one narrow row per block of a split group, fewer than 2 * MAX_BOUNDARIES.
        prefix_aggregates = (
            self.blocked.filter(self.cuts.is_cut_group)
            .groupBy(*self.key, _BLOCK_COL)
            .agg(agg_fn(value).alias("_carried"))
            .withColumn("_carried", agg_fn("_carried").over(prior_blocks_window))
        )
        df = df.join(broadcast(prefix_aggregates), [*self.key, _BLOCK_COL], "left")
        df = df.withColumn(name, combine_fn(col(name), col("_carried")))
        return replace(self, blocked=df.drop("_carried"))


def _sample_block_boundaries(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> _BlockBoundaries | None:
    """Sample one in ``BLOCK_ROWS`` rows by hash, keeping one in each of ``MAX_BOUNDARIES`` buckets."""
    sampled_df = df.select(
        xxhash64(*key, *order_by).alias("draw"),
        xxhash64(*key).alias("group_hash"),
        struct(*key, *order_by).alias("place"),
    ).filter(f"draw % {BLOCK_ROWS} = 0")
    candidates = (
        sampled_df.groupBy(expr(f"pmod(draw div {BLOCK_ROWS}, {MAX_BOUNDARIES})"))
        .agg(F.min(struct("draw", "group_hash", "place")).alias("cut"))
        .select("cut.group_hash", to_json("cut.place", _PRECISE_TIMESTAMP_OPTIONS))
        .collect()
    )
    # Skip groups sampled only once: a single hit is as likely to be chance as a sign of a large group.
    sample_counts = Counter(group_hash for group_hash, _ in candidates)
    sort_keys = [
        sort_key for group_hash, sort_key in candidates if sample_counts[group_hash] > 1
    ]
    if not sort_keys:
        return None
    sort_key_type = sampled_df.schema["place"].dataType.simpleString()
    parsed_keys = from_json(
        lit(f"[{','.join(sort_keys)}]"),
        f"array<{sort_key_type}>",
        _PRECISE_TIMESTAMP_OPTIONS,
    )
    large_group_hashes = ", ".join(
        f"{group_hash}L" for group_hash, count in sample_counts.items() if count > 1
    )
    key_columns = ", ".join(f"`{name}`" for name in key)
    is_split_group = expr(f"xxhash64({key_columns}) IN ({large_group_hashes})")
    return _BlockBoundaries(sort_array(parsed_keys), len(sort_keys), is_split_group)


def _assign_block_ids(
    df: DataFrame, sort_key: Column, boundaries: _BlockBoundaries
) -> DataFrame:
    """Set each row's block id to the number of boundaries before it, or 0 in an unsplit group.

    The binary search uses one projection per step because projections, unlike higher-order array
    functions, support code generation.
    """
    block_id = col(_BLOCK_COL)
    df = df.withColumns(
        {"_place": when(boundaries.is_cut_group, sort_key), _BLOCK_COL: lit(0)}
    )
    for bit in reversed(range(boundaries.count.bit_length())):
        is_after_boundary = get(boundaries.places, block_id + (2**bit - 1)) < col(
            "_place"
        )
        df = df.withColumn(
            _BLOCK_COL, block_id + when(is_after_boundary, 2**bit).otherwise(0)
        )
    return df.drop("_place")
