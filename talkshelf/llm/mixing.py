"""Sampling a corpus to target source weights using only DataFrame operations.

The word budget is split into fixed-size blocks. The Sainte-Laguë method apportions the blocks
among sources, then each source's blocks among its shards, whose size is bounded regardless of
source size. Within a shard, documents are concatenated in a seeded order and treated as a circular
sequence. The shard's quota is read from a seeded starting block, wrapping around at the end, so
every word is equally likely to be sampled, no word repeats until all have been sampled, and at
most two documents are split.

Only the apportionment runs in a single task, on a few rows per source or per shard of one source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from talkshelf.llm.frames import document_key, materialize
from talkshelf.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from talkshelf.operators.joins import lookup_join

_KEY_COLS = ["doc", "variant", "origin"]


def weights_by_name(
    weights: Mapping[str, float], default: float = 0
) -> Callable[[Column], Column]:
    """Return a function that looks up a source's weight, using ``default`` if unlisted or null."""
    return lambda source: coalesce(
        *(when(source == name, weight) for name, weight in weights.items()),
        lit(default),
    )


def round_robin_weights(weights: Sequence[float]) -> Callable[[Column], Column]:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weight(source: Column) -> Column:
        index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(lit([float(weight) for weight in weights]), index % len(weights))

    return assign_weight


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling settings. The budget is ``scale`` times the corpus word count, split by ``weight``.

    No word is sampled more than ``max_epochs`` times. Any shortfall from a capped source is
    redistributed to the others by weight. Sources with a non-positive weight are not sampled.
    """

    weight: Callable[[Column], Column]
    scale: float = 1.0
    max_epochs: int = 1
    block_words: int = 16
    shard_words: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_words, self.shard_words) < 1
        ):
            raise ValueError(
                "the scale must not be negative, and epochs and sizes at least 1"
            )


def plan_mixture(
    docs: DataFrame,
    mixture: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the sampling plan, with one row per document.

    The columns are ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``taken`` (words sampled, including repeats) and ``pieces`` (the sampled
    ``(start, stop)`` word ranges). Null text has size 0, and null is treated as its own source.
    Rows are deduplicated by id, text and source. The result depends only on the rows and the seed:
    apportionment ties are broken by source name, and a text longer than a shard is split like any
    other. Other columns are ignored, and empty input produces no rows.
    """
    plan = _build_plan(docs, mixture, id_col, text_col, source_col)
    output_cols = [
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "taken",
        "pieces",
    ]
    return plan.select(*output_cols)


def mix_documents(
    docs: DataFrame,
    mixture: MixtureConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return one row of ``docs`` per word range in ``plan_mixture``, with the text sliced to it.

    A document appears under its original id once for each time it is sampled, and is omitted if it
    is never sampled. All other columns are preserved.
    """
    plan = _build_plan(docs, mixture, id_col, text_col, source_col).select(
        *_KEY_COLS, "size", "pieces"
    )
    rows = docs.select(
        *_build_join_key(id_col, text_col, source_col), struct("*").alias("row")
    )
    pieces = (
        rows.dropDuplicates(_KEY_COLS)
        .join(plan, _KEY_COLS)
        .select("row", "size", inline("pieces"))
    )
    text = col("row")[text_col]
    length = col("stop") - col("start")
    words = regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
    sliced_text = array_join(
        F.slice(words, (col("start") + 1).cast("int"), length.cast("int")), ""
    )
    text = when(length == col("size"), text).otherwise(sliced_text)
    return pieces.select(col("row").withField(text_col, text).alias("row")).select(
        "row.*"
    )


def apportion(
    parties: DataFrame, partition_cols: Sequence[str], tiebreaker: Column
) -> DataFrame:
    """Add a ``seats`` column that allocates each partition's ``house_seats`` by the Sainte-Laguë method.

    Seats go to the highest quotients ``votes / (2n - 1)``, with ties ordered by ``tiebreaker``.
    No party gets more than its ``capacity``, which must be at least its exact share. With p parties,
    an allocation differs from the exact share by at most half a seat plus the party's share of
    p / 2 seats, so only the few quotients within that margin are ranked.
    """
    window = Window.partitionBy(*partition_cols)
    share = coalesce(try_divide("votes", F.sum("votes").over(window)), lit(0))
    exact_seats = share * col("house_seats")
    margin = share * count("*").over(window) / 2 + 1
    bounded = parties.withColumns(
        {
            "sure": greatest(floor(exact_seats - margin), lit(0)),
            "most": least(ceil(exact_seats + margin), "capacity"),
        }
    )
    # One row represents all of a party's guaranteed seats, and keeps zero-seat parties in the result.
    candidates = bounded.withColumn("seat", explode(sequence("sure", "most")))
    is_contested = col("seat") > col("sure")
    quotient = when(is_contested, col("votes") / (2 * col("seat") - 1))
    remaining_seats = col("house_seats") - F.sum(when(~is_contested, col("sure"))).over(
        window
    )
    is_awarded = is_contested & (
        row_number().over(window.orderBy(quotient.desc(), tiebreaker))
        <= remaining_seats
    )
    seats = (F.max("sure") + count_if("won")).alias("seats")
    return candidates.withColumn("won", is_awarded).groupBy(*parties.columns).agg(seats)


def _build_join_key(id_col: str, text_col: str, source_col: str) -> list[Column]:
    """Return the join key columns, wrapping the source in a struct to make the join null-safe."""
    origin = struct(col(source_col).cast("string").alias("source")).alias("origin")
    return [*document_key(id_col, text_col), origin]


def _build_plan(
    docs: DataFrame, mixture: MixtureConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    sizes = docs.select(
        *_build_join_key(id_col, text_col, source_col),
        col(id_col).alias("doc_id"),
        word_count(text_col).alias("size"),
    )
    sizes = materialize(sizes.distinct(), "sizes")
    source_quotas = materialize(_compute_source_quotas(sizes, mixture), "sources")
    seed = lit(mixture.seed)
    sharded_docs = lookup_join(sizes, source_quotas, ["origin"], ["doc"]).withColumn(
        "shard", pmod(xxhash64(seed, "doc", "variant"), col("shards"))
    )
    shard_quotas = materialize(_compute_shard_quotas(sharded_docs, mixture), "quotas")

    window = Window.partitionBy("origin", "shard").orderBy(
        F.hash(seed, "doc"), "doc", "variant"
    )
    offset = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )
    plan = sharded_docs.withColumn("offset", offset).join(
        shard_quotas, ["origin", "shard"]
    )

    def partial_epoch_range(wrap_count: int) -> Column:
        """Return the document's word range in the partial epoch, before (0) or after (1) wraparound."""
        doc_start = col("offset") + wrap_count * col("shard_size")
        return struct(
            greatest(col("begin") - doc_start, lit(0)).alias("start"),
            least(col("end") - doc_start, "size").alias("stop"),
        )

    partial_ranges = array(partial_epoch_range(0), partial_epoch_range(1))
    full_range = struct(lit(0).cast("long").alias("start"), col("size").alias("stop"))
    pieces = concat(array_repeat(full_range, col("epochs").cast("int")), partial_ranges)
    plan = plan.withColumn(
        "pieces", F.filter(pieces, lambda piece: piece.stop > piece.start)
    )
    zero = lit(0).cast("long")
    sampled_words = aggregate(
        "pieces", zero, lambda acc, piece: acc + piece.stop - piece.start
    )
    return plan.withColumn("taken", sampled_words)


def _compute_source_quotas(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's size, target word count, block quota and shard count."""
    totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        ceil(F.sum(col("size") + 1) / mixture.shard_words).alias("shards"),
    )
    weight = greatest(mixture.weight(col("origin.source")).cast("double"), lit(0.0))
    cap = when(col("weight") > 0, col("source_size") * mixture.max_epochs).otherwise(0)
    totals = totals.withColumn("weight", weight).withColumn("cap", cap)

    # Water-filling: sources reach their caps in order of cap / weight. For each source, compute the
    # words per unit of weight assuming all earlier sources are capped. The true level is the maximum.
    all_sources = Window.partitionBy()
    cumulative = Window.orderBy(try_divide("cap", "weight"), "origin")
    budget = F.sum("source_size").over(all_sources) * mixture.scale
    capped_words = F.sum("cap").over(cumulative) - col("cap")
    uncapped_weight = (
        F.sum("weight").over(all_sources)
        - F.sum("weight").over(cumulative)
        + col("weight")
    )
    totals = totals.withColumn(
        "level", try_divide(budget - capped_words, uncapped_weight)
    )
    target = least(
        col("cap").cast("double"), col("weight") * F.max("level").over(all_sources)
    )
    sources = totals.withColumn("target", target).select(
        "origin",
        "source_size",
        "shards",
        "target",
        col("target").alias("votes"),
        ceil(col("cap") / mixture.block_words).alias("capacity"),
        floor(F.sum("target").over(all_sources) / mixture.block_words + 0.5).alias(
            "house_seats"
        ),
    )
    quotas = apportion(sources, [], col("origin")).withColumnRenamed("seats", "blocks")
    return quotas.select("origin", "source_size", "shards", "target", "blocks")


def _compute_shard_quotas(sharded_docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each shard's number of full epochs and the word range of its partial epoch."""
    block_words = mixture.block_words
    shard_size = col("votes")
    shards = sharded_docs.groupBy("origin", "shard", col("blocks").alias("house_seats"))
    shards = shards.agg(F.sum("size").alias("votes"))
    shards = shards.withColumn(
        "capacity", ceil(shard_size * mixture.max_epochs / block_words)
    )
    quota_words = least(col("seats") * block_words, shard_size * mixture.max_epochs)
    epoch_size = greatest(shard_size, lit(1))
    begin = (
        pmod(
            xxhash64(lit(mixture.seed), "origin", "shard"),
            ceil(epoch_size / block_words),
        )
        * block_words
    )
    return apportion(shards, ["origin"], col("shard")).select(
        "origin",
        "shard",
        shard_size.alias("shard_size"),
        floor(quota_words / epoch_size).alias("epochs"),
        begin.alias("begin"),
        (begin + quota_words % epoch_size).alias("end"),
    )
