"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

# Number of salt buckets that the rows of one key are distributed across.
NUM_SALTS = 1024

# Broadcast limits: the maximum number of narrow rows and of 8-byte key hashes, respectively.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_KEYS = 2_000_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df``, which may have hot keys, to ``lookup_df``, which has none.

    Rows are salted by a hash of ``salt_by``, which should distinguish rows with the same key. Each
    lookup row is replicated only for the salts its key uses, so a rare key costs one copy rather
    than ``NUM_SALTS``. ``df`` is scanned twice, once just for its keys; checkpoint it if it is
    expensive to compute.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_by), lit(NUM_SALTS)))
    salts_per_key = salted_df.groupBy(*on).agg(collect_set("_salt").alias("_salt"))
    replicated_df = lookup_df.join(salts_per_key, list(on)).withColumn(
        "_salt", explode("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if it is small and salting otherwise."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, salt_by, how)


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if the upper bound on its row count is small enough."""
    return broadcast(df) if max_row_count <= MAX_BROADCAST_ROWS else df


def skip_known(df: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is in ``known``, which may contain duplicates. Null keys never match.

    Deduplicate ``df`` first so that neither side has a hot key.
    """
    return df.join(known.select(key).distinct(), key, "left_anti")


def update_by_key(
    df: DataFrame, updates: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Overwrite columns with non-null values from ``updates``, and add a ``changed`` flag.

    ``updates`` must have one row per key. All input rows are kept; unmatched updates are ignored.
    """
    update_cols = [name for name in updates.columns if name != key]
    packed_updates = updates.select(key, struct(*update_cols).alias("_update"))
    new_values = {name: coalesce(col("_update")[name], name) for name in update_cols}
    updated_struct = struct(*(value.alias(name) for name, value in new_values.items()))
    return (
        salted_join(df, packed_updates, [key], salt_by, "left")
        .withColumns({**new_values, "changed": updated_struct != struct(*update_cols)})
        .select(*df.columns, "changed")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows that cannot match ``keys_df`` during the scan, if ``keys_df`` is small.

    This avoids shuffling a large table for a small batch. It is only an optimization: with too many
    keys no rows are filtered, so the caller must produce the same result from any superset.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    key_hashes = keys_df.select(xxhash64(*key).alias("_wanted"))
    return df.join(broadcast(key_hashes), xxhash64(*key) == col("_wanted"), "left_semi")
