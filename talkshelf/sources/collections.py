"""The search collection: a ``StoredTable`` of chunks that all jobs populate, update and query.

A collection is named after its directory, so any later process can open it given its name and
parent directory. A collection in ``data_dir/collection`` takes precedence over ``stored_chunks``.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from talkshelf.sources.folders import new_unique_path, get_shared_folder
from talkshelf.sources.stored_table import StoredTable
from talkshelf.sources.tables import SCHEMAS, load_table

# Store embeddings as doubles to preserve the model's full precision.
SCHEMA = SCHEMAS["stored_chunks"].replace("ARRAY<FLOAT>", "ARRAY<DOUBLE>")


def open_collection(spark: SparkSession, folder: str) -> StoredTable:
    """Open the collection stored in ``folder``, which may still be empty."""
    return StoredTable(spark, folder, SCHEMA, ["chunk_id"])


def open_named_collection(
    spark: SparkSession, name: str, location: str | None = None
) -> StoredTable:
    """Open a collection by name in ``location`` or the shared directory; a missing one is empty."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"a collection's name has only letters, digits and underscores: {name!r}"
        )
    return open_collection(spark, f"{location or get_shared_folder(spark)}/{name}")


def open_as_view(
    spark: SparkSession, name: str, location: str | None = None
) -> DataFrame:
    """Register a collection's current rows as a temp view of the same name and return them."""
    df = open_named_collection(spark, name, location).read()
    df.createOrReplaceTempView(f"`{name}`")
    return df


def load_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collection in ``data_dir/collection``, falling back to ``stored_chunks``."""
    collection = open_named_collection(spark, "collection", data_dir)
    return (
        collection.read()
        if collection.changes()
        else load_table(spark, data_dir, "stored_chunks")
    )


def resolve_target_collection(
    spark: SparkSession, data_dir: str, folder: str | None
) -> StoredTable:
    """Return the collection in ``folder``, else the one in ``data_dir``, else a new one."""
    default_collection = open_named_collection(spark, "collection", data_dir)
    if folder is None and default_collection.changes():
        return default_collection
    return open_collection(spark, folder or new_unique_path(spark))


def get_or_seed_collection(
    spark: SparkSession, data_dir: str, folder: str | None
) -> StoredTable:
    """Like ``resolve_target_collection``, but seed a new collection with the existing chunks."""
    collection = resolve_target_collection(spark, data_dir, folder)
    if not collection.changes():
        collection.replace(load_chunks(spark, data_dir))
    return collection


def count_collection(chunks: DataFrame) -> dict[str, int]:
    """Count all chunks (``chunks``) and those with an embedding (``embedded``)."""
    counts = chunks.agg(
        count("*").alias("chunks"), count("embedding").alias("embedded")
    )
    return counts.first().asDict()
