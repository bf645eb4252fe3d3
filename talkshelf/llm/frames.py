"""DataFrame helpers shared by the LLM operators."""

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from talkshelf.functions.expressions import (
    ColumnOrName,
    as_column,
    prevent_filter_pushdown,
)
from talkshelf.llm.arrays import iter_text_slices
from talkshelf.sources.tables import write_stage


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the non-null key columns ``doc`` and ``variant`` that identify and order documents.

    ``doc`` is the document id. A null id is replaced by a surrogate id hashed from the text, which
    sorts after all ids below 2^62. ``variant`` distinguishes different texts that share an id, so
    rows with the same id and text count as one document.
    """
    text = as_column(text_col).cast("string")
    surrogate_id = shiftrightunsigned(xxhash64(text), 2) + 2**62
    return [
        coalesce(col(id_col).cast("long"), surrogate_id).alias("doc"),
        F.hash(text).alias("variant"),
    ]


def map_texts(
    text: ColumnOrName,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply a function to small batches of whole texts using an Arrow UDF.

    ``func_factory`` is called once per task to create the function.
    """

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for batch_slice in iter_text_slices(texts):
                yield func(texts[batch_slice])

    return map_batches(sanitize_text(text))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns."""
    temp_col = f"record_{uuid.uuid4().hex}"
    df = df.select("*", prevent_filter_pushdown(struct_col).alias(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once and write it to shared storage so that it survives executor loss."""
    return write_stage(df, None, name)


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path on the submitting machine or a Spark-readable URI."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()
