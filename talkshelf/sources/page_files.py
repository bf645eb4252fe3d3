"""Read and write a directory tree of saved pages: one UTF-8 file per page, with any file name."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    substr,
    xxhash64,
)

from talkshelf.sources.folders import HadoopPath

# Input splits per task. Spark packs at most 32 files into a split, however small they are.
_NUM_SPLITS = 32


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file into one row with its relative path (``file``) and full content (``html``).

    As usual in Spark, names that begin with a dot or an underscore are ignored.
    """
    # The text reader's wholetext mode takes several times as long to open each file.
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    root = HadoopPath(spark, folder).absolute().rstrip("/")
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // _NUM_SPLITS,
    )
    return files.select(
        substr("path", lit(len(root) + 2)).alias("file"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    ).coalesce(num_tasks)


def page_id_from_path(path_col: str) -> Column:
    """Parse the page ID from a path such as ``42.html``, falling back to a hash of the path."""
    parsed_id = regexp_extract(path_col, r"\A(0|-?[1-9][0-9]*)\.html\z", 1).try_cast(
        "long"
    )
    return coalesce(parsed_id, xxhash64(path_col))


def write_documents(
    pages: DataFrame, folder: str, path_col: Column | None = None
) -> int:
    """Write each page with HTML to a new directory from the executors and return the file count.

    ``path_col`` is a page's path relative to ``folder``, by default ``<page_id>.html``. Files are
    written under a temporary name and then renamed, so failed or repeated tasks are safe.
    """
    output_path = HadoopPath(pages.sparkSession, folder)
    if output_path.exists():
        raise FileExistsError(f"{folder} exists; pages are saved into a new folder")
    uri = output_path.uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["file"].to_pylist()]
            for parent in set(map(posixpath.dirname, paths)):
                fs.create_dir(parent)
            for path, html in zip(paths, batch["html"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(html.as_buffer())
                fs.move(temp_path, path)
            yield batch.select(["file"])

    path_col = concat("page_id", lit(".html")) if path_col is None else path_col
    with_html = pages.select(path_col.alias("file"), "html").filter("html IS NOT NULL")
    num_written = with_html.mapInArrow(write_batches, "file STRING").count()
    HadoopPath(pages.sparkSession, f"{folder}/_SUCCESS").touch()
    return num_written
