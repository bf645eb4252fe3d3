"""Path helpers for the cluster's shared file system. Nothing here deletes or overwrites data."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="talkshelf-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return f"{(parent or get_shared_folder(spark)).rstrip('/')}/talkshelf-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


class HadoopPath:
    """A path accessed through the same Hadoop FileSystem that Spark uses to read and write it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, for use with Spark."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, for use with Arrow."""
        uri = self._files.makeQualified(self._path).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", uri)

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def subfolders_with(self, file_name: str) -> list[str]:
        """Return the names of the subdirectories that contain ``file_name``."""
        statuses = (
            self._files.globStatus(self._to_path(self._path, f"*/{file_name}")) or []
        )
        return [status.getPath().getParent().getName() for status in statuses]
