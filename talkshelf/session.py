"""SparkSession builders with recommended defaults. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 encoding, this one has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates several hundred classes, which a stream would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A Python worker buffers up to two input batches, each up to 64 MB by default.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition counts come from ``spark-submit``."""
    config = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        # By default, even a sort of a few rows would first zero a 64 MB memory page.
        "spark.buffer.pageSize": "2m",
    }
    return build_session("talkshelf", {**local_conf, **(settings or {})})


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that the session has not set."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
