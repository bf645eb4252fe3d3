"""Memoization of pure functions across tasks that run on the same Python worker."""

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

# These limits cap the cache at about 100 MB. Longer keys rarely repeat and are evicted on the next call.
MAX_ENTRIES = 2**20 * 2 // 3
MAX_KEY_LENGTH = 48


class WorkerCache:
    """A bounded per-worker cache. Losing it affects performance but not correctness."""

    def __init__(self, spark: SparkSession) -> None:
        # Each worker deserializes a broadcast value once and reuses that object across tasks.
        self._entries = spark.sparkContext.broadcast({})

    def covering(
        self, keys: Iterable[str | bytes], compute: Callable[[list], Iterable]
    ) -> dict:
        """Populate any missing ``keys`` using ``compute`` and return the whole cache."""
        cache = self._entries.value
        # Evict the newest entries first, since frequent keys tend to be seen early.
        while (
            len(cache) > MAX_ENTRIES or len(next(reversed(cache), "")) > MAX_KEY_LENGTH
        ):
            cache.popitem()
        missing = sorted(set(keys).difference(cache), key=len)
        cache.update(zip(missing, compute(missing)))
        return cache
