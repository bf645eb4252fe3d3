"""A merge-on-read Parquet table with atomic commits.

Each commit is written to a new subdirectory and becomes visible when its marker file is created.
Readers ignore subdirectories without the marker, so they never see partial writes, and a failed
job needs no cleanup. A merge writes only the changed rows. Concurrent writers are not supported.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, desc, isnotnull, lit, row_number
from pyspark.sql.types import StructType

from talkshelf.sources.folders import HadoopPath
from talkshelf.sources.tables import create_report_df

log = logging.getLogger(__name__)

Check = Callable[[DataFrame], object]

# Readers broadcast the keys of up to this many delta rows. Beyond that, compaction is worthwhile.
MAX_PENDING_EDITS = 500_000

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT = "snapshot"
_APPEND = "append"
_MERGE = "merge"
_DROP = "drop"


class Commit(NamedTuple):
    """A committed subdirectory, named ``<number>-<kind>-<batch>-<attempt>``."""

    number: int
    kind: str
    batch: int
    path: str

    @property
    def is_append(self) -> bool:
        """Whether this is an append commit."""
        return self.kind == _APPEND


class StoredTable:
    """A table stored in ``folder``. Merging requires a unique, non-null ``key``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)

    def changes(self) -> list[Commit]:
        """Return the commits since the last drop, oldest first, keeping the latest per batch."""
        active = [
            commit
            for commit in _commits_since_last(_DROP, self._history())
            if commit.kind != _DROP
        ]
        return sorted(
            {commit.batch or -commit.number: commit for commit in active}.values()
        )

    def batches(self) -> set[int]:
        """Return the IDs of the committed batches."""
        return {commit.batch for commit in self.changes() if commit.batch}

    def read(
        self,
        through_batch: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, optionally up to ``through_batch``; later commits are not visible.

        ``narrow`` may filter the scanned rows by key before merges are applied.
        """
        commits = [
            c
            for c in self.changes()
            if through_batch is None or c.batch <= through_batch
        ]
        base, pending = _split_base_and_pending(commits)
        base_df = narrow(self._scan(base, self.schema)) if base else self.empty()
        if not pending:
            return base_df
        delta_df = self._scan(pending, f"{self.schema}, _change INT, _gone BOOLEAN")
        can_broadcast = delta_df.count() <= MAX_PENDING_EDITS
        delta_df = narrow(delta_df)
        delta_keys = delta_df.select(*self.key)
        unchanged_df = base_df.join(
            broadcast(delta_keys) if can_broadcast else delta_keys,
            self.key,
            "left_anti",
        )
        # A key has at most one row per commit, so the window partitions are tiny.
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_change"))
        )
        latest_df = delta_df.withColumn("_age", row_num).filter(
            "_age = 1 AND _gone IS NULL"
        )
        return latest_df.select(*base_df.columns).unionByName(unchanged_df)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_report_df(self.spark, [], self.schema).limit(0)

    def read_batch(self, batch_id: int) -> DataFrame | None:
        """Return the rows written by a batch, or None if it was never committed."""
        commits = [commit for commit in self.changes() if commit.batch == batch_id]
        return self._written(commits[0].path) if commits else None

    def deleted_by(self, batch_id: int) -> DataFrame | None:
        """Return the keys deleted by a batch, or None if it was not a merge."""
        merges = [c for c in self.changes() if (c.batch, c.kind) == (batch_id, _MERGE)]
        return (
            self._written(merges[0].path, gone=True).select(*self.key)
            if merges
            else None
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._commit(df, _APPEND)

    def append_once(
        self, batch_id: int, build: Callable[[], DataFrame], check: Check | None = None
    ) -> DataFrame:
        """Idempotently append ``build()`` as batch ``batch_id`` (1-based) and return it as stored.

        A committed batch is neither rebuilt nor appended again. If ``check`` raises on the written
        rows, they are not committed.
        """
        existing_df = self.read_batch(batch_id)
        return (
            self._commit(build(), _APPEND, batch_id, check)
            if existing_df is None
            else existing_df
        )

    def replace(self, df: DataFrame, batch_id: int = 0) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(df, _SNAPSHOT, batch_id)

    def drop(self) -> None:
        """Logically drop the table if it exists, without deleting its files."""
        if self.changes():
            self._commit(self.empty(), _DROP)

    def merge(
        self,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
        batch_id: int = 0,
    ) -> DataFrame:
        """Atomically apply ``upserts`` by key and delete the keys in ``deletes``.

        Keys must be unique across both inputs. Returns the upserts as stored.
        """
        if not self.key:
            raise ValueError(f"the table in {self.folder} has no key to merge by")
        upserts = self.empty() if upserts is None else upserts
        return self._commit(upserts, _MERGE, batch_id, deletes=deletes)

    def compact(self, after_merges: int = 1) -> None:
        """Compact into a snapshot once ``after_merges`` merges are pending, to keep reads cheap."""
        _, pending = _split_base_and_pending(self.changes())
        if sum(commit.kind == _MERGE for commit in pending) >= after_merges:
            self.replace(self.read())

    def compact_if_costly(self) -> None:
        """Compact if the delta is too large to broadcast, which would force a shuffle on read."""
        _, pending = _split_base_and_pending(self.changes())
        if pending and self._scan(pending, self.schema).count() > MAX_PENDING_EDITS:
            self.compact()

    def _history(self) -> list[Commit]:
        commits = []
        for name in HadoopPath(self.spark, self.folder).subfolders_with(_COMMIT_MARKER):
            version, kind, batch_id, _ = name.split("-")
            commits.append(
                Commit(int(version), kind, int(batch_id), f"{self.folder}/{name}")
            )
        return sorted(commits)

    def _scan(self, commits: Sequence[Commit], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )

    def _written(self, path: str, gone: bool = False) -> DataFrame:
        df = self.spark.read.schema(f"{self.schema}, _gone BOOLEAN").parquet(path)
        return df.filter(isnotnull("_gone") == gone).drop("_gone")

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        batch_id: int = 0,
        check: Check | None = None,
        deletes: DataFrame | None = None,
    ) -> DataFrame:
        version = max((commit.number for commit in self._history()), default=0) + 1
        path = f"{self.folder}/{version:08d}-{kind}-{batch_id}-{uuid.uuid4().hex[:12]}"
        df = df.to(StructType.fromDDL(self.schema))
        if deletes is not None:
            tombstones = deletes.select(*self.key, lit(True).alias("_gone"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        df.withColumn("_change", lit(version)).write.parquet(path)
        written_df = self._written(path)
        if check is not None:
            check(written_df)
        HadoopPath(self.spark, f"{path}/{_COMMIT_MARKER}").touch()
        log.info("committed %s", path)
        return written_df


def _commits_since_last(kind: str, commits: list[Commit]) -> list[Commit]:
    indices = [i for i, commit in enumerate(commits) if commit.kind == kind]
    return commits[max(indices, default=0) :]


def _split_base_and_pending(commits: list[Commit]) -> tuple[list[Commit], list[Commit]]:
    """Split into base (last snapshot plus appends) and pending (from the next merge onward)."""
    current = _commits_since_last(_SNAPSHOT, commits)
    merge_indices = [i for i, commit in enumerate(current) if commit.kind == _MERGE]
    first_merge = min(merge_indices, default=len(current))
    return current[:first_merge], current[first_merge:]
