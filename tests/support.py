"""Test helpers for reading and writing Parquet tables and comparing results."""

from contextlib import contextmanager
from dataclasses import dataclass, replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from talkshelf.sources.tables import SCHEMAS, table_path
from talkshelf.streaming.runner import StreamJob


@dataclass(frozen=True)
class Tables:
    """A directory of input tables; ``tables[name]`` reads a table as a list of dicts."""

    folder: str

    @classmethod
    def write(cls, folder: Path, **rows_by_table: list[dict]) -> "Tables":
        for name in SCHEMAS:
            write_rows(name, rows_by_table.get(name, []), table_path(str(folder), name))
        return cls(str(folder))

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(table_path(self.folder, name)).to_pylist()

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            return connection.sql(sql).to_arrow_table()


def write_rows(table_name: str, rows: list[dict], path: str | Path) -> None:
    """Write rows to a single Parquet file using the table's schema; missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that the rows match on the columns of ``actual``, ignoring row order."""

    def sort_rows(rows: list[dict]) -> list[list]:
        values = [[row[name] for name in actual.columns] for row in rows]
        return sorted(
            values, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    actual_rows = sort_rows(collect_records(actual))
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        approx_row = [
            pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert row == approx_row, f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def evaluate_expression(spark, expression, texts: list[str | None]) -> list:
    """Evaluate an expression over a string column named ``text`` and return the values."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(expression.alias("value")).toArrow()["value"].to_pylist()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_crash_after_write(job: StreamJob) -> StreamJob:
    def write_then_raise(batch_df, batch_id):
        job.write(batch_df, batch_id)
        raise RuntimeError("stopped before the batch was recorded")

    return replace(job, write=write_then_raise)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
