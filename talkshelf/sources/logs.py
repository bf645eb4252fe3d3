"""Append-only Parquet tables whose readers deduplicate rows.

A partial write leaves rows missing and a repeated write duplicates them. Retrying restores the
missing rows and duplicates are harmless, so these tables need no commit protocol.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.types import StructType

from talkshelf.sources.folders import HadoopPath
from talkshelf.sources.tables import collect_bounded, create_report_df

MAX_DAYS = 100_000


@dataclass(frozen=True)
class LogTable:
    """An append-only table with a fixed ``schema``, stored in ``folder``."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.to(StructType.fromDDL(self.schema)).write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return _scan(self.spark, [self.folder], self.schema)


@dataclass(frozen=True)
class DailyPartitionedLog:
    """An append-only table partitioned by day, so that reads scan only the days they need."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, df: DataFrame, day: Column) -> None:
        """Append rows, partitioned by the integer expression ``day``."""
        day_df = df.to(StructType.fromDDL(self.schema)).withColumn("day", day)
        day_df.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(
            self.folder
        )

    def read_around(self, df: DataFrame, *day_cols: Column) -> DataFrame:
        """Read the partitions for every day that any of ``day_cols`` evaluates to on ``df``."""
        days = df.select(explode(array(*day_cols)).alias("day")).dropna().distinct()
        days = collect_bounded(days, MAX_DAYS, "days")["day"].to_pylist()
        return _scan(
            self.spark, (f"{self.folder}/day={day}" for day in days), self.schema
        )


def _scan(spark: SparkSession, paths: Iterable[str], schema: str) -> DataFrame:
    if existing_paths := [path for path in paths if HadoopPath(spark, path).exists()]:
        return spark.read.schema(schema).parquet(*existing_paths)
    return create_report_df(spark, [], schema).limit(0)
