"""A persisted IVF index: vectors are clustered into cells so that a search scans only a few."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, arrow_udf, avg, lit, xxhash64

from talkshelf.functions.vectors import squared_lengths, to_matrix
from talkshelf.operators.cells import (
    MAX_CELLS,
    compute_centroids,
    nearest_cell,
    iter_squared_distances,
    fit_two_levels,
)
from talkshelf.operators.nearest import Search, nearest_in_cells
from talkshelf.sources.folders import checkpoint
from talkshelf.sources.tables import (
    collect_bounded,
    is_write_complete,
    table_path,
    write_stage,
)


@dataclass(frozen=True)
class ProbeConfig:
    """Controls which cells a query probes. Raising either value improves recall but costs more.

    The distance to a cell is the mean squared distance to its members. A query probes its
    ``probes`` nearest cells, plus any other within ``1 + slack`` times the distance of the nearest.
    It therefore probes more cells when none is clearly the closest.
    """

    probes: int = 4
    slack: float = 0.3


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``members`` with their ``cell``, and the ``cells`` with centroids and sizes."""

    members: DataFrame
    cells: pa.Table

    @staticmethod
    def build(vectors: DataFrame, folder: str, cells: int | None = None) -> None:
        """Index rows that have an id and a valid ``embedding``, and save the index in ``folder``.

        The number of ``cells`` defaults to roughly the square root of the row count.
        """
        num_vectors = vectors.count()
        levels = fit_two_levels(
            vectors, num_vectors, cells or max(2, math.isqrt(num_vectors))
        )
        assigned_df = checkpoint(vectors.withColumn("cell", nearest_cell(levels)))
        # Range partitioning co-locates a cell's rows on disk but lets a large cell span many files.
        partitioned_df = assigned_df.repartitionByRange(
            "cell", xxhash64(*vectors.columns)
        )
        members = write_stage(
            partitioned_df.sortWithinPartitions("cell"), folder, "members"
        )
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        write_stage(
            compute_centroids(members, avg(squared_norm).alias("mean_square")),
            folder,
            "centres",
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a fully written index."""
        return is_write_complete(spark, folder, "centres")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved index, collecting only its centroids to the driver."""
        members, cells = (
            spark.read.parquet(table_path(folder, name))
            for name in ("members", "centres")
        )
        return cls(
            members, collect_bounded(cells, 2 * MAX_CELLS, "cells").sort_by("cell")
        )

    def search(
        self,
        queries: DataFrame,
        search: Search,
        probe_config: ProbeConfig = ProbeConfig(),
    ) -> DataFrame:
        """Run an approximate version of ``nearest`` over the members; it may miss some neighbours.

        Probing continues until the cells hold ``k`` members, so every query gets a full result list.
        """
        probed_cells = self._probed_cells(probe_config, search.k).alias("cells")
        return nearest_in_cells(
            queries.select(*search.query_columns, probed_cells), self.members, search
        )

    def _probed_cells(self, probe_config: ProbeConfig, k: int) -> Column:
        if not self.cells.num_rows:
            return array().cast("array<bigint>")
        cell_ids = self.cells["cell"].to_numpy()
        sizes = self.cells["members"].to_numpy()
        centroids = to_matrix(self.cells["centre"])
        variances = np.maximum(
            self.cells["mean_square"].to_numpy() - squared_lengths(centroids), 0
        )

        def select_cells(centroid_distances: np.ndarray) -> pa.Array:
            distances = centroid_distances + variances
            order = distances.argsort(axis=1, kind="stable")
            distances = np.take_along_axis(distances, order, axis=1)
            probe_mask = distances <= (1 + probe_config.slack) * distances[:, :1]
            probe_mask |= np.cumsum(sizes[order], axis=1) - sizes[order] < k
            probe_mask[:, : probe_config.probes] = True
            offsets = np.append(0, np.cumsum(probe_mask.sum(axis=1))).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, cell_ids[order[probe_mask]])

        @arrow_udf("array<bigint>")
        def find_cells(embeddings: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(
                    map(
                        select_cells,
                        iter_squared_distances(to_matrix(embeddings), centroids),
                    )
                )
            )

        return find_cells("embedding")
