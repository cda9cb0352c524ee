"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index to avoid a cross join."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    xxhash64,
)

from jobloom.operators.ranking import top_k_per_group
from jobloom.session import get_task_count
from jobloom.workspace import materialize

# Batch size for comparing vectors with the pivots or with a tile's candidates.
_BLOCK_VECTORS = 512
# Target number of vectors per task when grouping them into tiles.
_TASK_VECTORS = 100_000


def _find_nearest_cells(pivots: np.ndarray, probes: int) -> Column:
    @pandas_udf("array<int>")
    def nearest_cells_udf(vectors: pd.Series) -> pd.Series:
        batches = np.array_split(
            np.stack(vectors), math.ceil(len(vectors) / _BLOCK_VECTORS)
        )
        cells = [
            np.argpartition(-batch @ pivots.T, probes - 1, axis=1)[:, :probes].astype(
                "int32"
            )
            for batch in batches
        ]
        return pd.Series(list(np.concatenate(cells)))

    return nearest_cells_udf("vector")


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_size: int = 8_192,
    probes: int = 12,
) -> DataFrame:
    """Return the top ``k`` candidates by cosine ``similarity`` for each query ``id``, excluding self-matches.

    Both inputs must be materialized, with a string ``id`` and a unit ``vector``. Of ``n`` candidates, ``sqrt(n)`` are
    used as pivots, and each candidate is assigned to the cell of its nearest pivot. A query searches only its ``probes``
    nearest cells, so a neighbour is occasionally missed. Large cells are split into tiles of about ``cell_size`` rows
    per side. Each split replicates the other side's vectors, so tiles are kept large and processed in batches.
    """
    schema = "id string, neighbour string, similarity double"
    num_cells = math.ceil(math.sqrt(candidates.count()))
    if not num_cells:
        return queries.sparkSession.createDataFrame([], f"{schema}, place int")
    pivots = np.array(
        [
            row.vector
            for row in candidates.orderBy(xxhash64("id")).limit(num_cells).collect()
        ]
    )

    def assign_cells(df: DataFrame, cells_per_vector: int) -> DataFrame:
        assigned = materialize(
            df.withColumn("cell", _find_nearest_cells(pivots, cells_per_vector))
        )
        return assigned.withColumn("cell", explode("cell"))

    def count_tiles(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / cell_size).alias(output_col))

    query_cells = assign_cells(queries, min(probes, num_cells))
    candidate_cells = assign_cells(candidates, 1)
    grid = broadcast(
        materialize(
            count_tiles(query_cells, "row").join(
                count_tiles(candidate_cells, "column"), "cell"
            )
        )
    )
    num_partitions = max(
        get_task_count(queries.sparkSession),
        math.ceil((query_cells.count() + candidate_cells.count()) / _TASK_VECTORS),
    )

    def group_by_tile(df: DataFrame, split_axis: str, replicate_axis: str):
        salted = df.join(grid, "cell").withColumn(
            split_axis, pmod(xxhash64("id"), col(split_axis))
        )
        replicated = salted.withColumn(
            replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
        )
        return replicated.repartition(num_partitions, "cell", "row", "column").groupBy(
            "cell", "row", "column"
        )

    def search_batch(
        batch: pd.DataFrame, ids: np.ndarray, vectors: np.ndarray
    ) -> pd.DataFrame:
        similarities = np.round(np.stack(batch.vector) @ vectors.T, 9)
        top_indices = np.argpartition(-similarities, min(k, len(ids) - 1), axis=1)[
            :, : k + 1
        ]
        return pd.DataFrame(
            {
                "id": batch.id.to_numpy().repeat(top_indices.shape[1]),
                "neighbour": ids[top_indices].ravel(),
                "similarity": np.take_along_axis(
                    similarities, top_indices, axis=1
                ).ravel(),
            }
        )

    def search_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame()
        right = right.sort_values("id")
        ids = right.id.to_numpy()
        vectors = np.stack(right.vector)
        batches = (
            left.iloc[start : start + _BLOCK_VECTORS]
            for start in range(0, len(left), _BLOCK_VECTORS)
        )
        return pd.concat(
            [search_batch(batch, ids, vectors) for batch in batches], ignore_index=True
        )

    matches = (
        group_by_tile(query_cells, "row", "column")
        .cogroup(group_by_tile(candidate_cells, "column", "row"))
        .applyInPandas(search_tile, schema)
    )
    neighbours = matches.where(col("id") != col("neighbour"))
    return top_k_per_group(neighbours, ["id"], [desc("similarity"), "neighbour"], k)
