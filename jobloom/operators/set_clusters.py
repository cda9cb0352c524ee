"""Spherical k-means on sets, with the cluster centres stored in a DataFrame.

The centres have one row per item, whose ``counts`` give the number of sets containing it in each cluster. Sets are
joined to the centres, so the number of items is not capped. Sets keep their partitioning across iterations.
"""

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    bit_xor,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from jobloom.operators.ranking import top_k
from jobloom.operators.set_rows import SetRows
from jobloom.session import get_task_count
from jobloom.workspace import materialize_with_aggregates

# Fitting has converged when an iteration improves the total similarity by less than this fraction.
TOLERANCE = 0.002
# Iteration limit, well above what convergence normally takes. Reaching it raises an error.
MAX_PASSES = 200


def with_centre_counts(sets: SetRows, centres: DataFrame) -> SetRows:
    """Return one row per ``set`` and ``item`` with its ``counts`` from the materialized centres, or null if absent."""
    total_count = expr("aggregate(counts, 0L, (so_far, count) -> so_far + count)")
    joined = sets.look_up(
        centres.select(
            "item", col("counts").alias("entries"), total_count.alias("uses")
        )
    )
    return joined.map(lambda df: df.withColumnRenamed("entries", "counts"))


class SetClusters:
    """Groups ``sets`` into at most ``k`` clusters. As a context manager, persists the sets to executor disk."""

    def __init__(self, sets: SetRows, k: int):
        self.sets = sets.partitioned(get_task_count(sets.ordinary.sparkSession))
        self._k = k

    def __enter__(self) -> "SetClusters":
        # The planner only knows a cached DataFrame's partitioning once it has been computed.
        self.sets.ordinary.persist(StorageLevel.DISK_ONLY).count()
        return self

    def __exit__(self, *exc_info) -> None:
        self.sets.ordinary.unpersist()

    def _squared_lengths(self) -> list[Column]:
        return [
            expr(f"coalesce(sum(pow(counts[{cluster}], 2)), 0)")
            for cluster in range(self._k)
        ]

    def _centres(
        self, assignments: SetRows | DataFrame
    ) -> tuple[DataFrame, list[float]]:
        counts_sql = ", ".join(
            f"count_if(cluster_id = {cluster})" for cluster in range(self._k)
        )
        centres = (
            self.sets.join(assignments)
            .members()
            .groupBy("item")
            .agg(expr(f"array({counts_sql}) AS counts"))
        )
        centres, squared_norms = materialize_with_aggregates(
            centres, *self._squared_lengths()
        )
        return centres, list(map(math.sqrt, squared_norms))

    def _nearest(self, centres: DataFrame, norms: list[float]) -> SetRows:
        """Assign each set to its nearest centre, or by hash if it shares no item with any centre.

        Sums of counts are exact, so identical sets are always assigned to the same cluster.
        """
        cosines_sql = ", ".join(
            f"try_divide(sum(counts[{cluster}]), {norm}D)"
            for cluster, norm in enumerate(norms)
        )
        num_nonempty = max(sum(map(bool, norms)), 1)
        agg_exprs = (
            expr("count(*) AS size"),
            expr(f"array({cosines_sql}) AS cosines"),
            expr("min(hash(item)) AS lot"),
        )
        nearest = coalesce(
            array_position("cosines", array_max("cosines")) - 1,
            pmod("lot", lit(num_nonempty)),
        )
        return with_centre_counts(self.sets, centres).map(
            lambda df: df.groupBy("set")
            .agg(*agg_exprs)
            .select("set", "size", nearest.cast("int").alias("cluster_id"))
        )

    def fit(self) -> DataFrame:
        """Seed the centres with ``k`` distinct sets, iterate over all sets until convergence and return the centres."""
        fingerprints = (
            self.sets.members()
            .groupBy("set")
            .agg(bit_xor(xxhash64("item")).alias("content"))
        )
        seeds = top_k(
            fingerprints.groupBy("content").agg(F.min("set").alias("set")),
            ["content"],
            self._k,
        )
        centres, norms = self._centres(
            broadcast(seeds.withColumn("cluster_id", col("place") - 1))
        )
        for _ in range(MAX_PASSES):
            # The sum of the centre norms equals the total similarity of all sets to their assigned centres.
            previous_similarity = sum(norms)
            centres, norms = self._centres(self._nearest(centres, norms))
            if sum(norms) <= previous_similarity * (1 + TOLERANCE):
                return centres
        raise RuntimeError(f"the clusters have not settled after {MAX_PASSES} passes")

    def assign(self, centres: DataFrame) -> DataFrame:
        """Return each ``set`` with its ``size`` and the ``cluster_id`` of its nearest centre."""
        return self._nearest(
            centres, list(map(math.sqrt, centres.agg(*self._squared_lengths()).first()))
        ).rows()
