"""Skill embeddings learned from co-occurrence in skill lists.

Each skill is represented by its positive pointwise mutual information (PPMI) with co-occurring skills, which
is what word2vec approximates (Levy and Goldberg, 2014). A hashed random projection reduces the matrix to
low-dimensional vectors, and one power iteration amplifies its dominant components. Every step is a join,
aggregation or tiled matrix multiplication, so no single machine holds all the vectors.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    expr,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from jobloom.operators.neighbours import find_nearest_neighbours
from jobloom.operators.pairs import find_frequent_pairs
from jobloom.operators.pruning import MAX_BROADCAST_KEYS
from jobloom.operators.skew import join_lookup, is_broadcast_enabled
from jobloom.operators.task_sizes import limit_task_size
from jobloom.plans.skill_sets import SkillBaskets
from jobloom.sources.catalog import overwrite_parquet
from jobloom.workspace import materialize, materialize_with_aggregates

# One dimension per bit of the context hash.
DIMENSIONS = 64

# Approximate limits per matrix tile: the number of weights, and the number of items or contexts per side.
TILE_WEIGHTS = 4_000_000
TILE_SIDE = 200_000


def _join_skill_stats(df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to a materialized per-skill statistic, broadcasting it when small enough to avoid a shuffle."""
    if is_broadcast_enabled(stats) and stats.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(stats), key)
    return join_lookup(df, stats, [key])


def _cooccurrence_weights(items: DataFrame) -> DataFrame:
    """Return ``item`` and ``context`` pairs with positive PMI, with a ``weight`` of PMI times log(1 + count)."""
    pairs = materialize(find_frequent_pairs(items, min_count=1))
    cooccurrences = pairs.toDF("item", "context", "count").unionByName(
        pairs.toDF("context", "item", "count")
    )
    totals, (total,) = materialize_with_aggregates(
        cooccurrences.groupBy("item").agg(F.sum("count").alias("all")), F.sum("all")
    )
    for side in ("item", "context"):
        cooccurrences = _join_skill_stats(
            cooccurrences, totals.toDF(side, f"all_{side}"), side
        )
    pmi = log(col("count") / col("all_item") * (total or 0) / col("all_context"))
    return cooccurrences.where(pmi > 0).select(
        "item", "context", (pmi * log1p("count")).alias("weight")
    )


def _tile_products(ppmi_weights: DataFrame, contexts: DataFrame) -> DataFrame:
    """Compute the weighted sum of context vectors for each ``item``, as one partial sum (``part``) per tile.

    Tiling shuffles each vector once per row or column of tiles. A join would shuffle one for nearly every weight.
    """
    grid_size = math.ceil(
        max(
            math.sqrt(ppmi_weights.count() / TILE_WEIGHTS),
            contexts.count() / TILE_SIDE,
            1,
        )
    )
    row, column = (pmod(F.hash(name), lit(grid_size)) for name in ("item", "context"))
    weights = ppmi_weights.withColumns({"row": row, "column": column})
    vectors = contexts.withColumn(
        "row", explode(sequence(lit(0), lit(grid_size - 1)))
    ).withColumn("column", column)

    def multiply_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        left = left[left["context"].isin(right["context"])]
        if left.empty:
            return pd.DataFrame()
        (item_indices, items), weight = (
            pd.factorize(left["item"]),
            left["weight"].to_numpy(),
        )
        context_indices = pd.Index(right["context"]).get_indexer(left["context"])
        sums = [
            np.bincount(item_indices, weight * axis[context_indices])
            for axis in np.stack(right["vector"], axis=1)
        ]
        return pd.DataFrame({"item": items, "part": list(np.column_stack(sums))})

    tiles = weights.groupBy("row", "column").cogroup(vectors.groupBy("row", "column"))
    return tiles.applyInPandas(multiply_tile, "item bigint, part array<double>")


def _sum_to_unit_vectors(df: DataFrame, coordinate_sql: str) -> DataFrame:
    """Sum each item's rows into a unit ``vector``. ``coordinate_sql`` has a placeholder for the dimension index."""
    sums = ", ".join(
        f"sum({coordinate_sql.format(axis)})" for axis in range(DIMENSIONS)
    )
    norm = expr(
        "greatest(sqrt(aggregate(sums, 0D, (squares, value) -> squares + value * value)), 1e-300)"
    )
    vectors = df.groupBy("item").agg(expr(f"array({sums}) AS sums"))
    unit_vector = zip_with(
        "sums", array_repeat(norm, DIMENSIONS), lambda value, divisor: value / divisor
    )
    return vectors.select("item", unit_vector.alias("vector"))


def skill_vectors(skills: DataFrame, folder: str) -> DataFrame:
    """Save and return the ``link_count`` and unit ``vector`` of each skill that co-occurs with another."""
    with limit_task_size(skills):
        baskets = SkillBaskets(skills)
        # Partition the weights by item so that each projection is aggregated map-side, before the shuffle.
        ppmi_weights = materialize(
            _cooccurrence_weights(baskets.items).hint("rebalance", "item")
        )
        signs = baskets.vocabulary.select(
            col("item").alias("context"), xxhash64("skill").alias("signs")
        )
        projected = _sum_to_unit_vectors(
            _join_skill_stats(ppmi_weights, signs, "context"),
            "weight * (2 * getbit(signs, {}) - 1)",
        )
        contexts = materialize(projected.withColumnRenamed("item", "context"))
        vectors = _sum_to_unit_vectors(
            _tile_products(ppmi_weights, contexts), "part[{}]"
        ).join(baskets.vocabulary, "item")
        return overwrite_parquet(
            vectors.select("skill", "link_count", "vector"), f"{folder}/vectors"
        )


def skill_substitutes(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return each skill's ``k`` nearest neighbours as substitutes, excluding the skill itself."""
    points = vectors.select(col("skill").alias("id"), "vector")
    nearest = find_nearest_neighbours(points, points, k)
    return nearest.select(
        col("id").alias("skill"),
        "place",
        col("neighbour").alias("substitute"),
        "similarity",
    )
