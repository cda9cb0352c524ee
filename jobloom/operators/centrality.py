"""Centrality in the item co-occurrence graph, with edges weighted by the number of shared baskets.

Edges are never materialized, since a basket of n items would produce O(n^2) of them. Both measures
are computed from the ``basket``-``item`` rows instead.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    shiftright,
    when,
)

from jobloom.operators.skew import (
    find_hot_keys,
    is_small,
    join_lookup,
    join_many,
    salted_join,
)
from jobloom.session import get_task_count
from jobloom.workspace import materialize, materialize_with_aggregates

MAX_ITERATIONS = 200


def count_neighbours(items: DataFrame) -> DataFrame:
    """Compute each item's ``neighbour_count``: the number of other items it shares a basket with.

    Integer item IDs are packed into bitmaps of 64-bit words, and an item's neighbourhood is the union
    of its baskets' bitmaps. The largest basket is handled separately: its items are all adjacent,
    so only their neighbours outside that basket need counting.
    """
    basket_sizes = items.groupBy("basket").count()
    largest_basket, largest_size = basket_sizes.orderBy(desc("count")).first() or (
        None,
        0,
    )
    largest_items = items.filter(col("basket") == largest_basket).select(
        "item", lit(largest_size).alias("inside")
    )
    other_items = items.filter(col("basket") != largest_basket)
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), (col("item") % 64).cast("int")
    )
    bitmaps = materialize(
        join_lookup(other_items, largest_items, ["item"], "left")
        .groupBy("basket", shiftright("item", 6).alias("word"))
        .agg(
            bit_or(bitmask).alias("anyone"),
            bit_or(when(isnull("inside"), bitmask)).alias("outside"),
        )
    )
    counts = (
        join_many([other_items, bitmaps], ["basket"])
        .groupBy("item", "word")
        .agg(*[bit_count(bit_or(name)).alias(name) for name in ("anyone", "outside")])
        .groupBy("item")
        .agg(F.sum("anyone").alias("anyone"), F.sum("outside").alias("outside"))
    )
    count_with_self = coalesce(col("inside") + coalesce("outside", lit(0)), "anyone")
    return counts.join(largest_items, "item", "full").select(
        "item", (count_with_self - 1).alias("neighbour_count")
    )


class _WeightMatrix:
    """Implicit edge weight matrix W that computes matrix-vector products from the basket-item rows."""

    def __init__(self, items: DataFrame):
        self.hot_items = find_hot_keys(items, ["item"])
        self.hot_baskets = find_hot_keys(items, ["basket"])
        # Partitioning by basket avoids shuffling these rows as long as the vector can be broadcast.
        partitioned_items = items.repartition(
            get_task_count(items.sparkSession), "basket"
        )
        self.items = (items if self.hot_baskets else partitioned_items).persist()

    def with_inflow(self, nodes: DataFrame) -> DataFrame:
        """Add ``inflow`` = W * ``outflow``: the total outflow of an item's baskets, minus its own contribution."""
        hot_items = {} if is_small(nodes) else self.hot_items
        outflows = salted_join(
            [(self.items, hot_items), (nodes.select("item", "outflow"), {})], ["item"]
        )
        basket_totals = (
            outflows.groupBy("basket")
            .agg(F.sum("outflow").alias("pooled"))
            .hint("shuffle_hash")
        )
        contributions = salted_join(
            [(self.items, self.hot_baskets), (basket_totals, {})], ["basket"]
        )
        item_totals = contributions.groupBy("item").agg(
            F.sum("pooled").alias("pooled"), count("*").alias("baskets")
        )
        inflow = col("pooled") - col("baskets") * col("outflow")
        return nodes.join(item_totals, "item").withColumn("inflow", inflow)


def _solve_conjugate_gradient(
    weights: _WeightMatrix, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve x = 1 + damping * W D^-1 x for the ``score`` x, where D is the diagonal matrix of ``strength``.

    W is symmetric, so the conjugate gradient method applies and takes a quarter of the steps of power
    iteration. This is the Chronopoulos-Gear variant, with one pass per iteration. The ``image`` and
    ``direction_image`` columns hold the system matrix times the residual and the search direction.
    """
    strength, score, residual, residual_matvec = map(
        col, ("strength", "score", "residual", "image")
    )
    direction = col("direction")
    direction_matvec = col("direction_image")
    matvec = (residual - damping * col("inflow")).alias("image")
    aggregates = (
        F.sum(residual * residual / strength),
        F.sum(residual * residual_matvec / strength),
        count_if(F.abs(residual - residual_matvec) > tolerance * (score + residual)),
    )
    zeros = dict.fromkeys(("score", "direction", "direction_image"), lit(0.0))
    state = nodes.withColumns({"residual": lit(1.0), **zeros})
    columns = state.columns
    previous_norm = math.inf
    alpha = math.inf
    for _ in range(MAX_ITERATIONS):
        inflows = weights.with_inflow(state.withColumn("outflow", residual / strength))
        state, (norm, curvature, num_unconverged) = materialize_with_aggregates(
            inflows.select(*columns, matvec), *aggregates
        )
        if not num_unconverged:
            # Reuse this pass for two extra fixed-point iterations, which add the current and next residuals.
            return state.select(
                "item", (score + 2 * residual - residual_matvec).alias("score")
            )
        beta = norm / previous_norm
        alpha = norm / (curvature - beta * norm / alpha)
        previous_norm = norm
        direction_updates = {
            "direction": residual + beta * direction,
            "direction_image": residual_matvec + beta * direction_matvec,
        }
        solution_updates = {
            "score": score + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = state.withColumns(direction_updates).withColumns(solution_updates)
    raise RuntimeError(f"PageRank did not converge in {MAX_ITERATIONS} steps")


def compute_pagerank(
    items: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each item's PageRank ``score``, iterating until every relative residual is within ``tolerance``.

    The random walk always teleports from dangling nodes (items without edges).
    """
    basket_degrees = items.groupBy("basket").agg((count("*") - 1).alias("others"))
    strengths = materialize(
        join_lookup(items, basket_degrees, ["basket"])
        .groupBy("item")
        .agg(F.sum("others").alias("strength"))
    )
    weights = _WeightMatrix(items)
    try:
        connected = _solve_conjugate_gradient(
            weights, strengths.filter(col("strength") > 0), damping, tolerance
        )
    finally:
        weights.items.unpersist()
    scores = connected.union(
        strengths.filter(col("strength") == 0).select("item", lit(1.0))
    )
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )
