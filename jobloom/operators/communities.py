"""Community detection in a weighted graph by greedy modularity optimisation.

This is the local-moving phase of the Louvain method, with synchronous node updates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from jobloom.operators.components import aggregate_over_components
from jobloom.operators.skew import join_lookup
from jobloom.workspace import materialize_with_aggregates

# At least one in this many nodes is sampled to move, however many sweeps are rejected.
MAX_THINNING = 8
# Stop early when the total modularity gain over this many consecutive sweeps is below min_gain.
PATIENCE = 8
# Safety limit, far above what convergence normally takes. Reaching it raises an error.
MAX_SWEEPS = 500


def _find_best_moves(
    directed_edges: DataFrame, nodes: DataFrame, total_weight: int, uphill: bool
) -> DataFrame:
    """Find each node's ``best`` community, its modularity ``contribution`` and its ``potential`` gain.

    With ``uphill``, only communities whose volume is at least the node's strength are eligible, so that
    singleton nodes join hubs instead of swapping communities.
    """
    volumes = nodes.groupBy(col("community").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    neighbour_communities = join_lookup(
        nodes.select("node", "community").toDF("other", "option"), volumes, ["option"]
    )
    community_weights = (
        join_lookup(directed_edges, neighbour_communities, ["other"])
        .groupBy("node", "option", "volume")
        .agg(F.sum("weight").alias("weight"))
    )
    strength = col("strength").cast("double")
    volume = col("volume")
    is_current = col("option") == col("community")
    gain = (
        col("weight")
        - strength
        * when(is_current, volume - strength).otherwise(volume)
        / total_weight
    )
    is_eligible = (volume > strength) | (
        (volume == strength) & (col("option") <= col("community"))
    )
    candidate = struct(gain, is_current, "option")
    return (
        join_lookup(community_weights, nodes, ["node"])
        .groupBy(nodes.columns)
        .agg(
            F.max(when(is_eligible, candidate) if uphill else candidate)[
                "option"
            ].alias("best"),
            F.sum(
                when(
                    is_current,
                    (col("weight") - strength * volume / total_weight) / total_weight,
                )
            ).alias("contribution"),
            (2 * (F.max(gain) - F.max(when(is_current, gain))) / total_weight).alias(
                "potential"
            ),
        )
    )


def detect_communities(edges: DataFrame, min_gain: float = 0.003) -> DataFrame:
    """Return the ``strength`` and ``community`` of each ``node`` in the materialized edges ``a``-``b``.

    Simultaneous moves can cancel out, so a sweep that does not improve modularity is rolled back and
    retried with half as many nodes moving. Iteration stops when the remaining potential gain, or the
    actual gain over the last ``PATIENCE`` sweeps, is below ``min_gain``. Disconnected communities are
    then split into connected components, and each community is labelled with its minimum node.
    """
    forward_edges = edges.select("a", "b", "weight").toDF("node", "other", "weight")
    symmetric_edges = forward_edges.union(
        forward_edges.select("other", "node", "weight")
    )
    strengths = symmetric_edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    nodes, (total_weight,) = materialize_with_aggregates(strengths, F.sum("strength"))
    # Add zero-weight self-loops so that a node's current community is always a candidate.
    directed_edges = symmetric_edges.union(nodes.select("node", "node", lit(0)))

    proposed = accepted = nodes.withColumn("community", col("node"))
    modularity, thinning_factor, history = -1.0, 1, []
    while total_weight and (
        len(history) < PATIENCE or modularity - history[-PATIENCE] >= min_gain
    ):
        if (sweep := len(history)) == MAX_SWEEPS:
            raise RuntimeError(
                f"the communities have not settled after {MAX_SWEEPS} sweeps"
            )
        history.append(modularity)
        moves, (proposed_modularity, potential_gain) = materialize_with_aggregates(
            _find_best_moves(directed_edges, proposed, total_weight, uphill=sweep == 0),
            F.sum("contribution"),
            F.sum("potential"),
        )
        if proposed_modularity > modularity:
            accepted, modularity = moves, proposed_modularity
            if potential_gain < min_gain:
                break
        else:
            thinning_factor = min(2 * thinning_factor, MAX_THINNING)
        is_sampled = pmod(xxhash64(lit(sweep), "node"), thinning_factor) == 0
        community = when(is_sampled, col("best")).otherwise(col("community"))
        proposed = accepted.select("node", "strength", community.alias("community"))

    internal_edges = edges
    # A single community has modularity 0, so use the assignment only if it scores higher.
    if modularity > 0:
        for side in ("a", "b"):
            internal_edges = join_lookup(
                internal_edges,
                accepted.select("node", "community").toDF(side, f"in_{side}"),
                [side],
            )
        internal_edges = internal_edges.filter(col("in_a") == col("in_b"))
    return aggregate_over_components(
        nodes, "node", internal_edges, F.min("node").alias("community")
    )
