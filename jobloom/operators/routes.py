"""All-pairs shortest paths in an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack

from jobloom.operators.skew import join_many
from jobloom.operators.stacking import union_by_name
from jobloom.workspace import materialize, materialize_with_aggregates


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the distance (``steps``) and first hop (``first_stop``) for each connected ``origin`` and ``goal``.

    Each edge connects ``a`` and ``b``. Runs a breadth-first search from all nodes at once, one iteration per hop.
    Ties between equally short paths are broken by the smallest first hop.
    """
    directed_edges = materialize(
        edges.select(stack(lit(2), "a", "b", "b", "a").alias("origin", "first_stop"))
    )
    levels = [
        directed_edges.select(
            "origin",
            col("first_stop").alias("goal"),
            lit(1).alias("steps"),
            "first_stop",
        )
    ]
    for distance in count(2):
        frontier = levels[-1].select(
            col("origin").alias("first_stop"), "goal", lit(distance).alias("steps")
        )
        extended_paths = join_many([directed_edges, frontier], ["first_stop"]).filter(
            col("origin") != col("goal")
        )
        # A neighbour's distance differs by at most one, so only the last two levels can contain a shorter path.
        shortest_paths = (
            union_by_name(extended_paths, *levels[-2:])
            .groupBy("origin", "goal")
            .agg(F.min("steps").alias("steps"), F.min("first_stop").alias("first_stop"))
        )
        level, (num_paths,) = materialize_with_aggregates(
            shortest_paths.filter(col("steps") == distance), F.count("*")
        )
        if not num_paths:
            return union_by_name(*levels)
        levels.append(level)
