"""Market basket analysis: item pairs, co-occurrence counts and frequent itemsets.

A basket is a group of distinct ``item`` rows with the same ``basket`` value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from jobloom.operators.skew import join_lookup, repartition_small_scan
from jobloom.operators.stacking import union_by_name
from jobloom.workspace import materialize

# Baskets with more items than this are paired with a tiled self-join.
TILE_ITEMS = 512

_MASK_BITS = 63


def _find_large_baskets(items: DataFrame, tile_items: int) -> DataFrame:
    sizes = items.groupBy("basket").agg(count("*").alias("size"))
    return sizes.filter(col("size") > tile_items)


def _generate_array_pairs(items: DataFrame) -> DataFrame:
    """Pair each item with those after it in its basket's sorted array. Basket sizes must be bounded."""
    baskets = (
        items.repartition("basket")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("held"))
    )
    exploded = baskets.select("held", posexplode("held").alias("index", "a"))
    return exploded.select(
        "a", explode(F.slice("held", col("index") + 2, F.size("held"))).alias("b")
    )


def _generate_tiled_pairs(items: DataFrame, tile_items: int) -> DataFrame:
    """Self-join items, replicating each across one row and one column of tiles. Requires a basket ``size`` column."""
    num_tiles = ceil(col("size") / tile_items)
    tile_index = pmod(xxhash64("item"), num_tiles)
    replica_index = explode(sequence(lit(0), num_tiles - 1))
    replicated = items.select("basket", "item", tile_index, replica_index)
    left = replicated.toDF("basket", "a", "row", "column")
    right = replicated.toDF("basket", "b", "column", "row")
    return (
        left.join(right.hint("merge"), ["basket", "row", "column"])
        .filter(col("a") < col("b"))
        .select("a", "b")
    )


def _generate_pairs(
    items: DataFrame, large_baskets: DataFrame | None, tile_items: int
) -> DataFrame:
    items = items.dropna(subset="basket")
    if large_baskets is None:
        return _generate_array_pairs(items)
    with_size = join_lookup(items, materialize(large_baskets), ["basket"], "left")
    is_large = col("size").isNotNull()
    return _generate_array_pairs(with_size.filter(~is_large)).union(
        _generate_tiled_pairs(with_size.filter(is_large), tile_items)
    )


def generate_basket_pairs(items: DataFrame, tile_items: int = TILE_ITEMS) -> DataFrame:
    """Return each item pair ``a`` < ``b`` once per basket containing both, without aggregating.

    A large basket's self-join is split into tiles that are distributed across tasks.
    """
    large_baskets = _find_large_baskets(items, tile_items)
    return _generate_pairs(
        items, None if large_baskets.isEmpty() else large_baskets, tile_items
    )


def _add_basket_counts(
    counts: DataFrame, items: DataFrame, basket_ids: list
) -> DataFrame:
    """Increment each pair's count for every given basket that contains it, using a bitmask with one bit per basket."""
    bit = coalesce(
        *[
            when(col("basket") == basket_id, 1 << index)
            for index, basket_id in enumerate(basket_ids)
        ]
    )
    masks = materialize(
        items.filter(col("basket").isin(basket_ids))
        .groupBy("item")
        .agg(bit_or(bit).alias("mask"))
    )
    for side in ("a", "b"):
        counts = join_lookup(counts, masks.toDF(side, f"mask_{side}"), [side], "left")
    shared_count = coalesce(bit_count(col("mask_a").bitwiseAND(col("mask_b"))), lit(0))
    return counts.select("a", "b", (col("count") + shared_count).alias("count"))


def find_frequent_pairs(
    items: DataFrame, min_count: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that occur in at least ``min_count`` baskets, with their ``count``.

    Pairs are partially aggregated map-side, before any shuffle. Fewer than ``min_count`` baskets
    cannot make a pair frequent on their own, so up to ``min_count - 1`` of the largest are never
    expanded into pairs: they only add to the counts of pairs generated by the other baskets.
    """
    max_deferred = min(min_count - 1, _MASK_BITS)
    largest = (
        _find_large_baskets(items, tile_items)
        .orderBy(desc("size"))
        .limit(max_deferred + 1)
        .collect()
    )
    deferred_ids = [row.basket for row in largest[:max_deferred]]
    remaining_items = items.filter(~col("basket").isin(deferred_ids))
    large_baskets = (
        _find_large_baskets(remaining_items, tile_items)
        if len(largest) > max_deferred
        else None
    )
    counts = (
        _generate_pairs(remaining_items, large_baskets, tile_items)
        .groupBy("a", "b")
        .count()
    )
    if deferred_ids:
        counts = _add_basket_counts(
            materialize(counts.filter(col("count") >= min_count - len(deferred_ids))),
            items,
            deferred_ids,
        )
    return counts.filter(col("count") >= min_count)


def find_frequent_itemsets(
    items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` ``members`` found in at least ``min_count`` baskets, with their ``count``.

    ``items`` must contain only frequent items, which bounds basket size by the row count divided by
    ``min_count``. For best performance, number items by descending frequency. Identical baskets are
    merged, and only frequent itemsets are extended with a more frequent item. Unlike FP-growth, this
    stops at ``max_size`` even when many baskets share a long itemset.
    """
    baskets = items.groupBy("basket").agg(
        sort_array(collect_list("item"), asc=False).alias("rest")
    )
    candidates = repartition_small_scan(materialize(baskets.groupBy("rest").count()))
    item_cols, levels = [], []
    for size in range(1, max_size + 1):
        item_cols.append(f"item_{size}")
        candidates = candidates.select(
            "*", posexplode("rest").alias("index", item_cols[-1])
        ).select(
            *item_cols,
            "count",
            F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        )
        if size > 1:
            support_counts = candidates.groupBy(item_cols).agg(
                F.sum("count").alias("count")
            )
            frequent = materialize(support_counts.filter(col("count") >= min_count))
            candidates = join_lookup(
                candidates, frequent.drop("count"), item_cols, "left_semi"
            )
            levels.append(frequent.select(array(item_cols).alias("members"), "count"))
    return union_by_name(*levels)
