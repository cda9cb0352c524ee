"""Sets represented as arrays, so that each set is shuffled and stored once instead of once per item.

Item lookup tables may be of any size. Only their most frequently used rows are broadcast and joined map-side.
Only the remaining, rare items need a shuffle join with the rest of the table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    inline,
    log2,
    struct,
)

from jobloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot_key,
    join_lookup,
    is_broadcast_enabled,
)

# Approximate in-memory size limit for the broadcast part of a lookup table.
BROADCAST_BYTES = 24 << 20
_ROW_BYTES = 64


def split_for_broadcast(
    table: DataFrame, payload_bytes: Column
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split a materialized table into the rows with the highest ``uses`` that fit in a broadcast, and the rest.

    Either part is None if the other is the whole table.
    """
    if not is_broadcast_enabled(table):
        return None, table
    usage_bucket = floor(4 * log2(col("uses") + 1))
    bucket_sizes = sorted(
        table.groupBy(usage_bucket).agg(F.sum(payload_bytes + _ROW_BYTES)).collect(),
        reverse=True,
    )
    num_broadcast_buckets = sum(
        size <= BROADCAST_BYTES for size in accumulate(size for _, size in bucket_sizes)
    )
    if num_broadcast_buckets == len(bucket_sizes):
        return table, None
    is_common = usage_bucket > bucket_sizes[num_broadcast_buckets][0]
    return table.filter(is_common) if num_broadcast_buckets else None, table.filter(
        ~is_common
    )


def _members(sets: DataFrame) -> DataFrame:
    return sets.withColumn("item", explode("items")).drop("items")


@dataclass(frozen=True)
class SetRows:
    """Rows keyed by ``set``, holding each set's distinct ``items`` or data derived from them.

    Each ``ordinary`` set starts as a single row. The few sets with ``hot`` keys are never collected into one array:
    they start with one row per item and are kept separately in ``crowded``.
    """

    ordinary: DataFrame
    crowded: DataFrame | None
    hot: HotKeys
    tasks: int | None = None

    @classmethod
    def gather(
        cls, sources: DataFrame, extract_items: Callable[[Column], Column]
    ) -> "SetRows":
        """Group ``sources`` by its first column and union the item arrays extracted from its second, ignoring nulls."""
        sources = sources.toDF("set", "source")
        hot_keys = find_hot_keys(sources, ["set"])
        sources = sources.dropna()
        is_hot = is_hot_key(["set"], hot_keys)
        item_arrays = F.transform(
            collect_set("source"), lambda source: extract_items(source)
        )
        grouped = sources.filter(~is_hot).repartition("set").groupBy("set")
        hot_set_items = (
            sources.filter(is_hot)
            .select("set", explode(extract_items(col("source"))).alias("item"))
            .distinct()
        )
        hot_rows = (
            hot_set_items.select("set", array("item").alias("items"))
            if hot_keys
            else None
        )
        return cls(
            grouped.agg(array_distinct(flatten(item_arrays)).alias("items")),
            hot_rows,
            hot_keys,
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "SetRows":
        """Apply a transformation that processes each set independently."""
        return SetRows(
            transform(self.ordinary),
            transform(self.crowded) if self.hot else None,
            self.hot,
        )

    def rows(self) -> DataFrame:
        """Return the rows of all sets as a single DataFrame."""
        return self.ordinary.unionByName(self.crowded) if self.hot else self.ordinary

    def members(self) -> DataFrame:
        """Explode the sets into one row per set and ``item``."""
        return _members(self.rows())

    def join(self, other: "SetRows | DataFrame", how: str = "inner") -> "SetRows":
        """Join to ``other`` on ``set``. ``other`` must have at most one row per set."""
        if isinstance(other, DataFrame):
            other = SetRows(
                other, other.filter(is_hot_key(["set"], self.hot)), self.hot
            )
        hot_rows = (
            self.crowded.join(broadcast(other.crowded), "set", how)
            if self.hot
            else None
        )
        return SetRows(
            self.ordinary.join(other.ordinary, "set", how), hot_rows, self.hot
        )

    def partitioned(self, num_partitions: int) -> "SetRows":
        """Repartition the ordinary sets by ``set`` so that later joins and aggregations on it avoid a shuffle."""
        return SetRows(
            self.ordinary.repartition(num_partitions, "set"),
            self.crowded,
            self.hot,
            num_partitions,
        )

    def look_up(self, table: DataFrame, entry_bytes: int = 8) -> "SetRows":
        """Return one row per ``set`` and ``item`` with its ``entries``, or null if unmatched. Preserves partitioning.

        ``table`` must be materialized, with one row per ``item``, an ``entries`` array and a frequency in ``uses``.
        """
        common, rare = split_for_broadcast(table, F.size("entries") * entry_bytes)
        sets = self.map(lambda df: df.select("set", "items"))
        result = _members(sets.ordinary)
        if rare is not None:
            rare_items = (
                result
                if common is None
                else result.join(broadcast(common.select("item")), "item", "left_anti")
            )
            rare_matches = join_lookup(rare_items, rare, ["item"])
            if self.tasks:
                # Match the sets' partitioning, or the join below reshuffles them into the session's shuffle partitions.
                rare_matches = rare_matches.repartition(self.tasks, "set")
            rare_matches = rare_matches.groupBy("set").agg(
                collect_list(struct("item", "entries")).alias("fetched")
            )
            # Put the matched items first so that arrays_zip aligns each with its entries.
            items = coalesce(array_union("fetched.item", "items"), "items")
            zipped = arrays_zip(items, coalesce("fetched.entries", array()))
            result = sets.ordinary.join(rare_matches.hint("merge"), "set", "left")
            result = result.select("set", inline(zipped).alias("item", "entries"))
        if common is not None:
            result = result.join(
                broadcast(common.select("item", col("entries").alias("near"))),
                "item",
                "left",
            )
            result = result.withColumn(
                "entries", col("near") if rare is None else coalesce("entries", "near")
            )
        hot_rows = (
            _members(sets.crowded).join(table, "item", "left") if self.hot else None
        )
        return SetRows(result, hot_rows, self.hot).map(
            lambda df: df.select("set", "item", "entries")
        )
