"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014), using only Spark built-ins.

A row's shard depends only on its key and the shard count, so no lookup table is needed.
Adding shards moves the minimum number of rows, and only into the new shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from jobloom.llm.columns import let, record, unused_column_name
from jobloom.operators.ranking import number_rows
from jobloom.workspace import materialize

# The multiplier of the paper's 64-bit linear congruential generator (LCG).
MULTIPLIER = 2862933555777941757


def _wrap_uint64(value: Column) -> Column:
    """Reduce a value modulo 2^64. Uses decimals because the LCG's products would overflow a bigint."""
    return pmod(value, expr(f"{2**64}BD")).cast("decimal(20, 0)")


def _jump_step(acc: Column) -> Column:
    def compute_jump(state: Column) -> Column:
        random_value = call_function("div", state, lit(1 << 33)) + 1
        target = floor((acc["target"] + 1) * (lit(float(1 << 31)) / random_value))
        return record(state=state, shard=acc["target"], target=target)

    return let(_wrap_uint64(acc["state"] * lit(MULTIPLIER) + 1), compute_jump)


def jump_hash(seed: Column, n_shards: int) -> Column:
    """Map a 64-bit seed to a shard from 0 to ``n_shards - 1`` using the published jump hash algorithm."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # The hash takes about ln(n_shards) jumps and at most one per shard. Spark cannot exit a fold early, so
    # the jumps run in blocks using nested folds, and the remaining blocks are skipped once the shard is found.
    steps = sequence(lit(0), lit(math.isqrt(n_shards)))

    def run_step(acc: Column, _: Column) -> Column:
        return when(acc["target"] < n_shards, _jump_step(acc)).otherwise(acc)

    def run_block(acc: Column, _: Column) -> Column:
        return when(
            acc["target"] < n_shards, aggregate(steps, acc, run_step)
        ).otherwise(acc)

    zero = lit(0).cast("bigint")
    initial = record(
        state=_wrap_uint64(seed.cast("decimal(20, 0)")), shard=zero, target=zero
    )
    return aggregate(steps, initial, run_block)["shard"].cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings with XXH64, so 7 and "7" share a shard."""
    return jump_hash(
        xxhash64((col(key) if isinstance(key, str) else key).cast("string")), n_shards
    )


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, replacing columns of those names.

    Slots are ordered by the key, then by the tie-breaker columns ``ties``; rows that still tie get consecutive slots.
    Equal keys share a shard, as do all null keys, which sort first. All rows are preserved, and other columns pass
    through without affecting the result. Rows are numbered in ranges, so a shard need not fit in a single task.
    """
    order_cols = {
        f"order_{index}": col(name) for index, name in enumerate([key, *ties])
    }
    sort_keys = {
        "shard": shard_for_key(key, n_shards),
        **order_cols,
        "origin": spark_partition_id(),
    }
    keyed = df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in sort_keys.items()),
    )
    numbered = number_rows(materialize(keyed), list(sort_keys))
    shard_offsets = materialize(
        numbered.groupBy("shard").agg(F.min("place").alias("first"))
    )
    temp_col = unused_column_name(df, "seat")
    assignment = record(shard=col("shard"), slot=col("place") - col("first"))
    assigned = numbered.join(shard_offsets, "shard").select(
        "row.*", assignment.alias(temp_col)
    )
    return assigned.withColumns(
        {field: col(temp_col)[field] for field in ("shard", "slot")}
    ).drop(temp_col)


def moved_rows(
    df: DataFrame, old_n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned when the shard count grows to ``new_n_shards``, with their new ``shard``."""
    return df.withColumn("shard", shard_for_key(key, new_n_shards)).filter(
        col("shard") >= old_n_shards
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet directory partitioned by ``shard``. Large shards are written by multiple tasks."""
    sharded = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
