"""Skew-aware joins that use salting to spread hot keys across tasks.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle,
which excludes three-way joins and joins with an aggregate. These operators detect hot keys first
and salt only those; without hot keys they fall back to a plain join.

Detection reads the input's key columns, so pass scans or materialized DataFrames that are already
filtered and projected.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from jobloom.functions.literals import array_literal
from jobloom.session import get_task_count

# Skip skew detection for inputs up to this size: one task can process them regardless of key distribution.
SMALL_INPUT_SETTING = "spark.jobloom.skew.smallInputBytes"
SMALL_INPUT_BYTES = 4 << 20
# A hot key is split into slices (one per salt value) a quarter of an average shuffle partition, within these limits.
MIN_SLICE_SETTING = "spark.jobloom.skew.minSliceRows"
MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 100_000
# In a many-to-many join, a key is split until no task outputs more than this many rows for it.
MAX_JOINED_ROWS = 1_000_000

# Even the minimum sampling fraction yields about 30 rows from a maximum-size slice.
SAMPLE_BYTES = 1 << 20
MIN_SAMPLE_FRACTION = 30 / MAX_SLICE_ROWS
MIN_SAMPLED_ROWS = 5
MAX_HOT_KEYS = 1_024
UNKNOWN_BYTES = 2**63 - 1

# Maps each hot key's hash to the number of slices to split its rows into.
HotKeys = dict[int, int]


def input_bytes(df: DataFrame) -> int:
    """Return the size of the input files of ``df``, or a very large value if the planner has no estimate."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough to ignore skew."""
    return input_bytes(df) <= _get_int_setting(
        df, SMALL_INPUT_SETTING, SMALL_INPUT_BYTES
    )


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled in the session of ``df``."""
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _estimate_key_counts(
    df: DataFrame, keys: Sequence[str], with_nulls: bool = False
) -> tuple[dict[int, float], float]:
    """Return estimated row counts by hash for the ``MAX_HOT_KEYS`` most frequent keys, and the rows per slice."""
    if is_small(df):
        return {}, MAX_SLICE_ROWS
    size = input_bytes(df)
    fraction = (
        max(SAMPLE_BYTES / size, MIN_SAMPLE_FRACTION)
        if SAMPLE_BYTES < size < UNKNOWN_BYTES
        else 1.0
    )
    keys_df = df.select(*keys) if with_nulls else df.select(*keys).dropna()
    hashes = keys_df.sample(fraction, seed=0).select(xxhash64(*keys).alias("key"))
    top_keys = (
        hashes.rollup("key").count().orderBy(desc("count")).limit(MAX_HOT_KEYS + 1)
    )
    key_counts = {
        key: count / fraction
        for key, count in top_keys.collect()
        if count >= MIN_SAMPLED_ROWS
    }
    target_rows = key_counts.pop(None, 0) / (4 * get_task_count(df.sparkSession))
    return key_counts, max(
        min(target_rows, MAX_SLICE_ROWS),
        _get_int_setting(df, MIN_SLICE_SETTING, MIN_SLICE_ROWS),
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], with_nulls: bool = False
) -> HotKeys:
    """Find the keys with more rows than fit in one slice.

    Large inputs are sampled. The estimates only affect how work is partitioned,
    never the query result.
    """
    key_counts, rows_per_slice = _estimate_key_counts(df, keys, with_nulls)
    return {
        key: math.ceil(count / rows_per_slice)
        for key, count in key_counts.items()
        if count > rows_per_slice
    }


def is_hot_key(keys: Sequence[str], hot: HotKeys) -> Column:
    """Return a boolean column that is true for rows with a hot key."""
    return xxhash64(*keys).isin(list(hot))


def _slice_count(keys: Sequence[str], hot: HotKeys) -> Column:
    counts = map_from_arrays(
        array_literal(list(hot), "bigint"), array_literal(list(hot.values()), "int")
    )
    return when(is_hot_key(keys, hot), counts[xxhash64(*keys)]).otherwise(1)


def salted_join(
    sides: Sequence[tuple[DataFrame, HotKeys]], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames on ``keys``, salting the hot keys given for each.

    One side's rows for a hot key are split into slices, and the other sides' rows for that key are
    replicated to every slice. All joins share the same partitioning. An outer, semi or anti join may
    only have hot keys in its first DataFrame.
    """
    salt_cols = {f"_salt_{index}": hot for index, (_, hot) in enumerate(sides) if hot}
    if how != "inner" and set(salt_cols) - {"_salt_0"}:
        raise ValueError(f"a {how} join can only be salted on its first frame")

    def add_salt_columns(df: DataFrame, own_salt_col: str) -> DataFrame:
        # The partition ID distinguishes duplicate rows across partitions. Unlike a random number, it
        # does not depend on row order, so a retried task assigns each row the same salt as before.
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        for name, hot in salt_cols.items():
            num_slices = _slice_count(keys, hot)
            if name == own_salt_col:
                salt = when(
                    num_slices > 1, pmod(row_hash, num_slices).cast("int")
                ).otherwise(0)
            else:
                salt = explode(sequence(lit(0), num_slices - 1))
            df = df.withColumn(name, salt)
        return df

    salted = [
        add_salt_columns(df, f"_salt_{index}") for index, (df, _) in enumerate(sides)
    ]
    return reduce(
        lambda left, right: left.join(right, [*keys, *salt_cols], how), salted
    ).drop(*salt_cols)


def join_many(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join large DataFrames that may all contain duplicate keys, without broadcasting any.

    Duplicate keys cause fan-out, so a key with few input rows is also hot if it produces many output rows.
    The required splits are shared among the inputs, with the most going to the one with the most rows.
    """
    estimates = [_estimate_key_counts(df, keys) for df in dfs]

    def compute_num_slices(key: int, count: float, rows_per_slice: float) -> int:
        output_rows = math.prod(key_counts.get(key, 1) for key_counts, _ in estimates)
        return math.ceil(
            max(
                count / rows_per_slice,
                (output_rows / MAX_JOINED_ROWS) ** math.log(count, output_rows),
            )
        )

    sides = []
    for df, (key_counts, rows_per_slice) in zip(dfs, estimates):
        slice_counts = {
            key: compute_num_slices(key, count, rows_per_slice)
            for key, count in key_counts.items()
        }
        sides.append(
            (
                df.hint("merge"),
                {key: count for key, count in slice_counts.items() if count > 1},
            )
        )
    return salted_join(sides, keys)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key, salting hot keys unless Spark can broadcast it."""
    can_broadcast = is_broadcast_enabled(lookup) and is_small(lookup)
    hot = (
        {}
        if can_broadcast
        else find_hot_keys(facts, keys, with_nulls=how in ("left", "left_anti"))
    )
    return salted_join([(facts, hot), (lookup, {})], keys, how)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half idle; larger scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
