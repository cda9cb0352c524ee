"""Window functions over groups that are too large for one task.

``assign_slices`` range-partitions the rows into evenly sized slices. The other functions apply a
window within each slice and carry values across slice boundaries. A boundary splits at most one
group, so there are fewer carry-over rows than shuffle partitions. On an unsliced DataFrame they
fall back to plain window functions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from jobloom.operators.skew import join_lookup
from jobloom.workspace import materialize

SLICE_COLUMN = "_slice"


def assign_slices(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Range-partition ``df`` and add each row's partition ID as its slice. Keys must not be null."""
    return materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    is_sliced = SLICE_COLUMN in df.columns
    partition_cols = [SLICE_COLUMN, *keys] if is_sliced else list(keys)
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = df.withColumn(output_col, F.sum(amount).over(running_window))
    if not is_sliced:
        return totals
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*partition_cols)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *partition_cols,
            F.sum("_amount").over(prior_slices_window).alias("_carried")
        )
        .dropna(subset="_carried")
    )
    return (
        totals.join(broadcast(offsets), partition_cols, "left")
        .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
        .drop("_carried")
    )


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the lag of the non-null ``value_col`` within each group, or its lead if ``following`` is true."""
    shift_fn, boundary_agg = (lead, min_by) if following else (lag, max_by)
    is_sliced = SLICE_COLUMN in df.columns
    partition_cols = [SLICE_COLUMN, *keys] if is_sliced else list(keys)
    shifted = df.withColumn(
        output_col,
        shift_fn(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ),
    )
    if not is_sliced:
        return shifted
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    boundary_values = (
        df.groupBy(*partition_cols)
        .agg(boundary_agg(value_col, order_col).alias("_edge"))
        .select(*partition_cols, shift_fn("_edge").over(slice_window).alias("_carried"))
        .dropna(subset="_carried")
    )
    return (
        shifted.join(broadcast(boundary_values), partition_cols, "left")
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop("_carried")
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's ``row_count`` and the exact values at the given positions in ascending order.

    ``positions`` maps each output column to a function from the group size to a 1-based position.
    ``counts`` maps additional count columns to conditions on the value. Null values are ignored, and
    null keys form their own groups.
    """
    frequency = col("_rows")
    count_conditions = {"row_count": lit(True), **(counts or {})}
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    value_counts = value_counts.select(
        struct(*keys).alias("_group"), value_col, frequency
    )
    value_counts = assign_slices(value_counts, ["_group"], value_col).dropna(
        subset=value_col
    )
    group_counts = value_counts.groupBy("_group").agg(
        *[
            F.sum(when(condition, frequency).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    ranked = running_total(
        join_lookup(value_counts, group_counts, ["_group"]),
        ["_group"],
        value_col,
        frequency,
        "_last",
    )
    agg_exprs = [
        F.min(
            when(col("_last") >= position_fn(col("row_count")), col(value_col))
        ).alias(name)
        for name, position_fn in positions.items()
    ]
    return (
        ranked.groupBy("_group", *count_conditions)
        .agg(*agg_exprs)
        .select("_group.*", *count_conditions, *positions)
    )
