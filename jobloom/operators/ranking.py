"""Top-k selection and row numbering without sorting a large group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from jobloom.functions.literals import array_literal
from jobloom.workspace import materialize

Order = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id stores the row's position within its partition.
_POSITION_BITS = 33


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's row that sorts last by ``order``, then by its other columns, nulls first.

    This is an aggregate, so every task reduces a hot key to one row before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    last_rows = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_last"))
    return last_rows.select(*keys, "_last.*")


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based rank in ``place``. Only those rows are moved to a single partition."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows per group with a 1-based rank in ``place``.

    Spark applies the limit on both sides of the shuffle, so each task sends at most ``k`` rows of
    a hot group (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def collect_top_k(
    df: DataFrame, key: str, value_col: str, score_col: str, k: int, output_col: str
) -> DataFrame:
    """Collect the ``k`` highest-scoring values per key into an array, breaking ties by smallest value."""
    top_rows = top_k_per_group(df, [key], [desc(score_col), value_col], k)
    return top_rows.groupBy(key).agg(
        sort_array(collect_list(struct("place", value_col)))[value_col].alias(
            output_col
        )
    )


def argmax(value_col: str, score_col: str) -> Column:
    """Return an aggregate expression for the highest-scoring value, breaking ties by smallest value."""
    return F.min(struct(-col(score_col), value_col))[value_col]


def number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Add a global 1-based row number as ``place``, following a total order.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            spark_partition_id().alias("_range"),
            (monotonically_increasing_id() % (1 << _POSITION_BITS)).alias("_position"),
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    row_number = array_literal(list(offsets), "bigint")[col("_range")] + col(
        "_position"
    )
    return partitioned.select(*df.columns, row_number.alias("place"))
