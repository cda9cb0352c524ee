"""Union DataFrames whose schemas may differ."""

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation by key can replace a full outer join. Unlike the join, it partially
    aggregates hot keys before the shuffle and treats null keys like any other key.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
