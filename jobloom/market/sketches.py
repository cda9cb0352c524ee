"""Approximate counts from bounded-size sketches, for when an exact count needs too costly a shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from jobloom.functions.skills import split_skills
from jobloom.functions.times import parse_date, week_start
from jobloom.operators.skew import repartition_small_scan

# 2^14 registers give a standard error of 0.8% in 16 KB or less.
REGISTER_BITS = 14

# Per-task sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256

_SKETCH_COLUMNS = {"link": "job_link", "company": "company"}


def build_hll_sketches(postings: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of links and companies per position and week."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), REGISTER_BITS)

    return (
        postings.dropna(subset="search_position")
        .groupBy(
            "search_position", week_start(parse_date("first_seen")).alias("week_start")
        )
        .agg(
            count("*").alias("row_count"),
            *[
                build_sketch(column).alias(f"{name}_sketch")
                for name, column in _SKETCH_COLUMNS.items()
            ],
        )
        .dropna(subset="week_start")
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into distinct count estimates per position and week, per position and overall."""
    return sketches.rollup("search_position", "week_start").agg(
        F.sum("row_count").alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                f"{name}_estimate"
            )
            for name in _SKETCH_COLUMNS
        ],
    )


def find_frequent_raw_skills(
    skills: DataFrame, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Find the raw skill tokens that make up at least ``min_share`` of all tokens in the skill lists.

    There are no false negatives, no token rarer than ``min_share - max_error`` is reported, and each count
    is off by less than ``max_error`` times ``piece_total``. Memory use depends only on ``max_error``.
    """
    # A frequent-items sketch with n counters has an error of at most 3.5 / n of the stream length.
    num_counters = math.ceil(8 / max_error)
    threshold = min_share - max_error / 2
    tokens = repartition_small_scan(skills.select("job_skills")).select(
        explode(split_skills("job_skills")).alias("piece"),
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketch = call_function(
        "approx_top_k_accumulate", "piece", lit(num_counters)
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(num_counters))
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(1 / (min_share - max_error)))
    )
    return (
        tokens.groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("pieces"))
        # Group by a constant so that empty input, for which no sketch can be built, returns no rows.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("pieces").alias("piece_total"))
        .select(inline(top_items), "piece_total")
        .filter(col("count") >= threshold * col("piece_total"))
        .toDF("skill", "count_estimate", "piece_total")
    )
