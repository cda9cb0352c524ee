"""Benchmark decontamination: find documents that contain exact or approximate matches of test items.

Items are broadcast so that documents can be searched without a shuffle. A benchmark that is
too large for a single broadcast is searched one block at a time.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from jobloom.llm.columns import (
    as_unicode,
    make_arrow_udf,
    unused_column_name,
    materialize_compressed,
    materialize_compressed_with,
)
from jobloom.llm.copies import DistinctTexts, text_digest
from jobloom.llm.edit_matching import ItemMatcher, normalise

# Approximate number of characters per block of items. At this size, each task's automaton uses about 100 MB.
BLOCK_CHARACTERS = 1_000_000


def _match_block_items(
    spark: SparkSession, block: list[tuple], error_percent: int, result: ArrayType
) -> Column:
    """Return an array column of the items in ``block`` that occur in ``text``."""
    if not block:
        return array().cast(result)
    # Workers reuse broadcast values across tasks, so the dict caches each worker's matcher.
    broadcast_block = spark.sparkContext.broadcast((block, {}))
    arrow_type = to_arrow_type(result)

    def search_batch(texts: pa.Array) -> pa.Array:
        items, cache = broadcast_block.value
        if not cache:
            cache["matcher"] = ItemMatcher([text for _, text in items], error_percent)
        matches = cache["matcher"].search(
            list(map(normalise, texts.to_numpy(zero_copy_only=False)))
        )
        return pa.array(
            [
                [(items[item_idx][0], distance) for item_idx, distance in row]
                for row in matches
            ],
            arrow_type,
        )

    return make_arrow_udf(search_batch, result)(as_unicode("text"))


def _collect_blocks(items: DataFrame, n_blocks: int) -> Iterator[list[tuple]]:
    for block_idx in range(n_blocks):
        rows = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).collect()
        yield [
            (item_id, normalised_text)
            for item_id, text in rows
            if (normalised_text := normalise(text))
        ]


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    output: str = "leaks",
) -> DataFrame:
    """Find every benchmark item (``item_id``, ``text``) that occurs in a document within an edit distance threshold.

    Adds or replaces the array column ``output``, which lists each matching ``item_id`` in ascending order with its
    minimum ``distance``. The threshold is ``error_percent`` of the item's length in characters, rounded down. Matching
    ignores case and collapses whitespace. Callers should exclude items short enough to match clean text by chance.

    Returns one row per input row, regardless of id, and preserves other columns. Null or empty texts have no matches,
    and long texts are not truncated. Null and blank items are ignored, duplicate items count once, and ids may be null.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    spark = documents.sparkSession
    result_type = ArrayType(
        StructType()
        .add("item_id", benchmark.schema["item_id"].dataType)
        .add("distance", "integer")
    )
    distinct_items = (
        benchmark.select("item_id", as_unicode("text").alias("text"))
        .where(col("text") != "")
        .distinct()
    )
    items, (n_characters,) = materialize_compressed_with(
        distinct_items, F.sum(length("text"))
    )
    n_blocks = math.ceil((n_characters or 1) / BLOCK_CHARACTERS)
    match_exprs = (
        _match_block_items(spark, block, error_percent, result_type)
        for block in _collect_blocks(items, n_blocks)
    )
    if n_blocks == 1:
        with_matches = documents.withColumn(output, next(match_exprs))
    else:
        hits_by_block = (
            documents.select(text_digest(), explode(match_expr).alias("hit"))
            for match_expr in match_exprs
        )
        distinct_hits = [
            materialize_compressed(block_hits.distinct())
            for block_hits in hits_by_block
        ]
        hits_by_digest = (
            reduce(DataFrame.union, distinct_hits)
            .groupBy("digest")
            .agg(collect_list("hit").alias("hits"))
        )
        joined = DistinctTexts(documents).attach(hits_by_digest, output)
        with_matches = joined.withColumn(output, coalesce(col(output)["hits"], array()))
    return with_matches.withColumn(output, sort_array(output))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_percent: int = 10
) -> DataFrame:
    """Drop documents in which ``find_benchmark_items`` finds a match, preserving the input schema."""
    leaks_col = unused_column_name(documents, "leaks")
    return (
        find_benchmark_items(documents, benchmark, error_percent, leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )
