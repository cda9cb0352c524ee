"""Exact edit distance matching without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    floor,
    inline,
    left,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
)

from jobloom.operators.skew import join_many


def _segment(
    text_col: str, length: Column, index: Column, shift: Column | int, num_segments: int
) -> Column:
    """Extract segment ``index`` of ``num_segments``, with bounds computed for ``length`` and offset by ``shift``."""
    start = floor(length * index / num_segments).cast("int")
    end = floor(length * (index + 1) / num_segments).cast("int")
    return when(start + shift >= 0, substr(text_col, start + shift + 1, end - start))


def edit_distance_join(
    probes: DataFrame,
    probe_col: str,
    texts: DataFrame,
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs with an edit ``distance`` of at most ``max_distance`` between the two columns.

    Each probe is split into ``max_distance + 1`` segments, so any matching text contains at least one
    segment unchanged and near its original position (Li et al., "Pass-Join", VLDB 2011).
    """
    num_segments = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        struct(
            lit(index).alias("_number"),
            lit(length_diff).alias("_gain"),
            lit(shift).alias("_shift"),
        )
        for index in range(num_segments)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= index and abs(length_diff - shift) <= max_distance - index
    ]
    length, index = col("_length"), col("_number")
    probe_segments = probes.withColumns(
        {
            "_length": F.length(probe_col),
            "_number": explode(lit(list(range(num_segments)))),
        }
    ).withColumn("_segment", _segment(probe_col, length, index, 0, num_segments))
    text_segments = (
        texts.select("*", inline(array(alignments)))
        .withColumn("_length", F.length(text_col) - col("_gain"))
        .withColumn(
            "_segment", _segment(text_col, length, index, col("_shift"), num_segments)
        )
        .drop("_gain", "_shift")
    )
    return (
        join_many([text_segments, probe_segments], ["_length", "_number", "_segment"])
        .select(
            *probes.columns,
            *texts.columns,
            levenshtein(probe_col, text_col, max_distance).alias("distance")
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def build_single_edit_edges(texts: DataFrame, text_col: str) -> DataFrame:
    """Build edges ``a``-``b`` with the same connected components as the single-edit graph of the distinct texts.

    Texts that are equal after deleting the same position are one substitution apart. Connecting each to
    the minimum text in its group keeps the edge count linear, and the alphabet size bounds each group.
    A text that equals a deletion variant of another text is one insertion away from it.
    """
    originals = texts.select(col(text_col).alias("a"))
    position = col("position")
    deletion_variant = concat(left("a", position - 1), substr("a", position + 1))
    deletions = (
        originals.filter(col("a") != "")
        .withColumn("position", explode(sequence(lit(1), F.length("a"))))
        .withColumn("b", deletion_variant)
    )
    insertion_edges = deletions.join(originals.toDF("b"), "b", "left_semi").select(
        "a", "b"
    )
    representatives = (
        deletions.groupBy("b", "position")
        .agg(F.min("a").alias("first"), count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    substitution_edges = deletions.join(representatives, ["b", "position"]).select(
        "a", col("first").alias("b")
    )
    return insertion_edges.unionByName(substitution_edges).filter(col("a") != col("b"))
