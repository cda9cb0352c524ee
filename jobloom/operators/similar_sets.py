"""Set similarity joins that avoid an all-pairs comparison."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from jobloom.operators.pairs import TILE_ITEMS, generate_basket_pairs
from jobloom.operators.skew import join_lookup, join_many, repartition_small_scan
from jobloom.session import get_task_count
from jobloom.workspace import materialize, materialize_with_aggregates

# Longer signatures yield fewer false positives. Use the longest for which similar sets collide at least this often.
MIN_COLLISION_PROBABILITY = 0.125

# Target number of signatures per task during candidate generation.
TASK_SIGNATURES = 1_000_000
# Sample one in this many sets to estimate signature counts. Estimates suffice because they only affect partitioning.
_SAMPLE_STEP = 32

# Expands each set into one row per signature, stored in the ``basket`` column.
SignatureFunction = Callable[[DataFrame], DataFrame]


def _sketch(members: str) -> Column:
    """Build a 64-bit XOR sketch in which each member flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    return aggregate(
        members,
        zero,
        lambda acc, member: acc.bitwiseXOR(
            call_function("shiftleft", one, F.hash(member))
        ),
    )


def _generate_candidate_pairs(
    sets_df: DataFrame, signature_fn: SignatureFunction
) -> DataFrame:
    """Return candidate pairs ``a`` < ``b``, with one row per shared signature.

    Each side is a struct that includes the set's ``number``, ``size`` and ``sketch``. To handle skew, sets with
    a hot signature are salted into slices, and each pair of slices is processed as a separate tile.
    """
    grouped_sample = signature_fn(
        sets_df.filter(pmod(F.hash("number"), lit(_SAMPLE_STEP)) == 0)
    ).groupBy("basket")
    counts_df, (total_signatures,) = materialize_with_aggregates(
        grouped_sample.agg((count("*") * _SAMPLE_STEP).alias("sets")), F.sum("sets")
    )
    hot_signatures_df = counts_df.select(
        "basket", ceil(col("sets") / TILE_ITEMS).alias("slices")
    ).filter(col("slices") > 1)
    num_slices = coalesce("slices", lit(1))
    own_slice = col("slice")
    other_slice = col("other")
    tile_keys = {
        "low": least(own_slice, other_slice),
        "high": greatest(own_slice, other_slice),
    }
    tiles_df = (
        signature_fn(repartition_small_scan(sets_df))
        .join(materialize(hot_signatures_df), "basket", "left")
        .withColumn("slice", pmod(xxhash64("number"), num_slices))
        .withColumn("other", explode(sequence(lit(0), num_slices - 1)))
        .withColumns(tile_keys)
        .repartition(
            max(
                get_task_count(sets_df.sparkSession),
                math.ceil((total_signatures or 0) / TASK_SIGNATURES),
            ),
            "basket",
            *tile_keys,
        )
        .groupBy("basket", *tile_keys)
        .agg(collect_list(struct("number", "size", "sketch", "slice")).alias("held"))
        .filter(size("held") > 1)
    )
    pairs_df = tiles_df.withColumn("a", explode("held")).withColumn(
        "b", explode("held")
    )
    return pairs_df.filter(
        "a.number < b.number AND (low = high OR a.slice != b.slice)"
    ).select("a", "b")


def _find_pairs_by_overlap(
    sets_df: DataFrame, signature_fn: SignatureFunction, overlap_condition: Column
) -> DataFrame:
    """Return pairs of sets ``a`` < ``b`` that share a signature and satisfy ``overlap_condition``.

    The condition can reference ``shared`` (intersection size) and ``either`` (union size).

    Frequent members produce a growing number of false positives. Sketches prune these in the task that generates
    them, so only pairs that could satisfy the condition are shuffled and compared exactly.
    """
    metadata_columns = {
        "number": monotonically_increasing_id(),
        "size": size("members"),
        "sketch": _sketch("members"),
    }
    sets_df = materialize(sets_df.select("id", "members").withColumns(metadata_columns))
    total_size = col("a.size") + col("b.size")
    hamming_distance = bit_count(col("a.sketch").bitwiseXOR(col("b.sketch")))
    bounds_df = _generate_candidate_pairs(sets_df, signature_fn).withColumns(
        {
            "shared": (total_size - hamming_distance) / 2,
            "either": (total_size + hamming_distance) / 2,
        }
    )
    pairs_df = materialize(
        bounds_df.filter(overlap_condition)
        .select("a.number", "b.number")
        .toDF("a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        lookup_df = sets_df.select("number", "id", "members").toDF(
            side, f"id_{side}", f"of_{side}"
        )
        pairs_df = join_lookup(pairs_df, lookup_df, [side])
    intersection_size = size(array_intersect("of_a", "of_b"))
    exact_overlap_df = pairs_df.select(
        least("id_a", "id_b"),
        greatest("id_a", "id_b"),
        intersection_size,
        size("of_a") + size("of_b") - intersection_size,
    )
    return exact_overlap_df.toDF("a", "b", "shared", "either").filter(overlap_condition)


def find_overlapping_sets(sets_df: DataFrame, min_overlap: int) -> DataFrame:
    """Return all ``id`` pairs ``a`` < ``b`` of materialized sets that share at least ``min_overlap`` ``members``.

    Uses prefix filtering: provided all sets order their members the same way, a qualifying pair must share a member
    before the last ``min_overlap - 1`` of each set. Sort the most frequent members last to limit candidate pairs.
    """
    prefix = F.slice("members", 1, greatest(size("members") - min_overlap + 1, lit(0)))
    overlap_condition = col("shared") >= min_overlap
    return _find_pairs_by_overlap(
        sets_df, lambda df: df.withColumn("basket", explode(prefix)), overlap_condition
    ).select("a", "b")


def _min_collision_probability(members: int, threshold: float, min_size: int) -> float:
    """Return the minimum probability that two similar sets share a bottom-k signature, where k is ``members``."""
    return min(
        math.comb(math.ceil(threshold * union_size - 1e-9), members)
        / math.comb(union_size, members)
        for union_size in range(min_size, 4 * min_size + 20)
    )


def _make_minhash_function(
    threshold: float, min_size: int, false_negative_rate: float
) -> SignatureFunction:
    """Build a bottom-k MinHash signature function with enough bands to meet ``false_negative_rate``."""
    valid_lengths = [
        n
        for n in range(1, min_size + 1)
        if _min_collision_probability(n, threshold, min_size)
        >= MIN_COLLISION_PROBABILITY
    ]
    signature_length = max(valid_lengths, default=1)
    band_miss_probability = 1 - _min_collision_probability(
        signature_length, threshold, min_size
    )
    num_bands = (
        math.ceil(math.log(false_negative_rate, band_miss_probability))
        if band_miss_probability
        else 1
    )
    sorted_hashes = sort_array(
        transform("members", lambda member: xxhash64("band", member))
    )
    band = explode(sequence(lit(1), lit(num_bands)))
    signature = xxhash64(F.slice(sorted_hashes, 1, signature_length))
    return lambda df: df.withColumn("band", band).withColumn("basket", signature)


def find_similar_sets(
    sets_df: DataFrame,
    threshold: float,
    min_size: int,
    false_negative_rate: float = 0.01,
) -> DataFrame:
    """Return ``id`` pairs ``a`` < ``b`` of sets whose Jaccard ``similarity`` is at least ``threshold``.

    Each set's ``members`` must be distinct. Sets smaller than ``min_size`` are excluded. Identical sets are
    deduplicated first and their pairs are always reported. Other candidates are generated with bottom-k
    MinHash over several bands and verified exactly, so false negatives are possible but false positives are not.
    """
    sorted_hashes = sort_array(transform("members", lambda member: xxhash64(member)))
    hashed_sets_df = materialize(
        sets_df.filter(size("members") >= min_size)
        .withColumn("members", sorted_hashes)
        .withColumn("digest", unhex(md5(col("members").cast("string"))))
    )
    distinct_sets_df = hashed_sets_df.select(
        col("digest").alias("id"), "members"
    ).distinct()
    similarity = col("shared") / col("either")
    similar_pairs_df = _find_pairs_by_overlap(
        distinct_sets_df,
        _make_minhash_function(threshold, min_size, false_negative_rate),
        similarity >= threshold,
    )
    similar_pairs_df = materialize(
        similar_pairs_df.select("a", "b", similarity.alias("similarity"))
    )
    for side in ("a", "b"):
        similar_pairs_df = join_many(
            [
                similar_pairs_df,
                hashed_sets_df.select("digest", "id").toDF(side, f"id_{side}"),
            ],
            [side],
        )
    identical_pairs_df = generate_basket_pairs(
        hashed_sets_df.select("digest", "id").toDF("basket", "item")
    )
    return identical_pairs_df.withColumn("similarity", lit(1.0)).union(
        similar_pairs_df.select(
            least("id_a", "id_b"), greatest("id_a", "id_b"), "similarity"
        )
    )
