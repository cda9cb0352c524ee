"""Semi-join pruning: drop rows with no matching join key before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, xxhash64

from jobloom.operators.skew import is_small
from jobloom.workspace import materialize_with_aggregates

# Maximum number of key hashes (eight bytes each) that is safe to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def prune_join_inputs(
    keys_df: DataFrame,
    join_inputs: Sequence[DataFrame],
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> list[DataFrame]:
    """Prefilter ``join_inputs`` at scan time with a broadcast semi-join if ``keys_df`` has few distinct keys.

    Keys are compared by hash, so a few unmatched rows may remain, but no matching row is dropped.
    Above ``max_keys``, the inputs are returned unfiltered and the join shuffles them in full.
    """
    if all(map(is_small, join_inputs)):
        return list(join_inputs)
    key_hash = xxhash64(*keys)
    hashes, (num_keys,) = materialize_with_aggregates(
        keys_df.select(key_hash.alias("_hash")).distinct(), count("*")
    )
    if num_keys > max_keys:
        return list(join_inputs)
    return [
        df.join(broadcast(hashes), key_hash == col("_hash"), "left_semi")
        for df in join_inputs
    ]


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows matching ``keys_df``, pruning even small inputs ahead of expensive processing."""
    if not is_small(df):
        return prune_join_inputs(keys_df, [df], keys)[0]
    key_hash = xxhash64(*keys)
    return df.join(
        keys_df.select(key_hash.alias("_hash")).distinct(),
        key_hash == col("_hash"),
        "left_semi",
    )
