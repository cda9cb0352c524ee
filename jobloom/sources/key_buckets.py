"""Sort rows by key hash bucket so that selective key lookups can skip most Parquet pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from jobloom.operators.skew import is_small

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 4_096


def _hash_to_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_BUCKETS))


def sort_by_bucket(
    df: DataFrame, keys: Sequence[str], gather: bool = False
) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and sort each partition by it.

    With ``gather``, rebalance by bucket first so that each bucket is written to few files.
    """
    bucketed = df.withColumn(BUCKET_COLUMN, _hash_to_bucket(keys))
    return (
        bucketed.hint("rebalance", BUCKET_COLUMN) if gather else bucketed
    ).sortWithinPartitions(BUCKET_COLUMN)


def prune_buckets(
    df: DataFrame, lookup_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a large scan to the buckets of ``lookup_keys``. Rows with a null bucket are always retained."""
    if not is_small(df):
        buckets = [
            str(bucket)
            for (bucket,) in lookup_keys.select(_hash_to_bucket(keys))
            .distinct()
            .collect()
        ]
        df = df.filter(
            f"{BUCKET_COLUMN} IN ({', '.join(buckets) or 'NULL'}) OR {BUCKET_COLUMN} IS NULL"
        )
    return df.drop(BUCKET_COLUMN)
