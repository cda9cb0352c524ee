"""Test jump consistent hashing against the published algorithm and check the resulting sharding properties."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, explode, xxhash64

from jobloom.llm.sharding import (
    assign_shards,
    jump_hash,
    moved_rows,
    shard_for_key,
    write_shards,
)
from tests.llm import brute_force
from tests.llm.corpus import preserves_extra_columns, records
from tests.support import physical_plan, collect_rows


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000])
def test_jump_hash_matches_reference_implementation(spark, shards):
    seeds_df = spark.range(500).select(
        explode(array(xxhash64("id"), "id", -col("id"))).alias("seed")
    )
    for seed, shard in collect_rows(
        seeds_df.withColumn("shard", jump_hash(col("seed"), shards))
    ):
        assert shard == brute_force.jump_hash(seed, shards)


def test_shards_are_balanced_and_resharding_moves_minimal_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    pairs = collect_rows(
        df.select(shard_for_key("doc_id", 8), shard_for_key("doc_id", 10))
    )
    assert all(
        count == pytest.approx(2_500, rel=0.1)
        for count in Counter(old for old, _ in pairs).values()
    )
    assert all(new in (old, 8, 9) for old, new in pairs)
    assert (
        moved_rows(df, 8, 10).count()
        == sum(old != new for old, new in pairs)
        == pytest.approx(4_000, rel=0.1)
    )


def test_slots_are_contiguous_and_ordered_by_key(
    documents, no_documents, rows, large_scale
):
    sharded_df = assign_shards(documents, 5)
    keys_by_shard = defaultdict(list)
    results = sorted(records(sharded_df), key=lambda row: row["slot"])
    for row in results:
        assert row["slot"] == len(keys_by_shard[row["shard"]])
        keys_by_shard[row["shard"]].append((row["doc_id"] is not None, row["doc_id"]))
    assert all(keys == sorted(keys) for keys in keys_by_shard.values())
    assert len(results) == len(rows) and preserves_extra_columns(results)
    assert "Python" not in physical_plan(sharded_df)
    assert not records(assign_shards(no_documents, 5))


def test_output_is_partitioned_by_shard(spark, documents, rows, tmp_path):
    write_shards(documents, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.filter(col("shard") == shard_for_key("doc_id", 3)).count() == len(
        rows
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
