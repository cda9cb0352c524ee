"""Test incremental deduplication with a persisted suffix index against a single pass over the full corpus."""

from collections import Counter

import pytest

from jobloom.llm import passages, suffix_index
from jobloom.llm.suffix_index import SuffixIndex
from jobloom.sources import storage
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    preserves_extra_columns,
    generate_prose,
    records,
)


def test_incremental_dedup_matches_full_corpus_dedup(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(passages, "CROWDED_PASSAGES", 4)
    monkeypatch.setattr(suffix_index, "SHARD_SUFFIXES", 2_000)
    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    )
    index_dir = str(tmp_path / "index")
    indexed_rows = rows_with_id[:62]
    for batch in (indexed_rows[:20], indexed_rows[20:61], indexed_rows[61:]):
        SuffixIndex(spark, index_dir).add(create_documents_df(spark, batch))
    index = SuffixIndex(spark, index_dir)
    merged_level, latest_level = index.levels()
    assert (
        merged_level.shards > 1
        and merged_level.size.bit_length() > latest_level.size.bit_length()
    )
    assert spark.read.parquet(f"{index_dir}/{merged_level.name}/crowded").count()

    results = records(
        index.remove_seen_bytes(
            create_documents_df(spark, [row for row in rows if row not in indexed_rows])
        )
    )
    actual = Counter(
        (row["doc_id"], len(row["dedup"]["spans"]), row["dedup"]["kept"])
        for row in results
    )
    assert actual == Counter(
        brute_force.deduplicate_bytes(rows, 50)[len(indexed_rows) :]
    )
    assert preserves_extra_columns(results)


def test_empty_and_failed_batches_leave_index_unchanged(
    spark, no_documents, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    index = SuffixIndex(spark, str(tmp_path / "index"))
    index.add(create_documents_df(spark, [(1, generate_prose(1, 30))]))
    levels = index.levels()
    index.add(create_documents_df(spark, [(2, None), (None, "short")]))
    monkeypatch.setattr(storage, "write_state", raise_storage_error)
    with pytest.raises(OSError, match="storage is down"):
        index.add(create_documents_df(spark, [(3, generate_prose(2, 90))]))
    assert index.levels() == levels
    assert not records(index.remove_seen_bytes(no_documents))
    with pytest.raises(ValueError, match="50 bytes"):
        SuffixIndex(spark, index.folder, length=40)
