"""Test the jobs on the smallest sample dataset against SQL or brute-force reference implementations."""

import hashlib
import zlib
from statistics import mean

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from jobloom.job_sql import duckdb_sql
from jobloom.llm import jobs
from jobloom.llm.edit_matching import normalise
from jobloom.llm.inputs import TOKENIZER, vocabulary_file
from tests.llm import brute_force
from tests.llm.corpus import records
from tests.support import assert_same_rows, read_rows, sample_dir


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "") for row in read_rows(sample, "documents")
        )
    )


@pytest.fixture(scope="module")
def quality(sample) -> dict[int, int]:
    return {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_files(spark, sample, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file(TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(jobs.token_files(spark, sample), expected)


@pytest.mark.parametrize("job", [jobs.jaccard_groups, jobs.substring_dedup])
def test_job_matches_duckdb_sql(spark, sample, job):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        assert_same_rows(job(spark, sample), pa.table(connection.sql(duckdb_sql(job))))


def test_suffix_dedup(spark, sample, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            num_spans,
            sha256(kept_bytes),
        )
        for doc_id, num_spans, kept_bytes in brute_force.deduplicate_bytes(
            list(texts.items()), 50
        )
    ]
    assert_same_rows(jobs.suffix_dedup(spark, sample), expected)


def test_quality_rules(spark, sample, texts, quality):
    results = records(jobs.quality_rules(spark, sample))
    assert {row["doc_id"]: row["n_repeat_words"] for row in results} == {
        doc_id: brute_force.statistics(text)["n_repeat_words"]
        for doc_id, text in texts.items()
    }
    eval_rows = [
        row for row in results if row["doc_id"] in quality and not row["base_failed"]
    ]
    assert mean(row["kept"] == quality[row["doc_id"]] for row in eval_rows) >= 0.95


def test_quality_scores(spark, sample, texts, quality):
    results = records(jobs.quality_scores(spark, sample))
    assert {row["doc_id"]: row["held_out"] for row in results} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts
    }
    holdout_rows = [
        row for row in results if row["held_out"] and row["doc_id"] in quality
    ]
    assert (
        mean(row["predicted"] == quality[row["doc_id"]] for row in holdout_rows) >= 0.9
    )


def test_licence_scan(spark, sample, texts):
    licensed_ids = {
        row["doc_id"]
        for row in records(jobs.licence_scan(spark, sample))
        if row["licence"]
    }
    assert licensed_ids == {
        doc_id
        for doc_id, text in texts.items()
        if "icense" in text or "rights reserved" in text
    }


def test_sentence_pieces(spark, sample, texts):
    encoded_df = jobs.sentence_pieces(spark, sample)
    assert_same_rows(
        encoded_df.select("doc_id", "round_trips"), [(doc_id, True) for doc_id in texts]
    )


def test_benchmark_leaks(spark, sample, texts):
    items = sorted(
        (row["item_id"], normalise(row["text"]))
        for row in read_rows(sample, "benchmark")
    )
    leaks = [
        (doc_id, tuple(key for key, item in items if item in normalise(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        jobs.benchmark_leaks(spark, sample).select("doc_id", "item_ids"), leaks
    )


def test_jump_shards(spark, sample, texts):
    expected = []
    for doc_id, text in texts.items():
        seed = xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
        shard, new_shard = (
            brute_force.jump_hash(seed, num_shards) for num_shards in (40, 41)
        )
        expected.append(
            (
                doc_id,
                len(text.encode()) + 16,
                zlib.crc32(text.encode()),
                "key",
                shard,
                new_shard,
            )
        )
    assert_same_rows(jobs.jump_shards(spark, sample).drop("slot"), expected)
