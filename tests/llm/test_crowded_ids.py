"""Tests on skewed corpora where a single document ID or duplicate row accounts for a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from jobloom.llm.copies import DistinctTexts
from jobloom.llm.jaccard_join import near_duplicate_groups
from jobloom.llm.phrase_dedup import remove_recurring_phrases
from jobloom.llm.suffix_dedup import remove_seen_bytes
from tests.llm import brute_force
from tests.llm.corpus import replace_words, create_documents_df, generate_prose, records

ROWS = [
    *(
        (7, f"{generate_prose(seed, 30)} {generate_prose(1, 45)}")
        for seed in range(100, 140)
    ),
    *[(8, generate_prose(2, 90))] * 40,
    *[(None, generate_prose(3, 50))] * 20,
    *((seed, replace_words(generate_prose(2, 90), seed, 1)) for seed in range(10)),
    *((seed, generate_prose(seed, 60)) for seed in range(200, 210)),
    (7, None),
]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("crowded") / "documents")
    create_documents_df(spark, ROWS).write.parquet(path)
    return spark.read.parquet(path)


def test_skewed_ids_do_not_skew_owner_key(crowded):
    owner_counts_df = DistinctTexts(crowded).rows.groupBy("owner").count()
    assert owner_counts_df.agg(F.max("count")).first()[0] == 2
    assert owner_counts_df.count() == len({text for _, text in ROWS})


def test_near_duplicate_groups_match_brute_force(crowded):
    actual = Counter(
        (row["doc_id"], *row["group"].values())
        for row in records(near_duplicate_groups(crowded))
    )
    assert actual == Counter(brute_force.jaccard_groups(ROWS, 5, 80))


def test_byte_dedup_matches_brute_force(crowded):
    actual = records(
        remove_seen_bytes(crowded).select("doc_id", size("dedup.spans"), "dedup.kept")
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        brute_force.deduplicate_bytes(ROWS, 50)
    )


def test_phrase_dedup_matches_brute_force(crowded):
    actual = records(
        remove_recurring_phrases(crowded).select(
            "doc_id", "dedup.n_words", "dedup.n_removed"
        )
    )
    expected = Counter(row[:3] for row in brute_force.deduplicate_words(ROWS, 35))
    assert Counter(tuple(row.values()) for row in actual) == expected
