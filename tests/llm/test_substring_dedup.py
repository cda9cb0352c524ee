"""Test byte- and word-level substring deduplication against a brute-force index of all windows."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm import suffix_dedup
from jobloom.llm.copies import DistinctTexts
from jobloom.llm.passages import ByteWindows, find_candidate_passages
from jobloom.llm.phrase_dedup import (
    recurring_phrases,
    remove_recurring_phrases,
    strip_recurring_phrases,
)
from jobloom.llm.suffix_dedup import IncrementalSuffixArrays, remove_seen_bytes
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    preserves_extra_columns,
    generate_prose,
    records,
)
from tests.support import assert_same_rows


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=30, max_size=200),
    st.integers(1, 13),
)
def test_levels_merge_in_powers_of_two_and_return_leftmost_match(data, num_batches):
    text, depth = bytes(data), 9
    index = IncrementalSuffixArrays(np.frombuffer(text, np.uint8), depth)
    for num_added, batch in enumerate(
        np.array_split(np.arange(len(text) - depth + 1), num_batches), start=1
    ):
        suffixes, leftmost = index.add(batch)
        prefixes = [text[suffix : suffix + depth] for suffix in suffixes]
        assert prefixes == sorted(prefixes)
        assert leftmost.tolist() == list(map(text.index, prefixes))
        assert [level.batches for level in index.levels] == [
            size for size in (8, 4, 2, 1) if num_added & size
        ]


def test_byte_dedup_matches_brute_force(documents, rows, tiny_shards):
    results = records(remove_seen_bytes(documents))
    actual = Counter(
        (row["doc_id"], len(row["dedup"]["spans"]), row["dedup"]["kept"])
        for row in results
    )
    assert actual == Counter(brute_force.deduplicate_bytes(rows, 50))
    assert preserves_extra_columns(results)


def run_byte_dedup(spark, rows) -> Counter:
    results = records(remove_seen_bytes(create_documents_df(spark, rows)))
    return Counter(
        (row["doc_id"], len(row["dedup"]["spans"]), row["dedup"]["kept"])
        for row in results
    )


@pytest.mark.parametrize(
    "shard_suffixes", [2, 100, 100_000], ids=["all split", "some split", "none split"]
)
def test_byte_dedup_handles_edge_cases_regardless_of_shard_splitting(
    spark, monkeypatch, shard_suffixes
):
    monkeypatch.setattr(suffix_dedup, "SHARD_SUFFIXES", shard_suffixes)
    common, same_id_text, null_id_text = (generate_prose(seed, 25) for seed in range(3))
    rows = [
        (3, common),
        (3, common),
        (1, f"a {common} b {common}"),
        (None, f"c {common}"),
        (2, common[20:90]),
    ]
    rows += [
        (4, f"d {same_id_text}"),
        (4, f"{same_id_text} e"),
        (None, f"f {null_id_text}"),
        (None, f"{null_id_text} g"),
    ]
    rows += [(5, None), (None, None), (6, ""), (7, "short"), (8, "short")]
    assert run_byte_dedup(spark, rows) == Counter(
        brute_force.deduplicate_bytes(rows, 50)
    )


def test_texts_sharing_anchors_but_no_window_are_unchanged(spark):
    shared = [
        generate_prose(seed, 20).encode("ascii", "ignore").decode()[:49]
        for seed in range(5)
    ]
    rows = [(doc_id, (str(doc_id) * 30).join(shared)) for doc_id in (1, 2)]
    assert run_byte_dedup(spark, rows) == Counter(
        (doc_id, 0, text.encode()) for doc_id, text in rows
    )


def test_shard_skewed_by_frequent_passage_is_split(spark):
    rows = [
        (seed, f"{seed} {generate_prose(seed // 2, 60)} {generate_prose(1_000, 15)}")
        for seed in range(200)
    ]
    texts = DistinctTexts(create_documents_df(spark, rows))
    candidates_df = find_candidate_passages(
        texts, ByteWindows(50), 500, within_texts=False, max_windows=1_000
    )
    assert (
        max(
            load
            for _, load in candidates_df.groupBy("shard").sum("n_windows").collect()
        )
        > 4_000
    )
    assert (
        max(
            load
            for _, _, load in candidates_df.groupBy("shard", "part")
            .sum("n_windows")
            .collect()
        )
        < 2_000
    )


def test_phrase_dedup_matches_brute_force(documents, rows, tiny_shards):
    results = records(remove_recurring_phrases(documents))
    actual = Counter(
        (
            row["doc_id"],
            dedup["n_words"],
            dedup["n_removed"],
            " ".join(brute_force.split_words(dedup["kept"])),
        )
        for row in results
        for dedup in [row["dedup"]]
    )
    assert actual == Counter(brute_force.deduplicate_words(rows, 35))
    assert preserves_extra_columns(results)


def test_stripping_preserves_remaining_whitespace_and_drops_emptied_documents(spark):
    rows = [
        (1, " x\ta b c\n y\n\nz"),
        (2, "a  b c"),
        (3, "q a b\nc"),
        (4, None),
        (5, " "),
        (6, "c  b a"),
    ]
    stripped_df = strip_recurring_phrases(create_documents_df(spark, rows), length=3)
    assert stripped_df.columns == create_documents_df(spark, rows).columns
    assert_same_rows(
        stripped_df.select("doc_id", "text"), [(1, " x\ty\n\nz"), (3, "q "), *rows[3:]]
    )


def test_recurring_phrases_are_returned_with_counts(spark):
    rows = [(1, "x a b c y"), (2, "a b c"), (3, "a b c"), (4, "a b d")]
    assert_same_rows(
        recurring_phrases(create_documents_df(spark, rows), length=3), [("a b c", 3)]
    )


@pytest.mark.parametrize("operator", [remove_seen_bytes, remove_recurring_phrases])
def test_empty_input_returns_no_rows(no_documents, operator):
    assert not records(operator(no_documents))
