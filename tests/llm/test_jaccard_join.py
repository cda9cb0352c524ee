"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm.arrays import Ragged, sizes_to_offsets
from jobloom.llm.inverted_lists import InvertedLists, merge_skip
from jobloom.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_texts,
)
from tests.llm import brute_force
from tests.llm.corpus import preserves_extra_columns, records


@given(st.lists(st.sets(st.integers(0, 20))), st.integers(1, 5))
def test_merge_skip_counts_match_full_scan(sets, min_count):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(
        (value, count) for value, count in counts.items() if count >= min_count
    )
    assert list(merge_skip([sorted(values) for values in sets], min_count)) == expected


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2), st.integers(1, 100)
)
def test_inverted_index_finds_sets_meeting_similarity_threshold(
    sets, threshold_percent
):
    elements = np.concatenate([list(values) for values in sets])
    inverted_index = InvertedLists(
        Ragged(elements, sizes_to_offsets(list(map(len, sets)))), threshold_percent
    )
    *candidates, query = sets
    expected_ids = [
        set_id
        for set_id, candidate in enumerate(candidates)
        if 100 * len(candidate & query) >= threshold_percent * len(candidate | query)
    ]
    candidate_mask = np.arange(len(sets)) < len(candidates)
    assert inverted_index.first_match(len(candidates), candidate_mask) == min(
        expected_ids, default=None
    )
    assert list(inverted_index.matches(len(candidates), candidate_mask)) == [
        (set_id, len(candidates[set_id] & query)) for set_id in expected_ids
    ]


def test_groups_match_brute_force_with_tiling(documents, rows, tiny_shards):
    actual = records(near_duplicate_groups(documents, shingle_words=4, percent=85))
    groups = Counter((row["doc_id"], *row["group"].values()) for row in actual)
    assert groups == Counter(brute_force.jaccard_groups(rows, 4, 85))
    assert preserves_extra_columns(actual)


def test_similar_texts_returns_each_distinct_pair_once(documents, rows, tiny_shards):
    actual = Counter(tuple(row.values()) for row in records(similar_texts(documents)))
    assert actual == Counter(brute_force.jaccard_pairs(rows, 5, 80))


def test_drop_near_duplicates_keeps_one_document_per_group(documents, rows):
    deduplicated_df = drop_near_duplicates(documents)
    groups = brute_force.jaccard_groups(rows, 5, 80, one_per_group=True)
    assert deduplicated_df.columns == documents.columns
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        component for _, _, component in groups
    )


def test_empty_input_returns_no_groups_or_pairs(no_documents):
    assert not records(near_duplicate_groups(no_documents))
    assert not records(similar_texts(no_documents))
