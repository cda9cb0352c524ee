"""Tests for benchmark decontamination, checking fuzzy matches against brute-force edit distances."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm import decontamination
from jobloom.llm.decontamination import drop_contaminated, find_benchmark_items
from jobloom.llm.edit_matching import ItemMatcher
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    preserves_extra_columns,
    generate_prose,
    records,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
# A synthetic benchmark item of 100 characters.
BENCHMARK_ITEM = "Which of the seven painted wagons reached the river first, and how many crates of pears did it hold?"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab!", min_size=1, max_size=90), min_size=1, max_size=3),
    st.lists(st.text("ab!", max_size=120), min_size=1, max_size=3),
    st.sampled_from([0, 5, 20, 50]),
)
def test_finds_all_matches_and_distances_within_edit_threshold(
    items, texts, max_edit_percent
):
    texts = [*texts, texts[0] + items[0][:30] + items[0][31:] + texts[-1]]
    for text, matches in zip(texts, ItemMatcher(items, max_edit_percent).search(texts)):
        distances = [
            (index, brute_force.substring_distance(item, text))
            for index, item in enumerate(items)
        ]
        assert sorted(matches) == [
            pair
            for pair in distances
            if 100 * pair[1] <= max_edit_percent * len(items[pair[0]])
        ]


def with_typos(n_typos: int) -> str:
    return "".join(
        "#" if index % 9 == 4 and index < 9 * n_typos else char
        for index, char in enumerate(BENCHMARK_ITEM)
    )


@pytest.mark.parametrize("block_characters", [10_000, 100])
def test_flags_only_contaminated_documents(spark, rows, monkeypatch, block_characters):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block_characters)
    null_id_item = "A second question, with no id at all"
    benchmark_df = spark.createDataFrame(
        [
            (7, BENCHMARK_ITEM),
            (7, BENCHMARK_ITEM),
            (8, None),
            (9, " \n"),
            (None, null_id_item),
        ],
        BENCHMARK_SCHEMA,
    )
    expected_leaks_by_text = {
        f"{generate_prose(1, 20_000)} {BENCHMARK_ITEM}": [(7, 0)],
        BENCHMARK_ITEM.upper().replace(" ", "\n ") + null_id_item: [(None, 0), (7, 0)],
        f"so {with_typos(10)} then": [(7, 10)],
        with_typos(11): [],
    }
    actual = records(
        find_benchmark_items(
            create_documents_df(spark, [*rows, *enumerate(expected_leaks_by_text)]),
            benchmark_df,
        )
    )
    assert len(actual) == len(rows) + len(
        expected_leaks_by_text
    ) and preserves_extra_columns(actual)
    for row in actual:
        assert [
            tuple(leak.values()) for leak in row["leaks"]
        ] == expected_leaks_by_text.get(row["text"], [])


def test_drop_contaminated_handles_empty_inputs(spark, documents, no_documents, rows):
    clean_df = drop_contaminated(documents, spark.createDataFrame([], BENCHMARK_SCHEMA))
    assert clean_df.columns == documents.columns and clean_df.count() == len(rows)
    assert not records(
        drop_contaminated(
            no_documents, spark.createDataFrame([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
        )
    )
