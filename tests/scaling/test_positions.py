"""Scores are computed in the task that holds their job link, regardless of model size."""

import pytest

from jobloom.learning import jobs as learning
from jobloom.operators import set_rows
from jobloom.workspace import materialize
from tests.support import assert_same_rows, write_tables


def test_links_are_not_shuffled_per_position(spark, tmp_path, measure):
    days = ["2024-01-01"] * 200 + ["2024-03-01"] * 1_000
    postings = [
        {
            "job_link": str(link),
            "search_position": f"trade {link % 200}",
            "first_seen": day,
        }
        for link, day in enumerate(days)
    ]
    skills = [
        (row["job_link"], f"teamwork,{row['search_position']}") for row in postings
    ]
    data_dir = write_tables(tmp_path, postings=postings, posting_skills=skills)
    metrics = measure(lambda: learning.classify_position(spark, data_dir))
    assert [actual == predicted for _, actual, predicted in metrics.result] == [
        True
    ] * 1_000
    assert metrics.moved_rows < 30 * len(postings)


@pytest.mark.parametrize("broadcast_bytes", [0, 800, 1 << 20])
def test_lookup_result_is_independent_of_broadcast_limit(
    spark, large_scale, monkeypatch, broadcast_bytes
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(set_rows, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(str(i), [i % 3, i, 2 * i]) for i in range(30)]
    rows += [("hot", [i % 50]) for i in range(90)] + [
        ("7", [39]),
        ("7", None),
        (None, [1]),
        ("none", []),
    ]
    entries = {item: (item, -item) for item in range(40)}
    lookup_rows = [
        (item, list(values), 1_000 // (item + 1)) for item, values in entries.items()
    ]
    lookup_df = materialize(
        spark.createDataFrame(lookup_rows, "item int, entries array<int>, uses int")
    )
    source_df = materialize(
        spark.createDataFrame(rows, "set string, source array<int>")
    )
    sets = set_rows.SetRows.gather(source_df, lambda items: items)
    assert sets.hot
    expected = {
        (name, item, entries.get(item))
        for name, items in rows
        if name
        for item in items or ()
    }
    assert_same_rows(sets.look_up(lookup_df).rows(), expected)
    result = sets.partitioned(9).look_up(lookup_df)
    assert_same_rows(result.rows(), expected)
    assert result.ordinary.rdd.getNumPartitions() == 9
