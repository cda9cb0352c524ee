"""Clustering iterations do not shuffle the texts."""

from collections import Counter

import pytest

from jobloom.learning import jobs as learning
from jobloom.operators import set_rows
from tests.support import assert_same_rows, write_tables


def test_topic_clustering_does_not_shuffle_a_row_per_word(
    spark, tmp_path, measure, monkeypatch
):
    topic_texts = [
        " ".join(f"theme{topic}word{i}" for i in range(50)) for topic in range(20)
    ]
    summaries = [
        (str(link), text)
        for link, text in enumerate(topic_texts * 80 + topic_texts[:5] * 80)
    ]
    data_dir = write_tables(tmp_path, posting_summaries=summaries)
    metrics = measure(lambda: learning.summary_topics(spark, data_dir, k=3))
    weight_sums = Counter()
    for link, _, _, weight in metrics.result:
        weight_sums[link] += weight
    assert weight_sums == pytest.approx({link: 1 for link, _ in summaries})
    assert metrics.moved_rows < 50 * len(summaries)

    # Only the words of the five most frequent topics fit within this broadcast limit.
    monkeypatch.setattr(set_rows, "BROADCAST_BYTES", 30_000)
    assert_same_rows(learning.summary_topics(spark, data_dir, k=3), metrics.result)
