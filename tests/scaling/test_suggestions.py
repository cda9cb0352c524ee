"""Skills are matched in texts without sorting every token in the corpus."""

import pytest

from jobloom.learning import jobs as learning
from jobloom.operators import set_rows
from jobloom.operators.text_joins import phrase_join
from tests.support import assert_same_rows, write_tables


def test_non_skill_tokens_are_not_shuffled(spark, tmp_path, measure, large_scale):
    skills = ["soup", "welding"] * 150
    filler = " ".join(f"word{i}" for i in range(200))
    data_dir = write_tables(
        tmp_path,
        postings=[{"job_link": str(link)} for link in range(len(skills))],
        posting_skills=[(str(link), skill) for link, skill in enumerate(skills[:200])],
        posting_summaries=[
            (str(link), f"{filler} {skill}") for link, skill in enumerate(skills)
        ],
    )
    metrics = measure(lambda: learning.suggest_skills(spark, data_dir, k=1))
    assert sorted(metrics.result) == [
        (str(link), 1, skills[link]) for link in range(200, 300)
    ]
    assert metrics.moved_rows < 100 * len(skills)


@pytest.mark.parametrize("broadcast_bytes", [0, 100])
def test_phrase_join_matches_common_and_rare_phrases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(set_rows, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "SQL and C++"),
        (2, "sql, first aid"),
        (3, "sql; first, aid"),
        (4, "mysql in C"),
        (5, None),
    ]
    texts = spark.createDataFrame(rows, "id int, text string")
    phrases = spark.createDataFrame(
        [("sql",), ("c++",), ("first aid",), ("welding",)], "phrase string"
    )
    assert_same_rows(
        phrase_join(texts, phrases),
        [(1, "sql"), (1, "c++"), (2, "sql"), (2, "first aid"), (3, "sql")],
    )
