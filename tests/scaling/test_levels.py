"""Test that job level prediction does not shuffle one row per word."""

from jobloom.learning import jobs as learning
from tests.support import write_tables


def test_does_not_shuffle_one_row_per_word(spark, tmp_path, measure):
    levels = ["Entry", "Lead"] * 500
    filler = " ".join(f"word{i}" for i in range(100))
    labels = levels[:800] + [None] * 200
    postings = [
        {"job_link": str(link), "job_level": level} for link, level in enumerate(labels)
    ]
    summaries = [(str(link), f"{level} {filler}") for link, level in enumerate(levels)]
    data_dir = write_tables(tmp_path, postings=postings, posting_summaries=summaries)
    job_run = measure(lambda: learning.predict_job_level(spark, data_dir))
    assert sorted(job_run.result) == [
        (str(link), None, levels[link]) for link in range(800, 1_000)
    ]
    assert job_run.moved_rows < 30 * len(postings)
