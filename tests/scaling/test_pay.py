"""Test that fitting the pay model collects only the weights of active features to the driver."""

import pytest

from jobloom.learning import jobs as learning
from jobloom.learning.pay import NUM_HASH_FEATURES
from tests.support import write_tables


def test_fit_sends_driver_fewer_bytes_than_one_dense_weight_vector(
    spark, tmp_path, measure
):
    jobs = [("cook", 30_000), ("pilot", 90_000)] * 10
    postings = [
        {"job_link": str(link), "job_title": title}
        for link, (title, _) in enumerate(jobs)
    ]
    summaries = [(str(link), f"${pay} per year") for link, (_, pay) in enumerate(jobs)]
    unlabelled_posting = {"job_link": "new", "job_title": "unheard pilot"}
    data_dir = write_tables(
        tmp_path, postings=[*postings, unlabelled_posting], posting_summaries=summaries
    )
    job_run = measure(lambda: learning.predict_pay(spark, data_dir))
    expected = {str(link): pay for link, (_, pay) in enumerate(jobs)} | {"new": 90_000}
    assert {row[0]: row[3] for row in job_run.result} == pytest.approx(
        expected, rel=0.01
    )
    assert job_run.driver_bytes < 8 * NUM_HASH_FEATURES
