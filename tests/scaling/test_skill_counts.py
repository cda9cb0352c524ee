"""Scan cost and failure recovery of incremental skill counts per title."""

from datetime import date
from unittest.mock import Mock

import pytest

from jobloom.plans import jobs, skill_tables
from jobloom.plans.rescrapes import iter_daily_batches
from jobloom.sources.raw_tables import RawTables
from tests.support import assert_same_rows, write_tables


def make_posting(link: str | None, title: str | None, day: int) -> dict:
    scrape_date = date(2024, 3, day)
    return {
        "job_link": link,
        "job_title": title,
        "last_processed_time": f"{scrape_date} 10:00:00",
        "delivery_day": scrape_date,
    }


def test_titles_and_skills_are_not_rescanned_per_batch(
    spark, tmp_path, measure, large_scale
):
    links = [f"link-{i}" for i in range(1_000)]
    data_dir = write_tables(
        tmp_path,
        postings=[make_posting(link, "Cook", 1) for link in links],
        posting_skills=[(link, "Soup") for link in links],
        posting_rescrapes=[make_posting(links[day], "Chef", day) for day in (2, 3, 4)],
    )
    metrics = measure(lambda: jobs.incremental_skill_counts(spark, data_dir))
    assert sorted(metrics.result) == [("Chef", "soup", 3), ("Cook", "soup", 997)]
    assert metrics.read_rows < 7 * len(links)


def test_edge_case_batches_recover_failed_update_of_other_links(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skill_tables, "MAX_BROADCAST_KEYS", 2)
    updates = [
        ("b", "Chef", 2),
        ("a", "Chef", 3),
        ("a", "Chef", 3),
        (None, "Chef", 3),
        ("c", None, 3),
    ]
    updates += [("a", "Baker", 4), ("new", "Cook", 4), ("a", "Cook", 5)]
    data_dir = write_tables(
        tmp_path,
        postings=[make_posting(link, "Cook", 1) for link in ("a", "a", "b", "c", None)],
        posting_skills=[
            ("a", " soup,Stew,"),
            ("b", None),
            *((link, "Soup") for link in ("a", "b", "c", "new", None)),
        ],
        posting_rescrapes=[make_posting(*row) for row in updates],
    )
    tables = RawTables(spark, data_dir)
    failed_batch, *later_batches = iter_daily_batches(tables.rescrapes)
    counts = skill_tables.IncrementalSkillCounts(
        spark, str(tmp_path / "state"), tables.skills
    )
    counts.titles.compact_every = 2
    counts.apply(tables.postings)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(counts.counts, "write", Mock(side_effect=OSError))
        counts.apply(failed_batch)
    counts.apply_all([*later_batches, later_batches[-1]])
    assert counts.titles.changes(counts.titles.versions()[-1]).isEmpty()
    assert_same_rows(
        counts.read(), [("Cook", "soup", 2), ("Cook", "stew", 1), ("Chef", "soup", 1)]
    )
