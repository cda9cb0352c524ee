"""Approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from jobloom.market import jobs as market
from tests import brute_force
from tests.support import run_reference_sql, read_rows, collect_rows, sample_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Return the input directory, using a sample large enough to put the sketches into estimation mode."""
    return (
        sample_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue("odd_dir")
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "postings"):
        position, day = row["search_position"], brute_force.calendar_day(
            row["first_seen"]
        )
        if position is not None and day:
            for key in (
                (position, day - timedelta(day.weekday())),
                (position, None),
                (None, None),
            ):
                groups[key].append(row)
    actual = collect_rows(market.approx_distinct_counts(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for position, week, _, *estimates in actual:
        for column, estimate in zip(("job_link", "company"), estimates):
            exact = len({row[column] for row in groups[position, week]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_reports_all_frequent_skills_and_excludes_rare_skills(spark, data_dir):
    skill_lists = [
        row["job_skills"]
        for row in read_rows(data_dir, "posting_skills")
        if row["job_skills"] is not None
    ]
    counts = Counter(
        skill for skill_list in skill_lists for skill in skill_list.split(",")
    )
    total = counts.total()
    actual = collect_rows(market.approx_frequent_skills(spark, data_dir))
    assert {skill for skill, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for skill, estimate, reported_total in actual:
        assert reported_total == total
        assert abs(estimate - counts[skill]) <= 0.001 * total <= counts[skill]


def test_pay_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    pay = {
        link: (low + high) / 2
        for link, _, low, high in collect_rows(
            run_reference_sql(market.advertised_pay, data_dir)
        )
    }
    groups = defaultdict(set)
    for row in read_rows(data_dir, "postings"):
        if row["job_link"] in pay and None not in (
            key := (row["search_position"], row["job_level"])
        ):
            groups[key].add(row["job_link"])
    actual = collect_rows(market.approx_pay_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(links)) for key, links in groups.items()
    )
    for position, level, size, *estimates in actual:
        sorted_pay = sorted(pay[link] for link in groups[position, level])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), estimates):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = math.ceil((quantile + 0.01) * size)
            assert estimate in sorted_pay[min_rank - 1 : max_rank]
