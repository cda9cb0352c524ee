"""Tests for market reports on a small dataset with hand-calculated expected results."""

from datetime import UTC, date, datetime

import pytest

from jobloom.market import jobs
from tests.support import assert_same_rows, write_tables

# Fields: link, title, company, day in January, skill list.
POSTINGS = [
    ("a", "Senior Line-Cook", "Acme", 1, "Soup, soup,Knives"),
    ("a", "Senior Line-Cook", "Acme", 3, "SOUP"),
    ("b", "Cook", "Acme", 1, " soup "),
    ("c", "Cook", "Acme", 1, "Knives,,"),
    ("d", "Cookware Seller", "Bistro", 3, "Sales"),
]
# Posting status checks. Fields: link, day in January, status.
VISITS = [
    ("a", 2, "closed"),
    ("b", 2, "closed"),
    ("b", 3, "open"),
    ("b", 3, "closed"),
    ("b", 5, "closed"),
    ("c", 4, "open"),
    ("c", 9, "timeout"),
    ("d", 2, "closed"),
]


@pytest.fixture(scope="module")
def kitchen(tmp_path_factory) -> str:
    defaults = {
        "search_position": "Cook",
        "search_country": "North",
        "job_level": "Entry",
    }
    postings = [
        {
            "job_link": link,
            "job_title": title,
            "company": company,
            "first_seen": f"2024-01-0{day}",
        }
        | defaults
        for link, title, company, day, _ in POSTINGS
    ]
    return write_tables(
        tmp_path_factory.mktemp("kitchen"),
        postings=[*postings, {"job_title": "Porter", "search_position": "Line Cook"}],
        posting_skills=[(link, skills) for link, *_, skills in POSTINGS],
        posting_summaries=[
            ("a", "Make soups and soup. $10 - $20 per hour"),
            ("b", "$50,000 per year in sales"),
            ("b", ""),
        ],
        posting_checks=[
            (check_id, link, datetime(2024, 1, day, 23, tzinfo=UTC), status)
            for check_id, (link, day, status) in enumerate(VISITS)
        ],
    )


def test_censored_postings_leave_risk_set_without_lowering_survival(spark, kitchen):
    curve = [
        (0, 4, 0, 1, 1.0),
        (1, 3, 1, 0, 2 / 3),
        (3, 2, 0, 1, 2 / 3),
        (4, 1, 1, 0, 0.0),
    ]
    assert_same_rows(
        jobs.posting_lifetimes(spark, kitchen),
        [("Cook", "Entry", *point, 4) for point in curve],
    )


def test_expected_closures_are_proportional_to_exposure_days(spark, kitchen):
    # Two of the four postings close over 2 + 5 + 4 + 1 days of exposure.
    expected = [
        ("soup", 2, 2, 7 / 6, 12 / 7),
        ("knives", 2, 1, 1.0, 1.0),
        ("sales", 1, 0, 1 / 6, 0.0),
    ]
    assert_same_rows(jobs.hard_to_fill_skills(spark, kitchen), expected)


def test_standardise_titles_uses_longest_match_or_falls_back_to_search_position(
    spark, kitchen
):
    expected = [
        ("Senior Line-Cook", "Line Cook", "title", 1),
        ("Cook", "Cook", "title", 2),
        ("Cookware Seller", "Cook", "search", 1),
        ("Porter", None, None, 0),
    ]
    assert_same_rows(jobs.standardise_titles(spark, kitchen), expected)


def test_hourly_pay_is_annualised(spark, kitchen):
    expected = [("a", "hour", 20_800.0, 41_600.0), ("b", "year", 50_000.0, 50_000.0)]
    assert_same_rows(jobs.advertised_pay(spark, kitchen), expected)


def test_skill_tagging_matches_whole_words_only(spark, kitchen):
    tags = jobs.tag_skills_in_summaries(spark, kitchen, min_links=1)
    assert_same_rows(tags, [("a", "soup", True), ("b", "sales", False)])


def test_top_skills_normalises_skills_and_deduplicates_links(spark, kitchen):
    top_skills = jobs.top_skills_cleaned(spark, kitchen, "Cook")
    assert_same_rows(
        top_skills.select("skill", "link_count"),
        [("soup", 2), ("knives", 2), ("sales", 1)],
    )


def test_daily_volume_counts_links_on_first_seen_date_and_fills_date_gaps(
    spark, kitchen
):
    volume = jobs.daily_posting_volume(spark, kitchen)
    daily_counts = [(1, 3, 3, 3), (2, 0, 3, 3), (3, 1, 4, 4)]
    assert_same_rows(
        volume,
        [("North", date(2024, 1, day), *counts) for day, *counts in daily_counts],
    )
