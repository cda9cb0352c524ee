"""Tests for dashboard query semantics, using hand-written rows."""

import re
from collections import Counter

import pytest

from jobloom import folder_jobs
from jobloom.dashboard import jobs, questions, searches
from jobloom.dashboard.report import title_report
from jobloom.plans import jobs as plans
from jobloom.plans.wide import COPIES_COLUMN
from jobloom.schemas import SERVED_COLUMNS, string_schema
from jobloom.sources.catalog import register_table, write_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_rows,
    collect_rows,
    sample_dir,
    write_tables,
)

TITLES = ["Senior Data Engineer", "data engineer", "a\\b", "Chef's Aide", "", None]


@pytest.fixture
def wide(spark):
    return lambda *rows: spark.createDataFrame(rows, string_schema(SERVED_COLUMNS))


@pytest.mark.parametrize(
    ("search", "found"),
    [
        ("Data Engineer", TITLES[:1]),
        ("Data_Engineer", TITLES[:1]),
        ("ata%ngineer", TITLES[:2]),
        ("", TITLES[:-1]),
        ("a\\b", ["a\\b"]),
        ("\\_", ["a\\b"]),
        ("Chef's", ["Chef's Aide"]),
        ("' OR '1'='1", []),
    ],
)
def test_title_search(wide, search, found):
    matched_df = questions.filter_title(
        wide(*({"job_title": title} for title in TITLES)), search
    )
    assert_same_rows(matched_df.select("job_title"), zip(found))


def test_skills_are_counted_verbatim_unless_trimmed(wide):
    df = wide(
        {"job_title": "Cook", "job_skills": "SQL, SQL,sql,SQL,"}, {"job_title": "Cook"}
    )
    assert collect_rows(questions.top_skills(df, "Cook")) == [
        ("SQL", 2),
        ("", 1),
        (" SQL", 1),
        ("sql", 1),
    ]
    assert collect_rows(questions.top_skills(df, "Cook", trim=True)) == [
        ("SQL", 3),
        ("", 1),
        ("sql", 1),
    ]


def test_top_skills_breaks_ties_by_name(wide):
    skills = [f"skill {i:03}" for i in range(101)]
    top_df = questions.top_skills(
        wide({"job_title": "Cook", "job_skills": ",".join(skills[::-1])}), "Cook"
    )
    assert [row.skill for row in top_df.collect()] == skills[:100]


def test_null_company_sorts_last_among_ties_and_cannot_be_selected(wide):
    df = wide(
        *(
            {"job_title": "Cook", "company": name}
            for name in (None, "Zed", "O'Neil", "O'Neil", "")
        )
    )
    assert_same_rows(
        questions.company_options(df, "Cook"),
        [(1, "O'Neil"), (2, ""), (3, "Zed"), (4, None)],
    )
    assert questions.company_jobs(df, "Cook", "O'Neil").count() == 2
    assert questions.company_jobs(df, "Cook", None).isEmpty()
    assert collect_rows(questions.company_total(df, "Cook", "Nobody")) == [(0,)]


def test_drilldown_applies_limit_to_row_with_huge_duplicate_count(wide):
    df = wide({"job_title": "Cook", "company": "Acme"}).selectExpr(
        "*", f"{10**12} AS {COPIES_COLUMN}"
    )
    page = questions.company_drilldown(df, "Cook", "Acme", limit=3).collect()
    assert [row.company_total for row in page] == [10**12] * 3


def test_top_skills_match_across_feeds_served_table_and_precomputed_counts(
    spark, odd_dir
):
    expected = collect_rows(jobs.top_skills(spark, odd_dir, "Data%"))
    assert (
        collect_rows(
            questions.top_skills(plans.build_wide_table(spark, odd_dir), "Data%")
        )
        == expected
    )
    assert (
        collect_rows(
            questions.top_skills_from_counts(
                plans.title_skill_counts(spark, odd_dir), "Data%"
            )
        )
        == expected
    )


def test_title_filter_is_pushed_down_and_summary_column_is_pruned(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    plan = physical_plan(jobs.top_skills(spark, sample_dir("sf0.001")))
    assert "StringContains(job_title,Data Engineer)" in plan
    assert "TakeOrderedAndProject" in plan
    assert not re.search("job_summary|Python|Broadcast", plan)


def test_served_table_report_includes_selected_company(wide):
    df = wide(
        *(
            {"job_title": title, "company": "Acme"}
            for title in ("Cook", "Head Cook", "Nurse")
        )
    )
    sections = (
        "top_companies",
        "default_companies",
        "company_options",
        "selected_company",
    )
    assert_same_rows(
        title_report(df, "Cook", "Acme"),
        [(section, 1, "Acme", 2) for section in sections],
    )


def test_report_is_cached_until_feeds_change(spark, tmp_path):
    def get_report(title: str = "Cook"):
        return jobs.title_report(spark, str(tmp_path), title)

    def write_feeds(company: str) -> None:
        posting = {"job_link": "a", "job_title": "Cook", "company": company}
        write_tables(
            tmp_path,
            postings=[posting],
            posting_skills=[("a", "Soup")],
            posting_summaries=[("a", "")],
        )

    write_feeds("Acme")
    assert (
        get_report().inputFiles()
        == get_report().inputFiles()
        != get_report("Co").inputFiles()
    )
    write_feeds("Bistro")
    assert {row.label for row in get_report().collect()} == {"Soup", "Bistro"}


def test_suggested_titles_match_reference(spark, data_dir):
    counts = Counter(row["job_title"] for row in read_rows(data_dir, "postings"))
    titles, expected = set(counts) - {None}, []
    for query in {
        row["title_input"] for row in read_rows(data_dir, "title_searches")
    } - {None}:
        if not any(brute_force.matches_pattern(query, title) for title in titles):
            candidates = sorted(
                (
                    brute_force.edit_distance(
                        query.strip(" ").lower(), title.strip(" ").lower()
                    ),
                    -counts[title],
                    title,
                )
                for title in titles
            )
            expected += [
                (query, rank, title, distance, counts[title])
                for rank, (distance, _, title) in enumerate(candidates[:3], start=1)
                if distance <= 2
            ]
    assert_same_rows(jobs.suggest_titles(spark, data_dir), expected)


def test_search_is_joined_only_to_its_selected_company(spark, tmp_path, monkeypatch):
    openings = [
        ("Cook", "Acme"),
        ("Nurse", "Acme"),
        ("Cook", "Bistro"),
        ("Cook", "Nobody's choice"),
    ]
    postings = [
        {"job_link": str(n), "job_title": title, "company": name}
        for n, (title, name) in enumerate(openings)
    ]
    texts = [(str(n), "x") for n in range(4)]
    search_rows = [(1, None, "Cook", "Acme"), (2, None, "Nurse", "Bistro")]
    data_dir = write_tables(
        tmp_path,
        postings=postings,
        posting_skills=texts,
        posting_summaries=texts,
        title_searches=search_rows,
    )
    captured_inputs = {}

    def spy_on(name: str, func) -> None:
        def wrapper(df, *args, **kwargs):
            captured_inputs.setdefault(name, set()).update(
                collect_rows(df.select("job_title", "selected_company"))
            )
            return func(df, *args, **kwargs)

        monkeypatch.setattr(searches, name, wrapper)

    spy_on("pattern_join", searches.pattern_join)
    spy_on("top_k_per_group", searches.top_k_per_group)
    assert jobs.drilldowns_per_search(spark, data_dir).count() == 1
    assert captured_inputs == {
        "pattern_join": set(openings[:3]),
        "top_k_per_group": {("Cook", "Acme")},
    }


def test_served_company_page_reuses_cached_rankings_across_companies(
    spark, wide, tmp_path
):
    def write_served_table(*openings: tuple[str, str]) -> None:
        rows = [
            {"job_title": title, "company": company, "job_skills": "Soup"}
            for title, company in openings
        ]
        write_table(wide(*rows), str(tmp_path / "wide"), partitions=1)

    def get_page(company: str):
        page_df = folder_jobs.served_company_page(
            spark, "paged", "C_ok", company, str(tmp_path / "cache")
        )
        return page_df.select("section", "place", "label", "amount", "job_title")

    write_served_table(("Head Cook", "O'Neil"), ("Cook", "O'Neil"), ("Nurse", "Clinic"))
    register_table(spark, "paged", str(tmp_path / "wide"))
    assert not re.search(
        "Join|job_summary", physical_plan(folder_jobs.served_top_skills(spark, "paged"))
    )
    rankings = [("skills", 1, "Soup", 2, None)]
    rankings += [
        (name, 1, "O'Neil", 2, None) for name in ("top_companies", "company_options")
    ]
    postings = [
        ("postings", 1, None, None, "Cook"),
        ("postings", 2, None, None, "Head Cook"),
    ]
    first_page = get_page("O'Neil")
    cache_files = set((tmp_path / "cache").rglob("*"))
    assert_same_rows(
        get_page("Clinic"), [*rankings, ("company_total", 1, "Clinic", 0, None)]
    )
    assert set((tmp_path / "cache").rglob("*")) == cache_files
    write_served_table(("Nurse", "O'Neil"))
    assert_same_rows(
        first_page, [*rankings, *postings, ("company_total", 1, "O'Neil", 2, None)]
    )
    assert_same_rows(get_page("O'Neil"), [("company_total", 1, "O'Neil", 0, None)])
