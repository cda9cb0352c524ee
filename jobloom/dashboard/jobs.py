"""Entry points that run dashboard queries against the raw tables in ``data_dir``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom.dashboard import discovery, questions, report, searches
from jobloom.dashboard.questions import (
    ANY_TITLE,
    DEFAULT_TITLE,
    PAGE_SIZE,
    TOP_COMPANIES,
    TOP_SKILLS,
)
from jobloom.operators.pruning import prune_join_inputs
from jobloom.plans.skill_tables import title_skill_counts
from jobloom.plans.wide import build_wide_table, build_counted_wide_rows
from jobloom.schemas import DETAIL_COLUMNS, LINK_KEY
from jobloom.sources.csv_files import write_csv
from jobloom.sources.raw_tables import FEED_TABLES, RawTables
from jobloom.workspace import materialize, new_folder_path, get_shared_folder

DEFAULT_COMPANY = "O'Varrel Staffing"
DEFAULT_PROFILE = ("sql", "python", "etl", "data modeling", "communication")
DEFAULT_TERMS = ("warehouse", "sql", "remote")
EXPORT_COLUMNS = (
    "job_link",
    "job_title",
    "company",
    "job_location",
    "job_skills",
    "job_summary",
)

_POSTING_DETAIL_COLUMNS = ("company", *DETAIL_COLUMNS)


def _load_filtered_feeds(
    spark: SparkSession, data_dir: str, title: str, company: str | None = None
) -> list[DataFrame]:
    """Load the three feeds, applying the title and optional company filters ahead of the join."""
    postings, *other_feeds = RawTables(spark, data_dir).feeds
    postings = questions.filter_title(postings, title)
    if company is not None:
        postings = questions.filter_company(postings, company)
    return [postings, *prune_join_inputs(postings, other_feeds, LINK_KEY)]


def _load_search_results(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    title: str,
    company: str | None = None,
) -> DataFrame:
    return build_counted_wide_rows(
        *_load_filtered_feeds(spark, data_dir, title, company), columns
    )


def top_skills(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE, k: int = TOP_SKILLS
) -> DataFrame:
    """Return the most frequent skills in postings whose title contains the search text."""
    return questions.top_skills(
        _load_search_results(spark, data_dir, ["job_skills"], title), ANY_TITLE, k
    )


def skill_counts(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Count every skill listed for the searched title, including the long tail."""
    return questions.skill_counts(
        _load_search_results(spark, data_dir, ["job_skills"], title), ANY_TITLE
    )


def skill_weights(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE, k: int = TOP_SKILLS
) -> DataFrame:
    """Compute skill frequencies and relative weights for the word cloud and bar chart."""
    return questions.skill_weights(
        _load_search_results(spark, data_dir, ["job_skills"], title), ANY_TITLE, k
    )


def ranked_companies(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Rank all companies that advertise the searched title by posting count."""
    return questions.ranked_companies(
        _load_search_results(spark, data_dir, ["company"], title), ANY_TITLE
    )


def top_companies(
    spark: SparkSession,
    data_dir: str,
    title: str = DEFAULT_TITLE,
    k: int = TOP_COMPANIES,
) -> DataFrame:
    """Return the companies with the most postings for the searched title."""
    return questions.top_companies(
        _load_search_results(spark, data_dir, ["company"], title), ANY_TITLE, k
    )


def company_options(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Return the ranked company selector options for the searched title."""
    return questions.company_options(
        _load_search_results(spark, data_dir, ["company"], title), ANY_TITLE
    )


def company_total(
    spark: SparkSession,
    data_dir: str,
    title: str = DEFAULT_TITLE,
    company: str = DEFAULT_COMPANY,
) -> DataFrame:
    """Return a company's posting count for the searched title, or 0 if it has none."""
    return questions.company_total(
        _load_search_results(spark, data_dir, ["company"], title, company),
        ANY_TITLE,
        company,
    )


def company_drilldown(
    spark: SparkSession,
    data_dir: str,
    title: str = DEFAULT_TITLE,
    company: str = DEFAULT_COMPANY,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of a company's postings for the searched title, with the total count."""
    matches = materialize(
        _load_search_results(spark, data_dir, _POSTING_DETAIL_COLUMNS, title, company)
    )
    return questions.company_drilldown(matches, ANY_TITLE, company, limit)


def title_postings(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Return the company and detail columns of all postings for the searched title."""
    return build_wide_table(*_load_filtered_feeds(spark, data_dir, title)).select(
        *_POSTING_DETAIL_COLUMNS
    )


def title_report(
    spark: SparkSession,
    data_dir: str,
    title: str = DEFAULT_TITLE,
    cache: str | None = None,
) -> DataFrame:
    """Return all dashboard rankings for a title, cached until the feeds change."""
    tables = RawTables(spark, data_dir)
    return report.cached_title_report(
        spark,
        partial(_load_search_results, spark, data_dir, report.REPORT_INPUT_COLUMNS),
        [tables.path(name) for name in FEED_TABLES],
        title,
        cache or f"{get_shared_folder(spark)}/title-reports",
    )


def export_title_csv(
    spark: SparkSession,
    data_dir: str,
    title: str = DEFAULT_TITLE,
    output: str | None = None,
) -> DataFrame:
    """Export all postings for the searched title as CSV files and read them back."""
    postings = build_wide_table(*_load_filtered_feeds(spark, data_dir, title)).select(
        *EXPORT_COLUMNS
    )
    return write_csv(postings, output or new_folder_path(spark, "export"))


def top_skills_per_search(
    spark: SparkSession, data_dir: str, k: int = TOP_SKILLS
) -> DataFrame:
    """Return the top skills for each title in the search log."""
    tables = RawTables(spark, data_dir)
    counts = materialize(
        title_skill_counts(
            build_counted_wide_rows(*tables.feeds, ["job_title", "job_skills"])
        )
    )
    return searches.top_skills_per_search(counts, tables.searches, k)


def top_companies_per_search(
    spark: SparkSession, data_dir: str, k: int = TOP_COMPANIES
) -> DataFrame:
    """Return the top companies for each title in the search log."""
    tables = RawTables(spark, data_dir)
    return searches.top_companies_per_search(
        searches.materialize_company_counts(*tables.feeds), tables.searches, k
    )


def company_totals_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings for each (title, company) pair in the search log."""
    tables = RawTables(spark, data_dir)
    selections = searches.materialize_selections(tables.searches)
    wide_df = searches.join_selected_company_feeds(
        tables.feeds, selections, ["job_title"]
    )
    return searches.company_totals_per_search(wide_df, selections)


def drilldowns_per_search(
    spark: SparkSession, data_dir: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of postings for each (title, company) pair in the search log."""
    tables = RawTables(spark, data_dir)
    selections = searches.materialize_selections(tables.searches)
    wide_df = searches.join_selected_company_feeds(
        tables.feeds, selections, DETAIL_COLUMNS
    )
    return searches.drilldowns_per_search(wide_df, selections, limit)


def suggest_titles(
    spark: SparkSession, data_dir: str, max_distance: int = 2, k: int = 3
) -> DataFrame:
    """Suggest similar existing titles for searches with no results."""
    tables = RawTables(spark, data_dir)
    return searches.suggest_titles(tables.postings, tables.searches, max_distance, k)


def search_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search volume with posting count per searched title to help prioritize scraping."""
    tables = RawTables(spark, data_dir)
    return searches.search_supply_gap(
        build_counted_wide_rows(*tables.feeds, ["job_title"]), tables.searches
    )


def titles_per_skill(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the titles that most often require each skill."""
    tables = RawTables(spark, data_dir)
    return discovery.titles_per_skill(tables.postings, tables.skills, k)


def match_postings_to_profile(
    spark: SparkSession,
    data_dir: str,
    profile: Sequence[str] = DEFAULT_PROFILE,
    k: int = 100,
) -> DataFrame:
    """Return the postings that best match a job seeker's profile, with the missing skills for each."""
    tables = RawTables(spark, data_dir)
    return discovery.match_profile(tables.postings, tables.skills, profile, k)


def search_summaries(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = DEFAULT_TERMS,
    k: int = 100,
) -> DataFrame:
    """Search job summaries by keyword."""
    return discovery.search_summaries(RawTables(spark, data_dir).summaries, terms, k)
