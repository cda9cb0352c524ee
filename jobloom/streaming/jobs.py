"""Entry points that replay the raw tables in ``data_dir`` through the streaming jobs.

The input is split into ``runs`` deliveries; the stream stops after each and resumes from its checkpoint.
``output`` is a new folder for the stream's inboxes, checkpoint and table, from which it can resume with live data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom.dashboard.questions import DEFAULT_TITLE, TOP_SKILLS
from jobloom.dashboard.searches import materialize_company_counts
from jobloom.sources.raw_tables import FEED_TABLES, RawTables
from jobloom.streaming import ingest, postings, searches, wide
from jobloom.streaming.runtime import replay


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, runs: int = 2, output: str | None = None
) -> DataFrame:
    """Extract archives into the landing area as they arrive."""
    return replay(
        RawTables(spark, data_dir),
        ["scrape_archives"],
        ingest.land_archives,
        runs,
        output,
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, runs: int = 2, output: str | None = None
) -> DataFrame:
    """Append postings files to a table as they land, each file exactly once."""
    return replay(
        RawTables(spark, data_dir),
        ["landed_files"],
        ingest.append_postings_files,
        runs,
        output,
    )


def stream_wide_table(
    spark: SparkSession, data_dir: str, runs: int = 2, output: str | None = None
) -> DataFrame:
    """Build the wide table from separate streams of postings, skills and summaries."""
    return replay(
        RawTables(spark, data_dir), FEED_TABLES, wide.join_feeds, runs, output
    )


def stream_latest_postings(
    spark: SparkSession, data_dir: str, runs: int = 2, output: str | None = None
) -> DataFrame:
    """Maintain the latest record per link as re-scraped postings arrive out of order."""
    return replay(
        RawTables(spark, data_dir),
        ["posting_rescrapes"],
        ingest.keep_latest_postings,
        runs,
        output,
    )


def stream_top_skills(
    spark: SparkSession,
    data_dir: str,
    title: str = DEFAULT_TITLE,
    k: int = TOP_SKILLS,
    runs: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Update the top ``k`` skills for a job title as postings arrive."""
    tables = RawTables(spark, data_dir)
    skill_lists = postings.build_counted_skill_lists(tables.skills, tables.summaries)
    job = partial(postings.live_top_skills, skill_lists=skill_lists, title=title, k=k)
    return replay(tables, ["postings"], job, runs, output)


def stream_daily_counts(
    spark: SparkSession, data_dir: str, runs: int = 2, output: str | None = None
) -> DataFrame:
    """Count the distinct postings processed per company and day, ignoring duplicate deliveries."""
    return replay(
        RawTables(spark, data_dir),
        ["postings"],
        postings.live_daily_counts,
        runs,
        output,
    )


def stream_hiring_bursts(
    spark: SparkSession,
    data_dir: str,
    max_gap_days: int = 2,
    min_links: int = 3,
    runs: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Detect hiring bursts by sessionizing each company's postings."""
    job = partial(
        postings.live_hiring_bursts, max_gap_days=max_gap_days, min_links=min_links
    )
    return replay(RawTables(spark, data_dir), ["postings"], job, runs, output)


def stream_search_answers(
    spark: SparkSession, data_dir: str, runs: int = 2, output: str | None = None
) -> DataFrame:
    """Count the matching postings and employers for each incoming search."""
    tables = RawTables(spark, data_dir)
    job = partial(
        searches.live_answers, company_counts=materialize_company_counts(*tables.feeds)
    )
    return replay(tables, ["title_searches"], job, runs, output)


def stream_popular_searches(
    spark: SparkSession,
    data_dir: str,
    window_hours: int = 6,
    k: int = 10,
    runs: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Rank the most searched titles in sliding windows, to decide which reports to precompute."""
    job = partial(searches.live_popular_searches, window_hours=window_hours, k=k)
    return replay(RawTables(spark, data_dir), ["title_searches"], job, runs, output)
