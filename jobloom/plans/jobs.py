"""Entry points for the jobs that load and maintain tables.

Each job reads the raw tables in ``data_dir``, or the zip or CSV files under ``source`` if provided.
``output`` defaults to a new folder in the cluster's shared scratch space. ``partitions`` is the
number of output files; 0 writes one file per task, which suits large tables.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans import days, refresh, rescrapes, skill_tables, wide
from jobloom.schemas import POSTING_COLUMNS
from jobloom.sources.archives import extract_archives
from jobloom.sources.catalog import (
    DEFAULT_PARTITIONS,
    read_table,
    register_table,
    overwrite_parquet,
    write_table,
)
from jobloom.sources.csv_files import (
    FILE_NAMES,
    POSTINGS_FEED,
    REPAIRED_POSTINGS_FEED,
    SKILLS_FEED,
    SUMMARIES_FEED,
    get_feeds_with_file_names,
    parse_files,
)
from jobloom.sources.raw_tables import RawTables
from jobloom.workspace import new_folder_path


def ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Extract the archives' top-level CSV files to the landing zone. Newer copies overwrite older ones."""
    archives = source or RawTables(spark, data_dir).archives
    files = extract_archives(
        spark, archives, output or new_folder_path(spark, "landing")
    )
    return files.select("folder", "file_name", "archive_id", "size_bytes", "sha256")


def read_postings_csv(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read the landed postings files by header name, keeping every record and its source file ID."""
    return parse_files(
        RawTables(spark, data_dir).csv_files(source), POSTINGS_FEED, keep=["file_id"]
    )


def repair_split_records(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read the landed postings files, repairing records split by a newline inside a quoted field."""
    return parse_files(
        RawTables(spark, data_dir).csv_files(source),
        REPAIRED_POSTINGS_FEED,
        keep=["file_id"],
    )


def read_multiline_csv(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read the landed skills and summary files, which contain multiline quoted fields."""
    files = RawTables(spark, data_dir).csv_files(source)
    skills, summaries = (
        parse_files(files, feed, keep=["file_id", "file_name"]).withColumnRenamed(
            feed.columns[-1], "cell_text"
        )
        for feed in (SKILLS_FEED, SUMMARIES_FEED)
    )
    return skills.unionByName(summaries)


def transform_csv_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
    file_names: Sequence[str] = FILE_NAMES,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Transform the landed postings, skills and summary files into the wide Parquet table."""
    files = RawTables(spark, data_dir).csv_files(source)
    parsed_feeds = [
        parse_files(files, feed) for feed in get_feeds_with_file_names(file_names)
    ]
    return refresh.write_wide_table(
        parsed_feeds, output or new_folder_path(spark, "wide"), partitions
    )


def prepare_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare postings for the join by dropping the work flag and adding the processing day."""
    return wide.prepare_postings(RawTables(spark, data_dir).postings)


def postings_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join postings to their skill lists, whether or not a summary was fetched."""
    tables = RawTables(spark, data_dir)
    return wide.join_skills(wide.prepare_postings(tables.postings), tables.skills)


def postings_with_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join postings to their summaries, whether or not skills were extracted."""
    tables = RawTables(spark, data_dir)
    return wide.join_summaries(wide.prepare_postings(tables.postings), tables.summaries)


def build_wide_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Join postings, skills and summaries into the wide Parquet table that backs the dashboard."""
    wide_df = wide.build_wide_table(*RawTables(spark, data_dir).feeds)
    return write_table(wide_df, output or new_folder_path(spark, "wide"), partitions)


def publish_served_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "served_postings",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Build the wide table, publish it to the catalog and return the published table's column profile."""
    write = partial(
        write_table, wide.build_wide_table(*RawTables(spark, data_dir).feeds)
    )
    refresh.replace_served_table(
        spark, table, output or new_folder_path(spark, "wide"), write, partitions
    )
    return refresh.describe_table(read_table(spark, table))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "refreshed_postings",
    source: str | None = None,
    file_names: Sequence[str] = FILE_NAMES,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Rebuild and publish the served table from the source archives in one run, replacing existing data."""
    return refresh.refresh_from_archives(
        spark,
        source or RawTables(spark, data_dir).archives,
        output or new_folder_path(spark, "wide"),
        table,
        feeds=get_feeds_with_file_names(file_names),
        partitions=partitions,
    )


def resume_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "resumed_postings",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Stop a refresh before publishing, resume it, and return the served table's daily totals."""
    feeds = RawTables(spark, data_dir).feeds
    run_folder = output or new_folder_path(spark, "refresh")
    refresh.run_resumable_refresh(
        feeds, run_folder, table, stop_before="publish", partitions=partitions
    )
    refresh.run_resumable_refresh(feeds, run_folder, table, partitions=partitions)
    return refresh.compute_daily_totals(read_table(spark, table))


def one_row_per_posting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated wide table with exactly one current row per link."""
    deduplicated_df = wide.build_deduplicated_wide_table(
        *RawTables(spark, data_dir).feeds
    )
    return overwrite_parquet(
        deduplicated_df, output or new_folder_path(spark, "current-postings")
    )


def upsert_rescrapes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the postings into a stored table and upsert each daily batch of re-scrapes."""
    tables = RawTables(spark, data_dir)
    store = rescrapes.PostingStore(
        spark, output or new_folder_path(spark, "posting-store")
    )
    for batch in (tables.postings, *rescrapes.iter_daily_batches(tables.rescrapes)):
        store.merge(batch)
    return store.read()


def posting_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each posting's versions with their validity intervals (SCD Type 2)."""
    tables = RawTables(spark, data_dir)
    observations = tables.postings.unionByName(
        tables.rescrapes.select(*POSTING_COLUMNS)
    )
    return overwrite_parquet(
        rescrapes.build_posting_history(observations),
        output or new_folder_path(spark, "history"),
    )


def rescrape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert by classifying re-scraped links as new, stale, changed or unchanged."""
    tables = RawTables(spark, data_dir)
    return rescrapes.classify_rescrape_changes(tables.postings, tables.rescrapes)


def incremental_skill_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write skill counts per title and update them incrementally from each daily batch of re-scrapes."""
    tables = RawTables(spark, data_dir)
    folder = output or new_folder_path(spark, "skill-counts")
    counts = skill_tables.IncrementalSkillCounts(spark, folder, tables.skills)
    counts.apply(tables.postings)
    counts.apply_all(rescrapes.iter_daily_batches(tables.rescrapes))
    return counts.read()


def _load_day_table(
    tables: RawTables, output: str | None, table: str | None
) -> days.DayPartitionedTable:
    day_table = days.DayPartitionedTable(
        tables.spark, table, output or new_folder_path(tables.spark, "wide-by-day")
    )
    if day_table.is_new():
        day_table.write_days(wide.build_wide_table(*tables.feeds))
    return day_table


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 15),
    last_day: date = date(2024, 1, 21),
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Backfill a date range of the day-partitioned wide table to include re-scraped rows.

    The table is loaded from the postings first if its folder is new.
    """
    tables = RawTables(spark, data_dir)
    postings = tables.postings.unionByName(tables.rescrapes.select(*POSTING_COLUMNS))
    day_table = _load_day_table(tables, output, table)
    return days.backfill_days(
        day_table, postings, tables.skills, tables.summaries, first_day, last_day
    )


def expire_old_postings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 3, 11),
    retention_days: int = days.RETENTION_DAYS,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Apply the retention policy to the day-partitioned wide table and report row counts by country.

    The table is loaded from the postings first if its folder is new.
    """
    day_table = _load_day_table(RawTables(spark, data_dir), output, table)
    return days.expire_days(day_table, as_of, retention_days)


def posting_skill_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the skill lists and write a table with one row per listed skill."""
    exploded_skills = skill_tables.explode_skill_lists(
        RawTables(spark, data_dir).skills
    )
    return overwrite_parquet(
        exploded_skills, output or new_folder_path(spark, "skill-rows")
    )


def title_skill_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "title_skill_counts",
) -> DataFrame:
    """Publish skill counts pre-aggregated by full title, so searches do not need the wide table."""
    counted_df = wide.build_counted_wide_rows(
        *RawTables(spark, data_dir).feeds, ["job_title", "job_skills"]
    )
    output = output or new_folder_path(spark, "title-skill-counts")
    counts = overwrite_parquet(skill_tables.title_skill_counts(counted_df), output)
    register_table(spark, table, output, counts.schema)
    return read_table(spark, table)
