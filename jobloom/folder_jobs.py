"""Entry points that operate on a folder of files or a published table instead of the raw tables.

If ``output`` or ``cache`` is omitted, the job writes to the cluster's shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.dashboard import questions, report
from jobloom.dashboard.jobs import DEFAULT_COMPANY
from jobloom.dashboard.questions import DEFAULT_TITLE, TOP_SKILLS
from jobloom.plans import days
from jobloom.sources.catalog import register_served_folder, read_table
from jobloom.sources.csv_files import list_files
from jobloom.sources.inferred_tables import load_tables
from jobloom.streaming import ingest, wide
from jobloom.streaming.runtime import csv_files, watch_zip_files
from jobloom.workspace import new_folder_path, get_shared_folder


def attach_served_folder(
    spark: SparkSession, folder: str, table: str = "attached_postings"
) -> DataFrame:
    """Register the Parquet output of an earlier run as the served table without rebuilding it."""
    register_served_folder(spark, table, folder)
    return read_table(spark, table)


def load_inferred_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a folder's CSV files into one table per file name with inferred schemas, and describe the tables."""
    return load_tables(
        list_files(spark, folder, "*.csv"),
        output or new_folder_path(spark, "inferred-tables"),
    )


def compact_wide_table(
    spark: SparkSession,
    folder: str,
    target_bytes: int = days.TARGET_FILE_BYTES,
    table: str | None = None,
) -> DataFrame:
    """Compact the small files left by appends in the day-partitioned wide table stored in a folder."""
    return days.compact_days(
        days.DayPartitionedTable(spark, table, folder), target_bytes
    )


def served_top_skills(
    spark: SparkSession, table: str, title: str = DEFAULT_TITLE, k: int = TOP_SKILLS
) -> DataFrame:
    """Return a title's top skills using a single two-column scan of the served table."""
    return questions.top_skills(read_table(spark, table), title, k)


def counted_top_skills(
    spark: SparkSession, table: str, title: str = DEFAULT_TITLE, k: int = TOP_SKILLS
) -> DataFrame:
    """Return a title's top skills from the much smaller aggregate table published by ``title_skill_counts``."""
    return questions.top_skills_from_counts(read_table(spark, table), title, k)


def served_company_page(
    spark: SparkSession,
    table: str,
    title: str = DEFAULT_TITLE,
    company: str = DEFAULT_COMPANY,
    cache: str | None = None,
) -> DataFrame:
    """Build the full dashboard page for a selected company from one snapshot of the served table."""
    return report.company_page(
        read_table(spark, table),
        title,
        company,
        cache or f"{get_shared_folder(spark)}/pages",
    )


def stream_served_table(
    spark: SparkSession,
    folder: str,
    table: str = "live_postings",
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the served table from a folder's zip files. Rerun with the same output to resume."""
    return wide.serve_archives(
        watch_zip_files(spark, folder),
        table,
        output or new_folder_path(spark, "stream"),
    )


def watch_archives(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract newly arrived zip files from a folder. Rerun with the same output to resume."""
    return ingest.land_archives(
        watch_zip_files(spark, folder), output or new_folder_path(spark, "stream")
    )


def watch_postings_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append a folder's postings files to a table. Rerun with the same output to resume."""
    return ingest.append_postings_files(
        csv_files(spark, folder), output or new_folder_path(spark, "stream")
    )
