"""Schemas and readers for the scraper's raw tables, which share one data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobloom.schemas import (
    POSTING_COLUMNS,
    SKILL_COLUMNS,
    SUMMARY_COLUMNS,
    string_schema,
)
from jobloom.sources.csv_files import list_files

SCHEMAS = {
    "postings": string_schema(POSTING_COLUMNS),
    "posting_skills": string_schema(SKILL_COLUMNS),
    "posting_summaries": string_schema(SUMMARY_COLUMNS),
    "posting_rescrapes": string_schema(POSTING_COLUMNS).add("delivery_day", "date"),
    "landed_files": (
        "file_id bigint, folder string, file_name string, landed_at timestamp, csv_text string"
    ),
    "scrape_archives": "archive_id bigint, folder string, received_at timestamp, zip_bytes binary",
    "title_searches": (
        "search_id bigint, searched_at timestamp, title_input string, selected_company string"
    ),
    "posting_checks": "check_id bigint, job_link string, checked_at timestamp, status string",
}

# Source tables for the wide table.
FEED_TABLES = ("postings", "posting_skills", "posting_summaries")


@dataclass(frozen=True)
class RawTables:
    """Reader for ``<data_dir>/<table>.parquet``, which may be one file or a folder of files."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @property
    def postings(self) -> DataFrame:
        return self.read("postings")

    @property
    def skills(self) -> DataFrame:
        return self.read("posting_skills")

    @property
    def summaries(self) -> DataFrame:
        return self.read("posting_summaries")

    @property
    def feeds(self) -> tuple[DataFrame, ...]:
        """Postings, skills and summaries, in that order."""
        return tuple(self.read(name) for name in FEED_TABLES)

    @property
    def rescrapes(self) -> DataFrame:
        return self.read("posting_rescrapes")

    def csv_files(self, source: str | None = None) -> DataFrame:
        """Return a listing of the CSV files under ``source`` if given, otherwise the ``landed_files`` table."""
        return (
            list_files(self.spark, source, "*.csv")
            if source
            else self.read("landed_files")
        )

    @property
    def archives(self) -> DataFrame:
        return self.read("scrape_archives")

    @property
    def searches(self) -> DataFrame:
        return self.read("title_searches")

    @property
    def checks(self) -> DataFrame:
        return self.read("posting_checks")
