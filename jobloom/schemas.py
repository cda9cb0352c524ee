"""Column lists for the raw feeds and the tables derived from them."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

# Join key shared by all feeds.
LINK_KEY = ("job_link",)

# The three scraped feeds.
POSTING_COLUMNS = (
    "job_link",
    "last_processed_time",
    "got_summary",
    "got_ner",
    "is_being_worked",
    "job_title",
    "company",
    "job_location",
    "first_seen",
    "search_city",
    "search_country",
    "search_position",
    "job_level",
    "job_type",
)
SKILL_COLUMNS = ("job_link", "job_skills")
SUMMARY_COLUMNS = ("job_link", "job_summary")

# is_being_worked is internal scraper state and is excluded from the served table.
RETAINED_POSTING_COLUMNS = tuple(
    name for name in POSTING_COLUMNS if name != "is_being_worked"
)
SERVED_COLUMNS = (
    *RETAINED_POSTING_COLUMNS,
    "last_processed_day",
    "job_skills",
    "job_summary",
)

# Columns the dashboard shows for a single posting.
DETAIL_COLUMNS = (
    "job_title",
    "job_location",
    "job_level",
    "job_type",
    "last_processed_day",
    "job_skills",
)

# Columns compared to detect changes to a posting.
TRACKED_COLUMNS = ("job_title", "company", "job_location", "job_level", "job_type")

# Scraper flags, written as 't' or 'f'.
FLAG_COLUMNS = ("got_summary", "got_ner", "is_being_worked")


def string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])
