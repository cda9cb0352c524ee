"""Entry points for the data quality checks. Each reads the raw tables in ``data_dir``.

If ``source`` is given, the file checks read the CSV files under it instead and identify them by path.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.quality import anomalies, files, links, rows
from jobloom.sources.raw_tables import FEED_TABLES, RawTables
from jobloom.workspace import new_folder_path


def infer_csv_types(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Infer each landed file's column types from all its values, to reveal schema drift."""
    return files.infer_types(RawTables(spark, data_dir).csv_files(source))


def audit_csv_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Check each landed file for header drift, and quarantine records with too few or too many fields."""
    landed_files = RawTables(spark, data_dir).csv_files(source)
    return files.audit_files(
        landed_files, output or new_folder_path(spark, "malformed-records")
    )


def validate_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast postings to their target types, and quarantine rows with an invalid link, timestamp, date or flag."""
    postings = RawTables(spark, data_dir).postings
    return rows.validate_postings(
        postings, output or new_folder_path(spark, "typed-postings")
    ).select(
        "job_link",
        "processed_at",
        "first_seen_date",
        "got_summary",
        "got_ner",
        "is_being_worked",
        "problems",
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three feeds for missing values, cardinality, maximum length and skew."""
    tables = RawTables(spark, data_dir)
    return rows.profile_columns({name: tables.read(name) for name in FEED_TABLES})


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many links and rows the wide table's joins drop, and which feeds they are missing from."""
    return links.audit_join_losses(*RawTables(spark, data_dir).feeds)


def duplicate_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate links that inflate the dashboard's counts, and flag those with conflicting rows."""
    return links.find_duplicate_links(*RawTables(spark, data_dir).feeds)


def rescrape_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postings whose skills or summary must be fetched again."""
    return links.build_rescrape_worklist(*RawTables(spark, data_dir).feeds)


def scrape_outages(
    spark: SparkSession, data_dir: str, max_share: float = 0.25, min_baseline: int = 5
) -> DataFrame:
    """Find the days on which the scraper collected far fewer new postings than usual."""
    return anomalies.detect_scrape_outages(
        RawTables(spark, data_dir).postings, max_share, min_baseline
    )


def pay_unit_errors(
    spark: SparkSession,
    data_dir: str,
    min_pay: float = 5_000.0,
    max_pay: float = 1_000_000.0,
) -> DataFrame:
    """Find postings that label an annual salary as hourly, or an hourly wage as annual."""
    return anomalies.detect_pay_unit_errors(
        RawTables(spark, data_dir).summaries, min_pay, max_pay
    )
