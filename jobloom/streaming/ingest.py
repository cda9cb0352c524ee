"""Streaming ingestion into the landing area and stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct

from jobloom.operators.stacking import union_by_name
from jobloom.plans.links import with_processed_at
from jobloom.plans.wide import prepare_postings
from jobloom.schemas import LINK_KEY, TRACKED_COLUMNS
from jobloom.sources.archives import LandingArea
from jobloom.sources.csv_files import POSTINGS_FEED, parse_files
from jobloom.sources.keyed_table import KeyedTable
from jobloom.streaming.runtime import (
    Inbox,
    WatchedFolder,
    append_to_table,
    run_foreach_batch,
    merge_into,
)


def land_archives(archives: Inbox | WatchedFolder, folder: str) -> DataFrame:
    """Extract archives as they arrive, and return archive and landed file totals per folder."""
    landing_area = LandingArea(archives.spark, f"{folder}/landing")
    run_foreach_batch(
        archives.stream(), lambda batch, _: landing_area.land(batch), folder
    )
    processed_archives = landing_area.archives().select(
        "folder", "archive_id", "problem"
    )
    landed_files = landing_area.files().select("folder", "size_bytes")
    return (
        union_by_name(processed_archives, landed_files)
        .groupBy("folder")
        .agg(
            count("archive_id").alias("archive_count"),
            count("problem").alias("rejected_count"),
            count("size_bytes").alias("file_count"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
        )
    )


def append_postings_files(files: Inbox | WatchedFolder, folder: str) -> DataFrame:
    """Append the records of each incoming postings file to a table, exactly once."""
    records = parse_files(files.stream(), POSTINGS_FEED, keep=["file_id"])
    return append_to_table(prepare_postings(records), folder)


def keep_latest_postings(rescrapes: Inbox, folder: str) -> DataFrame:
    """Upsert the latest record and occurrence count for each link, with no cutoff for late-arriving data."""
    latest_record = F.max(struct("processed_at", "delivery_day", *TRACKED_COLUMNS))
    updates = (
        with_processed_at(rescrapes.stream())
        .groupBy(*LINK_KEY)
        .agg(latest_record.alias("newest"), count("*").alias("times_seen"))
        .select(*LINK_KEY, "newest.*", "times_seen")
        .select(
            *LINK_KEY, "processed_at", *TRACKED_COLUMNS, "delivery_day", "times_seen"
        )
    )
    return merge_into(
        KeyedTable(rescrapes.spark, f"{folder}/table", updates.schema, LINK_KEY),
        updates,
        folder,
    )
