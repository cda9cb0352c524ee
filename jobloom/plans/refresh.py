"""Refresh the served table from source archives or parsed feeds."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
)

from jobloom.operators.stacking import union_by_name
from jobloom.plans.wide import build_wide_table
from jobloom.sources import storage
from jobloom.sources.archives import extract_archives
from jobloom.sources.catalog import (
    DEFAULT_PARTITIONS,
    read_table,
    register_table,
    is_registered_at,
    write_table,
)
from jobloom.sources.csv_files import FEEDS, Feed, parse_files
from jobloom.workspace import materialize, new_folder_path

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_stage(name: str, stage: Callable[[], Result]) -> Result:
    """Run an idempotent stage, retrying once before failing the run."""
    try:
        return stage()
    except Exception:
        log.exception("stage %s failed; trying it once more", name)
        return stage()


def publish(spark: SparkSession, table: str, output: str) -> None:
    """Register a wide Parquet folder as a catalog table. Raise if the write is incomplete."""
    if not storage.is_complete(spark, output):
        raise RuntimeError(
            f"{output} was not written completely and cannot be published"
        )
    register_table(spark, table, output)


def replace_served_table(
    spark: SparkSession,
    table: str,
    output: str,
    write: Callable[[str, int | None], DataFrame],
    partitions: int | None,
) -> None:
    """Call ``write`` with the ``output`` folder and partition count, then publish the result.

    If the folder is in use, the new data is first written to a staging folder. The table is served from there while
    ``output`` is overwritten, so the swap is atomic for readers: after any failure they see all old or all new rows.
    """
    if storage.is_complete(spark, output) or is_registered_at(spark, table, output):
        staging_path = new_folder_path(spark, "wide")
        staged_df = run_stage("write", partial(write, staging_path, None))
        run_stage("publish", partial(publish, spark, table, staging_path))
        write = partial(write_table, staged_df)
    run_stage("write", partial(write, output, partitions))
    run_stage("publish", partial(publish, spark, table, output))


def write_wide_table(
    parsed_feeds: Sequence[DataFrame],
    output: str,
    partitions: int | None = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Write the wide table from freshly parsed CSV records and read it back.

    All feeds are first materialized in a single job, so the files are parsed only once even though the
    join scans the links twice: once to detect hot keys and once to match rows.
    """
    combined_df = materialize(
        union_by_name(
            *[
                feed.withColumn("feed", lit(index))
                for index, feed in enumerate(parsed_feeds)
            ]
        )
    )
    feeds = [
        combined_df.filter(col("feed") == index).select(feed.columns)
        for index, feed in enumerate(parsed_feeds)
    ]
    return write_table(build_wide_table(*feeds), output, partitions)


def refresh_from_archives(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    table: str,
    landing: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
    partitions: int | None = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Extract the archives, rebuild the Parquet ``output``, publish it and read it back from the catalog.

    ``source`` is a DataFrame of archives or a path containing zip files. Pass a ``landing`` folder to retain
    files from earlier deliveries, and custom ``feeds`` if the three files have non-default names.
    """
    landing = landing or new_folder_path(spark, "landing")
    files = run_stage("land", lambda: extract_archives(spark, source, landing))
    parsed_feeds = [parse_files(files, feed) for feed in feeds]
    replace_served_table(
        spark, table, output, partial(write_wide_table, parsed_feeds), partitions
    )
    return read_table(spark, table)


def run_resumable_refresh(
    feeds: Sequence[DataFrame],
    run_folder: str,
    table: str,
    stop_before: str | None = None,
    partitions: int | None = DEFAULT_PARTITIONS,
) -> list[str]:
    """Run the ``write`` and ``publish`` stages, skipping those with a completion marker in ``run_folder``.

    Use a separate folder for each refresh and reuse it only to resume that refresh. The table keeps
    serving the previous folder until the new one is complete. A marker can outlive the catalog, so ``publish``
    is skipped only if the table still points at this refresh's output. Returns the stages that were run.
    """
    spark = feeds[0].sparkSession
    output = f"{run_folder}/wide"
    stages = {
        "write": lambda: write_table(build_wide_table(*feeds), output, partitions),
        "publish": lambda: publish(spark, table, output),
    }
    if stop_before not in (None, *stages):
        raise ValueError(f"there is no stage called {stop_before}")
    executed_stages = []
    for name, stage in stages.items():
        if name == stop_before:
            break
        marker_path = f"{run_folder}/finished/{name}"
        if not storage.exists(spark, marker_path) or (
            name == "publish" and not is_registered_at(spark, table, output)
        ):
            run_stage(name, stage)
            storage.write_text_file(spark, marker_path)
            executed_stages.append(name)
    return executed_stages


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, total row count and non-null count."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("filled_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(column_stats).alias("columns")).select(inline("columns"))


def compute_daily_totals(wide_df: DataFrame) -> DataFrame:
    """Count rows, distinct links and text characters per processing day, for reconciling two loads."""
    text_length = length(concat_ws("", "job_skills", "job_summary"))
    return wide_df.groupBy("last_processed_day").agg(
        count("*").alias("row_count"),
        count_distinct("job_link").alias("link_count"),
        F.sum(text_length).alias("text_chars"),
    )
