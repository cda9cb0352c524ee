"""Streaming jobs that incrementally update the wide table from its source feeds.

Feed rows are persisted in a batch log instead of streaming join state. Each micro-batch is therefore
joined only to rows with the same job links, and skewed join keys are detected again for every batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, concat_ws, greatest, lit

from jobloom.operators.skew import join_lookup, join_many
from jobloom.operators.stacking import union_by_name
from jobloom.plans.wide import prepare_postings
from jobloom.schemas import LINK_KEY, POSTING_COLUMNS, SERVED_COLUMNS, string_schema
from jobloom.sources.archives import LandingArea
from jobloom.sources.batch_log import BATCH_COLUMN, BatchLog
from jobloom.sources.catalog import read_table, register_view, to_served_schema
from jobloom.sources.csv_files import FEEDS, parse_files
from jobloom.streaming.runtime import Inbox, WatchedFolder, run_foreach_batch
from jobloom.workspace import materialize, materialize_with_aggregates

# Lineage columns identifying the source files of a wide row's posting, skill list and summary.
_ORIGIN_COLUMNS = tuple(f"origin_{feed_index}" for feed_index in range(len(FEEDS)))
_FEED_UNION_SCHEMA = string_schema(
    [*POSTING_COLUMNS, "job_skills", "job_summary", "origin"]
).add("feed", "integer")
_INGESTED_FILE_SCHEMA = (
    "folder string, file_name string, origin string, path string, size_bytes bigint"
)


def _union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Union the three feeds, dropping rows with a null job link and tagging the rest with a ``feed`` index."""
    return union_by_name(
        *(
            df.dropna(subset=LINK_KEY).withColumn("feed", lit(feed_index))
            for feed_index, df in enumerate(feeds)
        )
    )


class _IncrementalJoin:
    """Stores feed history and appends each joined row to ``wide`` in the batch where its last input arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        self._parts = BatchLog(spark, f"{folder}/parts", _FEED_UNION_SCHEMA, LINK_KEY)
        self.wide = BatchLog(
            spark,
            f"{folder}/table",
            string_schema([*SERVED_COLUMNS, *_ORIGIN_COLUMNS]),
            LINK_KEY,
        )

    def add(
        self, batch_df: DataFrame, batch_id: int, superseded_df: DataFrame | None = None
    ) -> None:
        """Store and join a micro-batch. Rows whose ``origin`` is in ``superseded_df`` are excluded from the join."""
        if batch_id in self.wide.batches():
            return

        def select_feed(union_df: DataFrame, feed_index: int) -> DataFrame:
            feed_df = union_df.filter(col("feed") == feed_index).select(
                *FEEDS[feed_index].columns, "origin", BATCH_COLUMN
            )
            if superseded_df is not None:
                feed_df = join_lookup(feed_df, superseded_df, ["origin"], "left_anti")
            return feed_df.withColumnsRenamed(
                {
                    "origin": _ORIGIN_COLUMNS[feed_index],
                    BATCH_COLUMN: f"{_ORIGIN_COLUMNS[feed_index]}_batch",
                }
            )

        affected_df = new_df = self._parts.write(batch_df, batch_id).withColumn(
            BATCH_COLUMN, lit(batch_id).cast("long")
        )
        if self._parts.batches() != [batch_id]:
            # An existing posting produces new rows only when a new skill list or summary arrives.
            previous_df = self._parts.matching(new_df.filter(col("feed") > 0)).filter(
                col(BATCH_COLUMN) < batch_id
            )
            affected_df = new_df.unionByName(previous_df)
        # Prune links without a posting before the join, regardless of how many summaries they have.
        postings_df, (n_links,) = materialize_with_aggregates(
            prepare_postings(select_feed(affected_df, 0)),
            approx_count_distinct(*LINK_KEY),
        )
        matching_df = self._parts.matching(postings_df, n_links)
        join_inputs = [
            postings_df,
            select_feed(matching_df, 1),
            select_feed(matching_df, 2),
        ]
        latest_input_batch = greatest(
            *(f"{origin_column}_batch" for origin_column in _ORIGIN_COLUMNS)
        )
        self.wide.write(
            join_many(join_inputs, LINK_KEY).filter(latest_input_batch == batch_id),
            batch_id,
        )


def join_feeds(
    postings: Inbox, skills: Inbox, summaries: Inbox, folder: str
) -> DataFrame:
    """Append each wide row to a table once its posting, skill list and summary have all arrived."""
    incremental_join = _IncrementalJoin(postings.spark, folder)
    feeds_df = _union_feeds([postings.stream(), skills.stream(), summaries.stream()])
    run_foreach_batch(
        feeds_df.withColumn("origin", lit(None).cast("string")),
        incremental_join.add,
        folder,
    )
    return to_served_schema(incremental_join.wide.read())


def serve_archives(
    archives: WatchedFolder | Inbox, table: str, folder: str
) -> DataFrame:
    """Publish the wide rows from the latest version of each file as ``table`` and read it from the catalog.

    Each micro-batch extracts and parses only its own archives, appends the newly joined rows, and records which
    files are superseded. The table is a view that excludes rows from those files. The view is updated atomically
    after the batch is fully written, so readers still see the previous data if a batch fails.
    """
    spark = archives.spark
    landing_area = LandingArea(spark, f"{folder}/landing")
    incremental_join = _IncrementalJoin(spark, folder)
    file_key = ["folder", "file_name"]
    ingested_log = BatchLog(spark, f"{folder}/files", _INGESTED_FILE_SCHEMA, file_key)
    superseded_log = BatchLog(spark, f"{folder}/withdrawn", "origin string", ["origin"])

    def publish_view() -> None:
        committed_filter = (
            f"{BATCH_COLUMN} <= {max(incremental_join.wide.batches(), default=-1)}"
        )
        superseded_subquery = (
            f"(SELECT origin FROM {superseded_log.declare()} WHERE {committed_filter})"
        )
        anti_joins = " ".join(
            f"ANTI JOIN {superseded_subquery} ON {origin_column} = origin"
            for origin_column in _ORIGIN_COLUMNS
        )
        columns = ", ".join(SERVED_COLUMNS)
        register_view(
            spark,
            table,
            f"SELECT {columns} FROM {incremental_join.wide.declare()} {anti_joins} WHERE {committed_filter}",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        landing_area.land(batch_df)
        latest_files_df = landing_area.files().join(batch_df, "archive_id", "left_semi")
        files_df = ingested_log.write(
            latest_files_df.withColumn(
                "origin", concat_ws("/", lit(batch_id), *file_key)
            ),
            batch_id,
        )
        previous_files_df = ingested_log.matching(files_df).filter(
            col(BATCH_COLUMN) < batch_id
        )
        superseded_log.write(
            previous_files_df.join(files_df, file_key, "left_semi"), batch_id
        )
        feeds_df = _union_feeds(
            [parse_files(files_df, feed, keep=["origin"]) for feed in FEEDS]
        )
        incremental_join.add(
            feeds_df, batch_id, superseded_log.read().select("origin").distinct()
        )
        publish_view()

    run_foreach_batch(archives.stream(), process_batch, folder)
    # The catalog may be empty after a restart, so register the view even if there was no new data.
    publish_view()
    return read_table(spark, table)
