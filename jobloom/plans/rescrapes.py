"""Incremental loads of the postings feed: change detection, upserts and version history.

A row with a malformed or missing timestamp is treated as older than any other.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from jobloom.operators.ordered import with_adjacent_value, running_total, assign_slices
from jobloom.operators.ranking import get_last_per_key
from jobloom.operators.skew import find_hot_keys
from jobloom.operators.stacking import union_by_name
from jobloom.plans.links import with_processed_at
from jobloom.schemas import (
    RETAINED_POSTING_COLUMNS,
    LINK_KEY,
    POSTING_COLUMNS,
    TRACKED_COLUMNS,
    string_schema,
)
from jobloom.sources.keyed_table import KeyedTable


def iter_daily_batches(rescrapes: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of re-scraped rows per ``delivery_day``, oldest first."""
    for (day,) in sorted(rescrapes.select("delivery_day").distinct().collect()):
        yield rescrapes.filter(col("delivery_day") == day)


class PostingStore:
    """A table of the latest record for each link, maintained by batch upserts."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = string_schema(POSTING_COLUMNS).add("delivery_day", "date")
        self.table = KeyedTable(
            spark, folder, schema.add("processed_at", "timestamp"), LINK_KEY
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch: insert new links and update existing ones where the batch has a newer row.

        Timestamp ties are broken by delivery day, then by column values. This is a total ordering, so
        batches can be replayed or arrive out of order. Only inserted and updated rows are written.
        """
        incoming_df = with_processed_at(batch).withColumn("stored", lit(False))
        existing_df = self.table.written(batch.select(*LINK_KEY)).withColumn(
            "stored", lit(True)
        )
        order_by = ["processed_at", "delivery_day", *POSTING_COLUMNS[1:], "stored"]
        latest_df = get_last_per_key(
            union_by_name(existing_df, incoming_df), LINK_KEY, order_by
        )
        self.table.write(latest_df.filter(~col("stored")))

    def read(self) -> DataFrame:
        """Return one row per link. ``delivery_day`` is null for rows from the initial load."""
        return self.table.read().select(*RETAINED_POSTING_COLUMNS, "delivery_day")


def _select_tracked_states(postings: DataFrame) -> DataFrame:
    state = struct(*TRACKED_COLUMNS).alias("state")
    return with_processed_at(postings).select(*LINK_KEY, "processed_at", state)


def classify_rescrape_changes(postings: DataFrame, rescrapes: DataFrame) -> DataFrame:
    """Classify each re-scraped link as new, stale, changed or unchanged, and list its changed columns."""

    def get_latest_states(df: DataFrame, alias: str) -> DataFrame:
        return (
            _select_tracked_states(df)
            .groupBy(*LINK_KEY)
            .agg(F.max(struct("processed_at", "state")).alias(alias))
        )

    old, new = col("old"), col("new")
    # Inside a struct, a null timestamp sorts first instead of making the comparison null.
    is_stale = struct(new.processed_at) < struct(old.processed_at)
    status = (
        when(old.isNull(), "new")
        .when(is_stale, "stale")
        .when(new.state != old.state, "changed")
        .otherwise("unchanged")
    )
    changed_names = [
        when(~new.state[name].eqNullSafe(old.state[name]), name)
        for name in TRACKED_COLUMNS
    ]
    changed_columns = when(
        col("status") == "changed", concat_ws(",", *changed_names)
    ).otherwise("")
    return (
        get_latest_states(rescrapes, "new")
        .join(get_latest_states(postings, "old").hint("merge"), "job_link", "left")
        .withColumn("status", status)
        .select(*LINK_KEY, "status", changed_columns.alias("changed_columns"))
    )


def build_posting_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history for each link. The current version has a null ``valid_to``.

    Consecutive observations with equal tracked columns collapse into one version. Without hot keys
    this takes a single shuffle; otherwise, each link's rows are split into time slices to handle skew.
    """
    time_col = "valid_from"
    timestamped_df = (
        _select_tracked_states(observations)
        .withColumnRenamed("processed_at", time_col)
        .dropna(subset=time_col)
    )
    has_hot_keys = bool(find_hot_keys(observations, LINK_KEY))

    def slice_if_skewed(df: DataFrame) -> DataFrame:
        return assign_slices(df, LINK_KEY, time_col) if has_hot_keys else df

    states = get_last_per_key(
        timestamped_df if has_hot_keys else timestamped_df.repartition(*LINK_KEY),
        [*LINK_KEY, time_col],
        ["state"],
    )
    states_with_previous = with_adjacent_value(
        slice_if_skewed(states), LINK_KEY, time_col, "state", "previous"
    )
    version_starts = states_with_previous.filter(
        ~col("state").eqNullSafe(col("previous"))
    ).select(states.columns)
    versions = running_total(
        slice_if_skewed(version_starts), LINK_KEY, time_col, lit(1), "version_no"
    )
    history = with_adjacent_value(
        versions, LINK_KEY, time_col, time_col, "valid_to", following=True
    )
    return history.select(
        *LINK_KEY, col("version_no").cast("int"), "state.*", time_col, "valid_to"
    )
