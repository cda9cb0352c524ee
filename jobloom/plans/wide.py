"""The wide table: postings joined with their skill lists and summaries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from jobloom.functions.times import parse_instant, utc_date
from jobloom.operators.ranking import get_last_per_key
from jobloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot_key,
    join_many,
    salted_join,
)
from jobloom.plans.links import get_longest_per_link, with_processed_at
from jobloom.schemas import LINK_KEY, POSTING_COLUMNS
from jobloom.sources.catalog import to_served_schema

# Number of wide-table rows represented by each row of ``build_counted_wide_rows``.
COPIES_COLUMN = "copies"


def prepare_postings(postings: DataFrame) -> DataFrame:
    """Drop the scraper's in-progress flag and add ``last_processed_day``, the UTC date as a string.

    The date is null if the timestamp is malformed.
    """
    is_timestamp = dict(postings.dtypes)["last_processed_time"] == "timestamp"
    processed_at = (
        "last_processed_time" if is_timestamp else parse_instant("last_processed_time")
    )
    return postings.drop("is_being_worked").withColumn(
        "last_processed_day", utc_date(processed_at).cast("string")
    )


def join_skills(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Inner-join postings to skills on the link, with one row per match. Unmatched postings are dropped."""
    return join_many([postings, skills], LINK_KEY)


def join_summaries(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Inner-join postings to summaries on the link, with one row per match. Unmatched postings are dropped."""
    return join_many([postings, summaries], LINK_KEY)


def build_wide_table(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Inner-join the three feeds on the exact link and return the result in the served schema.

    Null links never match and duplicate links fan out. Each feed is shuffled once.
    """
    return to_served_schema(
        join_many([prepare_postings(postings), skills, summaries], LINK_KEY)
    )


def copies(df: DataFrame) -> Column:
    """Return the number of wide rows each row represents: the ``copies`` column if present, otherwise 1."""
    return col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else lit(1).cast("long")


def build_counted_wide_rows(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build the given wide-table columns, counting duplicates in ``copies`` instead of materializing them.

    A feed that supplies none of the columns is pre-aggregated to a count per link before the join, so the
    summary texts are never read and a hot link shuffles only one row per task.
    """
    feeds = {
        "_postings": prepare_postings(postings),
        "_skills": skills,
        "_summaries": summaries,
    }
    join_inputs = [
        _prepare_counted_feed(
            feed.select(
                [column for column in feed.columns if column in (*LINK_KEY, *columns)]
            ),
            name,
        )
        for name, feed in feeds.items()
    ]
    return salted_join(join_inputs, LINK_KEY).select(
        *columns, math.prod(map(col, feeds)).alias(COPIES_COLUMN)
    )


def count_per_link(feed: DataFrame, count_column: str) -> DataFrame:
    """Count the rows for each link."""
    return feed.groupBy(*LINK_KEY).agg(count("*").alias(count_column))


def _prepare_counted_feed(
    feed: DataFrame, count_column: str
) -> tuple[DataFrame, HotKeys]:
    """Return the feed with a row count column for the join, along with its hot keys.

    Identical rows are pre-aggregated only for key-only feeds, where it is free, and for hot keys.
    """
    if feed.columns == list(LINK_KEY):
        return count_per_link(feed, count_column).hint("merge"), {}
    hot_keys = find_hot_keys(feed, LINK_KEY)
    counted = feed.withColumn(count_column, lit(1).cast("long"))
    if hot_keys:
        hot_counts = (
            feed.filter(is_hot_key(LINK_KEY, hot_keys))
            .groupBy(feed.columns)
            .agg(count("*").alias(count_column))
        )
        counted = counted.filter(~is_hot_key(LINK_KEY, hot_keys)).unionByName(
            hot_counts
        )
    return counted.hint("merge"), hot_keys


def build_deduplicated_wide_table(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Build a wide table with exactly one row per posting link.

    Each link's latest posting is left-joined to its longest skill list and its longest summary.
    """
    latest = get_last_per_key(
        with_processed_at(postings), LINK_KEY, ["processed_at", *POSTING_COLUMNS[1:]]
    )
    return to_served_schema(
        prepare_postings(latest)
        .join(
            get_longest_per_link(skills, "job_skills").hint("merge"), "job_link", "left"
        )
        .join(
            get_longest_per_link(summaries, "job_summary").hint("merge"),
            "job_link",
            "left",
        )
    )
