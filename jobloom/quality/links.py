"""Consistency checks across the three feeds.

Each check unions the feeds and aggregates them by link, so no join is needed and a hot link is
reduced to one row per task before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    ltrim,
    when,
    xxhash64,
)

from jobloom.functions.skills import has_any_skill
from jobloom.operators.stacking import union_by_name
from jobloom.schemas import LINK_KEY

# Column names for a link's row count and presence flag in each feed.
_ROW_COUNTS = ("posting_rows", "skill_rows", "summary_rows")
_PRESENCE_FLAGS = ("in_postings", "in_skills", "in_summaries")


def _count_rows(
    feeds: tuple[DataFrame, ...],
    marker_fn: Callable[[DataFrame], Column],
    *aggregates: Column,
) -> DataFrame:
    """Count each link's rows per feed.

    ``marker_fn`` must produce a non-null value for each row. ``aggregates`` can reference each feed's marker column.
    """
    marked_feeds = [
        feed.select(*LINK_KEY, marker_fn(feed).alias(f"_{name}"))
        for name, feed in zip(_ROW_COUNTS, feeds)
    ]
    counts = [count(f"_{name}").alias(name) for name in _ROW_COUNTS]
    wide_rows = col("posting_rows") * col("skill_rows") * col("summary_rows")
    return (
        union_by_name(*marked_feeds)
        .groupBy(*LINK_KEY)
        .agg(*counts, *aggregates)
        .withColumn("wide_rows", wide_rows)
    )


def audit_join_losses(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Count links, input rows and resulting wide rows, grouped by which feeds contain the link.

    Rows with a null link are reported as absent from all feeds.
    """
    has_link = col("job_link").isNotNull()
    presence_flags = [
        (has_link & (col(count_column) > 0)).alias(name)
        for name, count_column in zip(_PRESENCE_FLAGS, _ROW_COUNTS)
    ]
    return (
        _count_rows((postings, skills, summaries), lambda feed: lit(True))
        .groupBy(presence_flags)
        .agg(
            count("job_link").alias("link_count"),
            *[F.sum(name).alias(name) for name in _ROW_COUNTS],
            F.sum(when(has_link, col("wide_rows")).otherwise(0)).alias("wide_rows"),
        )
    )


def _hash_row(feed: DataFrame) -> Column:
    # xxhash64 skips nulls, so their positions are hashed as well.
    return xxhash64(*feed.columns, *map(isnull, feed.columns))


def find_duplicate_links(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return the links duplicated in any feed, flagging whether their rows conflict or are exact duplicates."""
    hash_mismatches = [F.min(f"_{name}") != F.max(f"_{name}") for name in _ROW_COUNTS]
    feeds = tuple(
        feed.dropna(subset="job_link") for feed in (postings, skills, summaries)
    )
    return (
        _count_rows(feeds, _hash_row, greatest(*hash_mismatches).alias("conflicting"))
        .filter(greatest(*_ROW_COUNTS) > 1)
        .select(*LINK_KEY, *_ROW_COUNTS, "wide_rows", "conflicting")
    )


def build_rescrape_worklist(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return postings whose skills or summary are missing or blank, flagging those wrongly marked as fetched."""
    link_flags = union_by_name(
        postings.select(
            *LINK_KEY,
            lit(True).alias("posted"),
            (col("got_ner") == "t").alias("claims_skills"),
            (col("got_summary") == "t").alias("claims_summary"),
            (col("is_being_worked") == "t").alias("in_progress"),
        ),
        skills.select(*LINK_KEY, has_any_skill("job_skills").alias("has_skills")),
        summaries.select(*LINK_KEY, (ltrim("job_summary") != "").alias("has_summary")),
    ).dropna(subset="job_link")
    flag_aggregates = [
        (count_if(name) > 0).alias(name)
        for name in link_flags.columns
        if name not in LINK_KEY
    ]
    needs_skills = ~col("has_skills")
    needs_summary = ~col("has_summary")
    flag_wrong = (needs_skills & col("claims_skills")) | (
        needs_summary & col("claims_summary")
    )
    return (
        link_flags.groupBy(*LINK_KEY)
        .agg(*flag_aggregates)
        .filter(col("posted") & (needs_skills | needs_summary))
        .select(
            *LINK_KEY,
            needs_skills.alias("needs_skills"),
            needs_summary.alias("needs_summary"),
            flag_wrong.alias("flag_wrong"),
            "in_progress",
        )
    )
