"""Streaming aggregations over incoming postings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lag,
    lit,
    when,
)

from jobloom.dashboard import questions
from jobloom.functions.times import parse_date, utc_date
from jobloom.operators.pruning import prune_join_inputs
from jobloom.operators.ranking import top_k
from jobloom.operators.skew import join_lookup
from jobloom.operators.stacking import union_by_name
from jobloom.plans.links import with_processed_at
from jobloom.plans.wide import COPIES_COLUMN, count_per_link
from jobloom.schemas import LINK_KEY
from jobloom.sources.batch_log import BATCH_COLUMN, BatchLog
from jobloom.sources.keyed_table import CounterTable, KeyedTable
from jobloom.streaming.runtime import (
    Inbox,
    run_foreach_batch,
    deduplicate_stream,
    merge_into,
)
from jobloom.workspace import materialize, materialize_with_aggregates


def build_counted_skill_lists(skills: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each skill list to its link's summary count, which is the number of wide rows it produces per posting."""
    return materialize(
        join_lookup(
            skills, count_per_link(summaries, COPIES_COLUMN).hint("merge"), LINK_KEY
        )
    )


def live_top_skills(
    postings: Inbox, skill_lists: DataFrame, title: str, k: int, folder: str
) -> DataFrame:
    """Write a title's ``k`` most frequent skills after each batch, and return the final ranking.

    A state table holds counts for all skills, and each batch joins only the skill lists for its own links. Counts
    never decrease, so only the previous top ``k`` and the skills updated by the batch need to be ranked.
    """
    counts = CounterTable(
        postings.spark,
        f"{folder}/counts",
        "skill string, skill_count bigint",
        ["skill"],
    )
    ranking = KeyedTable(
        postings.spark,
        f"{folder}/table",
        "skill string, skill_count bigint, place int",
        ["place"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        (batch_skill_lists,) = prune_join_inputs(batch, [skill_lists], LINK_KEY)
        wide = join_lookup(
            batch_skill_lists, count_per_link(batch, "postings"), LINK_KEY
        )
        wide = wide.withColumn(COPIES_COLUMN, col(COPIES_COLUMN) * col("postings"))
        counts.write(questions.skill_counts(wide, questions.ANY_TITLE), batch_id)
        updated_counts = counts.current(counts.changes(batch_id).select("skill"))
        candidates = (
            union_by_name(updated_counts, ranking.written())
            .groupBy("skill")
            .agg(F.max("skill_count").alias("skill_count"))
        )
        ranking.write(top_k(candidates, questions.skill_order(), k), batch_id)

    run_foreach_batch(
        questions.filter_title(postings.stream(), title).select(*LINK_KEY),
        process_batch,
        folder,
    )
    return ranking.read()


def live_daily_counts(postings: Inbox, folder: str) -> DataFrame:
    """Maintain an exact count of distinct links per company and UTC processing date."""
    group_keys = ["processed_day", "company"]
    counts = CounterTable(
        postings.spark,
        f"{folder}/table",
        "processed_day date, company string, link_count bigint",
        group_keys,
    )
    events = (
        with_processed_at(postings.stream())
        .select(utc_date("processed_at").alias("processed_day"), "company", *LINK_KEY)
        .dropna(subset="processed_day")
    )

    def count_links(new_events: DataFrame) -> DataFrame:
        return new_events.groupBy(group_keys).agg(count("*").alias("link_count"))

    return merge_into(counts, deduplicate_stream(events), folder, count_links)


def _with_session_bounds(days: DataFrame, max_gap_days: int) -> DataFrame:
    """Add the session start and end day to each row. Each window partition holds one row per calendar day."""
    company_window = Window.partitionBy("company").orderBy("day")
    continues_session = (
        date_diff("day", lag("day").over(company_window)) <= max_gap_days
    )
    return (
        days.withColumn(
            "start_day", when(continues_session, None).otherwise(col("day"))
        )
        .withColumn("start_day", F.max("start_day").over(company_window))
        .withColumn(
            "end_day", F.max("day").over(Window.partitionBy("company", "start_day"))
        )
    )


def live_hiring_bursts(
    postings: Inbox, max_gap_days: int, min_links: int, folder: str
) -> DataFrame:
    """Maintain sessions in which a company's consecutive postings are at most ``max_gap_days`` apart.

    Spark's session windows require a watermark and cannot count distinct links. Instead, the table stores one row per
    company and active day, with the count on the session's first day. Each batch checks its links against the history
    of the affected sessions and adds only the new ones. Only sessions merged by a late row are fully recounted.
    """
    spark = postings.spark
    company_day_key = ["company", "day"]
    events = (
        postings.stream()
        .select("company", parse_date("first_seen").alias("day"), *LINK_KEY)
        .dropna()
    )
    event_log = BatchLog(spark, f"{folder}/sightings", events.schema, ["company"])
    session_table = KeyedTable(
        spark,
        f"{folder}/table",
        "company string, day date, end_day date, link_count bigint",
        company_day_key,
    )
    session_window = Window.partitionBy("company", "start_day")
    is_merged = col("merged")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in session_table.versions():
            return
        new_events = event_log.write(batch.distinct(), batch_id)
        days = union_by_name(
            new_events, session_table.current(new_events.select("company"))
        ).groupBy(company_day_key)
        days = days.agg(
            (count(*LINK_KEY) > 0).alias("touched"),
            F.max("link_count").alias("counted"),
        )
        sessions = _with_session_bounds(days, max_gap_days).withColumns(
            {
                "touched": bool_or("touched").over(session_window),
                "merged": count("counted").over(session_window) > 1,
                "counted": coalesce(F.sum("counted").over(session_window), lit(0)),
            }
        )
        sessions, (min_day, max_day, any_merged) = materialize_with_aggregates(
            sessions.filter("touched"),
            F.min("day").cast("string"),
            F.max("day").cast("string"),
            bool_or(is_merged),
        )
        history = event_log.matching(new_events).filter(
            col("day").between(min_day, max_day)
        )
        (link_history,) = prune_join_inputs(
            new_events, [history], ["company", *LINK_KEY]
        )
        session_links = join_lookup(
            link_history, sessions.filter(~is_merged), company_day_key
        )
        if any_merged:
            session_links = session_links.unionByName(
                join_lookup(history, sessions.filter(is_merged), company_day_key)
            )
        counts = (
            session_links.groupBy(
                "company", "start_day", "merged", "counted", *LINK_KEY
            )
            .agg((is_merged | (F.min(BATCH_COLUMN) == batch_id)).alias("counts"))
            .groupBy("company", col("start_day").alias("day"))
            .agg(
                (
                    count_if("counts")
                    + F.max(when(is_merged, 0).otherwise(col("counted")))
                ).alias("link_count")
            )
        )
        session_table.write(sessions.join(counts, company_day_key, "left"), batch_id)

    run_foreach_batch(events, process_batch, folder)
    return (
        session_table.read()
        .filter(col("link_count") >= min_links)
        .withColumnRenamed("day", "start_day")
    )
