"""Survival analysis of job postings, based on the scraper's status checks.

A posting that was still open at its last check is right-censored: its observed lifetime is only a lower
bound. Dropping these postings, or treating them as closed, would bias the lifetime estimates downwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    greatest,
    product,
    struct,
    try_divide,
    when,
)

from jobloom.functions.times import parse_date, utc_date
from jobloom.operators.skew import join_lookup
from jobloom.plans.skill_sets import with_skills
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize

GROUP_KEYS = ("search_position", "job_level")


def _aggregate_checks(checks: DataFrame) -> DataFrame:
    """Return each link's latest open check (``last_open``) and its latest closed check per day (``closings``)."""
    latest_by_status = {
        status: F.max(when(col("status") == status, col("checked_at")))
        for status in ("open", "closed")
    }
    return (
        checks.filter(col("status").isin(*latest_by_status))
        .groupBy(*LINK_KEY, utc_date("checked_at"))
        .agg(
            *(
                checked_at.alias(status)
                for status, checked_at in latest_by_status.items()
            )
        )
        .groupBy(*LINK_KEY)
        .agg(F.max("open").alias("last_open"), collect_list("closed").alias("closings"))
    )


def compute_link_lifetimes(postings: DataFrame, checks: DataFrame) -> DataFrame:
    """Return each dated link's initial position and level, ``days_open`` since first seen, and ``closed`` flag.

    A link closes at the first closed check after its last open check. Failed checks and checks before its
    first-seen date are ignored.
    """
    dated = postings.withColumn("start", parse_date("first_seen")).dropna(
        subset=["job_link", "start"]
    )
    nulls_last = [
        field
        for name in GROUP_KEYS
        for field in (col(name).isNull().alias(f"no_{name}"), name)
    ]
    links = (
        dated.groupBy(*LINK_KEY)
        .agg(F.min(struct("start", *nulls_last)).alias("first"))
        .select(*LINK_KEY, "first.*")
    )
    start_date = col("start")
    last_open = col("last_open")
    closed_at = array_min(
        F.filter(
            "closings",
            lambda ts: (utc_date(ts) >= start_date)
            & (last_open.isNull() | (ts > last_open)),
        )
    )
    end_date = greatest(utc_date(coalesce(closed_at, last_open)), start_date)
    return links.join(
        _aggregate_checks(checks).hint("merge"), "job_link", "left"
    ).select(
        *LINK_KEY,
        *GROUP_KEYS,
        date_diff(end_date, start_date).alias("days_open"),
        closed_at.isNotNull().alias("closed"),
    )


def compute_survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve and median days open for each position and level.

    Links are pre-aggregated, so each window partition holds one row per day.
    """
    window = Window.partitionBy(*GROUP_KEYS)
    counts = lifetimes.groupBy(*GROUP_KEYS, "days_open").agg(
        count_if("closed").alias("closed_count"),
        count_if(~col("closed")).alias("censored_count"),
    )
    at_risk = F.sum(col("closed_count") + col("censored_count")).over(
        window.orderBy(desc("days_open"))
    )
    survival = product(1 - col("closed_count") / col("at_risk")).over(
        window.orderBy("days_open")
    )
    median = F.min(when(F.round("survival", 9) <= 0.5, col("days_open"))).over(window)
    return (
        counts.select(
            *GROUP_KEYS,
            "days_open",
            at_risk.alias("at_risk"),
            "closed_count",
            "censored_count",
        )
        .withColumn("survival", survival)
        .withColumn("median_days", median)
    )


def compute_closing_ratios(lifetimes: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute each skill's ratio of observed to expected closures, adjusting for position, level and exposure time.

    A ``closing_ratio`` well below 1 indicates a skill that is hard to hire for.
    """
    exposure = (col("days_open") + 1).alias("exposure")
    links = materialize(
        lifetimes.select(
            *LINK_KEY, struct(*GROUP_KEYS).alias("group"), "closed", exposure
        )
    )
    hazard_rates = links.groupBy("group").agg(
        (count_if("closed") / F.sum("exposure")).alias("rate")
    )
    skill_group_totals = (
        with_skills(links, skills, one_per_link=True)
        .groupBy("skill", "group")
        .agg(
            count("*").alias("links"),
            count_if("closed").alias("closed"),
            F.sum("exposure").alias("exposure"),
        )
    )
    return (
        join_lookup(materialize(skill_group_totals), hazard_rates, ["group"])
        .groupBy("skill")
        .agg(
            F.sum("links").alias("link_count"),
            F.sum("closed").alias("closed_count"),
            F.sum(col("exposure") * col("rate")).alias("expected_count"),
        )
        .withColumn("closing_ratio", try_divide("closed_count", "expected_count"))
    )
