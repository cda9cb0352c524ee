"""Skill demand by title, market, position and week. Each link is counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    broadcast,
    coalesce,
    col,
    count_distinct,
    date_add,
    date_diff,
    desc,
    explode,
    greatest,
    lag,
    lit,
    lower,
    when,
)

from jobloom.functions.skills import split_skills
from jobloom.functions.text import contains_pattern
from jobloom.functions.times import week_start
from jobloom.operators.pruning import prune_join_inputs, prefilter_by_keys
from jobloom.operators.ranking import argmax, number_rows, top_k_per_group
from jobloom.operators.skew import join_lookup
from jobloom.operators.text_joins import phrase_join
from jobloom.plans.links import get_first_seen_dates, get_longest_per_link
from jobloom.plans.skill_sets import (
    SkillDemand,
    SkillSets,
    count_links_per_skill,
    skill_demand,
)
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize

MARKET_KEYS = ("search_country", "search_position")


def _share() -> Column:
    return (col("link_count") / col("link_total")).alias("share")


def rank_normalised_skills(
    postings: DataFrame, skills: DataFrame, title: str, k: int = 100
) -> DataFrame:
    """Return a title's top ``k`` skills by link count, ignoring case and spacing in titles and skills.

    Each skill is labelled with its most frequent spelling.
    """
    matching_postings = postings.filter(
        contains_pattern(lower("job_title"), lower(lit(title)))
    )
    (skills,) = prune_join_inputs(matching_postings, [skills], LINK_KEY)
    spellings = array_except(split_skills("job_skills", trim=True), array(lit("")))
    link_skills = materialize(
        join_lookup(
            skills,
            matching_postings.select(*LINK_KEY).distinct().hint("merge"),
            LINK_KEY,
        )
        .select(*LINK_KEY, explode(spellings).alias("label"))
        .distinct()
        .withColumn("skill", lower("label"))
    )
    top_skills = (
        link_skills.groupBy("skill")
        .agg(count_distinct("job_link").alias("link_count"))
        .orderBy(desc("link_count"), "skill")
        .limit(k)
    )
    labels = (
        link_skills.groupBy("skill", "label")
        .count()
        .groupBy("skill")
        .agg(argmax("label", "count").alias("label"))
    )
    return (
        labels.join(top_skills, "skill")
        .withColumn("link_total", link_skills.agg(count_distinct("job_link")).scalar())
        .select("skill", "label", "link_count", _share())
    )


def rank_skills_by_market(
    postings: DataFrame, skills: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` skills per country and position, with their share of links."""
    demand = skill_demand(
        postings.dropna(subset=list(MARKET_KEYS)), skills, MARKET_KEYS
    )
    top = top_k_per_group(
        demand.per_skill, MARKET_KEYS, [desc("link_count"), "skill"], k
    )
    return top.join(demand.per_group, list(MARKET_KEYS)).select(
        *MARKET_KEYS, "place", "skill", "link_count", _share()
    )


def find_distinctive_skills(
    postings: DataFrame, skills: DataFrame, min_links: int = 5, k: int = 10
) -> DataFrame:
    """Return each position's top ``k`` skills by lift (share within the position / overall share)."""
    position = col("search_position")
    # Also count every link under a null position, which represents the whole market.
    position_groups = explode(array_distinct(array(position, lit(None)))).alias(
        "search_position"
    )
    demand = skill_demand(
        postings.select(*LINK_KEY, position_groups), skills, ["search_position"]
    )
    overall_counts = demand.per_skill.filter(position.isNull()).select(
        "skill", col("link_count").alias("overall")
    )
    frequent_skills = demand.per_skill.filter(
        position.isNotNull() & (col("link_count") >= min_links)
    )
    # Within a position, lift is proportional to this ratio; 25 decimal places keep the ordering exact.
    ratio = col("link_count").cast("decimal(25,12)") / col("overall").cast(
        "decimal(12,0)"
    )
    top = top_k_per_group(
        join_lookup(frequent_skills, overall_counts, ["skill"]),
        ["search_position"],
        [ratio.desc(), desc("link_count"), "skill"],
        k,
    )
    total_links = (
        demand.per_group.filter(position.isNull()).select("link_total").scalar()
    )
    lift = (_share() / (col("overall") / total_links)).alias("lift")
    return top.join(demand.per_group, "search_position").select(
        position, "place", "skill", "link_count", lift
    )


def compute_title_skill_gap(
    postings: DataFrame, skills: DataFrame, source: str, target: str
) -> DataFrame:
    """Rank all skills of two titles by their share of target links minus their share of source links."""
    sides = {"source": source, "target": target}
    side_labels = [
        when(contains_pattern("job_title", lit(title)), side)
        for side, title in sides.items()
    ]
    memberships = postings.select(
        *LINK_KEY, explode(array(side_labels)).alias("side")
    ).dropna()
    demand = skill_demand(
        memberships, prefilter_by_keys(skills, memberships, LINK_KEY), ["side"]
    )
    # An empty group has no counts, so defaulting its size to 1 gives shares of 0.
    group_sizes = dict.fromkeys(sides, 1) | dict(demand.per_group.collect())
    counts = demand.per_skill.groupBy("skill").agg(
        *[
            F.sum(when(col("side") == side, col("link_count")).otherwise(0)).alias(
                f"{side}_count"
            )
            for side in sides
        ]
    )
    shares = counts.withColumns(
        {f"{side}_share": col(f"{side}_count") / group_sizes[side] for side in sides}
    )
    # Cross-multiply so that the difference in shares is an integer and ties are exact.
    gap = (
        col("target_count").cast("decimal(18,0)") * group_sizes["source"]
        - col("source_count").cast("decimal(18,0)") * group_sizes["target"]
    )
    return number_rows(shares, [gap.desc(), "skill"])


def _compute_weekly_demand(postings: DataFrame, skills: DataFrame) -> SkillDemand:
    link_weeks = (
        get_first_seen_dates(postings)
        .select(*LINK_KEY, week_start("first_seen").alias("week_start"))
        .dropna()
    )
    return skill_demand(link_weeks, skills, ["week_start"], one_per_link=True)


def compute_weekly_skill_trend(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute each skill's share of the links first seen in a week, along with its previous week's share.

    The previous share is 0 if that week had links but none with the skill, and null if it had no links.
    """
    demand = _compute_weekly_demand(postings, skills)
    skill_window = Window.partitionBy("skill").orderBy("week_start")
    is_consecutive_week = (
        date_diff("week_start", lag("week_start").over(skill_window)) == 7
    )
    previous_count = when(
        is_consecutive_week, lag("link_count").over(skill_window)
    ).otherwise(0)
    previous_totals = demand.per_group.select(
        date_add("week_start", 7).alias("week_start"),
        col("link_total").alias("previous_total"),
    )
    # The totals are safe to broadcast: one row per calendar week, regardless of the number of links.
    return (
        demand.per_skill.withColumn("previous_count", previous_count)
        .join(broadcast(demand.per_group), "week_start")
        .join(broadcast(previous_totals), "week_start", "left")
        .withColumn("previous_share", col("previous_count") / col("previous_total"))
        .select("skill", "week_start", "link_count", _share(), "previous_share")
    )


def forecast_skill_demand(
    postings: DataFrame, skills: DataFrame, min_links: int = 20
) -> DataFrame:
    """Forecast next week's link count per skill with a least-squares linear fit of its weekly counts.

    The fit needs only two sums per skill, so weeks without the skill do not have to be zero-filled.
    """
    demand = _compute_weekly_demand(postings, skills)
    min_week, max_week = demand.per_group.agg(
        F.min("week_start"), F.max("week_start")
    ).first()
    num_weeks = (max_week - min_week).days // 7 + 1 if min_week else 0
    first_week = lit(min_week).cast("date")
    # Double each week's offset from the series midpoint to keep it an integer.
    offset = (date_diff("week_start", first_week) / 7).cast("long") * 2 - (
        num_weeks - 1
    )
    regression_sums = demand.per_skill.groupBy("skill").agg(
        F.sum("link_count").alias("link_count"),
        F.sum(offset * col("link_count")).alias("moment"),
    )
    slope = col("moment") * 6 / max(num_weeks**3 - num_weeks, 1)
    forecast = col("link_count") / num_weeks + slope * (num_weeks + 1) / 2
    return regression_sums.filter(col("link_count") >= min_links).select(
        "skill",
        "link_count",
        F.round(slope, 6).alias("slope"),
        date_add(first_week, 7 * num_weeks).alias("forecast_week"),
        F.round(greatest(forecast, lit(0.0)), 6).alias("forecast"),
    )


def tag_skills_in_summaries(
    skills: DataFrame, summaries: DataFrame, min_links: int = 10
) -> DataFrame:
    """Find known skills mentioned in each link's longest summary and flag those in its skill list.

    A skill is known if at least ``min_links`` links have it.
    """
    skill_sets = materialize(SkillSets(skills).rows)
    counts = count_links_per_skill(skill_sets.select(explode("skills").alias("skill")))
    known_skills = materialize(
        counts.filter(col("link_count") >= min_links).select("skill")
    )
    mentions = phrase_join(get_longest_per_link(summaries, "job_summary"), known_skills)
    overflow_skills = skill_sets.filter(~col("head")).select(
        *LINK_KEY, explode("skills").alias("skill"), lit(True).alias("own")
    )
    return (
        mentions.join(skill_sets.filter("head").hint("merge"), "job_link", "left")
        .join(overflow_skills, [*LINK_KEY, "skill"], "left")
        .select(
            *LINK_KEY,
            "skill",
            coalesce("own", array_contains("skills", col("skill"))).alias("listed"),
        )
        .fillna(False)
    )
