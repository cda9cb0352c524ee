"""Repost detection, posting similarity and career paths between positions."""

from itertools import pairwise, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    ltrim,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from jobloom.operators.components import aggregate_over_components
from jobloom.operators.ranking import top_k_per_group
from jobloom.operators.routes import find_shortest_paths
from jobloom.operators.similar_sets import find_overlapping_sets, find_similar_sets
from jobloom.operators.skew import join_lookup
from jobloom.operators.task_sizes import limit_task_size
from jobloom.plans.links import get_longest_per_link
from jobloom.plans.skill_sets import SkillSets, with_skills
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize


def _hash_match_key(*columns: str) -> Column:
    """Hash the columns into a match key, or return null if any of them is null or blank."""
    all_populated = least(
        *[coalesce(ltrim(name) != "", lit(False)) for name in columns], lit(True)
    )
    return when(all_populated, sha2(to_json(struct(*columns)), 256))


def find_repost_groups(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each link with the minimum link and the size of its repost group.

    Links from the same company match if they have the same title and location or the same longest
    summary. Matches are transitive. Each link is connected only to the minimum link per match key,
    so the number of edges is linear in the size of a group of duplicates.
    """
    valid_postings = postings.dropna(subset="job_link")
    summary_hashes = get_longest_per_link(summaries, "job_summary").select(
        *LINK_KEY, _hash_match_key("job_summary").alias("text")
    )
    attributes = valid_postings.select(
        *LINK_KEY, "company", "job_title", "job_location"
    )
    match_keys = array(
        _hash_match_key("company", "job_title", "job_location"),
        _hash_match_key("company", "text"),
    )
    keyed_links = materialize(
        join_lookup(attributes, summary_hashes.hint("merge"), LINK_KEY, "left")
        .select(*LINK_KEY, explode(match_keys).alias("tie"))
        .dropna()
    )
    match_groups = keyed_links.groupBy("tie").agg(
        F.min("job_link").alias("b"), count("*").alias("rows")
    )
    edges = join_lookup(
        keyed_links, match_groups.filter(col("rows") > 1), ["tie"]
    ).withColumnRenamed("job_link", "a")
    aggregates = (F.min("job_link").alias("group_link"), count("*").alias("group_size"))
    return aggregate_over_components(
        valid_postings.select(*LINK_KEY).distinct(), "job_link", edges, *aggregates
    )


def _find_oversized_links(skill_sets: SkillSets, threshold: float) -> list[str]:
    """Return links whose skill sets are too large to reach the similarity threshold with any other link."""
    sizes = skill_sets.rows.groupBy(*LINK_KEY).agg(F.sum(size("skills")).alias("size"))
    largest = sizes.orderBy(desc("size")).limit(len(skill_sets.hot) + 1).collect()
    oversized_pairs = takewhile(
        lambda pair: pair[1].size / pair[0].size < threshold, pairwise(largest)
    )
    return [larger.job_link for larger, _ in oversized_pairs]


def find_similar_postings(
    skills: DataFrame, threshold: float = 0.8, min_skills: int = 8
) -> DataFrame:
    """Find pairs of links whose skill sets have a Jaccard similarity of at least ``threshold``.

    Reported similarities are exact. Identical sets are always found; recall for other pairs is above 99%.
    """
    skill_sets = SkillSets(skills)
    complete_sets = skill_sets.gathered(
        lambda hot_df: hot_df.filter(
            ~col("job_link").isin(_find_oversized_links(skill_sets, threshold))
        )
    )
    with limit_task_size(skills):
        pairs = find_similar_sets(
            complete_sets.select(*LINK_KEY, "skills").toDF("id", "members"),
            threshold,
            min_skills,
        )
    return pairs.toDF("link_a", "link_b", "similarity")


def find_career_paths(
    postings: DataFrame, skills: DataFrame, core_size: int = 20, min_shared: int = 7
) -> DataFrame:
    """Return the shortest path length and next hop from each position to every reachable position.

    Two positions are adjacent if they share at least ``min_shared`` of their top ``core_size`` skills.
    """
    positions = postings.select(*LINK_KEY, col("search_position").alias("id")).dropna()
    counts = with_skills(positions, skills).groupBy("id", "skill").count()
    core_skills = materialize(
        top_k_per_group(counts, ["id"], [desc("count"), "skill"], core_size)
    )
    frequencies = core_skills.groupBy("skill").agg(count("*").alias("holders"))
    skills_by_frequency = sort_array(collect_list(struct("holders", "skill")))["skill"]
    skill_sets = materialize(
        join_lookup(core_skills, frequencies, ["skill"])
        .groupBy("id")
        .agg(skills_by_frequency.alias("members"))
    )
    paths = find_shortest_paths(find_overlapping_sets(skill_sets, min_shared))
    return paths.toDF("from_position", "to_position", "moves", "next_position")
