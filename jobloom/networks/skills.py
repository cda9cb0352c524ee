"""Analysis of the skill co-occurrence graph. Each link is counted once, with all of its skills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    size,
    sort_array,
    struct,
)

from jobloom.operators.centrality import count_neighbours, compute_pagerank
from jobloom.operators.communities import detect_communities
from jobloom.operators.components import aggregate_over_components
from jobloom.operators.edit_distance import build_single_edit_edges
from jobloom.operators.pairs import find_frequent_pairs, find_frequent_itemsets
from jobloom.operators.ranking import argmax
from jobloom.operators.skew import join_lookup
from jobloom.plans.skill_sets import (
    SkillBaskets,
    explode_link_skills,
    count_links_per_skill,
)
from jobloom.workspace import materialize


def find_skill_pairs(skills: DataFrame, min_links: int = 5) -> DataFrame:
    """Find skill pairs that co-occur in at least ``min_links`` links, with their confidence and lift."""
    baskets = SkillBaskets(skills, min_links)
    pairs = materialize(find_frequent_pairs(baskets.items, min_links))
    for side in ("a", "b"):
        skill_lookup = baskets.vocabulary.select("item", struct("skill", "link_count"))
        pairs = join_lookup(pairs, skill_lookup.toDF(side, f"named_{side}"), [side])
    skill_a = least("named_a", "named_b")
    skill_b = greatest("named_a", "named_b")
    pair_count = col("count")
    return pairs.select(
        skill_a.skill.alias("skill_a"),
        skill_b.skill.alias("skill_b"),
        pair_count.alias("link_count"),
        (pair_count / skill_a.link_count).alias("confidence_ab"),
        (pair_count / skill_b.link_count).alias("confidence_ba"),
        (
            pair_count / skill_a.link_count * baskets.link_total / skill_b.link_count
        ).alias("lift"),
    )


def find_frequent_skill_sets(
    skills: DataFrame, min_links: int = 5, min_support: float = 0.01, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` skills that meet both ``min_links`` and ``min_support``."""
    baskets = SkillBaskets(skills, min_links, min_support)
    itemsets = find_frequent_itemsets(
        baskets.items, baskets.threshold, max_size
    ).withColumn("item", explode("members"))
    return (
        join_lookup(itemsets, baskets.vocabulary.drop("link_count"), ["item"])
        .groupBy("members", col("count").alias("link_count"))
        .agg(array_join(sort_array(collect_list("skill")), ",").alias("skills"))
        .withColumns(
            {
                "set_size": size("members"),
                "support": col("link_count") / baskets.link_total,
            }
        )
        .select("skills", "set_size", "link_count", "support")
    )


def compute_skill_centrality(skills: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each skill's neighbour count and PageRank, weighting edges by the number of shared links."""
    baskets = SkillBaskets(skills)
    return (
        baskets.vocabulary.join(count_neighbours(baskets.items), "item")
        .join(compute_pagerank(baskets.items, damping), "item")
        .select("skill", "neighbour_count", "score")
    )


def detect_skill_communities(skills: DataFrame, min_links: int = 5) -> DataFrame:
    """Detect communities in the graph of skill pairs that co-occur in at least ``min_links`` links."""
    pairs = find_skill_pairs(skills, min_links).select(
        "skill_a", "skill_b", "link_count"
    )
    return detect_communities(
        materialize(pairs.toDF("a", "b", "weight"))
    ).withColumnRenamed("node", "skill")


def group_skill_spellings(skills: DataFrame, min_length: int = 6) -> DataFrame:
    """Map each skill to the most frequent spelling in its connected component of the single-edit graph.

    Skills shorter than ``min_length`` are not grouped, since one edit turns them into different words.
    """
    counts = materialize(count_links_per_skill(explode_link_skills(skills)))
    edges = build_single_edit_edges(
        counts.filter(length("skill") >= min_length), "skill"
    )
    canonical = argmax("skill", "link_count").alias("canonical_skill")
    return aggregate_over_components(
        counts, "skill", edges, canonical, count("*").alias("group_size")
    )
