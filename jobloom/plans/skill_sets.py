"""Per-link skill sets: the distinct non-empty entries across a link's skill lists, trimmed and lowercased."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from jobloom.functions.skills import clean_skills, has_any_skill
from jobloom.operators.set_rows import SetRows
from jobloom.operators.skew import find_hot_keys, is_hot_key, join_lookup, salted_join
from jobloom.schemas import LINK_KEY, SKILL_COLUMNS
from jobloom.workspace import materialize, materialize_with_aggregates


class SkillSets:
    """The skill set of every link with at least one skill.

    ``rows`` stores a non-skewed link as one row with a ``skills`` array, so it is shuffled and joined
    once instead of once per skill. A hot link stays exploded, with one row per skill plus one row with
    an empty array. In both cases, exactly one row per link has ``head`` set to true.
    """

    def __init__(self, skills: DataFrame):
        skill_lists = (
            skills.select(*SKILL_COLUMNS).dropna().filter(has_any_skill("job_skills"))
        )
        self.hot = find_hot_keys(skills, LINK_KEY)
        is_hot = is_hot_key(LINK_KEY, self.hot)
        merged_lists = array_join(collect_set("job_skills"), ",")
        non_skewed_groups = (
            skill_lists.filter(~is_hot).repartition(*LINK_KEY).groupBy(*LINK_KEY)
        )
        self._ordinary = non_skewed_groups.agg(
            clean_skills(merged_lists).alias("skills")
        )
        self.rows = self._ordinary.withColumn("head", lit(True))
        if self.hot:
            exploded_skills = skill_lists.filter(is_hot).select(
                *LINK_KEY, explode(clean_skills("job_skills")).alias("skill")
            )
            self._scattered = exploded_skills.distinct()
            head_rows = (
                skill_lists.filter(is_hot)
                .select(*LINK_KEY)
                .distinct()
                .select(*LINK_KEY, array(), lit(True))
            )
            skill_rows = self._scattered.select(*LINK_KEY, array("skill"), lit(False))
            self.rows = self.rows.union(head_rows).union(skill_rows)

    def attach(self, df: DataFrame, one_per_link: bool = False) -> DataFrame:
        """Deduplicate ``df`` and join it to the skill sets by link. Set ``one_per_link`` if its links are unique."""
        hot_keys = {} if one_per_link else find_hot_keys(df, LINK_KEY)
        if not one_per_link:
            df = (
                df if hot_keys else df.dropna(subset="job_link").repartition(*LINK_KEY)
            ).distinct()
        return salted_join(
            [(df, hot_keys), (self.rows.hint("merge"), self.hot)], LINK_KEY
        )

    def as_sets(self) -> SetRows:
        """Return each link as a ``set`` whose ``items`` are its skills."""
        skewed_df = (
            self._scattered.select(*LINK_KEY, array("skill")) if self.hot else None
        )
        return SetRows(self._ordinary, skewed_df, self.hot).map(
            lambda df: df.toDF("set", "items")
        )

    def gathered(self, prune_skills: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return one row per link with its ``skills`` and ``skill_count``, for operations on whole sets.

        ``prune_skills`` receives the hot links with one row per ``skill``. It must reduce them to a
        bounded number by dropping rows that cannot affect the caller's result.
        """
        non_skewed_df = self._ordinary.withColumn("skill_count", size("skills"))
        if not self.hot:
            return non_skewed_df
        counts = self._scattered.groupBy(*LINK_KEY).agg(
            count("*").cast("int").alias("skill_count")
        )
        pruned_df = (
            prune_skills(self._scattered)
            .groupBy(*LINK_KEY)
            .agg(collect_list("skill").alias("skills"))
        )
        skewed_df = counts.join(pruned_df, "job_link", "left").withColumn(
            "skills", coalesce("skills", array())
        )
        return non_skewed_df.unionByName(skewed_df)


def explode_link_skills(skills: DataFrame) -> DataFrame:
    """Return one row per link and ``skill``."""
    return SkillSets(skills).rows.select(*LINK_KEY, explode("skills").alias("skill"))


def with_skills(
    df: DataFrame, skills: DataFrame, one_per_link: bool = False
) -> DataFrame:
    """Join each distinct row to its link's skills, producing one row per ``skill``."""
    joined_df = SkillSets(skills).attach(df, one_per_link)
    return joined_df.select(*df.columns, explode("skills").alias("skill"))


def count_links_per_skill(link_skills: DataFrame) -> DataFrame:
    """Compute each skill's ``link_count``, given one row per link and skill."""
    return link_skills.groupBy("skill").agg(count("*").alias("link_count"))


class SkillDemand(NamedTuple):
    """Distinct link counts per group and skill (``link_count``) and per group (``link_total``)."""

    per_skill: DataFrame
    per_group: DataFrame


def skill_demand(
    df: DataFrame,
    skills: DataFrame,
    group_cols: Sequence[str],
    one_per_link: bool = False,
) -> SkillDemand:
    """Count the links with each skill, and with any skill, for each group in ``df``.

    Both are computed in one pass: every link also counts towards a null skill, which gives the group total.
    """
    skills_with_null = when(
        col("head"), array_append("skills", lit(None).cast("string"))
    )
    counts = materialize(
        SkillSets(skills)
        .attach(df.select(*LINK_KEY, *group_cols), one_per_link)
        .select(
            *group_cols,
            explode(skills_with_null.otherwise(col("skills"))).alias("skill")
        )
        .groupBy(*group_cols, "skill")
        .agg(count("*").alias("link_count"))
    )
    totals = counts.filter(col("skill").isNull()).select(
        *group_cols, col("link_count").alias("link_total")
    )
    return SkillDemand(counts.dropna(subset="skill"), totals)


class SkillBaskets:
    """Links as baskets of skills, both integer-encoded so that pair generation and iteration shuffle no strings.

    ``link_total`` counts the links with any skill. ``threshold`` is the minimum support count that satisfies
    both ``min_links`` and ``min_support``. ``vocabulary`` has the ``skill``, ``link_count`` and ``item`` ID of
    the skills that meet it, most frequent first. ``items`` has their ``basket``-``item`` pairs.
    """

    def __init__(self, skills: DataFrame, min_links: int = 1, min_support: float = 0.0):
        skill_sets = SkillSets(skills)
        row_id = monotonically_increasing_id()
        # A hot link spans multiple rows, so they share a negative ID derived from the link's hash.
        hot_basket_id = when(
            is_hot_key(LINK_KEY, skill_sets.hot),
            -1 - shiftrightunsigned(xxhash64(*LINK_KEY), 1),
        )
        baskets, (self.link_total,) = materialize_with_aggregates(
            skill_sets.rows.select(
                hot_basket_id.otherwise(row_id).alias("basket"), "skills", "head"
            ),
            count_if("head"),
        )
        self.threshold = max(
            min_links, math.ceil(Fraction(str(min_support)) * self.link_total)
        )
        basket_skills = baskets.select("basket", explode("skills").alias("skill"))
        frequent_skills = count_links_per_skill(basket_skills).filter(
            col("link_count") >= self.threshold
        )
        self.vocabulary = materialize(
            frequent_skills.orderBy(desc("link_count"), "skill").withColumn(
                "item", row_id
            )
        )
        self.items = materialize(
            join_lookup(basket_skills, self.vocabulary, ["skill"]).select(
                "basket", "item"
            )
        )
