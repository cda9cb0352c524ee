"""Entry points for the graph analytics jobs. Each reads the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.networks import postings, skills
from jobloom.sources.raw_tables import RawTables


def skill_pairs(spark: SparkSession, data_dir: str, min_links: int = 5) -> DataFrame:
    """Find co-occurring skill pairs, with their confidence and lift."""
    return skills.find_skill_pairs(RawTables(spark, data_dir).skills, min_links)


def frequent_skill_sets(
    spark: SparkSession,
    data_dir: str,
    min_links: int = 5,
    min_support: float = 0.01,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of skills that frequently co-occur in postings."""
    return skills.find_frequent_skill_sets(
        RawTables(spark, data_dir).skills, min_links, min_support, max_size
    )


def skill_centrality(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score skills by their centrality in the skill co-occurrence graph."""
    return skills.compute_skill_centrality(RawTables(spark, data_dir).skills, damping)


def skill_communities(
    spark: SparkSession, data_dir: str, min_links: int = 5
) -> DataFrame:
    """Detect communities in the skill co-occurrence graph."""
    return skills.detect_skill_communities(RawTables(spark, data_dir).skills, min_links)


def skill_spelling_groups(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Map misspelt and variant skills to a canonical spelling."""
    return skills.group_skill_spellings(RawTables(spark, data_dir).skills, min_length)


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the links that advertise the same opening, matching reposts transitively."""
    tables = RawTables(spark, data_dir)
    return postings.find_repost_groups(tables.postings, tables.summaries)


def approx_similar_postings(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_skills: int = 8
) -> DataFrame:
    """Find pairs of postings with nearly identical skill sets, for "more jobs like this"."""
    return postings.find_similar_postings(
        RawTables(spark, data_dir).skills, threshold, min_skills
    )


def career_paths(
    spark: SparkSession, data_dir: str, core_size: int = 20, min_shared: int = 7
) -> DataFrame:
    """Find the shortest career paths, where each job change is between positions with similar skills."""
    tables = RawTables(spark, data_dir)
    return postings.find_career_paths(
        tables.postings, tables.skills, core_size, min_shared
    )
