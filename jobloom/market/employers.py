"""Employer reports: skill profiles, hiring competitors, market concentration and company name variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    first,
    regexp_replace,
    sqrt,
)

from jobloom.functions.text import words
from jobloom.market.skills import MARKET_KEYS
from jobloom.operators.ranking import argmax, collect_top_k, top_k_per_group
from jobloom.operators.skew import join_lookup
from jobloom.plans.skill_sets import skill_demand
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize

# Legal suffixes to strip when normalising company names.
LEGAL_FORMS = ("inc", "llc", "ltd")


def build_company_skill_profiles(
    postings: DataFrame, skills: DataFrame, k: int = 5
) -> DataFrame:
    """Return each company's distinct link count, distinct skill count and top ``k`` skills."""
    company_links = postings.select(*LINK_KEY, "company").dropna()
    skill_counts = skill_demand(company_links, skills, ["company"]).per_skill
    top_skills = collect_top_k(
        skill_counts, "company", "skill", "link_count", k, "top_skills"
    )
    return (
        company_links.groupBy("company")
        .agg(count_distinct("job_link").alias("link_count"))
        .join(
            skill_counts.groupBy("company").agg(count("*").alias("skill_count")),
            "company",
            "left",
        )
        .join(top_skills, "company", "left")
        .withColumn("top_skills", concat_ws(",", "top_skills"))
        .fillna(0)
    )


def find_hiring_competitors(
    postings: DataFrame,
    skills: DataFrame,
    n_employers: int = 25,
    k: int = 10,
    min_links: int = 5,
) -> DataFrame:
    """Return the ``k`` most similar companies for each of the ``n_employers`` largest employers.

    Companies are ranked by the cosine similarity of their skill count vectors. They are joined only to
    the largest employers, and only on shared skills, so the cost scales linearly.
    """
    demand = skill_demand(postings.dropna(subset="company"), skills, ["company"])
    eligible_companies = demand.per_group.filter(col("link_total") >= min_links)
    weights = demand.per_skill.select(
        "company", "skill", col("link_count").cast("double").alias("weight")
    )
    norms = (
        weights.groupBy("company")
        .agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))
        .join(eligible_companies, "company", "left_semi")
    )
    vectors = materialize(join_lookup(weights, norms, ["company"]))
    top_employers = eligible_companies.orderBy(desc("link_total"), "company").limit(
        n_employers
    )
    competitors = vectors.withColumnsRenamed(
        {"company": "competitor", "weight": "rival_weight", "norm": "rival_norm"}
    )
    dot_product = F.sum(col("weight") * col("rival_weight"))
    similarities = (
        join_lookup(
            competitors, vectors.join(top_employers, "company", "left_semi"), ["skill"]
        )
        .filter(col("company") != col("competitor"))
        .groupBy("company", "competitor")
        .agg((dot_product / first(col("norm") * col("rival_norm"))).alias("similarity"))
    )
    top_competitors = top_k_per_group(
        similarities, ["company"], [F.round("similarity", 9).desc(), "competitor"], k
    )
    return top_competitors.select("company", "place", "competitor", "similarity")


def compute_employer_concentration(postings: DataFrame) -> DataFrame:
    """Return the top employer's share of links and the Herfindahl-Hirschman index (HHI) for each market."""
    link_count = col("size").cast("double")
    return (
        postings.select(*MARKET_KEYS, "company", *LINK_KEY)
        .dropna()
        .groupBy(*MARKET_KEYS, "company")
        .agg(count_distinct("job_link").alias("size"))
        .groupBy(*MARKET_KEYS)
        .agg(
            count("*").alias("company_count"),
            F.sum("size").alias("job_count"),
            argmax("company", "size").alias("top_company"),
            (F.max(link_count) / F.sum(link_count)).alias("top_share"),
            (F.sum(link_count**2) / F.sum(link_count) ** 2).alias("concentration"),
        )
    )


def company_key(company: Column | str) -> Column:
    """Normalise a company name to lowercase words, stripping one legal suffix unless it is the whole name."""
    return regexp_replace(
        array_join(words(company), " "), rf" (?:{'|'.join(LEGAL_FORMS)})\z", ""
    )


def group_company_names(postings: DataFrame) -> DataFrame:
    """Map each company name variant to its group's most common spelling, with posting counts per variant and group."""
    variants = materialize(
        postings.dropna(subset="company")
        .groupBy("company")
        .agg(count("*").alias("job_count"))
        .withColumn("company_key", company_key("company"))
    )
    canonical_names = variants.groupBy("company_key").agg(
        argmax("company", "job_count").alias("canonical_name"),
        F.sum("job_count").alias("group_job_count"),
    )
    return join_lookup(variants, canonical_names, ["company_key"]).select(
        "company", "company_key", "canonical_name", "job_count", "group_job_count"
    )
