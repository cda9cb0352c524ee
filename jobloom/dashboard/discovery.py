"""Job discovery by skill, profile and keyword, as alternatives to title search."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    size,
    sort_array,
    when,
)

from jobloom.functions.text import normalize_text, words
from jobloom.operators.ranking import top_k, top_k_per_group
from jobloom.plans.links import get_longest_per_link
from jobloom.plans.skill_sets import SkillSets, explode_link_skills, with_skills
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def titles_per_skill(postings: DataFrame, skills: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` titles per skill by job link count, ignoring case."""
    titles = postings.select(
        *LINK_KEY, normalize_text("job_title").alias("title")
    ).filter(col("title") != "")
    counts = (
        with_skills(titles, skills)
        .groupBy("skill", "title")
        .agg(count("*").alias("link_count"))
    )
    top_titles = top_k_per_group(counts, ["skill"], [desc("link_count"), "title"], k)
    return top_titles.select("skill", "place", "title", "link_count")


def match_profile(
    postings: DataFrame, skills: DataFrame, profile: Sequence[str], k: int = 100
) -> DataFrame:
    """Return the ``k`` postings that best match a skill profile, with the required skills the profile lacks.

    The score is the Jaccard similarity of the skill sets. Missing skills are collected only for the top ``k``.
    """
    profile_skills = sorted({skill.strip(" ").lower() for skill in profile})
    overlap_size = size(F.filter("skills", lambda skill: skill.isin(profile_skills)))
    matched_count = col("matched_count")
    candidates = (
        SkillSets(skills)
        .attach(postings.select(*LINK_KEY))
        .groupBy(*LINK_KEY)
        .agg(
            F.sum(overlap_size).cast("int").alias("matched_count"),
            F.sum(size("skills")).alias("asked"),
        )
        .filter(matched_count > 0)
        .select(
            *LINK_KEY,
            matched_count,
            (
                matched_count / (col("asked") + len(profile_skills) - matched_count)
            ).alias("score"),
        )
    )
    top_matches = materialize(top_k(candidates, [desc("score"), "job_link"], k))
    missing_skills = (
        explode_link_skills(
            skills.join(broadcast(top_matches), "job_link", "left_semi")
        )
        .groupBy(*LINK_KEY)
        .agg(
            sort_array(
                collect_list(when(~col("skill").isin(profile_skills), col("skill")))
            ).alias("missing")
        )
    )
    return top_matches.join(missing_skills, "job_link").select(
        *LINK_KEY,
        "place",
        matched_count,
        "score",
        array_join("missing", ",").alias("missing_skills"),
    )


def search_summaries(
    summaries: DataFrame, terms: Sequence[str], k: int = 100
) -> DataFrame:
    """Return the top ``k`` job links for the query terms, ranked by the BM25 score of their longest summary.

    Summaries are scanned once and reduced to document lengths and term frequencies.
    """
    terms = list(dict.fromkeys(term.lower() for term in terms))
    tf_columns = [f"term_{index}" for index in range(len(terms))]
    doc_length = size("words")
    doc_stats = materialize(
        get_longest_per_link(summaries, "job_summary")
        .select(*LINK_KEY, words("job_summary").alias("words"))
        .select(
            *LINK_KEY,
            doc_length.alias("length"),
            *[
                (doc_length - size(array_remove("words", term))).alias(name)
                for name, term in zip(tf_columns, terms)
            ],
        )
    )
    doc_count, avg_doc_length, *doc_freqs = doc_stats.agg(
        count("*"), avg("length"), *[count_if(col(name) > 0) for name in tf_columns]
    ).first()
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / (avg_doc_length or 1)
    )
    score = lit(0.0)
    for name, doc_freq in zip(tf_columns, doc_freqs):
        idf = math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        score += idf * (BM25_K1 + 1) * col(name) / (col(name) + length_norm)
    matches = doc_stats.select(*LINK_KEY, score.alias("score")).filter(col("score") > 0)
    return top_k(matches, [F.round("score", 9).desc(), "job_link"], k).select(
        *LINK_KEY, "place", "score"
    )
