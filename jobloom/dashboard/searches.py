"""Batch dashboard queries over the entire search log.

Searches are deduplicated and postings are pre-aggregated by title before the join, so
neither a popular search nor a popular title causes join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
)

from jobloom.dashboard import questions
from jobloom.functions.text import normalize_text
from jobloom.operators.edit_distance import edit_distance_join
from jobloom.operators.pruning import prune_join_inputs
from jobloom.operators.ranking import top_k_per_group
from jobloom.operators.skew import join_lookup, repartition_small_scan
from jobloom.operators.stacking import union_by_name
from jobloom.operators.text_joins import pattern_join
from jobloom.plans.wide import COPIES_COLUMN, copies, build_counted_wide_rows
from jobloom.schemas import DETAIL_COLUMNS, LINK_KEY
from jobloom.session import get_task_count
from jobloom.workspace import materialize

TITLE_INPUT_COLUMN = "title_input"
SELECTION_COLUMNS = (TITLE_INPUT_COLUMN, "selected_company")
_COMPANY_TITLE_KEY = ["selected_company", "job_title"]


def materialize_company_counts(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Materialize wide row counts per job title and company for matching against searches."""
    wide_df = build_counted_wide_rows(
        postings, skills, summaries, ["job_title", "company"]
    )
    return materialize(
        wide_df.groupBy("job_title", "company").agg(
            F.sum(COPIES_COLUMN).alias("job_count")
        )
    )


def _distinct_title_inputs(searches: DataFrame) -> DataFrame:
    return searches.select(TITLE_INPUT_COLUMN).dropna().distinct()


def materialize_selections(searches: DataFrame) -> DataFrame:
    """Materialize the distinct (title, company) pairs that users selected."""
    return materialize(
        searches.select(*SELECTION_COLUMNS)
        .dropna()
        .filter(col("selected_company") != "")
        .distinct()
    )


def join_selected_company_feeds(
    feeds: Sequence[DataFrame], selections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join only the selected companies' feeds into counted wide rows, renaming ``company`` to ``selected_company``."""
    postings, *other_feeds = feeds
    companies = selections.select(col("selected_company").alias("company")).distinct()
    required_columns = [
        name
        for name in postings.columns
        if name in (*LINK_KEY, "last_processed_time", "company", *columns)
    ]
    postings = materialize(
        join_lookup(
            postings.select(*required_columns), companies, ["company"], "left_semi"
        )
    )
    wide_df = build_counted_wide_rows(
        postings,
        *prune_join_inputs(postings, other_feeds, LINK_KEY),
        ["company", *columns]
    )
    return wide_df.withColumnRenamed("company", "selected_company")


def match_rows_to_searches(df: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each materialized row to every distinct ``title_input`` that matches its title."""
    # Titles are small but expensive to match, so their partitions must not be coalesced by size.
    titles = (
        df.select("job_title")
        .distinct()
        .repartition(get_task_count(df.sparkSession), "job_title")
    )
    matches = pattern_join(
        titles, "job_title", _distinct_title_inputs(searches), TITLE_INPUT_COLUMN
    )
    return join_lookup(df, matches.hint("merge"), ["job_title"])


def _count_matches_per_company(
    company_counts: DataFrame, searches: DataFrame
) -> DataFrame:
    matches = match_rows_to_searches(company_counts, searches)
    return matches.groupBy(TITLE_INPUT_COLUMN, "company").agg(
        F.sum("job_count").alias("job_count")
    )


def top_skills_per_search(
    title_counts: DataFrame, searches: DataFrame, k: int = questions.TOP_SKILLS
) -> DataFrame:
    """Return the ``k`` most frequent skills per searched title, using materialized per-title counts."""
    matches = match_rows_to_searches(title_counts, searches)
    counts = matches.groupBy(TITLE_INPUT_COLUMN, "skill").agg(
        F.sum("skill_count").alias("skill_count")
    )
    ranked = top_k_per_group(counts, [TITLE_INPUT_COLUMN], questions.skill_order(), k)
    return ranked.select(TITLE_INPUT_COLUMN, "place", "skill", "skill_count")


def top_companies_per_search(
    company_counts: DataFrame, searches: DataFrame, k: int = questions.TOP_COMPANIES
) -> DataFrame:
    """Return the top ``k`` companies per searched title, using the output of ``materialize_company_counts``."""
    ranked = top_k_per_group(
        _count_matches_per_company(company_counts, searches),
        [TITLE_INPUT_COLUMN],
        questions.company_order(),
        k,
    )
    return ranked.select(TITLE_INPUT_COLUMN, "place", "company", "job_count")


def _match_selection_titles(wide_df: DataFrame, selections: DataFrame) -> DataFrame:
    """Join each selection to its matching job titles and their ``job_count``, within the selected company only."""
    title_counts = materialize(
        wide_df.groupBy(_COMPANY_TITLE_KEY).agg(
            F.sum(copies(wide_df)).alias("job_count")
        )
    )
    return pattern_join(
        repartition_small_scan(title_counts),
        "job_title",
        selections,
        TITLE_INPUT_COLUMN,
        on=["selected_company"],
    )


def company_totals_per_search(wide_df: DataFrame, selections: DataFrame) -> DataFrame:
    """Count postings per selection, returning 0 for selections with no matches.

    Expects the outputs of ``join_selected_company_feeds`` and ``materialize_selections``.
    """
    totals = (
        _match_selection_titles(wide_df, selections)
        .groupBy(*SELECTION_COLUMNS)
        .agg(F.sum("job_count").alias("job_count"))
    )
    return selections.join(totals, list(SELECTION_COLUMNS), "left").fillna(0)


def drilldowns_per_search(
    wide_df: DataFrame, selections: DataFrame, limit: int = questions.PAGE_SIZE
) -> DataFrame:
    """Return the first page of postings per selection.

    Expects the outputs of ``join_selected_company_feeds`` and ``materialize_selections``. Only rows whose title
    matches a search are ranked. A page holds at most ``limit`` rows, so each (company, title) group is capped at
    that size before the join fans its rows out to each search.
    """
    wide_df = materialize(wide_df)
    sort_order = questions.page_order()
    matches = materialize(
        _match_selection_titles(wide_df, selections).drop("job_count")
    )
    candidates = join_lookup(
        wide_df,
        matches.select(_COMPANY_TITLE_KEY).distinct(),
        _COMPANY_TITLE_KEY,
        "left_semi",
    )
    top_rows = top_k_per_group(candidates, _COMPANY_TITLE_KEY, sort_order, limit).drop(
        "place"
    )
    expanded = questions.expand_counted_rows(
        top_rows.join(matches.hint("merge"), _COMPANY_TITLE_KEY), at_most=limit
    )
    return top_k_per_group(expanded, SELECTION_COLUMNS, sort_order, limit).select(
        *SELECTION_COLUMNS, "place", *DETAIL_COLUMNS
    )


def answer_inputs(
    company_counts: DataFrame, titles: DataFrame, queries: DataFrame
) -> DataFrame:
    """Count matching postings and companies per distinct query and ``selected_company``, with "" as the total row.

    ``titles`` holds the materialized distinct titles of ``company_counts``. Unmatched queries get only a total row.
    """
    matches = materialize(
        pattern_join(
            repartition_small_scan(titles), "job_title", queries, TITLE_INPUT_COLUMN
        )
    )
    (pruned_counts,) = prune_join_inputs(matches, [company_counts], ["job_title"])
    match_counts = (
        join_lookup(pruned_counts, matches, ["job_title"])
        .groupBy(TITLE_INPUT_COLUMN, "company")
        .agg(F.sum("job_count").alias("jobs"))
    )
    return (
        union_by_name(match_counts, queries.withColumn("jobs", lit(0)))
        .withColumn(
            "selected_company",
            explode(array_distinct(array_compact(array(lit(""), "company")))),
        )
        .groupBy(*SELECTION_COLUMNS)
        .agg(F.sum("jobs").alias("job_count"), count("company").alias("company_count"))
    )


def suggest_titles(
    postings: DataFrame, searches: DataFrame, max_distance: int = 2, k: int = 3
) -> DataFrame:
    """Suggest the ``k`` closest titles by edit distance per unmatched search, ignoring case and surrounding spaces."""
    titles = materialize(
        postings.dropna(subset="job_title")
        .groupBy("job_title")
        .agg(count("*").alias("job_count"))
    )
    queries = _distinct_title_inputs(searches)
    matched_queries = (
        pattern_join(
            repartition_small_scan(titles), "job_title", queries, TITLE_INPUT_COLUMN
        )
        .select(TITLE_INPUT_COLUMN)
        .distinct()
    )
    unmatched_queries = materialize(
        queries.join(matched_queries, TITLE_INPUT_COLUMN, "left_anti")
    )
    candidates = edit_distance_join(
        unmatched_queries.withColumn("typed", normalize_text(TITLE_INPUT_COLUMN)),
        "typed",
        titles.withColumn("known", normalize_text("job_title")),
        "known",
        max_distance,
    )
    suggestions = top_k_per_group(
        candidates,
        [TITLE_INPUT_COLUMN],
        ["distance", desc("job_count"), "job_title"],
        k,
    )
    return suggestions.select(
        TITLE_INPUT_COLUMN, "place", "job_title", "distance", "job_count"
    )


def search_supply_gap(wide_df: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the search count, matching posting count and postings per search for each searched title."""
    titles = materialize(
        wide_df.groupBy("job_title").agg(F.sum(copies(wide_df)).alias("job_count"))
    )
    matches = pattern_join(
        repartition_small_scan(titles),
        "job_title",
        _distinct_title_inputs(searches),
        TITLE_INPUT_COLUMN,
    )
    job_counts = matches.groupBy(TITLE_INPUT_COLUMN).agg(
        F.sum("job_count").alias("job_count")
    )
    return (
        searches.dropna(subset=TITLE_INPUT_COLUMN)
        .groupBy(TITLE_INPUT_COLUMN)
        .agg(count_distinct("search_id").alias("search_count"))
        .join(job_counts, TITLE_INPUT_COLUMN, "left")
        .fillna(0)
        .withColumn("jobs_per_search", col("job_count") / col("search_count"))
    )
