"""Dashboard queries for a single title search.

Queries take wide rows, either from the served table or built from the feeds by ``build_counted_wide_rows``.
Titles and companies are passed as literals, so quotes need no escaping. Ties are broken by
code point with nulls last, which makes results deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    first,
    least,
    lit,
)

from jobloom.functions.skills import split_skills
from jobloom.functions.text import contains_pattern
from jobloom.operators.ranking import number_rows
from jobloom.plans.wide import COPIES_COLUMN, copies
from jobloom.schemas import DETAIL_COLUMNS

Title = str | None

# Sentinel that skips the title filter, e.g. when rows were already filtered before the join.
ANY_TITLE = None
DEFAULT_TITLE = "Data Engineer"

# Row limits for the lists on the dashboard page.
TOP_SKILLS = 100
TOP_COMPANIES = 25
DEFAULT_COMPANIES = 50
PAGE_SIZE = 100


def skill_order() -> list[Column]:
    """Return the sort order for skills: count descending, then name."""
    return [desc("skill_count"), asc("skill")]


def company_order() -> list[Column]:
    """Return the sort order for companies: posting count descending, then name."""
    return [desc("job_count"), asc_nulls_last("company")]


def page_order() -> list[Column]:
    """Return the sort order for postings: each detail column ascending, nulls last."""
    return [asc_nulls_last(name) for name in DETAIL_COLUMNS]


def filter_title(df: DataFrame, title: Title) -> DataFrame:
    """Filter to rows whose title contains the search text. Case-sensitive; ``%`` and ``_`` are wildcards."""
    return df if title is None else df.filter(contains_pattern("job_title", lit(title)))


def filter_company(df: DataFrame, company: str) -> DataFrame:
    """Filter to rows whose company matches exactly."""
    return df.filter(col("company") == company)


def detail_columns(df: DataFrame) -> DataFrame:
    """Select the posting columns shown on the dashboard."""
    return df.select(*DETAIL_COLUMNS)


def expand_counted_rows(df: DataFrame, at_most: int) -> DataFrame:
    """Replicate each counted row by its copy count, capped at the page size ``at_most``."""
    if COPIES_COLUMN not in df.columns:
        return df
    repeats = array_repeat(lit(0), least(COPIES_COLUMN, lit(at_most)).cast("int"))
    return df.withColumn(COPIES_COLUMN, explode(repeats)).drop(COPIES_COLUMN)


def explode_skills(df: DataFrame, trim: bool = False) -> DataFrame:
    """Explode each skill list into one row per ``skill``. Null lists produce no rows."""
    return df.withColumn("skill", explode(split_skills("job_skills", trim)))


def skill_counts(df: DataFrame, title: Title, trim: bool = False) -> DataFrame:
    """Count skill occurrences for a title. By default, ``SQL``, ``sql`` and `` SQL`` are counted separately."""
    skills = explode_skills(filter_title(df, title), trim)
    return skills.groupBy("skill").agg(F.sum(copies(df)).alias("skill_count"))


def top_skills(
    df: DataFrame, title: Title = DEFAULT_TITLE, k: int = TOP_SKILLS, trim: bool = False
) -> DataFrame:
    """Return the ``k`` most frequent skills for a title."""
    return skill_counts(df, title, trim).orderBy(skill_order()).limit(k)


def top_skills_from_counts(
    title_counts: DataFrame, title: Title = DEFAULT_TITLE, k: int = TOP_SKILLS
) -> DataFrame:
    """Compute the same result as ``top_skills`` from the much smaller table of counts pre-aggregated by job title."""
    grouped = filter_title(title_counts, title).groupBy("skill")
    return (
        grouped.agg(F.sum("skill_count").alias("skill_count"))
        .orderBy(skill_order())
        .limit(k)
    )


def skill_weights(
    df: DataFrame, title: Title = DEFAULT_TITLE, k: int = TOP_SKILLS
) -> DataFrame:
    """Return the top skills with word cloud weights, normalized so the most frequent skill has weight 1."""
    max_count = first("skill_count").over(Window.orderBy(skill_order()))
    return top_skills(df, title, k).withColumn("weight", col("skill_count") / max_count)


def company_counts(df: DataFrame, title: Title) -> DataFrame:
    """Count postings per company for a title. Null companies form their own group."""
    return (
        filter_title(df, title)
        .groupBy("company")
        .agg(F.sum(copies(df)).alias("job_count"))
    )


def ranked_companies(df: DataFrame, title: Title) -> DataFrame:
    """Rank all companies that advertise a title by posting count, with the rank in ``place``."""
    return number_rows(company_counts(df, title), company_order())


def top_companies(df: DataFrame, title: Title, k: int = TOP_COMPANIES) -> DataFrame:
    """Return the ``k`` companies with the most postings for a title."""
    return company_counts(df, title).orderBy(company_order()).limit(k)


def company_options(df: DataFrame, title: Title) -> DataFrame:
    """Return the company selector options for a title, with ``place`` ranking them by descending posting count."""
    return ranked_companies(df, title).select("place", "company")


def company_total(df: DataFrame, title: Title, company: str) -> DataFrame:
    """Return a single row with a company's posting count for a title, or 0 if it has none."""
    matches = filter_company(filter_title(df, title), company)
    return matches.agg(coalesce(F.sum(copies(df)), lit(0)).alias("company_total"))


def company_jobs(
    df: DataFrame, title: Title, company: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of a company's postings for a title."""
    top_rows = (
        filter_company(filter_title(df, title), company)
        .orderBy(page_order())
        .limit(limit)
    )
    return (
        detail_columns(expand_counted_rows(top_rows, at_most=limit))
        .orderBy(page_order())
        .limit(limit)
    )


def company_drilldown(
    df: DataFrame, title: Title, company: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the ``company_jobs`` page with the company's total posting count on every row."""
    total = company_total(df, title, company).scalar()
    return company_jobs(df, title, company, limit).withColumn("company_total", total)
