"""Build the full dashboard report for a title and cache it for repeated requests."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when
from pyspark.sql.types import StructType

from jobloom.dashboard import questions
from jobloom.dashboard.questions import ANY_TITLE, Title
from jobloom.operators.ranking import top_k
from jobloom.operators.stacking import union_by_name
from jobloom.plans.wide import COPIES_COLUMN, copies
from jobloom.schemas import DETAIL_COLUMNS
from jobloom.sources import storage
from jobloom.sources.catalog import overwrite_parquet
from jobloom.workspace import materialize

REPORT_SCHEMA = "section string, place bigint, label string, amount bigint"

# Wide table columns required to build a report.
REPORT_INPUT_COLUMNS = ("company", "job_skills")


def materialize_report_input(wide_df: DataFrame, title: Title) -> DataFrame:
    """Materialize the rows matching a title search, keeping only the columns the dashboard needs.

    All queries can then run against this small snapshot, so their results stay consistent
    even if the table is refreshed concurrently.
    """
    columns = [name for name in ("company", *DETAIL_COLUMNS) if name in wide_df.columns]
    return materialize(
        questions.filter_title(wide_df, title).select(
            *columns, copies(wide_df).alias(COPIES_COLUMN)
        )
    )


def _lists(df: DataFrame) -> DataFrame:
    skills = top_k(
        questions.skill_counts(df, ANY_TITLE),
        questions.skill_order(),
        questions.TOP_SKILLS,
    )
    rank = col("place")
    sections = array(
        when(rank <= questions.TOP_COMPANIES, "top_companies"),
        when(rank <= questions.DEFAULT_COMPANIES, "default_companies"),
        lit("company_options"),
    )
    companies = questions.ranked_companies(df, ANY_TITLE).select(
        explode(array_compact(sections)).alias("section"),
        rank,
        col("company").alias("label"),
        col("job_count").alias("amount"),
    )
    return companies.union(skills.select(lit("skills"), rank, "skill", "skill_count"))


def title_report(
    wide_df: DataFrame, title: Title, company: str | None = None
) -> DataFrame:
    """Build all dashboard rankings, one row per section and rank, plus the total for ``company`` if given."""
    snapshot = materialize_report_input(wide_df, title)
    if not company:
        return _lists(snapshot)
    total = questions.company_total(snapshot, ANY_TITLE, company)
    return _lists(snapshot).union(
        total.select(lit("selected_company"), lit(1), lit(company), "company_total")
    )


def _cache_folder(
    spark: SparkSession, cache_dir: str, source_paths: list[str], title: str
) -> str:
    return f"{cache_dir}/{hashlib.sha256(f'{storage.fingerprint_paths(spark, source_paths)}:{title}'.encode()).hexdigest()}"


def _read_or_compute(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    if storage.is_complete(spark, path):
        return spark.read.schema(schema).parquet(path)
    return overwrite_parquet(compute(), path)


def cached_title_report(
    spark: SparkSession,
    load_matches: Callable[[str], DataFrame],
    source_paths: list[str],
    title: str,
    cache_dir: str,
) -> DataFrame:
    """Return a title's report, cached until the source files change. Call ``load_matches`` only on a cache miss."""
    path = _cache_folder(spark, cache_dir, source_paths, title)
    return _read_or_compute(
        spark, path, REPORT_SCHEMA, lambda: title_report(load_matches(title), ANY_TITLE)
    )


def company_page(
    served_df: DataFrame, title: str, company: str, cache_dir: str
) -> DataFrame:
    """Build the page for a selected company: the title's rankings, the company's total and its first postings.

    The served table is scanned once per title and file fingerprint. Matching rows and rankings are cached under
    ``cache_dir``, so all sections share one snapshot and selecting another company reads only the cached data.
    """
    spark = served_df.sparkSession
    details = served_df.select("company", *DETAIL_COLUMNS)
    path = _cache_folder(spark, cache_dir, served_df.inputFiles(), title)
    snapshot = _read_or_compute(
        spark,
        f"{path}/rows",
        details.schema,
        lambda: questions.filter_title(details, title),
    )
    rankings = _read_or_compute(
        spark, f"{path}/lists", REPORT_SCHEMA, lambda: _lists(snapshot)
    )
    total = questions.company_total(snapshot, ANY_TITLE, company).toDF("amount")
    postings = top_k(
        questions.company_jobs(snapshot, ANY_TITLE, company),
        questions.page_order(),
        questions.PAGE_SIZE,
    )
    return union_by_name(
        rankings.filter(col("section") != "default_companies"),
        total.withColumns(
            {"section": lit("company_total"), "place": lit(1), "label": lit(company)}
        ),
        postings.withColumn("section", lit("postings")),
    )
