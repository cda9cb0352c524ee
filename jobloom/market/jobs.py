"""Entry points for the labour-market reports. Each reads the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.dashboard.questions import DEFAULT_TITLE
from jobloom.market import employers, lifetimes, pay, sketches, skills, titles, volumes
from jobloom.plans import links
from jobloom.plans.wide import build_counted_wide_rows
from jobloom.sources.catalog import overwrite_parquet
from jobloom.sources.raw_tables import RawTables
from jobloom.workspace import new_folder_path


def top_skills_cleaned(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE, k: int = 100
) -> DataFrame:
    """Return a title's top skills, normalising case and whitespace and counting each posting once."""
    tables = RawTables(spark, data_dir)
    return skills.rank_normalised_skills(tables.postings, tables.skills, title, k)


def top_skills_by_market(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the most in-demand skills per position and country."""
    tables = RawTables(spark, data_dir)
    return skills.rank_skills_by_market(tables.postings, tables.skills, k)


def distinctive_skills(
    spark: SparkSession, data_dir: str, min_links: int = 5, k: int = 10
) -> DataFrame:
    """Return the skills most specific to each position, rather than those common to all positions."""
    tables = RawTables(spark, data_dir)
    return skills.find_distinctive_skills(tables.postings, tables.skills, min_links, k)


def title_skill_gap(
    spark: SparkSession,
    data_dir: str,
    source: str = "Data Analyst",
    target: str = DEFAULT_TITLE,
) -> DataFrame:
    """Return the skills needed to move from the ``source`` title to the ``target`` title."""
    tables = RawTables(spark, data_dir)
    return skills.compute_title_skill_gap(
        tables.postings, tables.skills, source, target
    )


def weekly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's weekly share of new postings to track rising and falling demand."""
    tables = RawTables(spark, data_dir)
    return skills.compute_weekly_skill_trend(tables.postings, tables.skills)


def forecast_skill_demand(
    spark: SparkSession, data_dir: str, min_links: int = 20
) -> DataFrame:
    """Fit a trend to each skill's weekly demand and forecast the next week."""
    tables = RawTables(spark, data_dir)
    return skills.forecast_skill_demand(tables.postings, tables.skills, min_links)


def tag_skills_in_summaries(
    spark: SparkSession, data_dir: str, min_links: int = 10
) -> DataFrame:
    """Tag known skills in posting summaries, recovering those missing from a posting's skill list."""
    tables = RawTables(spark, data_dir)
    return skills.tag_skills_in_summaries(tables.skills, tables.summaries, min_links)


def company_skill_profiles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Build a hiring profile for each company: posting count, distinct skill count and top skills."""
    tables = RawTables(spark, data_dir)
    return employers.build_company_skill_profiles(tables.postings, tables.skills, k)


def hiring_competitors(
    spark: SparkSession,
    data_dir: str,
    leaders: int = 25,
    k: int = 10,
    min_links: int = 5,
) -> DataFrame:
    """Find the companies with the most similar skill demand to each of the largest employers."""
    tables = RawTables(spark, data_dir)
    return employers.find_hiring_competitors(
        tables.postings, tables.skills, leaders, k, min_links
    )


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated postings are among employers, per position and country."""
    return employers.compute_employer_concentration(RawTables(spark, data_dir).postings)


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the employer name variants that the company ranking counts separately."""
    return employers.group_company_names(RawTables(spark, data_dir).postings)


def posting_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings and employers by country, level and job type, with all subtotals."""
    columns = [*volumes.CUBE_FLAGS, "company"]
    return volumes.build_posting_cube(
        build_counted_wide_rows(*RawTables(spark, data_dir).feeds, columns)
    )


def daily_posting_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new postings per country and day, with a rolling seven-day sum and a running total."""
    return volumes.compute_daily_posting_volume(RawTables(spark, data_dir).postings)


def location_demand(
    spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE
) -> DataFrame:
    """Count a title's postings per city and region, broken down by work arrangement."""
    return volumes.compute_location_demand(RawTables(spark, data_dir).postings, title)


def processing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the scraper's lag between discovering and processing a posting, per country."""
    return volumes.compute_processing_lag(RawTables(spark, data_dir).postings)


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long postings stay open per position and level, treating open postings as censored."""
    tables = RawTables(spark, data_dir)
    return lifetimes.compute_survival_curves(
        lifetimes.compute_link_lifetimes(tables.postings, tables.checks)
    )


def hard_to_fill_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing ratios to identify scarce skills, whose postings close more slowly than comparable ones."""
    tables = RawTables(spark, data_dir)
    return lifetimes.compute_closing_ratios(
        lifetimes.compute_link_lifetimes(tables.postings, tables.checks), tables.skills
    )


def standardise_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job title to a standard position, so that case, seniority and extra qualifiers do not split a role."""
    return titles.map_titles_to_positions(RawTables(spark, data_dir).postings)


def advertised_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the annualised pay range from each posting's summary."""
    return links.extract_pay_ranges(RawTables(spark, data_dir).summaries)


def pay_by_skill(spark: SparkSession, data_dir: str, min_links: int = 5) -> DataFrame:
    """Compute the median advertised pay for each skill."""
    tables = RawTables(spark, data_dir)
    return pay.compute_pay_by_skill(tables.skills, tables.summaries, min_links)


def skill_pay_premium(
    spark: SparkSession, data_dir: str, min_links: int = 5
) -> DataFrame:
    """Compute each skill's pay premium relative to postings with the same position and level."""
    return pay.compute_skill_pay_premium(*RawTables(spark, data_dir).feeds, min_links)


def approx_pay_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate pay percentiles for each position and level."""
    tables = RawTables(spark, data_dir)
    return pay.estimate_pay_percentiles(tables.postings, tables.summaries, rank_error)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches of postings and employers per position and week, then roll them up."""
    weekly_sketches = sketches.build_hll_sketches(RawTables(spark, data_dir).postings)
    return sketches.estimate_distinct_counts(
        overwrite_parquet(weekly_sketches, output or new_folder_path(spark, "sketches"))
    )


def approx_frequent_skills(
    spark: SparkSession, data_dir: str, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find the most frequent skills across all postings, using bounded memory despite the long tail."""
    return sketches.find_frequent_raw_skills(
        RawTables(spark, data_dir).skills, share, error
    )
