"""Posting volumes by location and date, and the scraper's processing lag."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping,
    lit,
    nullif,
    sequence,
    split,
    trim,
    unix_date,
    unix_seconds,
)

from jobloom.functions.text import contains_pattern
from jobloom.functions.times import SECONDS_PER_DAY, parse_date, parse_instant
from jobloom.operators.ordered import compute_order_statistics
from jobloom.plans.wide import copies
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize

# Maps each cube dimension to the flag column that marks subtotals over that dimension.
CUBE_FLAGS = {
    "search_country": "all_countries",
    "job_level": "all_levels",
    "job_type": "all_types",
}

# The values of job_type.
WORK_MODES = ("Onsite", "Hybrid", "Remote")

LAG_PERCENTILES = (50, 90, 99)


def build_posting_cube(wide_df: DataFrame) -> DataFrame:
    """Count postings and distinct companies by country, level and job type, with all subtotals.

    Rows are pre-aggregated per cell and company because the cube expands each row into eight.
    """
    company_counts = wide_df.groupBy(*CUBE_FLAGS, "company").agg(
        F.sum(copies(wide_df)).alias("job_count")
    )
    return company_counts.cube(*CUBE_FLAGS).agg(
        *[
            (grouping(dimension) == 1).alias(flag)
            for dimension, flag in CUBE_FLAGS.items()
        ],
        F.sum("job_count").alias("job_count"),
        count_distinct("company").alias("company_count"),
    )


def compute_daily_posting_volume(postings: DataFrame) -> DataFrame:
    """Count new links per country and day, zero-filling gaps, with a 7-day rolling sum and a running total."""
    link_dates = postings.select(
        *LINK_KEY, "search_country", parse_date("first_seen").alias("day")
    ).dropna()
    counts = materialize(
        link_dates.groupBy("search_country", *LINK_KEY)
        .agg(F.min("day").alias("seen_day"), F.max("day").alias("last_day"))
        .groupBy("search_country", "seen_day")
        .agg(count("*").alias("new_links"), F.max("last_day").alias("last_day"))
    )
    date_bounds = [
        lit(day).cast("date")
        for day in counts.agg(F.min("seen_day"), F.max("last_day")).first()
    ]
    calendar = (
        counts.select("search_country")
        .distinct()
        .withColumn("seen_day", explode(sequence(*date_bounds)))
    )
    # Each window partition has one row per calendar day, regardless of the country's posting count.
    country_window = Window.partitionBy("search_country").orderBy("seen_day")
    return (
        calendar.join(counts.drop("last_day"), ["search_country", "seen_day"], "left")
        .fillna(0)
        .withColumn(
            "links_7d", F.sum("new_links").over(country_window.rowsBetween(-6, 0))
        )
        .withColumn("running_total", F.sum("new_links").over(country_window))
    )


def compute_location_demand(postings: DataFrame, title: str) -> DataFrame:
    """Count a title's distinct links per country, city and region, broken down by work mode."""

    def get_location_part(index: int) -> Column:
        return nullif(trim(get(split("job_location", ","), index)), lit(""))

    location_keys = ["search_country", "city", "region"]
    return (
        postings.filter(
            contains_pattern("job_title", lit(title)) & col("job_link").isNotNull()
        )
        .withColumns({"city": get_location_part(0), "region": get_location_part(1)})
        .groupBy(*location_keys, *LINK_KEY)
        .agg(*[bool_or(col("job_type") == mode).alias(mode) for mode in WORK_MODES])
        .groupBy(location_keys)
        .agg(
            count("*").alias("link_count"),
            *[count_if(mode).alias(f"{mode.lower()}_count") for mode in WORK_MODES],
        )
    )


def compute_processing_lag(postings: DataFrame) -> DataFrame:
    """Compute exact per-country percentiles of the lag in seconds from the first-seen date to processing."""

    def make_rank_fn(percentile: int) -> Callable[[Column], Column]:
        return lambda row_count: ceil(row_count * percentile / 100)

    first_seen_seconds = (
        unix_date(parse_date("first_seen")).cast("long") * SECONDS_PER_DAY
    )
    lag = unix_seconds(parse_instant("last_processed_time")) - first_seen_seconds
    return compute_order_statistics(
        postings.select("search_country", lag.alias("lag")),
        ["search_country"],
        "lag",
        positions={
            f"p{percentile}_seconds": make_rank_fn(percentile)
            for percentile in LAG_PERCENTILES
        }
        | {"max_seconds": make_rank_fn(100)},
        counts={"negative_count": col("lag") < 0},
    )
