"""Anomaly detection for well-formed but implausible data: scrape outages and pay in the wrong unit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, median, weekday, when

from jobloom.functions.pay import HOURS_PER_YEAR
from jobloom.market.volumes import compute_daily_posting_volume
from jobloom.plans.links import extract_pay_ranges
from jobloom.schemas import LINK_KEY


def detect_scrape_outages(
    postings: DataFrame, max_share: float, min_baseline: int
) -> DataFrame:
    """Return the days on which a country's new link count fell below ``max_share`` of its baseline.

    The baseline is the country's median for the same weekday, so low weekend volume is not flagged.
    Baselines below ``min_baseline`` are skipped, because an empty day could then occur by chance.
    """
    weekday_window = Window.partitionBy("search_country", weekday("seen_day"))
    return (
        compute_daily_posting_volume(postings)
        .select("search_country", "seen_day", "new_links")
        .withColumn("usual_links", median("new_links").over(weekday_window))
        .filter(
            (col("usual_links") >= min_baseline)
            & (col("new_links") < max_share * col("usual_links"))
        )
    )


def detect_pay_unit_errors(
    summaries: DataFrame, min_pay: float, max_pay: float
) -> DataFrame:
    """Return the links whose annual pay is out of range, but in range if hourly and yearly units are swapped."""
    is_hourly = col("pay_unit") == "hour"
    stated_pay = (col("yearly_low") + col("yearly_high")) / 2
    corrected_pay = when(is_hourly, stated_pay / HOURS_PER_YEAR).otherwise(
        stated_pay * HOURS_PER_YEAR
    )
    return (
        extract_pay_ranges(summaries)
        .filter(
            ~stated_pay.between(min_pay, max_pay)
            & corrected_pay.between(min_pay, max_pay)
        )
        .select(
            *LINK_KEY,
            "pay_unit",
            stated_pay.alias("stated_pay"),
            corrected_pay.alias("corrected_pay")
        )
    )
