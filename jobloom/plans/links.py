"""Per-link attributes after deduplication: processing time, summary, first-seen date and pay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    length,
)

from jobloom.functions.pay import pay_statement, pay_unit, annualize_amounts
from jobloom.functions.times import parse_date, parse_instant
from jobloom.operators.ranking import get_last_per_key
from jobloom.schemas import LINK_KEY


def with_processed_at(postings: DataFrame) -> DataFrame:
    """Drop rows with a null link and add a ``processed_at`` timestamp, which is null for malformed input."""
    postings_with_link = postings.dropna(subset="job_link")
    return postings_with_link.withColumn(
        "processed_at", parse_instant("last_processed_time")
    )


def get_longest_per_link(feed: DataFrame, column: str) -> DataFrame:
    """Return the longest non-null value of ``column`` per link. Ties go to the last in code point order."""
    values = (
        feed.select(*LINK_KEY, column).dropna().withColumn("_length", length(column))
    )
    return get_last_per_key(values, LINK_KEY, ["_length"]).drop("_length")


def get_first_seen_dates(postings: DataFrame) -> DataFrame:
    """Return each link's earliest valid ``first_seen`` date, or null if it has none."""
    postings_with_link = postings.dropna(subset="job_link")
    return postings_with_link.groupBy(*LINK_KEY).agg(
        F.min(parse_date("first_seen")).alias("first_seen")
    )


def extract_pay_ranges(summaries: DataFrame) -> DataFrame:
    """Extract the annualized range from the first pay statement in each link's longest summary, if any."""
    # Explode rather than filter, so the optimizer does not repeat the search for each output column.
    statement = explode(array_compact(array(pay_statement("job_summary"))))
    statements = get_longest_per_link(summaries, "job_summary").select(
        *LINK_KEY, statement.alias("statement")
    )
    return statements.withColumn("amounts", annualize_amounts("statement")).select(
        *LINK_KEY,
        pay_unit("statement").alias("pay_unit"),
        array_min("amounts").alias("yearly_low"),
        array_max("amounts").alias("yearly_high"),
    )


def compute_pay_midpoints(summaries: DataFrame) -> DataFrame:
    """Return the midpoint of each link's advertised pay range as ``pay``."""
    midpoint = (col("yearly_low") + col("yearly_high")) / 2
    return extract_pay_ranges(summaries).select(*LINK_KEY, midpoint.alias("pay"))
