"""Feature extraction and the train/holdout split for job links."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, transform

from jobloom.functions.text import words
from jobloom.functions.times import parse_date
from jobloom.operators.set_rows import SetRows
from jobloom.schemas import LINK_KEY

# Links first seen on or after this date are held out of training for model evaluation.
HELD_OUT_FROM = date(2024, 2, 12)


def split_links(
    postings: DataFrame, held_out_from: date, *aggregates: Column
) -> DataFrame:
    """Return each link with a ``held_out`` flag and the given aggregates. Undated links go to the training set."""
    held_out = coalesce(F.min(parse_date("first_seen")) >= held_out_from, lit(False))
    return (
        postings.dropna(subset="job_link")
        .groupBy(*LINK_KEY)
        .agg(held_out.alias("held_out"), *aggregates)
    )


def link_words(feed: DataFrame, column: str) -> SetRows:
    """Return one ``set`` per link, with the words from all its values in ``column`` as ``items``."""
    return SetRows.gather(feed.select(*LINK_KEY, column), words)


def title_and_text_words(postings: DataFrame, summaries: DataFrame) -> SetRows:
    """Return one ``set`` per link of the words in all its titles and summaries, with title words prefixed."""
    titles = postings.select(
        *LINK_KEY, col("job_title").alias("title"), lit("").alias("text")
    )
    combined = titles.union(
        summaries.select(*LINK_KEY, lit(""), "job_summary")
    ).dropna()

    def extract_tokens(source: Column) -> Column:
        title_tokens = transform(
            words(source["title"]), lambda word: concat(lit("title "), word)
        )
        return concat(title_tokens, words(source["text"]))

    return SetRows.gather(
        combined.select(*LINK_KEY, struct("title", "text")), extract_tokens
    )
