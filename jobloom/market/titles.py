"""Mapping free-text job titles to the positions that the scraper searches for."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_distinct, size, struct, when

from jobloom.functions.text import words
from jobloom.operators.skew import join_lookup
from jobloom.operators.stacking import union_by_name
from jobloom.operators.text_joins import phrase_join
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize


def _normalise_text(column: str) -> Column:
    return array_join(words(column), " ").alias("wording")


def map_titles_to_positions(postings: DataFrame) -> DataFrame:
    """Map each distinct title to a ``standard_position``, with the match ``basis`` and its ``link_count``.

    If the title contains any positions as phrases, the basis is ``title`` and the one with most words is chosen.
    Otherwise the basis is ``search`` and the position with the highest support is chosen: the one whose searches
    found most of the title's links. Support also breaks ties between equally long phrases, and remaining ties
    are broken in code point order. If neither rule matches, the position and basis are null.
    """
    titled_postings = postings.dropna(subset="job_title")
    pair_keys = ["job_title", "search_position"]
    titles = materialize(
        titled_postings.groupBy("job_title").agg(
            count_distinct(*LINK_KEY).alias("link_count")
        )
    )
    positions = (
        postings.select("search_position")
        .distinct()
        .select("*", _normalise_text("search_position"))
    )
    positions = materialize(positions.filter(col("wording") != ""))
    normalised_titles = titles.select(
        "job_title", _normalise_text("job_title").alias("text")
    )
    matches = materialize(
        phrase_join(normalised_titles, positions.select("wording").distinct())
    )
    title_candidates = join_lookup(matches, positions, ["wording"]).select(
        *pair_keys, size(words("wording")).alias("length")
    )
    search_candidates = titled_postings.groupBy(pair_keys).agg(
        count_distinct(*LINK_KEY).alias("support")
    )
    search_candidates = search_candidates.filter(
        (col("support") > 0) & (size(words("search_position")) > 0)
    )
    precedence = struct(-col("length"), -col("support"), "search_position", "length")
    best_matches = (
        union_by_name(title_candidates, search_candidates)
        .fillna(0)
        .groupBy(pair_keys)
        .agg(F.max("length").alias("length"), F.max("support").alias("support"))
        .groupBy("job_title")
        .agg(F.min(precedence).alias("best"))
    )
    basis = when(col("best.length") > 0, "title").when(
        col("best").isNotNull(), "search"
    )
    return titles.join(best_matches, "job_title", "left").select(
        "job_title",
        col("best.search_position").alias("standard_position"),
        basis.alias("basis"),
        "link_count",
    )
