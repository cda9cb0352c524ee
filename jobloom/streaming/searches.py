"""Streaming jobs over dashboard search events. Duplicate events are counted once."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, lit, window, xxhash64

from jobloom.dashboard.searches import (
    TITLE_INPUT_COLUMN,
    SELECTION_COLUMNS,
    answer_inputs,
)
from jobloom.operators.ranking import top_k_per_group
from jobloom.operators.skew import join_lookup
from jobloom.sources.batch_log import BatchLog
from jobloom.sources.keyed_table import CounterTable, KeyedTable
from jobloom.streaming.runtime import Inbox, deduplicate_stream, merge_into
from jobloom.workspace import materialize, materialize_with_aggregates

_RESULT_SCHEMA = "search_id bigint, job_count bigint, company_count bigint"
_CACHED_RESULT_SCHEMA = "title_input string, selected_company string, job_count bigint, company_count bigint"
_WINDOW_COUNT_SCHEMA = "window_start timestamp, title_input string, search_count bigint"


def live_answers(searches: Inbox, company_counts: DataFrame, folder: str) -> DataFrame:
    """Store the number of matching postings and companies once per search, using the per-title counts.

    Each search input is matched against job titles only when first seen. Its results for all companies are then
    cached until ``company_counts`` changes.
    """
    spark = searches.spark
    results_table = KeyedTable(spark, f"{folder}/table", _RESULT_SCHEMA, ["search_id"])
    (checksum,) = company_counts.agg(
        F.hex(bit_xor(xxhash64(*company_counts.columns)))
    ).first()
    result_cache = BatchLog(
        spark, f"{folder}/known/{checksum}", _CACHED_RESULT_SCHEMA, SELECTION_COLUMNS
    )
    get_titles = cache(
        lambda: materialize(company_counts.select("job_title").distinct())
    )

    def compute_results(batch_df: DataFrame) -> DataFrame:
        searches_df = materialize(
            batch_df.select("search_id", *SELECTION_COLUMNS).fillna(
                "", subset="selected_company"
            )
        )
        cache_keys_df = (
            searches_df.dropna(subset=TITLE_INPUT_COLUMN)
            .select(TITLE_INPUT_COLUMN, lit("").alias("selected_company"))
            .distinct()
        )
        uncached_df = cache_keys_df.join(
            result_cache.matching(cache_keys_df), list(SELECTION_COLUMNS), "left_anti"
        ).select(TITLE_INPUT_COLUMN)
        inputs_df, (n_uncached,) = materialize_with_aggregates(uncached_df, count("*"))
        if n_uncached:
            result_cache.write(answer_inputs(company_counts, get_titles(), inputs_df))
        return join_lookup(
            searches_df, result_cache.matching(searches_df), SELECTION_COLUMNS, "left"
        ).fillna(0)

    return merge_into(
        results_table, deduplicate_stream(searches.stream()), folder, compute_results
    )


def live_popular_searches(
    searches: Inbox, window_hours: int, k: int, folder: str
) -> DataFrame:
    """Count searches per title over windows that slide hourly and return the top ``k`` titles per window."""
    counts_table = CounterTable(
        searches.spark,
        f"{folder}/table",
        _WINDOW_COUNT_SCHEMA,
        ["window_start", TITLE_INPUT_COLUMN],
    )
    title_searches_df = (
        searches.stream()
        .select("search_id", "searched_at", TITLE_INPUT_COLUMN)
        .dropna(subset=TITLE_INPUT_COLUMN)
    )

    def count_by_window(batch_df: DataFrame) -> DataFrame:
        grouped = batch_df.groupBy(
            window("searched_at", f"{window_hours} hours", "1 hour"), TITLE_INPUT_COLUMN
        )
        return grouped.agg(count("*").alias("search_count")).withColumn(
            "window_start", col("window.start")
        )

    counts_df = merge_into(
        counts_table, deduplicate_stream(title_searches_df), folder, count_by_window
    )
    top_k_df = top_k_per_group(
        counts_df, ["window_start"], [desc("search_count"), TITLE_INPUT_COLUMN], k
    )
    return top_k_df.select("window_start", "place", TITLE_INPUT_COLUMN, "search_count")
