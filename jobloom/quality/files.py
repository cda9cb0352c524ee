"""Checks on incoming CSV files for header drift, type drift and malformed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_and,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode_outer,
    sort_array,
    when,
)

from jobloom.functions.cell_types import most_specific_type, compatible_type_mask
from jobloom.sources.catalog import overwrite_parquet
from jobloom.sources.csv_files import FEEDS, parse_file_records, read_file_texts
from jobloom.workspace import materialize


def _read_records(files: DataFrame) -> DataFrame:
    return parse_file_records(read_file_texts(files), keep=["file_id", "file_name"])


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the most specific type that fits all values, for each column of each file.

    Empty cells are compatible with any type, and an entirely empty column is inferred as a string.
    """
    type_masks = (
        _read_records(files)
        .select(
            "file_id", "cells", posexplode_outer("header").alias("index", "column_name")
        )
        .dropna(subset="index")
        .groupBy("file_id", (col("index") + 1).alias("ordinal"), "column_name")
        .agg(bit_and(compatible_type_mask(get("cells", "index"))).alias("types"))
    )
    return type_masks.withColumn(
        "inferred_type", most_specific_type(col("types"), whole_numbers="integer")
    ).drop("types")


def audit_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Report header drift and records with too few or too many fields, for each file of a known feed.

    A regular read would silently pad or truncate those records. They are written to ``quarantine_path``
    with their source file, reason and occurrence count.
    """
    feed_files = files.filter(col("file_name").isin([feed.file_name for feed in FEEDS]))
    field_count_diff = array_size("cells") - array_size("header")
    reason = when(field_count_diff < 0, "short").when(field_count_diff > 0, "long")
    malformed_record = when(col("reason").isNotNull(), col("record")).alias(
        "malformed_record"
    )
    record_counts = materialize(
        _read_records(feed_files)
        .withColumn("reason", reason)
        .groupBy("file_id", "file_name", "header", "reason", malformed_record)
        .agg(count("record").alias("occurrences"))
    )
    overwrite_parquet(
        record_counts.dropna(subset="reason").drop("header"), quarantine_path
    )

    def count_malformed(reason_code: str) -> Column:
        return F.sum(
            when(col("reason") == reason_code, col("occurrences")).otherwise(0)
        )

    def format_column_diff(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    header = coalesce("header", array())
    expected = coalesce(
        *[
            when(col("file_name") == feed.file_name, lit(list(feed.columns)))
            for feed in FEEDS
        ]
    )
    return (
        record_counts.groupBy("file_id", "file_name", "header")
        .agg(
            F.sum("occurrences").alias("record_count"),
            count_malformed("short").alias("short_count"),
            count_malformed("long").alias("long_count"),
        )
        .withColumn("missing_columns", format_column_diff(expected, header))
        .withColumn("extra_columns", format_column_diff(header, expected))
        .drop("header")
    )
