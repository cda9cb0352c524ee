"""Row validation and column profiling for the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    length,
    lit,
    struct,
    when,
)

from jobloom.functions.times import parse_date, parse_instant
from jobloom.operators.stacking import union_by_name
from jobloom.schemas import FLAG_COLUMNS, POSTING_COLUMNS


def cast_postings(postings: DataFrame) -> DataFrame:
    """Cast postings to their target types and list failed checks in ``problems``, which is empty for valid rows.

    Values that cannot be cast become null. Invalid rows keep their original values in ``raw``.
    """
    flags = {
        name: when(col(name) == "t", True).when(col(name) == "f", False)
        for name in FLAG_COLUMNS
    }
    typed_postings = postings.withColumns(
        {
            "raw": struct(*POSTING_COLUMNS),
            "processed_at": parse_instant("last_processed_time"),
            "first_seen_date": parse_date("first_seen"),
            **flags,
        }
    ).drop("last_processed_time", "first_seen")
    error_conditions = {
        "link": coalesce("job_link", lit("")) == "",
        "time": isnull("processed_at"),
        "date": isnull("first_seen_date"),
        "flag": greatest(*map(isnull, FLAG_COLUMNS)),
    }
    problems = concat_ws(
        ",", *[when(condition, name) for name, condition in error_conditions.items()]
    )
    return typed_postings.withColumn("problems", problems).withColumn(
        "raw", when(col("problems") != "", col("raw"))
    )


def validate_postings(postings: DataFrame, output_path: str) -> DataFrame:
    """Write typed postings to the ``status=good`` and ``status=quarantined`` partitions under ``output_path``.

    Both partitions are written in a single pass. Returns the rows of both.
    """
    status = when(col("problems") == "", "good").otherwise("quarantined")
    validated = cast_postings(postings).withColumn("status", status)
    writer = validated.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("status").parquet(output_path)
    return postings.sparkSession.read.schema(validated.schema).parquet(output_path)


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    # A zero-weight placeholder row keeps an empty table's columns in the profile.
    placeholder = df.sparkSession.range(0, 1, 1, 1).select(lit(0).alias("rows"))
    weighted = union_by_name(df.withColumn("rows", lit(1)), placeholder)
    unpivoted = weighted.unpivot("rows", df.columns, "column_name", "value")
    return unpivoted.withColumn("table_name", lit(table_name))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null and empty counts, exact cardinality, maximum length and most frequent value per string column."""
    unpivoted = union_by_name(
        *[_unpivot_columns(name, df) for name, df in tables.items()]
    )
    value, row_count = col("value"), col("rows")
    most_frequent = F.min(when(value.isNotNull(), struct(-row_count, value)))
    return (
        unpivoted.groupBy("table_name", "column_name", "value")
        .agg(F.sum(row_count).alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
    )
