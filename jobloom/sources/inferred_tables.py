"""Load CSV files into typed tables using schema inference."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_and,
    col,
    count,
    count_distinct,
    get,
    inline,
    lit,
    nullif,
    posexplode,
    struct,
)

from jobloom.functions.cell_types import (
    most_specific_type,
    compatible_type_mask,
    cast_cell,
)
from jobloom.operators.stacking import union_by_name
from jobloom.sources.catalog import overwrite_parquet
from jobloom.sources.csv_files import parse_file_records, read_file_texts
from jobloom.sources.file_tasks import safe_name
from jobloom.workspace import materialize

_SUMMARY_SCHEMA = (
    "file_name string, column_name string, data_type string,"
    " row_count bigint, filled_count bigint, distinct_count bigint"
)


def _infer_column_types(records: DataFrame) -> dict[str, dict[str, str]]:
    """Infer the column types for each file name. If a header has duplicate names, the first occurrence is used."""
    columns = (
        records.select("*", posexplode("header").alias("index", "column_name"))
        .filter(array_position("header", col("column_name")) == col("index") + 1)
        .groupBy("file_name", "column_name")
        .agg(
            F.min("index").alias("index"),
            most_specific_type(
                bit_and(compatible_type_mask(get("cells", "index")))
            ).alias("type"),
        )
    )
    schemas = {}
    for file_name, _, name, type_name in sorted(
        columns.select("file_name", "index", "column_name", "type").collect()
    ):
        schemas.setdefault(file_name, {})[name] = type_name
    return schemas


def _sanitise_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to empty names and case-insensitive duplicates, which Spark cannot store."""
    used_names = {"": ""}
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names[name.lower()] = name
    return list(used_names.values())[1:]


def _summarise_columns(
    file_name: str, column_names: Iterable[str], df: DataFrame
) -> DataFrame:
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(column).alias("filled_count"),
            count_distinct(column).alias("distinct_count"),
        )
        for name, (column, data_type) in zip(column_names, renamed.dtypes)
    ]
    return renamed.agg(array(stats).alias("all")).select(
        lit(file_name).alias("file_name"), inline("all")
    )


def load_tables(files: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/<file name>`` with the records of all files of that name, and return column statistics.

    Each table has the union of its files' columns, each cast to the most specific type that fits all its values.
    The files are parsed once. Only column names and types are collected to the driver.
    """
    records = parse_file_records(read_file_texts(files), keep=["file_name"])
    records = materialize(
        records.select("file_name", "header", "cells").sortWithinPartitions("file_name")
    )
    summaries = [files.sparkSession.createDataFrame([], _SUMMARY_SCHEMA).limit(0)]
    for file_name, types in _infer_column_types(records).items():
        cells = [
            get("cells", array_position("header", name).cast("int") - 1)
            for name in types
        ]
        columns = [
            cast_cell(nullif(cell, lit("")), type_name)
            for cell, type_name in zip(cells, types.values())
        ]
        df = records.filter(
            (col("file_name") == file_name) & col("cells").isNotNull()
        ).select(columns)
        table = overwrite_parquet(
            df.toDF(*_sanitise_column_names(types)), f"{output}/{safe_name(file_name)}"
        )
        summaries.append(_summarise_columns(file_name, types, table))
    return union_by_name(*summaries)
