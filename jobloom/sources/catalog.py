"""Helpers for writing Parquet folders and registering them as external tables."""

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampType

from jobloom.schemas import SERVED_COLUMNS, string_schema
from jobloom.sources import storage

DEFAULT_PARTITIONS = 20


def to_served_schema(df: DataFrame) -> DataFrame:
    """Select the 16 served columns in order and cast them to strings."""
    return df.select([col(name).cast("string") for name in SERVED_COLUMNS])


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with ``df`` without repartitioning, and read it back.

    Invalidates the session's cached file listings, so SQL queries on tables backed by this folder see the new rows.
    """
    storage.overwrite(df, path)
    df.sparkSession._jsparkSession.sessionState().catalog().invalidateAllCachedTables()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame, path: str, partitions: int | None = DEFAULT_PARTITIONS
) -> DataFrame:
    """Overwrite a Parquet folder with evenly sized files, and read it back.

    Pass ``partitions=None`` for large outputs, to write one file per task and avoid the shuffle.
    """
    return overwrite_parquet(df.repartition(partitions) if partitions else df, path)


def to_sql_literal(value: str) -> str:
    """Quote and escape a string as a SQL literal, for statements that cannot be parameterized."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external table over the ``*.parquet`` files in a folder.

    The table uses dynamic partition overwrite, so ``INSERT OVERWRITE`` replaces only the partitions it writes to.
    """
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"""CREATE TABLE IDENTIFIER({to_sql_literal(name)}) ({schema.toNullable().toDDL()}) USING parquet
        OPTIONS (pathGlobFilter '*.parquet', partitionOverwriteMode 'dynamic')
        {partition_clause} LOCATION {to_sql_literal(storage.qualify_path(spark, path))}"""
    )


def derive_table_name(prefix: str, *key_parts: str) -> str:
    """Build a deterministic table name from ``prefix`` and a hash of ``key_parts``, such as the folder path."""
    return f"{prefix}_{hashlib.sha256(repr(key_parts).encode()).hexdigest()[:16]}"


def is_registered_at(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether the table exists in the catalog with ``path`` as its location."""
    if not spark.catalog.tableExists(name):
        return False
    details = spark.sql(
        f"DESCRIBE TABLE EXTENDED IDENTIFIER({to_sql_literal(name)})"
    ).collect()
    locations = [
        storage.qualify_path(spark, row.data_type)
        for row in details
        if row.col_name == "Location"
    ]
    return storage.qualify_path(spark, path) in locations


def _prepare_registration(
    spark: SparkSession, name: str, schema: StructType, table_type: str
) -> bool:
    """Prepare to register an ``EXTERNAL`` table or a ``VIEW``, and return whether ``name`` already has that type.

    Only an external table or view with the same schema may be replaced, since neither owns its files.
    It is dropped if its type differs from ``table_type``.
    """
    if not spark.catalog.tableExists(name):
        return False
    existing_columns = [
        (column.name, column.dataType) for column in spark.catalog.listColumns(name)
    ]
    if existing_columns != [
        (field.name, field.dataType.simpleString()) for field in schema
    ]:
        raise ValueError(f"table {name} already exists with other columns")
    existing_type = spark.catalog.getTable(name).tableType
    if existing_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(f"{name} is a {existing_type.lower()} table")
    if existing_type != table_type:
        spark.sql(
            f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} IDENTIFIER({to_sql_literal(name)})"
        )
    return existing_type == table_type


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType | None = None
) -> None:
    """Register a Parquet folder as an external table without copying it. Defaults to the served schema.

    An existing table's location is updated atomically, so readers never find the table missing.
    """
    schema = schema or string_schema(SERVED_COLUMNS)
    if _prepare_registration(spark, name, schema, "EXTERNAL"):
        spark.sql(
            f"ALTER TABLE IDENTIFIER({to_sql_literal(name)}) SET LOCATION {to_sql_literal(storage.qualify_path(spark, path))}"
        )
    else:
        create_external_table(spark, name, path, schema)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view from a query that returns the served columns."""
    _prepare_registration(spark, name, string_schema(SERVED_COLUMNS), "VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER({to_sql_literal(name)}) AS {query}")


def _read_parquet_fields(spark: SparkSession, path: str) -> dict[str, StructField]:
    try:
        schema = spark.read.parquet(
            path, mergeSchema=True, pathGlobFilter="*.parquet"
        ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}
    return {field.name: StructField(field.name, field.dataType) for field in schema}


def _cast_to_string_sql(field: StructField) -> str:
    """Return SQL that casts a column to a string. Timestamps use UTC regardless of the session time zone."""
    if field.dataType != TimestampType():
        return f"CAST({field.name} AS STRING) AS {field.name}"
    utc_expr = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({field.name}) * INTERVAL '0.000001' SECOND"
    return f"CAST({utc_expr} AS STRING) || 'Z' AS {field.name}"


def register_served_folder(spark: SparkSession, name: str, path: str) -> None:
    """Register a folder of wide rows as the served table without rewriting it.

    If the files have non-string columns, ``name`` is a view that casts them to strings. Column types must
    match across files, and missing columns are read as null.
    """
    stored_fields = _read_parquet_fields(spark, path)
    served_schema = string_schema(SERVED_COLUMNS)
    schema = StructType(
        [stored_fields.get(field.name, field) for field in served_schema]
    )
    if schema == served_schema:
        register_table(spark, name, path)
    else:
        base_table = derive_table_name(
            "typed_postings", storage.qualify_path(spark, path), schema.simpleString()
        )
        register_table(spark, base_table, path, schema)
        register_view(
            spark,
            name,
            f"SELECT {', '.join(map(_cast_to_string_sql, schema))} FROM {base_table}",
        )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table, refreshing it first in case its folder was rewritten since the last scan."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
