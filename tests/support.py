"""Helpers for building small inputs and comparing results."""

import io
import math
import os
import warnings
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from jobloom.job_sql import duckdb_sql
from jobloom.operators import skew
from jobloom.schemas import POSTING_COLUMNS, SKILL_COLUMNS, SUMMARY_COLUMNS

# Forces large-scale code paths on a few hundred rows: disables automatic broadcast joins and
# partition coalescing, and treats a key with a few dozen rows as a hot key.
LARGE_SCALE_CONF = {
    skew.SMALL_INPUT_SETTING: "0",
    skew.MIN_SLICE_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_POSTING_FIELDS = dict.fromkeys(POSTING_COLUMNS, _TEXT)
TABLE_FIELDS = {
    "postings": _POSTING_FIELDS,
    "posting_skills": dict.fromkeys(SKILL_COLUMNS, _TEXT),
    "posting_summaries": dict.fromkeys(SUMMARY_COLUMNS, _TEXT),
    "posting_rescrapes": _POSTING_FIELDS | {"delivery_day": pa.date32()},
    "landed_files": {
        "file_id": pa.int64(),
        "folder": _TEXT,
        "file_name": _TEXT,
        "landed_at": _INSTANT,
        "csv_text": _TEXT,
    },
    "scrape_archives": {
        "archive_id": pa.int64(),
        "folder": _TEXT,
        "received_at": _INSTANT,
        "zip_bytes": pa.binary(),
    },
    "title_searches": {
        "search_id": pa.int64(),
        "searched_at": _INSTANT,
        "title_input": _TEXT,
        "selected_company": _TEXT,
    },
    "posting_checks": {
        "check_id": pa.int64(),
        "job_link": _TEXT,
        "checked_at": _INSTANT,
        "status": _TEXT,
    },
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``. Skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(directory: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the input tables as Parquet. Rows are tuples or partial dicts; omitted tables are empty."""
    for name, fields in TABLE_FIELDS.items():
        rows = [
            row if isinstance(row, Mapping) else dict(zip(fields, row))
            for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), directory / f"{name}.parquet"
        )
    return str(directory)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under a directory from a mapping of relative path to content."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def zip_bytes(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory zip archive from the given members. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, body in members:
            archive.writestr(name, body)
    return buffer.getvalue()


def run_reference_sql(job: Callable, data_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_FIELDS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(duckdb_sql(job)))


def _to_hashable(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_to_hashable, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual: DataFrame, expected: pa.Table | Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    if isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
        expected = collect_rows(expected)

    def get_non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def get_floats(row: tuple) -> list[float]:
        return [value for value in row if isinstance(value, float)]

    actual_rows, expected_rows = (
        sorted((get_non_float_key(row), get_floats(row)) for row in rows)
        for rows in (collect_rows(actual), expected)
    )
    actual_keys, expected_keys = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert not (
        unexpected or missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        pairs = zip(actual_floats, expected_floats, strict=True)
        assert all(
            math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-12) for pair in pairs
        ), (key, actual_floats, expected_floats)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
