"""Tests for reading, validating and writing CSV. The malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform
from pyspark.sql.types import StructType

from jobloom import folder_jobs
from jobloom.functions.csv import rejoin_records, split_cells, split_records
from jobloom.plans import jobs as plans
from jobloom.quality import jobs as quality
from jobloom.schemas import RETAINED_POSTING_COLUMNS, POSTING_COLUMNS
from jobloom.sources import file_tasks
from jobloom.sources.csv_files import (
    FEEDS,
    SUMMARIES_FEED,
    list_files,
    parse_files,
    read_csv,
    write_csv,
)
from jobloom.streaming import jobs as streaming
from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_rows, write_files

FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "a",
    "é",
    "🚀",
    "#",
    "\x00",
]


def random_texts(count: int, length: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(length))) for _ in range(count)
    ]


def read_landed_records(data_dir: str, *file_names: str) -> list[tuple[dict, dict]]:
    return [
        (file, record)
        for file in read_rows(data_dir, "landed_files")
        if file["file_name"] in file_names
        for record in brute_force.parse_named_records(
            file["file_name"], file["csv_text"]
        )
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_splitting_matches_reference_parser(spark, multiline):
    texts = spark.createDataFrame(
        [(text,) for text in random_texts(3_000, 25)], "text string"
    )
    records = transform(split_records("text", lit(multiline)), split_cells)
    for text, actual in texts.select("text", records).collect():
        assert actual == brute_force.parse_csv(text, multiline), repr(text)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    st.integers(1, 30),
    st.booleans(),
)
def test_byte_ranges_yield_every_record_once(
    tmp_path_factory, text, range_bytes, multiline
):
    path = tmp_path_factory.getbasetemp() / "ranges.csv"
    size = path.write_bytes(text.encode())
    blocks = [
        brute_force.parse_csv(block["csv_text"], multiline)
        for start in range(0, size, range_bytes)
        for block in file_tasks.read_csv_range(
            {"path": f"file:{path}", "range_start": start, "multiline": multiline},
            range_bytes,
            block_bytes=8,
        )
    ]
    expected = brute_force.parse_csv(text, multiline)
    assert [record for block in blocks for record in block[1:]] == expected[1:]
    assert all(block[:1] == expected[:1] for block in blocks)


def test_byte_range_reads_use_per_file_headers(spark, tmp_path):
    expected = [(f"job/{i}", f'line one\r\n\n"{i}", line two') for i in range(200)]
    quoted = [(link, '"' + text.replace('"', '""') + '"') for link, text in expected]
    texts = {
        "plain": "job_link,job_summary\n"
        + "".join(f"{link},{text}\n" for link, text in quoted),
        "turned 50%": "\ufeffjob_summary,job_link\r\n"
        + "".join(f"{text},{link}\r\n" for link, text in quoted),
        "empty": "",
    }
    for folder, text in texts.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / SUMMARIES_FEED.file_name).write_bytes(text.encode())
    records = parse_files(
        list_files(spark, str(tmp_path)), SUMMARIES_FEED, range_bytes=500
    )
    assert_same_rows(records, expected * 2)


def test_read_postings_csv_matches_reference(spark, data_dir):
    expected = [
        (file["file_id"], *[record[name] for name in POSTING_COLUMNS])
        for file, record in read_landed_records(data_dir, "job_postings.csv")
    ]
    assert_same_rows(plans.read_postings_csv(spark, data_dir), expected)


def test_stream_csv_ingest_matches_reference(spark, data_dir):
    expected = [
        (
            file["file_id"],
            *[
                record[name]
                for name in (*RETAINED_POSTING_COLUMNS, "last_processed_day")
            ],
        )
        for file, record in read_landed_records(data_dir, "job_postings.csv")
    ]
    assert_same_rows(streaming.stream_csv_ingest(spark, data_dir), expected)


def test_read_multiline_csv_matches_reference(spark, data_dir):
    expected = [
        (
            file["file_id"],
            file["file_name"],
            record["job_link"],
            record[file["file_name"][:-4]],
        )
        for file, record in read_landed_records(
            data_dir, "job_skills.csv", "job_summary.csv"
        )
    ]
    assert_same_rows(plans.read_multiline_csv(spark, data_dir), expected)


def test_transform_to_wide_table_is_idempotent(spark, data_dir, tmp_path):
    files = [
        (file["file_name"], file["csv_text"])
        for file in read_rows(data_dir, "landed_files")
    ]
    for _ in range(2):
        wide_df = plans.transform_csv_files(
            spark, data_dir, output=str(tmp_path / "wide")
        )
        assert_same_rows(wide_df, brute_force.wide_rows(files))


def test_inferred_types_match_reference(spark, data_dir):
    type_checks = {
        "integer": re.compile(r"-?[0-9]+").fullmatch,
        "double": re.compile(r"-?[0-9]+(\.[0-9]+)?").fullmatch,
        "boolean": lambda cell: cell.lower() in ("true", "false"),
        "date": brute_force.calendar_day,
        "timestamp": lambda cell: brute_force.parse_utc_timestamp(cell)
        or brute_force.calendar_day(cell),
    }
    expected = []
    for file in read_rows(data_dir, "landed_files"):
        header, *records = brute_force.parse_file(
            file["file_name"], file["csv_text"]
        ) or [[]]
        for index, name in enumerate(header):
            cells = [
                cell for record in records for cell in record[index : index + 1] if cell
            ]
            matching_types = [
                dtype
                for dtype, check in type_checks.items()
                if cells and all(map(check, cells))
            ]
            expected.append(
                (file["file_id"], index + 1, name, [*matching_types, "string"][0])
            )
    assert_same_rows(quality.infer_csv_types(spark, data_dir), expected)


def test_audit_counts_and_quarantines_malformed_records(spark, data_dir, tmp_path):
    columns = {feed.file_name: set(feed.columns) for feed in FEEDS}
    expected = []
    for file in read_rows(data_dir, "landed_files"):
        if (name := file["file_name"]) in columns:
            header, *records = brute_force.parse_file(name, file["csv_text"]) or [[]]
            n_short = sum(len(record) < len(header) for record in records)
            n_long = sum(len(record) > len(header) for record in records)
            drift = [
                ",".join(sorted(names))
                for names in (columns[name] - {*header}, {*header} - columns[name])
            ]
            expected.append(
                (file["file_id"], name, len(records), n_short, n_long, *drift)
            )
    quarantine_path = str(tmp_path / "quarantine")
    assert_same_rows(
        quality.audit_csv_files(spark, data_dir, quarantine_path), expected
    )
    quarantined_rows = spark.read.parquet(quarantine_path).collect()
    assert sum(row.occurrences for row in quarantined_rows) == sum(
        row[3] + row[4] for row in expected
    )
    assert all(
        row.malformed_record and row.reason in ("short", "long")
        for row in quarantined_rows
    )


def test_write_csv_round_trip(spark, tmp_path):
    texts = [*random_texts(2_000, 8), None, "\ufeffmarked", "null", "\\N"]
    rows = list(zip(texts, reversed(texts)))
    path = str(tmp_path / "export")
    write_csv(
        spark.createDataFrame([("an earlier", "export")], "a string, b string"), path
    )
    result_df = write_csv(
        spark.createDataFrame([*rows, (None, "")], "a string, b string"), path
    )
    assert_same_rows(
        result_df, [(a or None, b or None) for a, b in rows] + [(None, None)]
    )


def test_schema_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "turned.csv"
    path.write_text('b,a\n1,"x, ""y"""\noops,z\n')
    df = read_csv(
        spark, str(path), StructType.fromDDL("a string, b int, absent string")
    )
    assert collect_rows(df) == [('x, "y"', 1, None), ("z", None, None)]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    path = tmp_path / "typed.csv"
    path.write_text('n,day,text\n1,2024-01-02,"two\nlines"\n')
    df = read_csv(spark, str(path), multiline=True)
    assert df.dtypes == [("n", "int"), ("day", "date"), ("text", "string")]
    assert df.first().text == "two\nlines"


@pytest.mark.parametrize(
    "job",
    [
        plans.read_postings_csv,
        plans.read_multiline_csv,
        plans.repair_split_records,
        quality.audit_csv_files,
        quality.infer_csv_types,
    ],
)
def test_file_source_matches_landed_files_table(spark, odd_dir, tmp_path, job):
    files = [file for file in read_rows(odd_dir, "landed_files") if file["csv_text"]]
    source = write_files(
        tmp_path,
        {f"{file['file_id']}/{file['file_name']}": file["csv_text"] for file in files},
    )
    paths = {
        file["file_id"]: f"file:{source}/{file['file_id']}/{file['file_name']}"
        for file in files
    }
    expected = [
        (paths[file_id], *rest)
        for file_id, *rest in collect_rows(job(spark, odd_dir))
        if file_id in paths
    ]
    assert_same_rows(job(spark, "unused", source=source), expected)


def test_rejoin_records_matches_reference_parser(spark):
    texts = spark.createDataFrame(
        [(text,) for text in random_texts(3_000, 25)], "text string"
    )
    for text, actual in texts.select(
        "text", transform(rejoin_records("text"), split_cells)
    ).collect():
        assert actual == brute_force.parse_csv_with_recovery(text), repr(text)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), st.integers(1, 30)
)
def test_byte_ranges_do_not_split_repairable_records(
    tmp_path_factory, text, range_bytes
):
    path = tmp_path_factory.getbasetemp() / "split.csv"
    size = path.write_bytes(f"header\n{text}".encode())
    file = {"path": f"file:{path}", "multiline": True}
    records = [
        record
        for start in range(0, size, range_bytes)
        for block in file_tasks.read_csv_range(
            file | {"range_start": start}, range_bytes, block_bytes=4, repair=True
        )
        for record in brute_force.parse_csv_with_recovery(block["csv_text"])[1:]
    ]
    assert records == brute_force.parse_csv_with_recovery(text)


def test_split_title_is_repaired_and_unclosed_quote_does_not_consume_next_record(
    spark, tmp_path
):
    text = 'job_link,job_title,company\na,"Head\r\n\nCook",Acme\nb,"Stray,Acme\nc,"Nurse",Clinic\n'
    repaired_df = plans.repair_split_records(
        spark, "unused", write_files(tmp_path, {"job_postings.csv": text})
    )
    expected = [
        ("Head\r\n\nCook", "Acme", True),
        ("Stray,Acme", None, False),
        ("Nurse", "Clinic", False),
    ]
    assert_same_rows(repaired_df.select("job_title", "company", "repaired"), expected)


def test_files_with_different_headers_load_into_one_typed_table(spark, tmp_path):
    files = {
        "one/pay.csv": "id,rate,at,ok,a.b\n007,-0.0,2024-01-02,TRUE,2024-02-29\n7,0,2024-01-02T01:00:00+01,true\n",
        "two/pay.csv": f"ID,,id,id,rate\r\nx,,-1,ignored,{'9' * 19},surplus\r\n",
        "two/bare.csv": "alone",
    }
    source = write_files(tmp_path / "source", files)
    output = str(tmp_path / "tables")
    folder_jobs.load_inferred_tables(
        spark, write_files(tmp_path / "earlier", {"pay.csv": "old\n1\n"}), output
    )
    expected = [
        ("pay.csv", "id", "bigint", 3, 3, 2),
        ("pay.csv", "rate", "double", 3, 3, 2),
        ("pay.csv", "at", "timestamp", 3, 2, 1),
        ("pay.csv", "ok", "boolean", 3, 2, 1),
        ("pay.csv", "a.b", "date", 3, 1, 1),
        ("pay.csv", "ID", "string", 3, 1, 1),
        ("pay.csv", "", "string", 3, 0, 0),
        ("bare.csv", "alone", "string", 0, 0, 0),
    ]
    assert_same_rows(folder_jobs.load_inferred_tables(spark, source, output), expected)
    output_df = spark.read.parquet(f"{output}/pay.csv").filter("`a.b` IS NOT NULL")
    assert collect_rows(output_df.select("at", "`a.b`")) == [
        (datetime(2024, 1, 2), date(2024, 2, 29))
    ]
