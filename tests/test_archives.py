"""Tests for zip archive ingestion. The corrupt archives are synthetic."""

import hashlib
import random
import zipfile
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.plans import jobs as plans
from jobloom.plans.refresh import refresh_from_archives
from jobloom.sources import file_tasks
from jobloom.sources.archives import LandingArea
from jobloom.sources.csv_files import get_feeds_with_file_names
from jobloom.sources.file_tasks import inspect_archive, safe_name
from jobloom.sources.raw_tables import SCHEMAS
from jobloom.streaming import jobs as streaming
from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_rows, zip_bytes


def read_files(directory: Path) -> dict[tuple[str, ...], bytes]:
    return {
        path.relative_to(directory).parts: path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def test_ingest_extracts_latest_members_unchanged_and_is_idempotent(
    spark, data_dir, tmp_path
):
    latest_members = brute_force.extract_latest_members(data_dir)
    expected_rows = [
        (folder, name, archive_id, len(body), hashlib.sha256(body).hexdigest())
        for (folder, name), (archive_id, body) in latest_members.items()
    ]
    expected_files = {
        tuple(map(safe_name, key)): body for key, (_, body) in latest_members.items()
    }
    for _ in range(2):
        assert_same_rows(
            plans.ingest_archives(spark, data_dir, str(tmp_path / "landing")),
            expected_rows,
        )
        assert read_files(tmp_path / "landing" / "files") == expected_files
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_streaming_ingest_aggregates_archives_by_folder(spark, data_dir):
    latest_members = brute_force.extract_latest_members(data_dir)
    archives = read_rows(data_dir, "scrape_archives")
    expected = []
    for folder in {archive["folder"] for archive in archives}:
        contents = [
            brute_force.read_archive_members(row["zip_bytes"])
            for row in archives
            if row["folder"] == folder
        ]
        sizes = [
            len(body) for key, (_, body) in latest_members.items() if key[0] == folder
        ]
        expected.append(
            (folder, len(contents), contents.count(None), len(sizes), sum(sizes))
        )
    assert_same_rows(streaming.stream_archive_ingest(spark, data_dir), expected)


def test_late_archive_does_not_overwrite_newer_files_and_corruption_is_reported(
    spark, tmp_path, caplog
):
    def make_archive_df(archive_id: int, day: int, content: bytes):
        row = (archive_id, "feed", datetime(2024, 3, day, tzinfo=UTC), content)
        return spark.createDataFrame([row], SCHEMAS["scrape_archives"])

    landing_area = LandingArea(spark, str(tmp_path))
    landing_area.land(make_archive_df(1, 12, zip_bytes(("a.csv", "newer"))))
    landing_area.land(
        make_archive_df(2, 11, zip_bytes(("a.csv", "older"), ("b.csv", "only"))).union(
            make_archive_df(3, 13, b"junk")
        )
    )
    assert read_files(tmp_path / "files") == {
        ("feed", "a.csv"): b"newer",
        ("feed", "b.csv"): b"only",
    }
    assert collect_rows(landing_area.archives().dropna().select("archive_id")) == [(3,)]
    assert "skipped 1 unreadable archives" in caplog.text


def test_inspect_archive_gives_same_result_for_path_and_bytes(odd_dir, tmp_path):
    large_zip = zip_bytes(("large.csv", random.Random(0).randbytes(3 << 20)))
    bzip2_zip = zip_bytes(
        ("large.csv", random.Random(0).randbytes(2 << 20)),
        compression=zipfile.ZIP_BZIP2,
    )
    corrupt_zips = [large_zip[:-100], bzip2_zip[:500] + bytes(50) + bzip2_zip[550:]]
    path = tmp_path / "archive.zip"
    for content in (
        *[row["zip_bytes"] for row in read_rows(odd_dir, "scrape_archives")],
        large_zip,
        *corrupt_zips,
    ):
        path.write_bytes(content)
        (path_result,) = inspect_archive({"zip_path": f"file:{path}"}, "*.csv")
        assert [path_result] == list(inspect_archive({"zip_bytes": content}, "*.csv"))


def test_storage_error_is_not_treated_as_corrupt_archive(monkeypatch):
    file = Mock(
        **{
            "size.return_value": 1 << 30,
            "seek.return_value": 1 << 30,
            "readinto.side_effect": OSError,
        }
    )
    monkeypatch.setattr(
        file_tasks,
        "locate",
        lambda uri: (Mock(**{"open_input_file.return_value": file}), uri),
    )
    with pytest.raises(file_tasks.StorageError):
        list(inspect_archive({"zip_path": "any"}, "*.csv"))


@settings(database=None)
@given(
    st.sets(
        st.text(max_size=120)
        | st.sampled_from(["", ".", "..", "%", "%2E", "_a", "a/b"])
    )
)
def test_safe_names_are_unique_non_hidden_path_segments(names):
    segments = {safe_name(name) for name in names}
    assert len(segments) == len(names)
    assert all(
        segment[0] not in "._" and "/" not in segment and len(segment) < 255
        for segment in segments
    )


def test_full_refresh_serves_ingested_records(spark, data_dir):
    latest_members = brute_force.extract_latest_members(data_dir)
    files = [
        (name, body.decode(errors="replace"))
        for (_, name), (_, body) in latest_members.items()
    ]
    assert_same_rows(plans.full_refresh(spark, data_dir), brute_force.wide_rows(files))


def test_refresh_from_zip_files_overwrites_served_table(spark, tmp_path):
    feeds = get_feeds_with_file_names(
        ["all_postings.csv", "job_skills.csv", "job_summary.csv"]
    )
    source = tmp_path / "drop box"
    source.mkdir()
    for title in ("Cook", "Head Cook"):
        archive = zip_bytes(
            ("all_postings.csv", f"job_link,job_title\na,{title}\n"),
            ("job_skills.csv", "job_link,job_skills\na,Soup\n"),
            ("job_summary.csv", "job_link,job_summary\na,Stir\n"),
        )
        (source / "scrape.zip").write_bytes(archive)
        refresh_from_archives(
            spark, str(source), str(tmp_path / "wide"), "from_zip_files", feeds=feeds
        )
        served_df = spark.sql(
            "SELECT job_title, job_skills, job_summary FROM from_zip_files"
        )
        assert collect_rows(served_df) == [(title, "Soup", "Stir")]
