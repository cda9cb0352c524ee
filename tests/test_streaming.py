"""Tests for streaming jobs with late-arriving data, restarts and mid-batch failures."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from jobloom import folder_jobs
from jobloom.operators import skew
from jobloom.schemas import (
    POSTING_COLUMNS,
    SKILL_COLUMNS,
    SUMMARY_COLUMNS,
    string_schema,
)
from jobloom.sources.batch_log import BatchLog
from jobloom.sources.keyed_table import KeyedTable
from jobloom.sources.raw_tables import SCHEMAS
from jobloom.streaming import jobs, postings, runtime, searches, wide
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    write_files,
    zip_bytes,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda columns: runtime.Inbox(
        spark, str(tmp_path / f"inbox-{columns[-1]}"), string_schema(columns)
    )


def deliver(source: runtime.Inbox, *rows) -> None:
    source.deliver(source.spark.createDataFrame(rows, source.schema))


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_latest_postings,
        jobs.stream_top_skills,
        jobs.stream_daily_counts,
        jobs.stream_hiring_bursts,
        jobs.stream_search_answers,
    ],
)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, odd_dir, monkeypatch, job
):
    original_write = KeyedTable.write
    original_catch_up = runtime.catch_up
    failed_tables = []

    def write_then_fail_once(table, *args):
        original_write(table, *args)
        if not failed_tables:
            failed_tables.append(table)
            raise OSError("made-up outage")

    def catch_up_with_restart(*args):
        if not failed_tables:
            with pytest.raises(Exception, match="made-up outage"):
                original_catch_up(*args)
        original_catch_up(*args)

    monkeypatch.setattr(KeyedTable, "write", write_then_fail_once)
    monkeypatch.setattr(runtime, "catch_up", catch_up_with_restart)
    assert_same_rows(job(spark, odd_dir), run_reference_sql(job, odd_dir))


def test_daily_counts_deduplicate_links_across_batches_and_runs(inbox, tmp_path):
    source = replace(inbox(POSTING_COLUMNS), max_bytes_per_batch=1)
    for links in ("aab", "abcc"):
        deliver(
            source,
            *(
                {"job_link": link, "last_processed_time": "2024-01-01 10:00:00"}
                for link in links
            ),
        )
        counts = postings.live_daily_counts(source, str(tmp_path))
        assert collect_rows(counts) == [(date(2024, 1, 1), None, len(set(links)))]


def test_live_stream_resumes_from_replayed_history(spark, odd_dir, tmp_path):
    history = jobs.stream_daily_counts(spark, odd_dir, runs=1, output=str(tmp_path))
    live_source = runtime.Inbox(
        spark, str(tmp_path / "inbox" / "postings"), string_schema(POSTING_COLUMNS)
    )
    deliver(
        live_source,
        {
            "job_link": "new",
            "company": "Acme",
            "last_processed_time": "2025-01-01 10:00:00",
        },
    )
    counts = postings.live_daily_counts(live_source, str(tmp_path))
    assert_same_rows(counts, [*collect_rows(history), (date(2025, 1, 1), "Acme", 1)])
    with pytest.raises(FileExistsError):
        jobs.stream_daily_counts(spark, odd_dir, output=str(tmp_path))


def test_late_row_merges_two_hiring_bursts(inbox, tmp_path):
    source = inbox(POSTING_COLUMNS)

    def ingest_and_get_bursts(*events: tuple[str, int]) -> list[tuple]:
        rows = [
            {"job_link": link, "company": "Acme", "first_seen": f"2024-01-0{day}"}
            for link, day in events
        ]
        deliver(source, *rows)
        bursts = postings.live_hiring_bursts(
            source, max_gap_days=2, min_links=2, folder=str(tmp_path)
        )
        return sorted(row[1:] for row in collect_rows(bursts))

    assert ingest_and_get_bursts(("a", 1), ("b", 2), ("a", 6), ("c", 6)) == [
        (date(2024, 1, 1), date(2024, 1, 2), 2),
        (date(2024, 1, 6), date(2024, 1, 6), 2),
    ]
    assert ingest_and_get_bursts(("b", 4)) == [(date(2024, 1, 1), date(2024, 1, 6), 3)]
    assert ingest_and_get_bursts(("a", 8), ("d", 2), ("d", 7)) == [
        (date(2024, 1, 1), date(2024, 1, 8), 4)
    ]


def test_stream_join_emits_row_only_after_key_arrives_in_all_sources(inbox, tmp_path):
    sources = [
        inbox(columns) for columns in (POSTING_COLUMNS, SKILL_COLUMNS, SUMMARY_COLUMNS)
    ]
    for source, row in zip(
        sources, [{"job_link": "other"}, ("a", "Soup"), ("a", "Stir")]
    ):
        deliver(source, row)
    assert wide.join_feeds(*sources, str(tmp_path)).isEmpty()
    deliver(sources[0], {"job_link": "a", "last_processed_time": "2001-01-01 00:00:00"})
    assert [
        row[-3:] for row in collect_rows(wide.join_feeds(*sources, str(tmp_path)))
    ] == [("2001-01-01", "Soup", "Stir")]


def test_stream_preserves_session_config_and_leaves_no_active_queries(
    spark, inbox, tmp_path
):
    source = inbox(POSTING_COLUMNS)
    original_conf = spark.conf.getAll
    deliver(source, {"job_link": "a"})
    postings.live_daily_counts(source, str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_stream_join_salts_new_hot_key_and_skips_unchanged_keys(
    inbox, tmp_path, large_scale, monkeypatch
):
    sources = [
        inbox(columns) for columns in (POSTING_COLUMNS, SKILL_COLUMNS, SUMMARY_COLUMNS)
    ]
    for source in sources:
        deliver(source, *({"job_link": link} for link in "abcdefgh"))
    wide.join_feeds(*sources, str(tmp_path))
    monkeypatch.setattr(skew, "salted_join", join_spy := Mock(wraps=skew.salted_join))
    deliver(sources[2], *(("a", str(i)) for i in range(100)))
    assert wide.join_feeds(*sources, str(tmp_path)).count() == 108
    (old_postings, _), _, (_, summary_hot_keys) = join_spy.call_args.args[0]
    assert old_postings.count() == 1
    assert max(summary_hot_keys.values()) > 4


def test_batch_log_filters_by_key_and_ignores_replayed_batch(
    spark, tmp_path, large_scale
):
    batch_log = BatchLog(spark, str(tmp_path), "id long", ["id"])
    assert batch_log.matching(spark.range(1)).isEmpty()
    for batch_id, row_count in [(0, 1_000), (1, 10), (1, 500)]:
        batch_log.write(spark.range(row_count), batch_id)
    assert_same_rows(batch_log.matching(spark.range(9, 11)), [(9, 0), (9, 1), (10, 0)])


def test_repeated_search_input_reuses_cached_title_matches(
    spark, tmp_path, monkeypatch
):
    rows = [("Cook", "Acme", 2), ("Head Cook", None, 1)]
    counts = spark.createDataFrame(
        rows, "job_title string, company string, job_count long"
    )
    search_source = runtime.Inbox(
        spark, str(tmp_path / "inbox"), SCHEMAS["title_searches"]
    )
    deliver(search_source, (1, None, "Cook", None), (2, None, "Nurse", ""))
    searches.live_answers(search_source, counts, str(tmp_path))
    monkeypatch.setattr(searches, "answer_inputs", Mock(side_effect=AssertionError))
    deliver(
        search_source,
        (3, None, "Cook", "Acme"),
        (4, None, "Nurse", "Acme"),
        (5, None, None, None),
    )
    expected = [(1, 3, 1), (2, 0, 0), (3, 2, 1), (4, 0, 0), (5, 0, 0)]
    assert_same_rows(
        searches.live_answers(search_source, counts, str(tmp_path)), expected
    )


def test_served_table_tracks_latest_files_and_recovers_from_failure_and_dropped_view(
    spark, tmp_path, monkeypatch
):
    def ingest_and_read_table(files: dict[str, bytes]) -> list[tuple]:
        input_dir = write_files(tmp_path / "drop box", files)
        folder_jobs.stream_served_table(
            spark, input_dir, "followed", str(tmp_path / "state")
        )
        return read_table()

    def read_table() -> list[tuple]:
        return sorted(
            collect_rows(spark.sql("SELECT job_link, job_skills FROM followed"))
        )

    def build_skills_csv(*records: str) -> tuple[str, str]:
        return "job_skills.csv", "\n".join(["job_link,job_skills", *records])

    link_csvs = [
        (name, "job_link\na\nb\n") for name in ("job_postings.csv", "job_summary.csv")
    ]
    initial_files = {
        "one/received=5_id=1.zip": zip_bytes(build_skills_csv("a,Soup")),
        "two/any.zip": zip_bytes(*link_csvs),
    }
    # Simulate a corrupt archive.
    initial_files["two/bad.zip"] = b"junk"
    assert ingest_and_read_table(initial_files) == [("a", "Soup")]
    later_files = {
        "one/received=6_id=2.zip": zip_bytes(build_skills_csv("b,Stew")),
        "one/received=4_id=3.zip": zip_bytes(build_skills_csv("a,Old")),
    }
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(wide, "join_many", Mock(side_effect=OSError("made-up outage")))
        ingest_and_read_table(later_files)
    assert read_table() == [("a", "Soup")]
    assert ingest_and_read_table({}) == [("b", "Stew")]
    spark.sql("DROP VIEW followed")
    assert ingest_and_read_table({}) == [("b", "Stew")]


def test_files_in_watched_folder_are_ingested_exactly_once(spark, tmp_path):
    for count, name in enumerate("ab", start=1):
        files = {
            f"{name}/job_postings.csv": f"job_link\n{name}\n",
            f"feed/{name}.zip": zip_bytes((f"{name}.csv", "x")),
        }
        input_dir = write_files(tmp_path / "watched", files)
        assert (
            folder_jobs.watch_postings_files(
                spark, input_dir, str(tmp_path / "rows")
            ).count()
            == count
        )
        totals = folder_jobs.watch_archives(spark, input_dir, str(tmp_path / "zips"))
        assert collect_rows(totals) == [("feed", count, 0, count, count)]
