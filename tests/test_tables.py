"""Tests for writing, publishing and maintaining tables, including recovery from interrupted runs."""

from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from jobloom import folder_jobs
from jobloom.plans import days, jobs, refresh
from jobloom.plans.rescrapes import PostingStore, iter_daily_batches
from jobloom.plans.skill_tables import IncrementalSkillCounts
from jobloom.plans.wide import build_wide_table
from jobloom.schemas import SERVED_COLUMNS, string_schema
from jobloom.sources.catalog import (
    read_table,
    register_table,
    to_served_schema,
    write_table,
)
from jobloom.sources.keyed_table import CounterTable, KeyedTable
from jobloom.sources.raw_tables import RawTables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def tables(spark, odd_dir) -> RawTables:
    return RawTables(spark, odd_dir)


def parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def unregister_day_tables(spark) -> None:
    """Drop the day-partitioned tables from the catalog to simulate a new process."""
    for table in spark.catalog.listTables(pattern="postings_by_day_*"):
        spark.sql(f"DROP TABLE {table.name}")


def create_numbered_df(spark, start: int, stop: int, day: str | None = None):
    """Create wide-table rows with sequential job links, the given day and nulls in all other columns."""
    values = {"job_link": col("id"), "last_processed_day": lit(day)}
    nulls = dict.fromkeys(SERVED_COLUMNS, lit(None))
    return to_served_schema(spark.range(start, stop, 1, 1).withColumns(nulls | values))


def served_links(spark, table_name: str) -> list[int]:
    return sorted(
        int(link)
        for (link,) in spark.sql(f"SELECT job_link FROM {table_name}").collect()
    )


def test_wide_table_is_written_as_twenty_balanced_files(spark, odd_dir, tmp_path):
    jobs.build_wide_table(spark, odd_dir, str(tmp_path / "wide"))
    row_counts = [pq.read_metadata(path).num_rows for path in parquet_files(tmp_path)]
    assert len(row_counts) == 20
    assert max(row_counts) - min(row_counts) <= 4


def test_typed_postings_are_served_as_strings(tables):
    typed_df = tables.postings.withColumn(
        "last_processed_time", lit(datetime(2024, 1, 21, 23, tzinfo=UTC))
    )
    wide_df = build_wide_table(typed_df, tables.skills, tables.summaries)
    assert wide_df.dtypes == [(name, "string") for name in SERVED_COLUMNS]
    assert wide_df.first().last_processed_day == "2024-01-21"


def test_published_table_ignores_non_parquet_files_and_reflects_overwrites(
    spark, tables, tmp_path
):
    folder = tmp_path / "o'wide"
    wide_df = build_wide_table(*tables.feeds)
    write_table(wide_df.limit(5), str(folder))
    (folder / "notes.txt").write_text("not part of the table")
    for _ in range(2):
        register_table(spark, "published", str(folder))
    assert spark.catalog.getTable("published").tableType == "EXTERNAL"
    assert spark.table("published").schema == string_schema(SERVED_COLUMNS)
    assert read_table(spark, "published").count() == 5
    write_table(wide_df.limit(7), str(folder), partitions=None)
    assert spark.sql("SELECT job_link FROM published").count() == 7
    with pytest.raises(ValueError, match="other columns"):
        register_table(spark, "published", str(folder), string_schema(["other"]))


def test_failed_stage_is_retried_exactly_once():
    assert refresh.run_stage("flaky", Mock(side_effect=[OSError, "done"])) == "done"
    with pytest.raises(OSError):
        refresh.run_stage("broken", Mock(side_effect=[OSError, OSError, "too late"]))


def test_resumed_refresh_skips_completed_stages_and_serves_old_rows_until_publish(
    spark, tables, tmp_path
):
    subset_feeds = (
        tables.postings.filter("job_link = 'job/0'"),
        tables.skills,
        tables.summaries,
    )
    assert refresh.run_resumable_refresh(
        subset_feeds, str(tmp_path / "old"), "restarted"
    ) == ["write", "publish"]
    old_row_count = read_table(spark, "restarted").count()
    run_dir = str(tmp_path / "new")
    assert refresh.run_resumable_refresh(
        tables.feeds, run_dir, "restarted", stop_before="publish"
    ) == ["write"]
    assert read_table(spark, "restarted").count() == old_row_count
    assert refresh.run_resumable_refresh(tables.feeds, run_dir, "restarted") == [
        "publish"
    ]
    assert refresh.run_resumable_refresh(tables.feeds, run_dir, "restarted") == []
    spark.sql("DROP TABLE restarted")
    assert refresh.run_resumable_refresh(tables.feeds, run_dir, "restarted") == [
        "publish"
    ]
    assert_same_rows(
        spark.table("restarted"),
        run_reference_sql(jobs.build_wide_table, tables.data_dir),
    )


def test_publish_rejects_partially_written_folder(spark, tmp_path):
    (tmp_path / "part-00000.parquet").touch()
    with pytest.raises(RuntimeError, match="not written completely"):
        refresh.publish(spark, "half_written", str(tmp_path))
    assert not spark.catalog.tableExists("half_written")


def test_keyed_table_keeps_latest_row_per_key_across_replays_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_every=2
    )
    expected = {}
    assert table.read().isEmpty()
    for version, keys in enumerate(["ab", ["b", None], "c", [None, "a"], ""]):
        table.write(
            spark.createDataFrame([(key, -version) for key in keys], table.schema),
            version,
        )
        table.write(spark.createDataFrame([("replayed", 1)], table.schema), version)
        expected |= dict.fromkeys(keys, -version)
        assert_same_rows(table.read(), expected.items())
    assert all("snapshot" in path for path in table.read().inputFiles())


def test_lookup_pushes_down_bucket_filter_and_returns_all_matches(
    spark, tmp_path, large_scale
):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value long", ["id"], compact_every=3
    )
    unbucketed_df = spark.range(-5, 0).selectExpr("id", "0L AS value", "0L AS _version")
    unbucketed_df.write.parquet(str(tmp_path / "changes-0000000000"))
    lookup_keys_df = spark.createDataFrame(
        [(-2,), (None,), (300,), (10**6,)], "id long"
    )
    for value in (1, 2, 3):
        table.write(
            spark.range(1_000).selectExpr("nullif(id, 0) AS id", f"{value}L AS value")
        )
        assert_same_rows(
            table.current(lookup_keys_df), [(-2, 0), (None, value), (300, value)]
        )
    assert "In(key_bucket" in physical_plan(table.written(lookup_keys_df))
    assert table.written(lookup_keys_df.limit(0)).isEmpty()


def test_failed_write_leaves_previous_state_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.write(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(spark.range(10, 20, 1, 2).selectExpr("100 div (19 - id) AS id"))
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.write(spark.range(3)) == 1
    assert table.read().count() == 3


def test_counter_table_sums_deltas_and_drops_zero_counts(spark, tmp_path):
    table = CounterTable(
        spark, str(tmp_path), "key string, n long", ["key"], compact_every=2
    )
    for deltas in (
        [("a", 2), ("b", 1), ("c", 5)],
        [("b", -1)],
        [("a", 1)],
        [("a", -3), ("d", 1)],
    ):
        table.write(spark.createDataFrame(deltas, table.schema))
    assert_same_rows(table.read(), [("c", 5), ("d", 1)])


def test_skill_counts_recover_from_failure_between_writes(spark, tables, tmp_path):
    first_batch, second_batch, third_batch = iter_daily_batches(tables.rescrapes)
    interrupted = IncrementalSkillCounts(spark, str(tmp_path), tables.skills)
    interrupted.apply(tables.postings)
    interrupted.counts.write = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        interrupted.apply(third_batch)
    restarted = IncrementalSkillCounts(spark, str(tmp_path), tables.skills)
    for batch in (third_batch, first_batch.union(second_batch)):
        restarted.apply(batch)
    assert_same_rows(
        restarted.read(),
        run_reference_sql(jobs.incremental_skill_counts, tables.data_dir),
    )


def test_backfill_rewrites_only_target_partitions_and_is_idempotent(
    spark, tables, tmp_path
):
    table = days.DayPartitionedTable(spark, "backfilled", str(tmp_path))
    table.write_days(build_wide_table(*tables.feeds))
    other_files = {
        p
        for p in parquet_files(tmp_path)
        if not p.parent.name.endswith(("2024-01-15", "2024-01-21"))
    }
    late_df = tables.rescrapes.filter("last_processed_time LIKE '2024-01-15%'")
    week = (date(2024, 1, 15), date(2024, 1, 21))
    counts = {
        row[0]: row[1:3]
        for row in collect_rows(
            days.backfill_days(table, late_df, *tables.feeds[1:], *week)
        )
    }
    assert counts["2024-01-21"][0] > counts["2024-01-21"][1] == 0
    assert other_files <= parquet_files(tmp_path)
    rerun_report = days.backfill_days(table, late_df, *tables.feeds[1:], *week)
    assert all(
        row.rows_before == row.rows_after == counts[row[0]][1]
        for row in rerun_report.collect()
    )


def test_backfill_rerun_with_empty_catalog_preserves_other_partitions(
    spark, odd_dir, tmp_path
):
    def list_other_files() -> set[Path]:
        return {
            path
            for path in parquet_files(tmp_path)
            if not "2024-01-15" <= path.parent.name[-10:] <= "2024-01-21"
        }

    report = collect_rows(jobs.backfill_days(spark, odd_dir, output=str(tmp_path)))
    other_files = list_other_files()
    unregister_day_tables(spark)
    rerun_report = jobs.backfill_days(spark, odd_dir, output=str(tmp_path))
    assert_same_rows(
        rerun_report,
        [
            (day, rows_after, rows_after, rebuilt)
            for day, _, rows_after, rebuilt in report
        ],
    )
    assert list_other_files() == other_files != set()


@pytest.mark.parametrize("as_of", [date(2024, 3, 11), date(2030, 1, 1)])
def test_expired_rows_remain_deleted_after_reopening_table(
    spark, odd_dir, tmp_path, as_of
):
    report = collect_rows(
        jobs.expire_old_postings(spark, odd_dir, as_of, output=str(tmp_path))
    )
    unregister_day_tables(spark)
    rerun_report = collect_rows(
        jobs.expire_old_postings(spark, odd_dir, as_of, output=str(tmp_path))
    )
    assert all(removed for _, removed, _, _ in report)
    assert set(rerun_report) == {
        (country, 0, *retained_stats) for country, _, *retained_stats in report
    }
    reopened = days.DayPartitionedTable(spark, f"reopened_{as_of.year}", str(tmp_path))
    reopened.append(create_numbered_df(spark, 0, 1, "2024-01-15"))
    assert (
        spark.table(reopened.name)
        .filter("last_processed_day <= '2024-02-10'")
        .isEmpty()
    )


def test_append_to_dropped_partition_does_not_restore_old_rows(spark, tmp_path):
    table = days.DayPartitionedTable(spark, None, str(tmp_path))
    table.append(create_numbered_df(spark, 0, 2, "2024-01-01"))
    table.drop_days(["2024-01-01"])
    table.append(create_numbered_df(spark, 2, 3, "2024-01-01"))
    assert served_links(
        spark, days.DayPartitionedTable(spark, "refilled", str(tmp_path)).name
    ) == [2]


def test_compaction_recovers_from_failure_and_rewrites_only_fragmented_partitions_once(
    spark, tmp_path, monkeypatch
):
    table = days.DayPartitionedTable(spark, None, str(tmp_path))
    for start, day in enumerate(
        ["2024-01-01", "2024-01-02", "2024-01-02", "2024-01-02", None, None]
    ):
        table.append(create_numbered_df(spark, start, start + 2, day))
    links = served_links(spark, table.name)
    unchanged_files = parquet_files(tmp_path / "last_processed_day=2024-01-01")
    target_bytes = table.files()["2024-01-02"].size - 1
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(type(table.read()), "repartitionById", Mock(side_effect=OSError))
        table.compact(target_bytes)
    assert served_links(spark, table.name) == links
    unregister_day_tables(spark)
    report = folder_jobs.compact_wide_table(spark, str(tmp_path), target_bytes).drop(
        "files_before", "bytes_before"
    )
    assert_same_rows(
        report, [("2024-01-01", 2, 2, 1), ("2024-01-02", 6, 4, 2), (None, 4, 3, 1)]
    )
    compacted_files = parquet_files(tmp_path)
    folder_jobs.compact_wide_table(spark, str(tmp_path), target_bytes)
    assert unchanged_files < compacted_files == parquet_files(tmp_path)
    assert served_links(spark, table.name) == links


def test_failed_refresh_still_serves_complete_dataset(spark, tmp_path, monkeypatch):
    def replace_table(df) -> None:
        refresh.replace_served_table(
            spark, "replaced", str(tmp_path), partial(write_table, df), partitions=2
        )

    replace_table(create_numbered_df(spark, 0, 3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table(create_numbered_df(spark, 3, 6).filter("1 / (job_link - 5) < 1"))
    assert served_links(spark, "replaced") == [0, 1, 2]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "write_table", Mock(side_effect=OSError))
        replace_table(create_numbered_df(spark, 3, 5))
    assert served_links(spark, "replaced") == [3, 4]
    replace_table(create_numbered_df(spark, 5, 6))
    assert (
        served_links(spark, "replaced")
        == served_links(spark, f"parquet.`{tmp_path}`")
        == [5]
    )


def test_attach_serves_strings_and_can_switch_between_typed_and_string_folders(
    spark, tmp_path
):
    timestamp = datetime(2024, 1, 21, 23, 0, 0, 250, tzinfo=UTC)
    time_columns = {
        "last_processed_time": lit(timestamp),
        "first_seen": lit(timestamp.date()),
    }
    typed_df = create_numbered_df(spark, 0, 1).withColumns(time_columns)
    typed_df.drop("company").write.parquet(str(tmp_path / "typed"))
    create_numbered_df(spark, 1, 2).write.parquet(str(tmp_path / "text"))
    (tmp_path / "typed" / "notes.txt").write_text("not part of the table")
    files_before = set(tmp_path.rglob("*"))
    for folder, link in [("typed", 0), ("text", 1), ("typed", 0), ("typed", 0)]:
        served_df = folder_jobs.attach_served_folder(
            spark, str(tmp_path / folder), "attached"
        )
        assert served_df.schema == string_schema(SERVED_COLUMNS)
        assert served_links(spark, "attached") == [link]
    result_df = spark.sql(
        "SELECT last_processed_time, first_seen, company FROM attached"
    )
    assert collect_rows(result_df) == [
        ("2024-01-21 23:00:00.00025Z", "2024-01-21", None)
    ]
    assert set(tmp_path.rglob("*")) == files_before
