"""The wide table partitioned by processing day, so each day can be overwritten, compacted or expired independently."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from jobloom.functions.literals import array_literal
from jobloom.functions.times import parse_instant, utc_date
from jobloom.operators.pruning import prune_join_inputs
from jobloom.operators.stacking import union_by_name
from jobloom.plans.wide import build_wide_table
from jobloom.schemas import LINK_KEY, SERVED_COLUMNS, string_schema
from jobloom.sources import storage
from jobloom.sources.catalog import (
    create_external_table,
    derive_table_name,
    read_table,
    is_registered_at,
    to_sql_literal,
)
from jobloom.workspace import materialize, new_folder_path

DAY_COLUMN = "last_processed_day"
RETENTION_DAYS = 30
TARGET_FILE_BYTES = 128 << 20

# Partition value that represents a null day in the catalog and in storage paths.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionFileStats(NamedTuple):
    """The count and total size in bytes of a partition's data files."""

    files: int
    size: int


def _format_partition_spec(day: str) -> str:
    return f"PARTITION ({DAY_COLUMN} = {to_sql_literal(day)})"


def _lookup_by_day(values: Mapping[str, int]) -> Column:
    """Look up the value for each row's partition, or null if there is none."""
    lookup = map_from_arrays(
        array_literal(list(values), "string"),
        array_literal(list(values.values()), "bigint"),
    )
    return lookup[coalesce(DAY_COLUMN, lit(_NULL_PARTITION))]


class DayPartitionedTable:
    """An external wide table with one partition per day.

    The folder is the source of truth, and the catalog is synced to it on initialization. The folder also stores
    tombstones for dropped partitions, so they stay deleted while file cleanup is left to the storage lifecycle rule.
    If ``name`` is not given, it is derived from the folder. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, name: str | None, folder: str):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self.name = name or derive_table_name("postings_by_day", self.folder)
        self._state = {
            "expired_through": "",
            "emptied": [],
            "compacted": {},
            "compacting": None,
        }
        self._state |= storage.read_state(spark, f"{self.folder}/_state")
        if not spark.catalog.tableExists(self.name):
            create_external_table(
                spark, self.name, folder, string_schema(SERVED_COLUMNS), [DAY_COLUMN]
            )
        elif not is_registered_at(spark, self.name, folder):
            raise ValueError(f"table {self.name} already exists for another folder")
        self._update_catalog()
        if self._state["compacting"]:
            self._rewrite(**self._state["compacting"])

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return read_table(self.spark, self.name).select(*SERVED_COLUMNS)

    def is_new(self) -> bool:
        """Return whether no partition has ever been written or expired."""
        return not (self._stored_partitions() or self._state["expired_through"])

    def days(self) -> list[str]:
        """List the table's non-null partition values."""
        return [day for day in self._partitions() if day != _NULL_PARTITION]

    def files(self) -> dict[str, PartitionFileStats]:
        """Return the data file count and total size of each partition."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        listing = reader.load(
            [f"{self.folder}/{DAY_COLUMN}={day}" for day in self._partitions()]
        )
        file_stats = listing.groupBy(
            regexp_extract("path", r"=([^/]*)/[^/]*\z", 1)
        ).agg(F.count("*"), F.sum("length"))
        return {day: PartitionFileStats(*stats) for day, *stats in file_stats.collect()}

    def write_days(self, wide_df: DataFrame) -> set[str]:
        """Overwrite the partitions present in ``wide_df`` and return their days. Other partitions are untouched."""
        written_days = self._insert(wide_df, overwrite=True)
        if written_days & set(self._state["emptied"]):
            self._record(emptied=sorted(set(self._state["emptied"]) - written_days))
        return written_days

    def append(self, wide_df: DataFrame) -> None:
        """Append rows to their partitions as new files."""
        is_dropped_day = coalesce(
            col(DAY_COLUMN).isin(self._state["emptied"]), lit(False)
        )
        if self._state["emptied"]:
            self.write_days(wide_df.filter(is_dropped_day))
        self._insert(wide_df.filter(~is_dropped_day), overwrite=False)

    def drop_days(self, days: Iterable[str]) -> None:
        """Drop the given partitions without rewriting any data."""
        if days := set(days):
            self._record(emptied=sorted(days.union(self._state["emptied"])))
            self._update_catalog()

    def expire(self, last_day: str) -> None:
        """Permanently drop all partitions through ``last_day``. Late-arriving rows for them are discarded."""
        self._record(expired_through=max(last_day, self._state["expired_through"]))
        self._update_catalog()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions with too many files for their size, skipping those unchanged since their last compaction.

        Rows are first copied to a staging folder and served from there, so a failure cannot lose or duplicate data.
        """
        target_file_counts = {
            day: count
            for day, stats in self.files().items()
            if stats.files > (count := math.ceil(stats.size / target_bytes))
            and list(stats) != self._state["compacted"].get(day)
        }
        if target_file_counts:
            staging_path = new_folder_path(self.spark, "days")
            self.read().filter(
                _lookup_by_day(target_file_counts).isNotNull()
            ).write.partitionBy(DAY_COLUMN).parquet(staging_path)
            self._record(
                compacting={"standby": staging_path, "wanted": target_file_counts}
            )
            self._rewrite(staging_path, target_file_counts)

    def _rewrite(self, standby: str, wanted: dict[str, int]) -> None:
        """Overwrite partitions from the staging folder ``standby``, using the per-day file counts in ``wanted``."""
        self._serve_from(standby, wanted)
        staged_df = self.spark.read.schema(string_schema(SERVED_COLUMNS)).parquet(
            standby
        )
        file_offset = _lookup_by_day(
            dict(zip(wanted, accumulate(wanted.values(), initial=0)))
        )
        file_index = file_offset + pmod(
            xxhash64(spark_partition_id(), *staged_df.columns), _lookup_by_day(wanted)
        )
        writer = staged_df.repartitionById(
            sum(wanted.values()), file_index.cast("int")
        ).write.partitionBy(DAY_COLUMN)
        writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0).parquet(
            self.folder, mode="overwrite"
        )
        self._serve_from(self.folder, wanted)
        compacted_stats = {
            day: list(stats) for day, stats in self.files().items() if day in wanted
        }
        self._record(
            compacting=None, compacted=self._state["compacted"] | compacted_stats
        )

    def _insert(self, wide_df: DataFrame, overwrite: bool) -> set[str]:
        observation = Observation()
        unexpired_df = wide_df.filter(
            col(DAY_COLUMN).isNull()
            | (col(DAY_COLUMN) > self._state["expired_through"])
        )
        # Rebalancing avoids small files while still splitting a skewed partition across several tasks.
        rebalanced_df = unexpired_df.select(self.spark.table(self.name).columns).hint(
            "rebalance", DAY_COLUMN
        )
        rebalanced_df.observe(
            observation, collect_set(DAY_COLUMN).alias("days")
        ).write.insertInto(self.name, overwrite)
        return set(observation.get["days"])

    def _record(self, **changes) -> None:
        self._state |= changes
        storage.write_state(self.spark, f"{self.folder}/_state", self._state)

    def _stored_partitions(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in storage.list_names(self.spark, self.folder, f"{DAY_COLUMN}=")
        ]

    def _partitions(self) -> list[str]:
        stored_days = (
            day
            for day in self._stored_partitions()
            if day not in self._state["emptied"]
        )
        return [
            day
            for day in stored_days
            if day == _NULL_PARTITION or day > self._state["expired_through"]
        ]

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE IDENTIFIER({to_sql_literal(self.name)}) {clause}")

    def _update_catalog(self) -> None:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS IDENTIFIER({to_sql_literal(self.name)})"
        ).collect()
        catalog_days = {row.partition.partition("=")[2] for row in partition_rows}
        active_days = set(self._partitions())
        if active_days - catalog_days:
            self._alter(
                f"ADD {' '.join(map(_format_partition_spec, active_days - catalog_days))}"
            )
        if catalog_days - active_days:
            self._alter(
                f"DROP {', '.join(map(_format_partition_spec, catalog_days - active_days))}"
            )

    def _serve_from(self, folder: str, days: Iterable[str]) -> None:
        self._alter(f"ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, days))}")
        for day in days:
            self._alter(
                f"{_format_partition_spec(day)} SET LOCATION {to_sql_literal(f'{folder}/{DAY_COLUMN}={day}')}"
            )


def backfill_days(
    table: DayPartitionedTable,
    postings: DataFrame,
    skills: DataFrame,
    summaries: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Backfill an inclusive date range and return every partition's row counts before and after."""
    start = first_day.isoformat()
    end = last_day.isoformat()
    counts_before = materialize(
        table.read().groupBy(DAY_COLUMN).agg(F.count("*").alias("rows_before"))
    )
    postings_in_range = postings.filter(
        utc_date(parse_instant("last_processed_time")).between(first_day, last_day)
    )
    written_days = table.write_days(
        build_wide_table(
            postings_in_range,
            *prune_join_inputs(postings_in_range, [skills, summaries], LINK_KEY),
        )
    )
    table.drop_days(
        day for day in table.days() if start <= day <= end and day not in written_days
    )
    counts_after = (
        table.read().groupBy(DAY_COLUMN).agg(F.count("*").alias("rows_after"))
    )
    return (
        union_by_name(counts_before, counts_after)
        .fillna(0)
        .groupBy(DAY_COLUMN)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
        .withColumn(
            "rebuilt", col(DAY_COLUMN).isNotNull() & col(DAY_COLUMN).between(start, end)
        )
    )


def expire_days(
    table: DayPartitionedTable, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop partitions at least ``retention_days`` old and return removed and retained row counts by country.

    Rows with a null day are retained.
    """
    cutoff = (as_of - timedelta(days=retention_days)).isoformat()
    expired_df = table.read().filter(col(DAY_COLUMN) <= cutoff)
    removed_counts = materialize(
        expired_df.groupBy("search_country").agg(F.count("*").alias("removed_rows"))
    )
    table.expire(cutoff)
    retained_df = table.read().select(
        "search_country", DAY_COLUMN, lit(1).alias("kept_rows")
    )
    return (
        union_by_name(removed_counts, retained_df)
        .fillna(0)
        .groupBy("search_country")
        .agg(
            F.sum("removed_rows").alias("removed_rows"),
            F.sum("kept_rows").alias("kept_rows"),
            F.min(col(DAY_COLUMN).try_cast("date"))
            .cast("string")
            .alias("oldest_kept_day"),
        )
    )


def compact_days(
    table: DayPartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files and return each partition's final row and link counts, with file counts before and after."""
    stats_before = table.files()
    table.compact(target_bytes)
    counts = (
        table.read()
        .groupBy(DAY_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(*LINK_KEY).alias("link_count"),
        )
    )
    return counts.withColumns(
        {
            "files_before": _lookup_by_day(
                {day: stats.files for day, stats in stats_before.items()}
            ),
            "files_after": _lookup_by_day(
                {day: stats.files for day, stats in table.files().items()}
            ),
            "bytes_before": _lookup_by_day(
                {day: stats.size for day, stats in stats_before.items()}
            ),
        }
    )
