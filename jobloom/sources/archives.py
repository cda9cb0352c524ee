"""Extract incoming zip archives into a landing area."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    inline,
    regexp_extract,
    split,
    struct,
    timestamp_micros,
    xxhash64,
)

from jobloom.operators.ranking import get_last_per_key
from jobloom.sources import storage
from jobloom.sources.file_tasks import inspect_archive, map_files, unpack_members
from jobloom.sources.keyed_table import KeyedTable
from jobloom.sources.listings import find_files

log = logging.getLogger(__name__)

_ARCHIVE_SCHEMA = "archive_id bigint, folder string, received_at timestamp"
_MEMBER_SCHEMA = "member_no int, file_name string, size_bytes bigint, sha256 string"
_MANIFEST_SCHEMA = f"{_ARCHIVE_SCHEMA}, {_MEMBER_SCHEMA}, path string"
_LOG_SCHEMA = (
    f"{_ARCHIVE_SCHEMA}, problem string, members array<struct<{_MEMBER_SCHEMA}>>"
)
_FILE_KEY = ["folder", "file_name"]
_RECENCY_ORDER = ["received_at", "archive_id", "member_no"]
_ARCHIVE_NAME_PATTERN = r"received=(-?\d+)_id=(-?\d+)\.zip\z"


def describe_archives(found: DataFrame) -> DataFrame:
    """Derive archive metadata from the zip files listed by Spark's binary file source.

    The target folder is named after the archive's parent directory. ``received_at`` defaults to the
    modification time. Copying can change that, so a sender may append the time (in epoch microseconds)
    and an id to the file name: ``received=1710000000000000_id=17.zip``.
    """
    name_fields = [
        regexp_extract("path", _ARCHIVE_NAME_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    ]
    return found.select(
        coalesce(name_fields[1], xxhash64("path", "length", "modificationTime")).alias(
            "archive_id"
        ),
        element_at(split("path", "/"), -2).alias("folder"),
        coalesce(timestamp_micros(name_fields[0]), "modificationTime").alias(
            "received_at"
        ),
        col("path").alias("zip_path"),
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the zip files under ``path``. Their contents are not read, so archives can be of any size."""
    return describe_archives(find_files(spark, spark.read, path, "*.zip"))


class LandingArea:
    """Stores the latest version of every received file at ``<root>/files/<folder>/<file_name>``.

    A manifest prevents late-arriving archives from overwriting newer files, and a log records
    all archives along with the reason for each rejection.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = storage.qualify_path(spark, root)
        self._manifest = KeyedTable(
            spark, f"{self.root}/manifest", _MANIFEST_SCHEMA, _FILE_KEY
        )
        self._log = KeyedTable(
            spark, f"{self.root}/archives", _LOG_SCHEMA, ["archive_id"]
        )

    def files(self) -> DataFrame:
        """Return one row per landed file, with its path, size, checksum and source archive."""
        return self._manifest.read()

    def archives(self) -> DataFrame:
        """Return one row per processed archive. ``problem`` is null unless it was rejected."""
        return self._log.read()

    def land(self, archives: DataFrame, member_glob: str = "*.csv") -> None:
        """Extract the top-level members of valid archives into the landing area. This is idempotent.

        ``archives`` has ``archive_id``, ``folder``, ``received_at`` and either ``zip_bytes`` or
        ``zip_path``. The latest version of each file is selected from metadata alone and written by a
        single task, so extracted content is never shuffled and no two tasks write the same file.
        """
        inspect = partial(inspect_archive, member_glob=member_glob)
        inspected = self._log.changes(
            self._log.write(map_files(archives, inspect, self._log.schema))
        )
        if rejected_count := inspected.dropna(subset="problem").count():
            log.warning(
                "skipped %d unreadable archives, listed in %s",
                rejected_count,
                self._log.folder,
            )

        incoming_files = inspected.select(
            "archive_id", "folder", "received_at", inline("members")
        )
        existing_files = self._manifest.written(incoming_files.select(_FILE_KEY)).drop(
            "path"
        )
        member = struct("member_no", "file_name", "size_bytes", "sha256")
        latest_members = (
            get_last_per_key(
                incoming_files.unionByName(existing_files), _FILE_KEY, _RECENCY_ORDER
            )
            .groupBy("archive_id")
            .agg(collect_list(member).alias("members"))
        )
        unpack = partial(unpack_members, root=f"{self.root}/files")
        self._manifest.write(
            map_files(
                archives.join(latest_members, "archive_id"),
                unpack,
                self._manifest.schema,
            )
        )


def extract_archives(
    spark: SparkSession,
    source: DataFrame | str,
    landing_path: str,
    member_glob: str = "*.csv",
) -> DataFrame:
    """Extract a DataFrame of archives, or the zip files under a path, and list all files in the landing area."""
    landing_area = LandingArea(spark, landing_path)
    landing_area.land(
        list_archives(spark, source) if isinstance(source, str) else source, member_glob
    )
    return landing_area.files()
