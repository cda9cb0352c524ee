"""Merge-on-read upserts on plain Parquet: each write adds a folder of changed rows, and readers merge them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from jobloom.operators.pruning import prefilter_by_keys
from jobloom.operators.ranking import get_last_per_key
from jobloom.sources import storage
from jobloom.sources.key_buckets import BUCKET_COLUMN, sort_by_bucket, prune_buckets

VERSION_COLUMN = "_version"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class KeyedTable:
    """A table with one row per key and last-write-wins semantics. Null is a valid key value.

    The cost of a version is proportional to the rows it changes. It becomes visible only once fully written,
    so an interrupted write leaves the previous state readable. The table is compacted into a snapshot
    every ``compact_every`` versions. Concurrent writers are not supported.

    Rows are bucketed by the first key column. Lookups must include that column and read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.compact_every = compact_every

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._listing()[_CHANGES]

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert ``df`` as the next version. It must have at most one row per key.

        Writing an existing ``version`` is a no-op, which makes batch replays idempotent.
        """
        listing = self._listing()
        if version is None:
            version = max(listing[_CHANGES], default=-1) + 1
        elif version in listing[_CHANGES]:
            return version
        self._store(df, _CHANGES, version)
        if version - max(listing[_SNAPSHOT], default=0) >= self.compact_every:
            self._store(self.read(), _SNAPSHOT, version)
        return version

    def changes(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        return self._scan([self._path(_CHANGES, version)]).drop(VERSION_COLUMN)

    def read(self) -> DataFrame:
        """Return the current rows. Base rows with no later updates skip aggregation."""
        paths = self._live_paths()
        base = self._scan(paths[:1])
        if len(paths) < 2:
            return base.drop(VERSION_COLUMN)
        return self._apply(base, self._scan(paths[1:])).select(self.schema.names)

    def written(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return all rows, or a superset of those matching ``lookup_keys``, a DataFrame of key columns.

        The result may include superseded rows. This saves a shuffle for merges, which aggregate by key anyway.
        """
        return (
            self._scan(self._live_paths())
            if lookup_keys is None
            else self._look_up(lookup_keys)
        ).drop(VERSION_COLUMN)

    def current(self, lookup_keys: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching ``lookup_keys``, a DataFrame of key columns."""
        return self._combine(self._look_up(lookup_keys)).select(self.schema.names)

    def _look_up(self, lookup_keys: DataFrame) -> DataFrame:
        df = prune_buckets(self._stored(self._live_paths()), lookup_keys, self.keys[:1])
        return prefilter_by_keys(df, lookup_keys, lookup_keys.columns)

    def _combine(self, df: DataFrame) -> DataFrame:
        return get_last_per_key(df, self.keys, [VERSION_COLUMN])

    def _apply(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return _null_safe_join(
            base, updates.select(self.keys), "left_anti"
        ).unionByName(self._combine(updates))

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/{kind}-{version:010d}"

    def _listing(self) -> dict[str, list[int]]:
        listing = {_CHANGES: [], _SNAPSHOT: []}
        for name in storage.list_complete_folders(self.spark, self.folder):
            kind, _, version = name.partition("-")
            if kind in listing:
                listing[kind].append(int(version))
        return listing

    def _live_paths(self) -> list[str]:
        listing = self._listing()
        snapshot_version = max(listing[_SNAPSHOT], default=-1)
        change_paths = [
            self._path(_CHANGES, version)
            for version in listing[_CHANGES]
            if version > snapshot_version
        ]
        return (
            change_paths
            if snapshot_version < 0
            else [self._path(_SNAPSHOT, snapshot_version), *change_paths]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._stored(paths).drop(BUCKET_COLUMN)

    def _stored(self, paths: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(VERSION_COLUMN, "long")
            .add(BUCKET_COLUMN, "long")
        )
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def _store(self, df: DataFrame, kind: str, version: int) -> None:
        versioned = df.select(
            *self.schema.names, lit(version).cast("long").alias(VERSION_COLUMN)
        )
        storage.overwrite(
            sort_by_bucket(versioned, self.keys[:1], gather=kind == _SNAPSHOT),
            self._path(kind, version),
        )


class CounterTable(KeyedTable):
    """A keyed table whose last column is a counter summed across versions. Keys that sum to zero are dropped."""

    def _combine(self, df: DataFrame) -> DataFrame:
        count_column = self.schema.names[-1]
        return (
            df.groupBy(self.keys)
            .agg(F.sum(count_column).alias(count_column))
            .filter(col(count_column) != 0)
        )

    def _apply(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        updated_keys = updates.select(self.keys)
        updated_counts = self._combine(
            _null_safe_join(base, updated_keys, "left_semi").unionByName(updates)
        )
        return (
            _null_safe_join(base, updated_keys, "left_anti")
            .drop(VERSION_COLUMN)
            .unionByName(updated_counts)
        )


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in right.columns]
    return left.join(
        right.toDF(*[f"_{name}" for name in right.columns]), conditions, how
    )
