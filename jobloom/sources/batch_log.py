"""An append-only Parquet table for the history of a stream, with one partition per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.operators.pruning import prune_join_inputs
from jobloom.sources import storage
from jobloom.sources.catalog import create_external_table, derive_table_name
from jobloom.sources.key_buckets import (
    BUCKET_COLUMN,
    NUM_BUCKETS,
    sort_by_bucket,
    prune_buckets,
)

BATCH_COLUMN = "batch"
# Above this many distinct keys, a lookup hits nearly every bucket, so bucket pruning is skipped.
FULL_SCAN_KEY_THRESHOLD = 8 * NUM_BUCKETS


class BatchLog:
    """A log of immutable batches that supports lookups by ``keys``. A batch is visible only once fully written."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._stored_schema = (
            self.schema.toNullable()
            .add(BUCKET_COLUMN, "long")
            .add(BATCH_COLUMN, "long")
        )

    def batches(self) -> list[int]:
        """Return the ids of the fully written batches."""
        return [
            int(name.partition("=")[2])
            for name in storage.list_complete_folders(self.spark, self.folder)
        ]

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch, using the next id by default, and read it back.

        An existing batch is never overwritten, so replays are idempotent.
        """
        batch_ids = self.batches()
        batch_id = max(batch_ids, default=-1) + 1 if batch_id is None else batch_id
        if batch_id not in batch_ids:
            bucketed = sort_by_bucket(df.select(self.schema.names), self.keys)
            storage.overwrite(bucketed, f"{self.folder}/{BATCH_COLUMN}={batch_id}")
        return self._scan([batch_id]).select(self.schema.names)

    def read(self) -> DataFrame:
        """Return all rows, including the ``batch`` column."""
        return self._scan(self.batches()).drop(BUCKET_COLUMN)

    def matching(self, lookup_keys: DataFrame, n_keys: int = 0) -> DataFrame:
        """Return a superset of the rows whose keys appear in ``lookup_keys``, pruning others during the scan.

        ``n_keys`` estimates the number of distinct lookup keys, to avoid reading them when bucket pruning cannot help.
        """
        stored = self._scan(self.batches())
        candidates = (
            stored.drop(BUCKET_COLUMN)
            if n_keys > FULL_SCAN_KEY_THRESHOLD
            else prune_buckets(stored, lookup_keys, self.keys)
        )
        return prune_join_inputs(lookup_keys, [candidates], self.keys)[0]

    def declare(self) -> str:
        """Register the fully written batches as partitions of a catalog table, and return the table name."""
        table_name = derive_table_name(
            "batches", storage.qualify_path(self.spark, self.folder)
        )
        if not self.spark.catalog.tableExists(table_name):
            create_external_table(
                self.spark, table_name, self.folder, self._stored_schema, [BATCH_COLUMN]
            )
        if partition_specs := " ".join(
            f"PARTITION ({BATCH_COLUMN} = {batch_id})" for batch_id in self.batches()
        ):
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )
        return table_name

    def _scan(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder
        )
        return reader.parquet(
            *(f"{self.folder}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids)
        )
