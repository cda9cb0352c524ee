"""Helpers for running streams with the available-now trigger and replaying stored tables as streams.

Each job stores its checkpoint next to its output, so a rerun, from a scheduler or in a loop,
processes only new data. No job sets a watermark because scraped rows can arrive days late and must
still be counted. State is therefore kept off-heap, in RocksDB or in stored tables.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from jobloom.session import get_task_count
from jobloom.sources import storage
from jobloom.sources.archives import describe_archives
from jobloom.sources.csv_files import describe_files
from jobloom.sources.keyed_table import KeyedTable
from jobloom.sources.listings import tune_file_listing, find_files
from jobloom.sources.raw_tables import SCHEMAS, RawTables
from jobloom.workspace import new_folder_path

# Applied only where the session does not already set a value.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MAX_BYTES_PER_BATCH = 256 << 30


def _create_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int
) -> DataStreamReader:
    # The default maxFileAge would skip files modified more than a week before the newest file.
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class WatchedFolder:
    """A folder tree monitored for incoming files. Each file must appear atomically and have a new name."""

    spark: SparkSession
    folder: str
    pattern: str
    describe: Callable[[DataFrame], DataFrame]
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH

    def stream(self) -> DataFrame:
        """Return a stream that lists each matching file once, without reading its contents."""
        reader = _create_stream_reader(self.spark, self.max_bytes_per_batch)
        reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self.describe(find_files(self.spark, reader, self.folder, self.pattern))


def watch_zip_files(spark: SparkSession, folder: str) -> WatchedFolder:
    """Watch a folder for incoming zip archives."""
    return WatchedFolder(spark, folder, "*.zip", describe_archives)


def csv_files(spark: SparkSession, folder: str) -> WatchedFolder:
    """Watch a folder for incoming CSV files."""
    return WatchedFolder(spark, folder, "*.csv", describe_files)


@dataclass(frozen=True)
class Inbox:
    """An input folder of Parquet files that share a schema."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` as new Parquet files."""
        df.write.mode("append").parquet(self.folder)

    def arrived(self) -> DataFrame:
        """Read all files delivered so far as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def stream(self) -> DataFrame:
        """Return a stream that reads each delivered file once."""
        return (
            _create_stream_reader(self.spark, self.max_bytes_per_batch)
            .schema(self.schema)
            .parquet(self.folder)
        )


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def catch_up(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    """Resume a stream from its checkpoint in ``folder``, process all available data and stop."""
    shuffle_conf = {"spark.sql.shuffle.partitions": str(get_task_count(spark))}
    with tune_file_listing(spark):
        with _session_defaults(spark, STATE_DEFAULTS | shuffle_conf):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=f"{folder}/checkpoint"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def run_foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object], folder: str
) -> None:
    """Pass each available micro-batch's new or updated rows to ``process_batch``, which must be idempotent."""
    catch_up(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
    )


def append_to_table(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append each available row to a Parquet table exactly once and return the table's contents."""
    spark = stream_df.sparkSession
    path = f"{folder}/table"
    catch_up(
        spark, stream_df.writeStream.format("parquet").option("path", path), folder
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def merge_into(
    table: KeyedTable,
    stream_df: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge each available micro-batch's new or updated rows into ``table`` once and return its contents."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # A replayed batch is already written, but must still be consumed so Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(transform(batch_df) if transform else batch_df, batch_id)

    run_foreach_batch(stream_df, merge_batch, folder)
    return table.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


def replay(
    tables: RawTables,
    table_names: Sequence[str],
    job: Callable[..., DataFrame],
    runs: int,
    folder: str | None = None,
) -> DataFrame:
    """Backfill a stream from stored tables, randomly splitting their rows across ``runs`` runs.

    ``job`` receives one inbox per table, at ``<folder>/inbox/<name>``, and stops and resumes between splits.
    """
    spark = tables.spark
    folder = folder or new_folder_path(spark, "stream")
    if runs < 1:
        raise ValueError("a replay takes at least one run")
    if storage.exists(spark, f"{folder}/inbox"):
        raise FileExistsError(f"the stream in {folder} has had its history already")
    inboxes = [
        Inbox(spark, f"{folder}/inbox/{name}", SCHEMAS[name]) for name in table_names
    ]
    for splits in zip(
        *[
            tables.read(name).randomSplit([1.0] * runs, seed)
            for seed, name in enumerate(table_names)
        ]
    ):
        for inbox, split_df in zip(inboxes, splits):
            inbox.deliver(split_df)
        result_df = job(*inboxes, folder=folder)
    return result_df
