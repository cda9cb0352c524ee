"""List large numbers of files with a bounded number of tasks.

By default, Spark launches one task per folder when listing and one per few files when reading metadata. With many
small deliveries, the task scheduling overhead far exceeds the actual work.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from jobloom.session import session_settings, get_task_count


def tune_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that caps listing parallelism at the default task count and skips block location lookups.

    Values already set on the session take precedence.
    """
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_count(
            spark
        ),
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    return session_settings(
        spark,
        {name: spark.conf.get(name, None) or value for name, value in defaults.items()},
    )


def find_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    pattern: str,
) -> DataFrame:
    """Recursively list the ``path``, ``modificationTime`` and ``length`` of files whose names match a glob pattern."""
    with tune_file_listing(spark):
        files = reader.format("binaryFile").load(
            folder, recursiveFileLookup=True, pathGlobFilter=pattern
        )
    return files.drop("content").coalesce(get_task_count(spark))
