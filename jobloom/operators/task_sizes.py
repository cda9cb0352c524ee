"""Task sizing for jobs with high row fan-out, such as tokenizing text.

Spark sizes tasks by compressed bytes and never creates more than the session's shuffle partition count. Tasks in
these jobs would grow with the input until they spill, so this module scales the number of partitions instead.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from jobloom.operators.skew import UNKNOWN_BYTES, input_bytes
from jobloom.session import session_settings, get_task_count

# Target on-disk input bytes per shuffle partition.
TASK_BYTES = 8 << 20


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that bounds partition sizes for the materialized ``inputs`` and derived data."""
    spark = inputs[0].sparkSession
    total_bytes = sum(size for size in map(input_bytes, inputs) if size < UNKNOWN_BYTES)
    settings = {
        "spark.sql.shuffle.partitions": max(
            get_task_count(spark), math.ceil(total_bytes / TASK_BYTES)
        ),
        "spark.sql.files.maxPartitionBytes": 2 * TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
    }
    return session_settings(spark, settings)
