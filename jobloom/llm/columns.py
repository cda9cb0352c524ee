"""Column expressions and Spark utilities shared by the corpus operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.types import DataType

from jobloom.workspace import materialize_with_aggregates

WORD_PATTERN = r"[^\x20\x09-\x0D]++"

# Tasks hold several arrays per byte of text, so Spark's default batches of 64 MB are too large. Batches of a few
# megabytes can also grow a worker's socket buffer until it overflows, which stalls the task.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 512 << 10

# Intermediate tables and their shuffles can be as large as the corpus.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def as_unicode(text: Column | str) -> Column:
    """Replace null with an empty string and malformed UTF-8 with replacement characters."""
    return make_valid_utf8(or_empty(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from named expressions."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def make_arrow_udf(
    function: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF.

    The UDF is marked non-deterministic only to stop the optimiser from copying it into a filter and running it twice.
    """
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(function, return_type).asNondeterministic()


def materialize_compressed_with(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Run ``materialize_with_aggregates`` with zstd compression and immediate shuffle file cleanup."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize_with_aggregates(df, *aggregates)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared folder with zstd compression and clean up its shuffle files."""
    return materialize_compressed_with(df, F.count("*"))[0]
