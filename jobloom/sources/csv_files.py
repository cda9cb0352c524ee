"""Read and write CSV files.

``read_csv`` and ``write_csv`` use Spark's CSV source and are meant for files that share one header.
Delivered files have schema drift: columns are reordered, missing or added from file to file, and Spark's
source would map them all by position. ``parse_files`` maps columns using each file's own header.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    sequence,
    size,
    substring_index,
    transform,
)
from pyspark.sql.types import StructType

from jobloom.functions.csv import rejoin_records, split_cells, split_records
from jobloom.schemas import POSTING_COLUMNS, SKILL_COLUMNS, SUMMARY_COLUMNS
from jobloom.session import get_task_count
from jobloom.sources.file_tasks import map_files, read_csv_range
from jobloom.sources.listings import find_files

RANGE_BYTES = 32 << 20
CHUNK_RECORDS = 500


@dataclass(frozen=True)
class Feed:
    """Parsing configuration for one type of input file. ``multiline`` allows quoted cells to span lines.

    With ``repair``, only properly closed quoted cells may span lines.
    """

    file_name: str
    columns: tuple[str, ...]
    multiline: bool
    repair: bool = False


POSTINGS_FEED = Feed("job_postings.csv", POSTING_COLUMNS, multiline=False)
SKILLS_FEED = Feed("job_skills.csv", SKILL_COLUMNS, multiline=True)
SUMMARIES_FEED = Feed("job_summary.csv", SUMMARY_COLUMNS, multiline=True)
REPAIRED_POSTINGS_FEED = replace(POSTINGS_FEED, multiline=True, repair=True)
FEEDS = (POSTINGS_FEED, SKILLS_FEED, SUMMARIES_FEED)
FILE_NAMES = tuple(feed.file_name for feed in FEEDS)


def get_feeds_with_file_names(file_names: Sequence[str]) -> list[Feed]:
    """Return the postings, skills and summary feeds with custom file names."""
    return [
        replace(feed, file_name=name)
        for feed, name in zip(FEEDS, file_names, strict=True)
    ]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files that share one header, inferring types if no schema is given.

    Schema fields are matched by header name. Missing columns and values that fail to cast become null.
    Set ``line_end`` for multiline files to preserve the original line breaks inside their cells.
    """
    reader = spark.read.options(header=True, escape='"', charToEscapeQuoteEscaping='"')
    df = reader.csv(
        path, inferSchema=schema is None, multiLine=multiline, lineSep=line_end
    )
    if schema is None:
        return df
    columns = {name: df[index] for index, name in enumerate(df.columns)}
    return df.select(
        [
            columns.get(f.name, lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with UTF-8 CSV files and read them back.

    The round trip is lossless except for empty strings, which CSV cannot distinguish from null.
    """
    df.write.mode("overwrite").options(
        header=True,
        escape='"',
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema, multiline=True, line_end="\n")


def _bind_columns(
    records: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the feed's columns by header name, with null for missing or empty cells.

    Adds a ``repaired`` flag if the feed has repair enabled.
    """
    cells = [
        f"nullif(get(cells, int(array_position(header, '{name}')) - 1), '') AS {name}"
        for name in feed.columns
    ]
    flags = ["contains(record, chr(10)) AS repaired"] if feed.repair else []
    return records.dropna(subset="record").selectExpr(*keep, *cells, *flags)


def is_multiline_file() -> Column:
    """Return whether quoted cells may span lines, based on the ``file_name`` column."""
    return ~col("file_name").isin(
        [feed.file_name for feed in FEEDS if not feed.multiline]
    )


def parse_file_records(
    files: DataFrame, keep: Sequence[str] = (), records: Column | None = None
) -> DataFrame:
    """Parse each ``csv_text`` into one row per data record. By default, ``file_name`` determines how it is split.

    The output has the ``keep`` columns, the file's ``header`` cells, the raw ``record`` and its ``cells``. A text
    without records produces one row with a null record. Whole files are heavily skewed in size, so their records are
    repartitioned in chunks before the expensive cell parsing step. Byte ranges are already balanced.
    """
    records = (
        split_records("csv_text", is_multiline_file()) if records is None else records
    )
    chunk_starts = sequence(
        lit(2), greatest(size("records"), lit(2)), lit(CHUNK_RECORDS)
    )
    slices = transform(
        chunk_starts, lambda start: F.slice("records", start, CHUNK_RECORDS)
    )
    chunks = (
        files.select(*keep, records.alias("records"))
        .withColumn("header", split_cells(get("records", 0)))
        .select(*keep, "header", explode(slices).alias("chunk"))
    )
    if "range_start" not in files.columns:
        chunks = chunks.repartition(get_task_count(files.sparkSession))
    exploded = chunks.withColumn("record", explode_outer("chunk")).drop("chunk")
    return exploded.withColumn("cells", split_cells("record"))


def parse_files(
    files: DataFrame,
    feed: Feed,
    keep: Sequence[str] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Parse a feed's records from inline file contents (``file_name``, ``csv_text``) or from a file listing."""
    feed_texts = read_file_texts(
        files.filter(col("file_name") == feed.file_name), feed, range_bytes
    )
    records = (
        rejoin_records("csv_text")
        if feed.repair
        else split_records("csv_text", lit(feed.multiline))
    )
    return _bind_columns(parse_file_records(feed_texts, keep, records), feed, keep)


def describe_files(found: DataFrame) -> DataFrame:
    """Convert the output of Spark's binary file source to a file listing, using the path as ``file_id``."""
    file_name = substring_index("path", "/", -1)
    return found.select("path", file_name, "path", "length").toDF(
        "file_id", "file_name", "path", "size_bytes"
    )


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """List the ``file_id``, ``file_name``, ``path`` and ``size_bytes`` of the non-empty files under a folder."""
    return describe_files(find_files(spark, spark.read, path, pattern))


def read_file_texts(
    files: DataFrame, feed: Feed | None = None, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Load ``csv_text`` if it is missing. Listed files are split into blocks that each start with the header.

    Files are read in byte ranges, so many tasks can read a large file in parallel. The exception is a long section of a
    multiline file with no quotes: tasks cannot tell whether it is inside a quoted cell, so one task reads all of it.
    """
    if "csv_text" in files.columns:
        return files
    offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(range_bytes)
    )
    ranges = files.withColumn(
        "multiline", lit(feed.multiline) if feed else is_multiline_file()
    )
    ranges = ranges.withColumn("range_start", explode(offsets))
    read_range = partial(
        read_csv_range, range_bytes=range_bytes, repair=bool(feed and feed.repair)
    )
    return map_files(
        ranges,
        read_range,
        ranges.schema.toNullable().add("csv_text", "string"),
        batch_rows=4,
    )
