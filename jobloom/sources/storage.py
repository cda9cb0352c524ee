"""File system utilities that use the same Hadoop connectors as Spark."""

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark adds this file to an output folder once every task has committed.
SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that any executor can resolve it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def overwrite(df: DataFrame, folder: str) -> None:
    """Overwrite a Parquet folder and write the success marker, even if the cluster has markers disabled."""
    df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to this folder completed successfully."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders directly under ``parent`` that have a success marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{SUCCESS_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return a folder's sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(
        name
        for entry in entries
        if (name := entry.getPath().getName()).startswith(prefix)
    )


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_text_file``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_state(spark: SparkSession, folder: str, state: dict) -> None:
    """Write a small state file atomically, so an interruption leaves either the new state or the previous one."""
    temp_path = f"{folder}/draft-{uuid.uuid4().hex}"
    write_text_file(spark, temp_path, json.dumps(state))
    file_system, final_path = _resolve_hadoop_path(
        spark, f"{folder}/state-{len(list_names(spark, folder, 'state-')):010d}.json"
    )
    if not file_system.rename(_resolve_hadoop_path(spark, temp_path)[1], final_path):
        raise OSError(f"the state in {folder} could not be recorded")


def read_state(spark: SparkSession, folder: str) -> dict:
    """Return the latest state written by ``write_state``, or an empty dict if there is none."""
    state_files = list_names(spark, folder, "state-")
    return (
        json.loads(read_text_file(spark, f"{folder}/{state_files[-1]}"))
        if state_files
        else {}
    )


def fingerprint_paths(spark: SparkSession, paths: list[str]) -> str:
    """Return a digest that changes when a file under any of the paths is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_stats = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr(tuple(file_stats)).encode()).hexdigest()
