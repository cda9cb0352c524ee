"""Scratch space on shared cluster storage, configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet so they survive executor loss. Each application
has its own folder; cleanup of old folders is left to the storage lifecycle policy.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from jobloom.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's shared folder. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/jobloom-{sc.applicationId}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet and reading it back.

    This truncates the lineage and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = new_folder_path(spark, "scratch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize ``df`` and return it with the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    metrics = [
        aggregate.alias(str(index)) for index, aggregate in enumerate(aggregates)
    ]
    materialized_df = materialize(df.observe(observation, *metrics))
    values = observation.get
    return materialized_df, tuple(values[str(index)] for index in range(len(metrics)))
