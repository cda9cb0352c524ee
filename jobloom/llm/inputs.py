"""Input helpers for the tables and vocabulary files used by corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

# Default vocabulary files.
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``. The file is read on the driver and broadcast."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
