"""Model persistence and metrics reporting."""

import json
import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from jobloom.sources import storage

log = logging.getLogger(__name__)


def load_model(folder: str) -> PipelineModel:
    """Load the model from a job's output folder."""
    return PipelineModel.load(f"{folder}/model")


def save_model(model: PipelineModel, folder: str) -> PipelineModel:
    """Save a model and return the reloaded copy, so that scoring uses the persisted version."""
    model.write().overwrite().save(f"{folder}/model")
    return load_model(folder)


def report_metrics(
    spark: SparkSession, folder: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics and keep them beside it as ``metrics.json``."""
    log.info("metrics of the model in %s: %s", folder, metrics)
    storage.write_text_file(
        spark, f"{folder}/metrics.json", json.dumps(metrics, indent=2)
    )
