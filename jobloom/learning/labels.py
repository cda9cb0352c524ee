"""Classifiers that predict a posting's level from its words and its position from its skills.

Both use naive Bayes. The model is stored as two tables and applied with joins, so the number of tokens
and labels is not capped. A link's scores are aggregated in the task that holds its tokens.
"""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expm1,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from jobloom.functions.skills import has_any_skill
from jobloom.learning.features import split_links, title_and_text_words
from jobloom.learning.models import report_metrics
from jobloom.operators.ranking import argmax
from jobloom.operators.set_rows import SetRows
from jobloom.operators.task_sizes import limit_task_size
from jobloom.plans.skill_sets import SkillSets
from jobloom.schemas import LINK_KEY
from jobloom.session import get_task_count
from jobloom.sources.catalog import overwrite_parquet
from jobloom.workspace import materialize, materialize_with_aggregates

# Additive smoothing: the pseudocount for every (token, label) pair.
SMOOTHING = 0.1

# Approximate maximum number of scores aggregated per task, with one score per (link, label) pair.
SCORES_PER_TASK = 400_000

_FIXED_POINT_SCALE = 1_000_000


def _to_fixed_point(log_value: Column) -> Column:
    """Convert to integer millionths, so that sums are order-independent and predictions are deterministic."""
    return (log_value * _FIXED_POINT_SCALE).cast("bigint")


class CountModel(NamedTuple):
    """Naive Bayes model. ``weights`` has each ``token``'s log-likelihood per ``label`` relative to an unseen token,
    plus a null-label row per known token. ``labels`` has each label's ``links``, ``prior`` and ``per_token`` penalty.
    """

    weights: DataFrame
    labels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CountModel":
        """Load a model saved by ``train``."""
        return cls(
            *(spark.read.parquet(f"{folder}/model/{table}") for table in cls._fields)
        )

    @classmethod
    def train(cls, tokens: DataFrame, labelled: DataFrame, folder: str) -> "CountModel":
        """Fit the model on the ``token`` and ``label`` rows of the ``labelled`` links and save it to ``folder``."""
        counts = materialize(tokens.groupBy("token", "label").count())
        vocabulary = counts.select("token").distinct()
        weights = counts.select(
            "token",
            "label",
            _to_fixed_point(log1p(col("count") / SMOOTHING)).alias("weight"),
        )
        overwrite_parquet(
            weights.union(vocabulary.select("token", lit(None), lit(1))),
            f"{folder}/model/weights",
        )
        sizes = labelled.groupBy("label").agg(count("*").alias("links"))
        sizes = sizes.join(
            counts.groupBy("label").agg(F.sum("count").alias("tokens")), "label", "left"
        ).fillna(0)
        per_token = -log(col("tokens") / SMOOTHING + max(vocabulary.count(), 1))
        labels = sizes.withColumns(
            {
                "prior": _to_fixed_point(log("links")),
                "per_token": _to_fixed_point(per_token),
            }
        )
        overwrite_parquet(labels.drop("tokens"), f"{folder}/model/labels")
        return cls.load(tokens.sparkSession, folder)

    def predict(self, tokens: SetRows) -> DataFrame:
        """Return the ``predicted`` label for each link with a known token, among labels seen with any of its tokens."""
        per_token = self.weights.groupBy(col("token").alias("item")).agg(
            collect_list(struct("label", "weight")).alias("entries"),
            F.sum(expm1(col("weight") / _FIXED_POINT_SCALE) * SMOOTHING).alias("uses"),
        )
        num_scores = tokens.ordinary.count() * (self.labels.count() + 1)
        num_tasks = max(
            get_task_count(self.labels.sparkSession),
            math.ceil(num_scores / SCORES_PER_TASK),
        )
        return (
            tokens.partitioned(num_tasks)
            .look_up(materialize(per_token), entry_bytes=56)
            .map(self._likeliest)
            .rows()
        )

    def _likeliest(self, matches: DataFrame) -> DataFrame:
        sums = (
            matches.select("set", inline("entries"))
            .groupBy("set", "label")
            .agg(F.sum("weight").alias("sum"))
        )
        known_token_count = F.max(when(col("label").isNull(), col("sum"))).over(
            Window.partitionBy("set")
        )
        scores = sums.withColumn("known", known_token_count).join(
            broadcast(self.labels), "label"
        )
        scores = scores.withColumn(
            "score", col("prior") + col("known") * col("per_token") + col("sum")
        )
        return (
            scores.groupBy("set")
            .agg(argmax("label", "score"))
            .toDF(*LINK_KEY, "predicted")
        )


def classify(links: DataFrame, tokens: SetRows, folder: str) -> DataFrame:
    """Return a ``predicted`` label for each link that is ``held_out`` or has no ``actual`` label.

    The model is trained on the ``tokens`` of the remaining links and saved to ``folder`` with its holdout
    accuracy. Links with no known token fall back to the most frequent label, or null if no training link is labelled.
    """
    links = materialize(links)
    is_unseen = col("held_out") | col("actual").isNull()
    training = links.filter(~is_unseen).select(*LINK_KEY, col("actual").alias("label"))
    unseen = links.filter(is_unseen)
    tokens = tokens.join(links.withColumnRenamed("job_link", "set").hint("merge")).map(
        materialize
    )
    examples = (
        tokens.members()
        .filter(~is_unseen)
        .select("item", "actual")
        .toDF("token", "label")
    )
    model = CountModel.train(examples, training, folder)
    majority_label = lit(model.labels.agg(argmax("label", "links")).first()[0]).cast(
        "string"
    )
    predicted = model.predict(tokens.map(lambda df: df.filter(is_unseen)))
    predictions = unseen.join(predicted, "job_link", "left").withColumn(
        "predicted", coalesce("predicted", majority_label)
    )
    metrics = {
        "held_out_links": count("actual"),
        "accuracy": avg((col("predicted") == col("actual")).cast("int")),
        "commonest_label_accuracy": avg((col("actual") == majority_label).cast("int")),
    }
    scored, values = materialize_with_aggregates(predictions, *metrics.values())
    report_metrics(links.sparkSession, folder, dict(zip(metrics, values)))
    return scored


def predict_job_level(
    postings: DataFrame, summaries: DataFrame, held_out_from: date, folder: str
) -> DataFrame:
    """Predict the job level of each held-out or unlabelled link from all its titles and summaries."""
    links = split_links(postings, held_out_from, F.min("job_level").alias("actual"))
    with limit_task_size(postings, summaries):
        scored = classify(links, title_and_text_words(postings, summaries), folder)
    return scored.select(
        *LINK_KEY,
        col("actual").alias("actual_level"),
        col("predicted").alias("predicted_level"),
    )


def classify_position(
    postings: DataFrame, skills: DataFrame, held_out_from: date, folder: str
) -> DataFrame:
    """Predict the position of each held-out link from its skills, skipping links without any."""
    links = split_links(
        postings, held_out_from, F.min("search_position").alias("actual")
    )
    skill_flags = (
        skills.filter(has_any_skill("job_skills"))
        .select(*LINK_KEY, lit(True).alias("skilled"))
        .distinct()
    )
    links = links.join(skill_flags.hint("merge"), "job_link", "left").filter(
        col("skilled") | ~col("held_out")
    )
    with limit_task_size(postings, skills):
        scored = classify(links, SkillSets(skills).as_sets(), folder)
    return scored.filter("held_out").select(
        *LINK_KEY,
        col("actual").alias("actual_position"),
        col("predicted").alias("predicted_position"),
    )
