"""Entry points for the machine learning jobs.

Each job reads the raw tables in ``data_dir`` and saves its model to ``output``, by default a new folder in
the cluster's shared scratch space. Links first seen on or after ``held_out_from`` are excluded from training.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobloom.learning import embeddings, families, labels, pay, suggestions, topics
from jobloom.learning.features import HELD_OUT_FROM
from jobloom.sources.raw_tables import RawTables
from jobloom.workspace import new_folder_path


def predict_job_level(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HELD_OUT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Predict a posting's seniority from its title and summary, to impute or validate its job level."""
    tables = RawTables(spark, data_dir)
    folder = output or new_folder_path(spark, "level-model")
    return labels.predict_job_level(
        tables.postings, tables.summaries, held_out_from, folder
    )


def classify_position(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HELD_OUT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Predict a posting's position from its skills."""
    tables = RawTables(spark, data_dir)
    folder = output or new_folder_path(spark, "position-model")
    return labels.classify_position(
        tables.postings, tables.skills, held_out_from, folder
    )


def predict_pay(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HELD_OUT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Estimate annual pay for every posting, including those with no stated pay."""
    tables = RawTables(spark, data_dir)
    folder = output or new_folder_path(spark, "pay-model")
    return pay.predict_pay(tables.postings, tables.summaries, held_out_from, folder)


def suggest_skills(
    spark: SparkSession,
    data_dir: str,
    held_out_from: date = HELD_OUT_FROM,
    k: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Suggest skills from the title and summary, for new postings and those without a skill list."""
    folder = output or new_folder_path(spark, "skill-model")
    return suggestions.suggest_skills(
        *RawTables(spark, data_dir).feeds, held_out_from, folder, k
    )


def cluster_postings(
    spark: SparkSession, data_dir: str, k: int = 20, output: str | None = None
) -> DataFrame:
    """Cluster postings into job families by their skills, regardless of title."""
    folder = output or new_folder_path(spark, "family-model")
    return families.cluster_postings(RawTables(spark, data_dir).skills, folder, k)


def skill_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None
) -> DataFrame:
    """Learn skill embeddings from co-occurrence and return each skill's closest substitutes."""
    folder = output or new_folder_path(spark, "skill-vectors")
    return embeddings.skill_substitutes(
        embeddings.skill_vectors(RawTables(spark, data_dir).skills, folder), k
    )


def summary_topics(
    spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None
) -> DataFrame:
    """Extract topics from job summaries and return their top words and each posting's topic distribution."""
    folder = output or new_folder_path(spark, "topic-model")
    return topics.summary_topics(RawTables(spark, data_dir).summaries, folder, k)
