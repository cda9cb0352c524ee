"""Cluster postings into job families by required skills, regardless of title."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, posexplode

from jobloom.operators.ranking import collect_top_k
from jobloom.operators.set_clusters import SetClusters
from jobloom.operators.task_sizes import limit_task_size
from jobloom.plans.skill_sets import SkillSets
from jobloom.sources.catalog import overwrite_parquet
from jobloom.workspace import materialize

TOP_CLUSTER_ITEMS = 10


def top_items_per_cluster(centres: DataFrame, output_col: str) -> DataFrame:
    """Return an array of the most frequent items for each ``cluster_id``."""
    counts = centres.select(
        "item", posexplode("counts").alias("cluster_id", "count")
    ).filter(col("count") > 0)
    return collect_top_k(
        counts, "cluster_id", "item", "count", TOP_CLUSTER_ITEMS, output_col
    )


def cluster_postings(
    skills: DataFrame, folder: str, num_clusters: int = 20
) -> DataFrame:
    """Assign each link to a job family using k-means on its full skill set.

    Writes two tables to ``folder``: ``model``, with link counts per skill and family, and ``families``, with each
    family's size and top skills.
    """
    with limit_task_size(skills), SetClusters(
        SkillSets(skills).as_sets().map(materialize), num_clusters
    ) as clusters:
        model = overwrite_parquet(clusters.fit(), f"{folder}/model")
        clustered = materialize(clusters.assign(model))
    sizes = clustered.groupBy("cluster_id").agg(count("*").alias("link_count"))
    overwrite_parquet(
        sizes.join(
            top_items_per_cluster(model, "leading_skills"), "cluster_id", "left"
        ),
        f"{folder}/families",
    )
    return clustered.selectExpr(
        "set AS job_link", "int(size) AS skill_count", "cluster_id"
    )
