"""Topic modelling for job summaries.

Documents are clustered by their informative words, using full passes over all documents and words. A word's topic
distribution is proportional to its document frequency per cluster, and a document's is the mean over its words.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
)

from jobloom.learning.families import top_items_per_cluster
from jobloom.learning.features import link_words
from jobloom.operators.set_clusters import SetClusters, with_centre_counts
from jobloom.operators.set_rows import SetRows
from jobloom.operators.task_sizes import limit_task_size
from jobloom.schemas import LINK_KEY
from jobloom.sources.catalog import overwrite_parquet
from jobloom.workspace import materialize, materialize_with_aggregates

# Words in more than this fraction of documents carry no topic signal and are dropped as boilerplate.
BOILERPLATE_SHARE = 0.1


def _extract_informative_words(summaries: DataFrame, num_links: int) -> SetRows:
    """Return each link's words, excluding numbers, stop words and boilerplate."""
    word_sets = link_words(summaries, "job_summary").map(materialize)
    # Safe to collect at any corpus size: bounded by the mean words per document divided by BOILERPLATE_SHARE.
    boilerplate = (
        word_sets.members()
        .groupBy("item")
        .count()
        .filter(col("count") > max(BOILERPLATE_SHARE * num_links, 1))
    )
    stop_words = [
        *StopWordsRemover.loadDefaultStopWords("english"),
        *(row.item for row in boilerplate.collect()),
    ]
    informative_words = F.filter(
        "items", lambda word: ~word.isin(stop_words) & ~word.rlike(r"\A\d+\z")
    )
    return word_sets.map(lambda df: df.withColumn("items", informative_words))


def summary_topics(
    summaries: DataFrame, folder: str, num_topics: int = 10
) -> DataFrame:
    """Return each link's ``weight`` for every topic, along with the topic's top words.

    A link's weights sum to 1 and are uniform if its summaries have no informative words. Writes the ``model``, a
    table of document counts per word and topic, to ``folder``.
    """
    total_count_sql = " + ".join(f"counts[{topic}]" for topic in range(num_topics))
    mean_weights = array(
        *(avg(col("counts")[topic] / col("uses")) for topic in range(num_topics))
    ).alias("mix")
    with limit_task_size(summaries):
        links, (num_links,) = materialize_with_aggregates(
            summaries.dropna().select(*LINK_KEY).distinct(), count("*")
        )
        with SetClusters(
            _extract_informative_words(summaries, num_links), num_topics
        ) as clusters:
            model = overwrite_parquet(clusters.fit(), f"{folder}/model")
            word_counts = with_centre_counts(clusters.sets, model).map(
                lambda df: df.withColumn("uses", expr(total_count_sql))
            )
            mixtures = materialize(
                word_counts.map(lambda df: df.groupBy("set").agg(mean_weights))
                .rows()
                .toDF(*LINK_KEY, "mix")
            )
    top_words = dict(top_items_per_cluster(model, "words").collect())
    topic_labels = lit(
        [",".join(top_words.get(topic, ())) for topic in range(num_topics)]
    )

    mixture = coalesce("mix", array_repeat(lit(1 / num_topics), num_topics))
    weights = links.join(mixtures, "job_link", "left").select(
        *LINK_KEY, posexplode(mixture).alias("topic_id", "weight")
    )
    return weights.select(
        *LINK_KEY,
        "topic_id",
        topic_labels[col("topic_id")].alias("topic_words"),
        "weight",
    )
