"""Suggest skills from a posting's title and summary.

A feature (the ``cue`` column) is a word in any of a posting's titles, a skill mentioned in any of its summaries,
or a constant bias feature. The model is a table of conditional probabilities, P(skill | feature).
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from jobloom.learning.features import link_words, split_links
from jobloom.learning.models import report_metrics
from jobloom.operators.ranking import top_k_per_group
from jobloom.operators.set_rows import SetRows
from jobloom.operators.task_sizes import limit_task_size
from jobloom.operators.text_joins import phrase_join
from jobloom.plans.skill_sets import SkillSets, skill_demand
from jobloom.schemas import LINK_KEY
from jobloom.session import get_task_count
from jobloom.sources.catalog import overwrite_parquet
from jobloom.workspace import materialize

# Bias feature present on every posting. It fills any remaining suggestion slots with the most frequent skills.
ANY_POSTING = ""

# Smoothing pseudocount added to each feature's link total, to avoid overconfidence in rare features.
PRIOR_LINKS = 5


def _build_link_features(
    links: DataFrame, postings: DataFrame, summaries: DataFrame, vocabulary: DataFrame
) -> SetRows:
    texts = summaries.select(
        *LINK_KEY, monotonically_increasing_id().alias("text_number"), "job_summary"
    )
    mentions = phrase_join(texts, vocabulary).select(
        *LINK_KEY, array(concat(lit("names "), "skill")).alias("items")
    )
    text_features = materialize(
        link_words(postings, "job_title").rows().union(mentions)
    )
    features = SetRows.gather(
        text_features.union(links.select(*LINK_KEY, array(lit(ANY_POSTING)))),
        lambda items: items,
    )
    return features.join(links.withColumnRenamed("job_link", "set").hint("merge"))


def train(features: DataFrame, skills: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` skills per feature with their smoothed probability (``chance``)."""
    demand = skill_demand(features, skills, ["cue"])
    return (
        top_k_per_group(demand.per_skill, ["cue"], [desc("link_count"), "skill"], k)
        .join(demand.per_group, "cue")
        .select(
            "cue",
            "skill",
            (col("link_count") / (col("link_total") + PRIOR_LINKS)).alias("chance"),
        )
    )


def score(features: SetRows, model: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` skills per link, ranked by maximum probability across its features."""
    entries = (
        model.groupBy("cue")
        .agg(collect_list(struct("skill", "chance")))
        .toDF("item", "entries")
    )
    per_feature = materialize(
        features.members()
        .groupBy("item")
        .agg(count("*").alias("uses"))
        .join(entries, "item")
    )

    def select_top_skills(df: DataFrame) -> DataFrame:
        scores = (
            df.select("set", inline("entries"))
            .groupBy("set", "skill")
            .agg(F.max("chance").alias("chance"))
        )
        return top_k_per_group(scores, ["set"], [desc("chance"), "skill"], k)

    matches = features.partitioned(get_task_count(model.sparkSession)).look_up(
        per_feature, entry_bytes=56
    )
    return (
        matches.map(select_top_skills)
        .rows()
        .select(col("set").alias("job_link"), "place", "skill")
    )


def suggest_skills(
    postings: DataFrame,
    skills: DataFrame,
    summaries: DataFrame,
    held_out_from: date,
    folder: str,
    k: int = 10,
) -> DataFrame:
    """Suggest ``k`` skills for each link that is held out or has no skills.

    The model is saved to ``folder`` with its holdout hit count and that of a most-frequent-skills baseline.
    """
    held_out = col("held_out")
    with limit_task_size(postings, skills, summaries):
        links = materialize(split_links(postings, held_out_from))
        link_skills = materialize(SkillSets(skills).attach(links, one_per_link=True))
        vocabulary = (
            link_skills.filter(~held_out)
            .select(explode("skills").alias("skill"))
            .distinct()
        )
        features = _build_link_features(
            links,
            postings,
            summaries,
            overwrite_parquet(vocabulary, f"{folder}/vocabulary"),
        ).map(materialize)
        examples = (
            features.members()
            .filter(~held_out)
            .select("set", "item")
            .toDF(*LINK_KEY, "cue")
        )
        model = overwrite_parquet(train(examples, skills, k), f"{folder}/model")

        training_links = link_skills.filter(~held_out & col("head")).select(
            col("job_link").alias("set")
        )
        suggestions = materialize(
            score(
                features.join(training_links.hint("merge"), "left_anti").map(
                    materialize
                ),
                model,
                k,
            )
        )
        ground_truth = link_skills.filter(held_out).select(
            *LINK_KEY, explode("skills").alias("skill")
        )
        baseline_skills = broadcast(model.filter(col("cue") == ANY_POSTING))
        metrics = {
            "held_out_hits": ground_truth.join(
                suggestions.hint("merge"), [*LINK_KEY, "skill"]
            ).count(),
            "commonest_skill_hits": ground_truth.join(baseline_skills, "skill").count(),
        }
    report_metrics(postings.sparkSession, folder, metrics)
    return suggestions
