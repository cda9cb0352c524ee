"""Tests for model accuracy on held-out sample links and output completeness on edge-case data."""

import json
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from jobloom.learning import jobs as learning
from jobloom.learning.features import HELD_OUT_FROM
from jobloom.learning.labels import CountModel
from jobloom.learning.models import load_model
from jobloom.operators import set_clusters
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    sample_dir,
    write_tables,
)


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_dir("sf0.01")


def held_out(data_dir: str) -> dict[str, bool]:
    return brute_force.held_out_by_link(data_dir, HELD_OUT_FROM)


def labels(data_dir: str, column: str) -> dict[str, str]:
    pairs = [(row["job_link"], row[column]) for row in read_rows(data_dir, "postings")]
    return dict(sorted((pair for pair in pairs if None not in pair), reverse=True))


def test_predict_job_level_beats_majority_class_baseline(spark, sample, tmp_path):
    rows = collect_rows(learning.predict_job_level(spark, sample, output=str(tmp_path)))
    accuracy = mean(
        actual == predicted for _, actual, predicted in rows if actual is not None
    )
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= metrics["commonest_label_accuracy"] + 0.25
    assert CountModel.load(spark, str(tmp_path)).labels.count() >= 4


def test_predict_job_level_covers_held_out_and_unlabelled_links_without_label_leakage(
    spark, odd_dir, tmp_path
):
    split = held_out(odd_dir)
    actual = labels(odd_dir, "job_level")
    rows = sorted(collect_rows(learning.predict_job_level(spark, odd_dir)))
    assert [row[:2] for row in rows] == [
        (link, actual.get(link))
        for link in sorted(split)
        if split[link] or link not in actual
    ]
    assert {row[2] for row in rows} <= {
        label for link, label in actual.items() if not split[link]
    }

    postings = read_rows(odd_dir, "postings")
    relabelled = [
        row | {"job_level": "Leaked"} if split.get(row["job_link"]) else row
        for row in postings
    ]
    relabelled_dir = write_tables(
        tmp_path,
        postings=relabelled,
        posting_summaries=read_rows(odd_dir, "posting_summaries"),
    )
    assert_same_rows(
        learning.predict_job_level(spark, relabelled_dir).drop("actual_level"),
        [row[::2] for row in rows],
    )


def test_classify_position_meets_accuracy_threshold(spark, sample):
    rows = collect_rows(learning.classify_position(spark, sample))
    assert (
        mean(actual == predicted for _, actual, predicted in rows if actual is not None)
        >= 0.6
    )


def test_classify_position_covers_all_held_out_links_with_skills(
    spark, odd_dir, large_scale
):
    split = held_out(odd_dir)
    skills = brute_force.skills_by_link(odd_dir)
    actual = labels(odd_dir, "search_position")
    rows = sorted(collect_rows(learning.classify_position(spark, odd_dir)))
    assert [row[:2] for row in rows] == [
        (link, actual.get(link)) for link in sorted(skills) if split.get(link)
    ]
    assert {row[2] for row in rows} <= set(actual.values())


def test_models_handle_empty_training_set(spark, tmp_path, caplog):
    posting = {
        "job_link": "a",
        "first_seen": "2024-03-01",
        "job_level": "Lead",
        "search_position": "Cook",
    }
    data_dir = write_tables(
        tmp_path, postings=[posting], posting_skills=[("a", "Soup")]
    )
    assert collect_rows(learning.predict_job_level(spark, data_dir)) == [
        ("a", "Lead", None)
    ]
    assert collect_rows(learning.classify_position(spark, data_dir)) == [
        ("a", "Cook", None)
    ]
    assert (
        learning.predict_pay(spark, data_dir, output=str(tmp_path / "pay"))
        .first()
        .predicted_pay
        > 0
    )
    assert "no training link states any pay" in caplog.text
    assert (
        json.loads((tmp_path / "pay" / "metrics.json").read_text())["training_links"]
        == 0
    )
    assert load_model(str(tmp_path / "pay")).stages


def test_classify_position_predicts_rarest_of_many_classes_from_its_unique_skill(
    spark, tmp_path
):
    positions = [f"trade {i}" for i in range(1_200)] * 2 + ["welding"]
    postings = [
        {"job_link": str(link), "search_position": position}
        for link, position in enumerate(positions)
    ]
    skills = [
        (str(link), f"teamwork,{position}")
        for link, position in enumerate([*positions, "welding"])
    ]
    held_out_posting = {"job_link": str(len(positions)), "first_seen": "2024-03-01"}
    data_dir = write_tables(
        tmp_path, postings=[*postings, held_out_posting], posting_skills=skills
    )
    assert (
        learning.classify_position(spark, data_dir).first().predicted_position
        == "welding"
    )


def test_predict_job_level_uses_all_titles_and_summaries_per_link(spark, tmp_path):
    postings = [
        {"job_link": link, "job_level": "Entry", "job_title": "junior"} for link in "ab"
    ]
    postings += [{"job_link": "c", "job_level": "Lead", "job_title": "head"}]
    unlabelled = [
        ("by title", "head"),
        ("by title", "a longer title"),
        ("by text", None),
    ]
    postings += [{"job_link": link, "job_title": title} for link, title in unlabelled]
    summaries = [("c", "manage"), ("by text", "manage"), ("by text", "a longer text")]
    levels = learning.predict_job_level(
        spark, write_tables(tmp_path, postings=postings, posting_summaries=summaries)
    )
    assert_same_rows(levels, [("by title", None, "Lead"), ("by text", None, "Lead")])


def test_models_train_on_single_link(spark, tmp_path):
    postings = [
        {"job_link": "a", "job_level": "Lead", "search_position": "Cook"},
        {"job_link": "b", "first_seen": "2024-03-01"},
    ]
    skills = [("a", "Soup"), ("b", "Soup")]
    summaries = [("a", "$9 per year")]
    data_dir = write_tables(
        tmp_path, postings=postings, posting_skills=skills, posting_summaries=summaries
    )
    assert collect_rows(learning.predict_job_level(spark, data_dir)) == [
        ("b", None, "Lead")
    ]
    assert collect_rows(learning.suggest_skills(spark, data_dir)) == [("b", 1, "soup")]
    assert [
        row[3] for row in collect_rows(learning.predict_pay(spark, data_dir))
    ] == pytest.approx([9, 9])
    assert {
        row[1:] for row in collect_rows(learning.cluster_postings(spark, data_dir))
    } == {(1, 0)}


def test_predict_pay_beats_median_baseline(spark, sample):
    rows = [
        row
        for row in learning.predict_pay(spark, sample).collect()
        if row.stated_pay is not None
    ]
    median_pay = median(row.stated_pay for row in rows if not row.held_out)
    error = median(
        abs(row.stated_pay - row.predicted_pay) for row in rows if row.held_out
    )
    assert error <= 0.4 * median(
        abs(row.stated_pay - median_pay) for row in rows if row.held_out
    )


def test_predict_pay_returns_positive_value_for_every_link(spark, odd_dir):
    rows = collect_rows(learning.predict_pay(spark, odd_dir))
    assert sorted(row[:2] for row in rows) == sorted(held_out(odd_dir).items())
    assert all(row[3] > 0 for row in rows)


def check_suggestions_and_get_lift(spark, data_dir: str) -> float:
    """Assert each target link gets ten distinct training-set skills, and return lift over the popularity baseline."""
    split = held_out(data_dir)
    skills = brute_force.skills_by_link(data_dir)
    train_counts = Counter(
        skill
        for link, is_held_out in split.items()
        if not is_held_out
        for skill in skills.get(link, ())
    )
    suggested = defaultdict(dict)
    for link, rank, skill in collect_rows(learning.suggest_skills(spark, data_dir)):
        suggested[link][skill] = rank
    assert set(suggested) == {
        link for link, is_held_out in split.items() if is_held_out or link not in skills
    }
    assert all(
        sorted(ranks.values()) == [*range(1, 11)]
        and ranks.keys() <= train_counts.keys()
        for ranks in suggested.values()
    )
    baseline_skills = {skill for skill, _ in train_counts.most_common(10)}
    hits = sum(
        len(skills.get(link, set()) & set(ranks)) for link, ranks in suggested.items()
    )
    return hits / sum(
        len(skills.get(link, set()) & baseline_skills) for link in suggested
    )


def test_suggest_skills_beats_popularity_baseline(spark, sample):
    assert check_suggestions_and_get_lift(spark, sample) >= 1.8


def test_suggest_skills_handles_edge_case_data(spark, odd_dir, large_scale):
    assert check_suggestions_and_get_lift(spark, odd_dir) > 0


def scatter(sets: list[set]) -> float:
    """Return the sum of squared distances to the centroid, treating each set as a binary vector."""
    return sum(
        count - count**2 / len(sets)
        for count in Counter(skill for skills in sets for skill in skills).values()
    )


def test_cluster_postings_reduces_within_cluster_variance(spark, data_dir, tmp_path):
    skills = brute_force.skills_by_link(data_dir)
    rows = collect_rows(
        learning.cluster_postings(spark, data_dir, output=str(tmp_path))
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (link, len(skill_set)) for link, skill_set in skills.items()
    )
    cluster_by_skills = {
        frozenset(skills[link]): cluster_id for link, _, cluster_id in rows
    }
    assert all(
        cluster_id == cluster_by_skills[frozenset(skills[link])]
        for link, _, cluster_id in rows
    )
    clusters = defaultdict(list)
    for link, _, cluster_id in rows:
        clusters[cluster_id].append(skills[link])
    assert set(clusters) <= set(range(20))
    assert sum(map(scatter, clusters.values())) <= 0.9 * scatter(list(skills.values()))
    stats = spark.read.parquet(str(tmp_path / "families")).collect()
    assert {row.cluster_id: row.link_count for row in stats} == {
        key: len(members) for key, members in clusters.items()
    }


def test_skills_with_similar_cooccurrence_are_substitutes(spark, tmp_path, large_scale):
    skill_groups = [
        ("sql, etl, cloud", ["postgres", "mysql"]),
        ("soup, knives, hygiene", ["baking", "pastry"]),
    ]
    skill_lists = [
        f"{shared}, {choice}" for shared, choices in skill_groups for choice in choices
    ] * 6
    rows = [
        *((str(link), skills) for link, skills in enumerate(skill_lists)),
        ("alone", "solo"),
        (None, "x,y"),
        ("a", None),
    ]
    result = collect_rows(
        learning.skill_embeddings(
            spark, write_tables(tmp_path, posting_skills=rows), k=4
        )
    )
    closest = {skill: substitute for skill, rank, substitute, _ in result if rank == 1}
    assert closest.items() >= {
        ("postgres", "mysql"),
        ("mysql", "postgres"),
        ("baking", "pastry"),
    }
    assert {row[2] for row in result if row[0] == "soup"} == {
        "knives",
        "hygiene",
        "baking",
        "pastry",
    }


def test_skill_substitutes_cover_all_cooccurring_skills_with_high_recall(
    spark, sample, tmp_path
):
    similarities = defaultdict(list)
    for skill, _, _, similarity in collect_rows(
        learning.skill_embeddings(spark, sample, output=str(tmp_path))
    ):
        similarities[skill].append(similarity)
    cooccurring = {
        skill
        for skill_set in brute_force.skills_by_link(sample).values()
        if len(skill_set) > 1
        for skill in skill_set
    }
    assert {
        skill: len(scores) for skill, scores in similarities.items()
    } == dict.fromkeys(cooccurring, 10)
    skills, _, vectors = zip(
        *collect_rows(spark.read.parquet(str(tmp_path / "vectors")))
    )
    top_10_cutoffs = np.sort(np.array(vectors) @ np.array(vectors).T)[:, -11]
    assert (
        np.mean(
            [
                np.array(similarities[skill]) >= cutoff - 1e-8
                for skill, cutoff in zip(skills, top_10_cutoffs)
            ]
        )
        >= 0.9
    )


def test_cluster_postings_raises_when_not_converged(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(set_clusters, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        learning.cluster_postings(spark, odd_dir)


def test_unrelated_positions_have_distinct_dominant_topics(spark, sample):
    positions = labels(sample, "search_position")
    topic_weights = defaultdict(Counter)
    for link, topic, _, weight in collect_rows(learning.summary_topics(spark, sample)):
        topic_weights[positions.get(link)][topic] += weight
    top_topics = [
        topic_weights[position].most_common(1)[0][0]
        for position in ("Data Engineer", "Registered Nurse", "Cashier")
    ]
    assert len(set(top_topics)) == 3


def test_topic_weights_sum_to_one_for_every_summary(spark, odd_dir):
    totals = Counter()
    for link, _, _, weight in collect_rows(
        learning.summary_topics(spark, odd_dir, k=3)
    ):
        totals[link] += weight
    assert totals == pytest.approx(
        dict.fromkeys(brute_force.summaries_by_link(odd_dir), 1)
    )
