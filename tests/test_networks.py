"""Tests comparing the network jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from jobloom.networks import jobs as networks
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    sample_dir,
    write_tables,
)


def count_skill_pairs(data_dir: str) -> Counter:
    skill_sets = brute_force.skills_by_link(data_dir).values()
    return Counter(
        pair for skills in skill_sets for pair in combinations(sorted(skills), 2)
    )


def test_repost_groups(spark, data_dir):
    summaries = brute_force.summaries_by_link(data_dir)
    rows = [
        row | {"text": summaries.get(row["job_link"])}
        for row in read_rows(data_dir, "postings")
    ]
    rows = [row for row in rows if row["job_link"] is not None]

    def matches_on(a: dict, b: dict, *columns: str) -> bool:
        return all(
            a[column] == b[column] and (a[column] or "").strip(" ")
            for column in columns
        )

    edges = [
        (a["job_link"], b["job_link"])
        for a, b in combinations(rows, 2)
        if matches_on(a, b, "company", "job_title", "job_location")
        or matches_on(a, b, "company", "text")
    ]
    groups = brute_force.connected_components({row["job_link"] for row in rows}, edges)
    expected = [(link, min(group), len(group)) for link, group in groups.items()]
    assert_same_rows(networks.repost_groups(spark, data_dir), expected)


def test_skill_spelling_groups(spark, data_dir):
    counts = Counter(
        skill
        for skills in brute_force.skills_by_link(data_dir).values()
        for skill in skills
    )
    edges = [
        (a, b)
        for a, b in combinations([skill for skill in counts if len(skill) >= 6], 2)
        if abs(len(a) - len(b)) <= 1
        and len({*a} ^ {*b}) <= 2
        and brute_force.edit_distance(a, b) == 1
    ]
    expected = [
        (
            skill,
            counts[skill],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for skill, group in brute_force.connected_components(counts, edges).items()
    ]
    assert_same_rows(networks.skill_spelling_groups(spark, data_dir), expected)


def test_skill_centrality_matches_pagerank_stationary_distribution(spark, data_dir):
    skills = sorted(set().union(*brute_force.skills_by_link(data_dir).values()))
    index = {skill: i for i, skill in enumerate(skills)}
    weights = np.zeros((len(skills), len(skills)))
    for (a, b), count in count_skill_pairs(data_dir).items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions = 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(skills)
    expected_scores = np.linalg.matrix_power(transitions, 256)[0]

    actual_skills, degrees, scores = zip(
        *sorted(collect_rows(networks.skill_centrality(spark, data_dir)))
    )
    assert list(actual_skills) == skills
    assert list(degrees) == list((weights > 0).sum(axis=1))
    assert scores == pytest.approx(expected_scores, rel=1e-6)
    assert sum(scores) == pytest.approx(1, abs=1e-12)


def check_communities(spark, data_dir: str) -> float:
    """Check weighted degrees, community labels and connectivity, and return the modularity."""
    edges = {
        pair: count for pair, count in count_skill_pairs(data_dir).items() if count >= 5
    }
    weighted_degrees = Counter()
    for pair, count in edges.items():
        weighted_degrees.update(dict.fromkeys(pair, count))
    rows = collect_rows(networks.skill_communities(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(weighted_degrees.items())
    community_by_skill = {skill: label for skill, _, label in rows}
    internal_edges = [
        (a, b) for a, b in edges if community_by_skill[a] == community_by_skill[b]
    ]
    groups = brute_force.connected_components(community_by_skill, internal_edges)
    assert community_by_skill == {skill: min(group) for skill, group in groups.items()}
    total = sum(edges.values())
    volumes = [
        sum(weighted_degrees[skill] for skill in group)
        for group in set(groups.values())
    ]
    return sum(edges[pair] for pair in internal_edges) / total - sum(
        (volume / 2 / total) ** 2 for volume in volumes
    )


def test_skill_communities_are_connected_with_high_modularity(spark):
    assert check_communities(spark, sample_dir("sf0.001")) >= 0.4


def test_skill_communities_are_connected_on_edge_case_data(spark, odd_dir, large_scale):
    assert check_communities(spark, odd_dir) >= -1e-9


def test_approx_similar_postings_has_high_recall_and_no_false_positives(
    spark, tmp_path, large_scale
):
    rng = random.Random(0)
    vocabulary = [f"skill {i}" for i in range(300)]
    skill_lists = [
        ["Communication", *rng.sample(vocabulary, rng.randint(6, 20))]
        for _ in range(100)
    ]
    variants = [
        [*rng.sample(skills, len(skills) - rng.randrange(2)), rng.choice(vocabulary)]
        for skills in skill_lists * 2
    ]
    rows = [
        (f"job/{i}", ", ".join(skills))
        for i, skills in enumerate(skill_lists + variants + skill_lists[:1] * 40)
    ]
    rows += [("outsized", skill.upper()) for skill in vocabulary] + [
        (None, rows[0][1]),
        ("blank", None),
        rows[1],
    ]
    data_dir = write_tables(tmp_path, posting_skills=rows)

    sets = {
        link: skills
        for link, skills in brute_force.skills_by_link(data_dir).items()
        if len(skills) >= 8
    }
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    true_pairs = {pair for pair in scored_pairs if pair[2] >= 0.8}
    result = collect_rows(networks.approx_similar_postings(spark, data_dir))
    assert len(result) == len(set(result)) >= 0.98 * len(true_pairs)
    assert {pair for pair in true_pairs if pair[2] == 1} <= set(result) <= true_pairs
    assert (
        sum(pair[2] < 1 for pair in result)
        >= 0.98 * sum(pair[2] < 1 for pair in true_pairs)
        > 100
    )


def test_career_paths(spark, data_dir):
    skills = brute_force.skills_by_link(data_dir)
    counts = defaultdict(Counter)
    for link, position in {
        (row["job_link"], row["search_position"])
        for row in read_rows(data_dir, "postings")
    }:
        if position is not None:
            counts[position].update(skills.get(link, ()))
    top_skills = {
        position: set(
            sorted(skill_counts, key=lambda skill: (-skill_counts[skill], skill))[:20]
        )
        for position, skill_counts in counts.items()
    }
    edges = [
        (a, b)
        for a, b in permutations(top_skills, 2)
        if len(top_skills[a] & top_skills[b]) >= 7
    ]
    paths = {(a, b): (1, b) for a, b in edges}
    for _ in top_skills:
        for a, next_hop in edges:
            for target in top_skills:
                if target != a and (next_hop, target) in paths:
                    path = (paths[next_hop, target][0] + 1, next_hop)
                    paths[a, target] = min(path, paths.get((a, target), path))
    assert paths
    assert_same_rows(
        networks.career_paths(spark, data_dir),
        [(*endpoints, *path) for endpoints, path in paths.items()],
    )
