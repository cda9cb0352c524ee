"""Skill lists that share only common skills must not be shuffled pairwise."""

from jobloom.networks import jobs as networks
from jobloom.operators import similar_sets
from tests.support import assert_same_rows, collect_rows, write_tables

COMMON_SKILLS = [f"common {i}" for i in range(10)]


def test_pairs_sharing_only_common_skills_are_pruned_before_shuffle(
    spark, tmp_path, measure
):
    skill_lists = [
        [*COMMON_SKILLS, *(f"own {link} {i}" for i in range(4))] for link in range(800)
    ]
    rows = [
        (str(link), ",".join(skills))
        for link, skills in enumerate([*skill_lists, skill_lists[0][1:]])
    ]
    metrics = measure(
        lambda: networks.approx_similar_postings(
            spark, write_tables(tmp_path, posting_skills=rows)
        )
    )
    assert metrics.result == [("0", "800", 13 / 14)]
    assert metrics.moved_rows < 80 * len(rows)


def test_tiling_skewed_signature_preserves_all_pairs(spark, tmp_path, monkeypatch):
    rows = [
        (str(link), ",".join([*COMMON_SKILLS, f"own {link}"])) for link in range(200)
    ]
    data_dir = write_tables(tmp_path, posting_skills=rows)
    baseline_pairs = collect_rows(networks.approx_similar_postings(spark, data_dir))
    assert len(baseline_pairs) >= 0.99 * 200 * 199 / 2
    monkeypatch.setattr(similar_sets, "TILE_ITEMS", 16)
    assert_same_rows(networks.approx_similar_postings(spark, data_dir), baseline_pairs)
