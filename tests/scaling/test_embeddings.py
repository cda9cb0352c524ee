"""Scaling tests for embeddings. Vectors are large, so they should be stored once and rarely shuffled."""

import numpy as np

from jobloom.learning import embeddings
from jobloom.operators.neighbours import find_nearest_neighbours
from jobloom.workspace import materialize
from tests.support import collect_rows


def test_vectors_are_not_materialized_per_probed_cell(spark, measure):
    points = np.random.default_rng(0).normal(size=(900, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    vectors_df = materialize(
        spark.createDataFrame(rows, "id string, vector array<double>")
    )
    job_run = measure(
        lambda: find_nearest_neighbours(vectors_df, vectors_df, 1, probes=30).select(
            "id", "neighbour"
        )
    )
    nearest = np.argsort(points @ points.T)[:, -2]
    assert dict(job_run.result) == {
        str(i): str(neighbour) for i, neighbour in enumerate(nearest)
    }
    assert job_run.written_rows < 3 * len(rows)


def test_vectors_are_independent_of_tile_size(spark, tmp_path, monkeypatch):
    skill_ids = np.random.default_rng(0).integers(60, size=(80, 4))
    rows = [
        (str(link), ",".join(f"skill {skill_id}" for skill_id in ids))
        for link, ids in enumerate(skill_ids)
    ]
    skills_df = materialize(
        spark.createDataFrame(rows, "job_link string, job_skills string")
    )
    untiled = sorted(
        collect_rows(embeddings.skill_vectors(skills_df, str(tmp_path / "whole")))
    )
    monkeypatch.setattr(embeddings, "TILE_SIDE", 4)
    tiled = sorted(
        collect_rows(embeddings.skill_vectors(skills_df, str(tmp_path / "tiled")))
    )
    assert [row[:2] for row in tiled] == [row[:2] for row in untiled]
    np.testing.assert_allclose(
        [row[2] for row in tiled], [row[2] for row in untiled], atol=1e-12
    )
