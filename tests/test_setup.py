"""Tests for the CLI and the shared scratch folder configuration."""

from types import SimpleNamespace

import pytest

from jobloom.__main__ import build_parser, main
from jobloom.workspace import SHARED_FOLDER_SETTING, get_shared_folder
from tests.support import sample_dir


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_path_on_cluster():
    assert (
        get_shared_folder(
            mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared/jobloom-app-1"
    )


def test_shared_folder_raises_when_not_configured_on_cluster():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}))


def test_cli_runs_job(spark, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "top_skills",
            sample_dir("sf0.001"),
            "--title",
            "Nurse",
            "--k",
            "3",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 3
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"


def test_cli_infers_option_types_from_defaults():
    parse = build_parser().parse_args
    assert (
        parse(["expire_old_postings", "data", "--as-of", "2024-05-06"]).as_of.month == 5
    )
    assert parse(["search_summaries", "data", "--terms", "night", "shift"]).terms == [
        "night",
        "shift",
    ]
