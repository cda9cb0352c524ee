"""Test text statistics against brute-force counts, and both quality models on held-out documents."""

import pytest
from pyspark.sql.functions import col, length, lit, when

from jobloom.llm.quality_classifier import (
    QualityModel,
    drop_low_quality_documents,
    score_documents,
    train_quality_model,
)
from jobloom.llm.quality_rules import (
    Condition,
    DecisionList,
    judge_documents,
    learn_decision_list,
)
from jobloom.llm.text_statistics import text_features, text_statistics
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    preserves_extra_columns,
    make_labelled_documents,
    generate_prose,
    records,
)
from tests.support import physical_plan

LABELLED_SCHEMA = "doc_id bigint, text string, quality int"


def test_text_statistics_match_brute_force(spark, rows):
    lines = "same line\n \n \nsame line\nsame line\r\n<a> | $5 & #6 * 7%\nsame line"
    rows = [
        *rows,
        (600, lines),
        (601, "a " * 8),
        (602, "a " * 9),
        (603, f"{generate_prose(9, 9)} x {generate_prose(9, 8)} y"),
    ]
    for row in records(
        create_documents_df(spark, rows).select(
            "text", text_statistics("text").alias("counts")
        )
    ):
        assert row["counts"] == brute_force.statistics(row["text"])


def test_learns_conjunction_despite_label_noise(spark):
    x, y = col("id") % 50, col("id") % 47
    is_low_quality = ((x >= 33) & (y < 22) | (y >= 39)) != (col("id") % 41 == 0)
    quality = when(col("id") % 100 > 0, (~is_low_quality).cast("int"))
    labelled_df = spark.range(5_000).withColumn("quality", quality)
    rules = learn_decision_list(labelled_df, {"x": x, "y": y, "none": lit(None)})
    assert sorted(sorted(map(str, rule)) for rule in rules.rules) == [
        ["x >= 33", "y < 22"],
        ["y >= 39"],
    ]


def test_learned_rules_classify_held_out_documents_without_python_udfs(spark):
    train_df = spark.createDataFrame(
        make_labelled_documents(0, 150), LABELLED_SCHEMA
    ).withColumn("counts", text_statistics("text"))
    rules = learn_decision_list(train_df, text_features(col("counts")))
    classified_df = judge_documents(
        spark.createDataFrame(make_labelled_documents(150, 250), LABELLED_SCHEMA), rules
    )
    assert "Python" not in physical_plan(classified_df)
    assert all(
        row["verdict"]["kept"] == row["quality"] for row in records(classified_df)
    )


def test_only_base_filter_applies_without_labels(spark, documents, rows):
    rules = learn_decision_list(
        spark.createDataFrame([], LABELLED_SCHEMA), {"size": length("text")}
    )
    results = records(judge_documents(documents, rules))
    assert (
        rules == DecisionList()
        and len(results) == len(rows)
        and preserves_extra_columns(results)
    )
    for row in results:
        counts = brute_force.statistics(row["text"])
        passes_base_filter = (
            counts["n_words"] >= 20
            and counts["n_repeat_words"] <= 0.3 * counts["n_words"]
        )
        assert row["verdict"]["kept"] == passes_base_filter


def test_saved_rules_round_trip_in_order_and_cannot_be_overwritten(spark, tmp_path):
    rules = DecisionList(
        (
            (Condition("y", True, 0.039), Condition("x", False, 22.0)),
            (Condition("x", True, 1.5),),
        )
    )
    path = str(tmp_path / "rules.json")
    rules.save(spark, path)
    with pytest.raises(FileExistsError):
        DecisionList().save(spark, path)
    assert DecisionList.load(spark, path) == rules


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "x", 0),
        (900, None, 1),
        (901, "y", None),
        (902, "z", 7),
        *make_labelled_documents(0, 2),
    ]
    train_df = spark.createDataFrame(
        make_labelled_documents(0, 200) + edge_cases, LABELLED_SCHEMA
    )
    return train_quality_model(train_df, train_df, max_examples=150, steps=3_000)


def test_classifier_drops_held_out_low_quality_documents(spark, model):
    holdout_df = spark.createDataFrame(
        make_labelled_documents(200, 300), LABELLED_SCHEMA
    )
    assert model.examples == 150
    assert sorted(drop_low_quality_documents(holdout_df, model).collect()) == sorted(
        holdout_df.filter("quality = 1").collect()
    )


def test_score_depends_only_on_text(documents, rows, model):
    results = records(score_documents(documents, model))
    scores_by_text = {row["text"] or "": row["score"] for row in results}
    assert len(results) == len(rows) and preserves_extra_columns(results)
    assert all(
        0 <= row["score"] == scores_by_text[row["text"] or ""] <= 1 for row in results
    )


def test_reloaded_classifier_returns_same_scores(spark, documents, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.examples == model.examples
    assert documents.filter(loaded.score("text") != model.score("text")).isEmpty()


def test_training_drops_longest_examples_to_fit_max_bytes(spark):
    train_df = spark.createDataFrame(
        [(size, "x" * size, size % 2) for size in (40, 11, 900, 20, 31)],
        LABELLED_SCHEMA,
    )
    assert (
        train_quality_model(train_df, train_df, max_bytes=100, steps=10).examples == 3
    )


def test_untrained_model_returns_neutral_scores_and_keeps_all_documents(
    spark, documents, no_documents, rows
):
    untrained = train_quality_model(
        no_documents, spark.createDataFrame([], LABELLED_SCHEMA)
    )
    assert {row["score"] for row in records(score_documents(documents, untrained))} == {
        0.5
    }
    assert drop_low_quality_documents(documents, untrained).count() == len(rows)
    assert not records(score_documents(no_documents, untrained))
