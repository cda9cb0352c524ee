"""End-to-end pipeline tests on a corpus containing a test case for each stage."""

from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from jobloom.llm.inputs import PIECE_MODEL, vocabulary_file
from tests.llm.corpus import (
    replace_words,
    create_documents_df,
    preserves_extra_columns,
    make_labelled_documents,
    generate_prose,
    records,
)


def write_pipeline_inputs(spark, data_dir, rows, labels, items) -> str:
    documents_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_removes_bad_content_and_keeps_clean_documents(spark, tmp_path):
    labelled = make_labelled_documents(0, 100)
    original = generate_prose(1, 200)
    passage = generate_prose(2, 60)
    item = generate_prose(3, 25)
    clean_rows = [(doc_id, text) for doc_id, text, quality in labelled if quality]
    clean_rows += [
        (200, original),
        (206, generate_prose(8, 20_000)),
        (None, generate_prose(9, 50)),
        (207, None),
        (208, ""),
    ]
    dirty_rows = [
        (201, original),
        (202, replace_words(original, 0, 2)),
        (200, original),
        (205, f"{generate_prose(6, 90)} {item}"),
    ]
    dirty_rows += [
        (203, f"{generate_prose(4, 90)} lo {passage}"),
        (204, f"{passage}\nka {generate_prose(5, 90)}"),
    ]
    low_quality_rows = [
        (doc_id, text) for doc_id, text, quality in labelled if not quality
    ]
    labels = [(doc_id, quality) for doc_id, _, quality in labelled] + [
        (None, 0),
        (200, None),
        (203, 1),
        (204, 1),
    ]
    data_dir = write_pipeline_inputs(
        spark,
        tmp_path,
        clean_rows + dirty_rows + low_quality_rows,
        labels,
        [(0, item), (1, None)],
    )

    results = records(corpus_pipeline.run(spark, data_dir))
    model = SentencePieceProcessor(model_file=vocabulary_file(PIECE_MODEL))
    expected = {doc_id: text or "" for doc_id, text in clean_rows} | {
        203: f"{generate_prose(4, 90)} lo ",
        204: f"ka {generate_prose(5, 90)}",
    }
    assert len(results) == len(expected) and preserves_extra_columns(results)
    assert {
        row["doc_id"]: model.decode(row["piece_ids"]) for row in results
    } == expected
    assert all(
        row["round_trips"] and (row["n_chars"] or 0) == len(expected[row["doc_id"]])
        for row in results
    )


def test_stages_preserve_schema_on_empty_corpus(spark, tmp_path):
    data_dir = write_pipeline_inputs(spark, tmp_path, [], [], [])
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [
        stage(spark, documents_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == documents_df.dtypes for result in results[:-1])
