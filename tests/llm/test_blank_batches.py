"""Tests for the vectorized operators on batches that contain only null, empty or whitespace text."""

import pyarrow as pa
import pytest

from jobloom.llm.decontamination import drop_contaminated
from jobloom.llm.inputs import PIECE_MODEL, TOKENIZER, vocabulary_file
from jobloom.llm.jaccard_join import near_duplicate_groups
from jobloom.llm.phrase_dedup import remove_recurring_phrases
from jobloom.llm.quality_classifier import score_documents, train_quality_model
from jobloom.llm.sentence_pieces import PieceCodec, encode_and_verify
from jobloom.llm.suffix_dedup import remove_seen_bytes
from jobloom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import records
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def blanks(spark):
    """Return documents with null, empty and single-space text, each in its own partition."""
    table = pa.table(
        {
            "doc_id": pa.array([0, 1, 2], pa.int32()),
            "text": [None, "", " "],
            "quality": [1, 1, 0],
        }
    )
    return spark.createDataFrame(table).repartitionById(3, "doc_id")


def test_blank_documents_form_singleton_groups(blanks):
    assert_same_rows(
        near_duplicate_groups(blanks).select("group.*"), [(0, 0), (0, 1), (0, 2)]
    )


@pytest.mark.parametrize("operator", [remove_seen_bytes, remove_recurring_phrases])
def test_dedup_preserves_blank_documents(blanks, operator):
    assert sorted(len(row["dedup"]["kept"]) for row in records(operator(blanks))) == [
        0,
        0,
        1,
    ]


def test_blank_documents_are_scored_and_pass_decontamination(spark, blanks):
    scored_rows = records(
        score_documents(blanks, train_quality_model(blanks, blanks, steps=10))
    )
    assert [row["score"] for row in scored_rows if not row["text"]] == pytest.approx(
        [0.6, 0.6]
    )
    assert (
        drop_contaminated(
            blanks, spark.createDataFrame([(1, "item")], "item_id int, text string")
        ).count()
        == 3
    )


def test_blank_documents_are_tokenized(spark, blanks, tmp_path):
    encoded_df = encode_and_verify(blanks, PieceCodec(vocabulary_file(PIECE_MODEL)))
    assert_same_rows(
        encoded_df.select("n_pieces", "round_trips"), [(0, True), (0, True), (1, True)]
    )
    write_token_files(
        blanks.filter("doc_id < 2"), str(tmp_path), vocabulary_file(TOKENIZER), end_id=2
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)).drop("ids"), [(0, 0, 1), (1, 1, 1)]
    )
