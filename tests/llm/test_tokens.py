"""Test token files and SentencePiece ids against the reference tokeniser libraries."""

import math
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobloom.llm import token_files
from jobloom.llm.inputs import PIECE_MODEL, TOKENIZER, vocabulary_file
from jobloom.llm.sentence_pieces import SPACE_MARK, PieceCodec, encode_and_verify
from jobloom.llm.token_files import (
    TokenSequenceDataset,
    read_token_files,
    write_token_files,
)
from jobloom.llm.viterbi import Segmenter
from tests.llm.corpus import (
    create_documents_df,
    preserves_extra_columns,
    generate_prose,
    records,
)


def make_word_boundary_texts() -> list[tuple[int, str]]:
    """Generate random strings from characters that affect how tokenisers detect word boundaries."""
    spaces = [
        *"   \n\t\r\x1c\x85\xa0",
        *map(chr, (0x2003, 0x2028, 0x3000, 0x180E)),
        " " * 9,
    ]
    parts = [*spaces, *"'sa1.#é日😀", "the", "ing", "<|endoftext|>"]
    rng = np.random.default_rng(0)
    return [(1_000 + i, "".join(rng.choice(parts, 30))) for i in range(300)]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_files_round_trip_in_document_order(
    spark, rows, tmp_path, monkeypatch, large_scale, name
):
    monkeypatch.setattr(token_files, "BATCH_TOKENS", 256)
    rows, tokenizer = rows + make_word_boundary_texts(), Tokenizer.from_file(
        vocabulary_file(name)
    )
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        vocabulary_file(name),
        end_id=2,
        sequence_length=64,
    )
    results = sorted(
        records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in results]
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in rows
    ]
    assert Counter(
        (row["doc_id"], *tokens) for row, tokens in zip(results, ids)
    ) == Counter(expected)
    sort_keys = [
        math.inf if row["doc_id"] is None else row["doc_id"] for row in results
    ]
    assert sort_keys == sorted(sort_keys)
    assert [row["start"] + row["n_tokens"] for row in results] == np.cumsum(
        list(map(len, ids))
    ).tolist()

    sequences = list(TokenSequenceDataset(str(tmp_path)))
    assert len(list(tmp_path.glob("*.arrow"))) > 1
    assert all(
        len(tokens) == len(mask) == 64 and not tokens.flags.owndata
        for tokens, mask in sequences
    )
    unpadded = [
        tokens[mask.to_numpy(zero_copy_only=False)] for tokens, mask in sequences
    ]
    assert np.array_equal(np.concatenate(unpadded), np.concatenate(ids))


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path, large_scale):
    duplicates_df = spark.range(400, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    write_token_files(
        duplicates_df, str(tmp_path), vocabulary_file(TOKENIZER), end_id=2
    )
    assert len(list(tmp_path.glob("*.arrow"))) > 2
    assert sorted(
        row["start"] for row in records(read_token_files(spark, str(tmp_path)))
    ) == list(range(0, 1_200, 3))


def test_empty_corpus_has_no_sequences_and_cannot_be_overwritten(
    spark, no_documents, tmp_path
):
    write_token_files(no_documents, str(tmp_path), vocabulary_file(TOKENIZER), end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert len(TokenSequenceDataset(str(tmp_path))) == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            no_documents, str(tmp_path), vocabulary_file(TOKENIZER), end_id=2
        )


def test_piece_ids_match_sentencepiece_and_round_trip(spark, rows):
    model = SentencePieceProcessor(model_file=vocabulary_file(PIECE_MODEL))
    marker_text = f"a{SPACE_MARK}b"
    documents_df = create_documents_df(
        spark, [*rows, *make_word_boundary_texts(), (-9, marker_text)]
    )
    results = records(
        encode_and_verify(documents_df, PieceCodec(vocabulary_file(PIECE_MODEL)))
    )
    assert len(results) == documents_df.count()
    assert all(
        row["round_trips"] and row["n_pieces"] == len(row["piece_ids"])
        for row in results
    )
    assert [
        row["text"]
        for row in results
        if row["piece_ids"] != model.encode(row["text"] or "")
    ] == [marker_text]
    assert preserves_extra_columns(results)


def test_unigram_segmentation_scores_at_least_as_high_as_sentencepiece(spark, tmp_path):
    # Appending a protobuf field overrides the model type, giving a unigram model with the same pieces and scores.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(vocabulary_file(PIECE_MODEL)).read_bytes() + bytes.fromhex("12021801")
    )
    texts = [generate_prose(seed, 12).replace("\n", " ") for seed in range(50)]
    results = (
        create_documents_df(spark, list(enumerate(texts)))
        .select(PieceCodec(str(path)).encode("text"))
        .collect()
    )
    model = SentencePieceProcessor(model_file=str(path))
    for text, (ids,) in zip(texts, results, strict=True):
        assert model.decode(ids) == text
        assert sum(map(model.get_score, ids)) >= sum(
            map(model.get_score, model.encode(text))
        )


def test_encoding_empty_input_returns_no_rows(no_documents):
    assert not records(
        encode_and_verify(no_documents, PieceCodec(vocabulary_file(PIECE_MODEL)))
    )


def test_decode_handles_null_and_invalid_ids(spark):
    model = SentencePieceProcessor(model_file=vocabulary_file(PIECE_MODEL))
    id_lists = [
        None,
        [],
        [1, *model.encode("so it"), None, -4, 10**6, 2],
        [model.piece_to_id("<0xFF>")],
    ]
    ids_df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    decoded_df = ids_df.select(PieceCodec(vocabulary_file(PIECE_MODEL)).decode("ids"))
    assert [text for (text,) in decoded_df.collect()] == [
        "",
        "",
        "so it",
        "\N{REPLACEMENT CHARACTER}",
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=40),
)
def test_unigram_segmentation_is_optimal(longer_pieces, text):
    scores = {"a": -4, "b": -5} | longer_pieces

    @cache
    def compute_best_score(suffix: str) -> int:
        candidates = [piece for piece in scores if suffix.startswith(piece)]
        return max(
            (
                scores[piece] + compute_best_score(suffix[len(piece) :])
                for piece in candidates
            ),
            default=0,
        )

    pieces = list(Segmenter(scores, merges=False).pieces(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == compute_best_score(text)


def test_segmenter_yields_pieces_without_reading_entire_text():
    class ReadTrackingStr(str):
        reached = 0

        def __getitem__(self, key: slice) -> str:
            self.reached = max(self.reached, key.stop)
            return super().__getitem__(key)

    text = ReadTrackingStr("ab" * 10_000)
    pieces = Segmenter({"a": -9, "b": -9, "ab": -1, "ba": -30}, merges=False).pieces(
        text
    )
    assert next(pieces) == "ab"
    assert text.reached < 10
