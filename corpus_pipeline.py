"""Five-stage pipeline that converts raw documents to SentencePiece ids.

Each stage reads the full output of the previous stage and is materialized in the shared folder
before the next one starts. All stages but the last preserve their input columns, including any
extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm.columns import materialize_compressed
from jobloom.llm.decontamination import drop_contaminated
from jobloom.llm.inputs import PIECE_MODEL, read_table, vocabulary_file
from jobloom.llm.jaccard_join import drop_near_duplicates
from jobloom.llm.phrase_dedup import strip_recurring_phrases
from jobloom.llm.quality_classifier import (
    drop_low_quality_documents,
    train_quality_model,
)
from jobloom.llm.sentence_pieces import PieceCodec, encode_and_verify


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the quality labels. Keep all rows if there are no labels.

    Null text is scored as an empty string. Rows with identical text are kept or dropped together, regardless of id.
    """
    return drop_low_quality_documents(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 80% on five-word shingles), keeping the lowest id per group.

    Null and blank texts are never grouped and are kept. Null ids sort last, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def strip_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 35 words and drop documents that become empty.

    Other texts, including null and blank ones, are unchanged. ``n_chars`` is updated for modified texts.
    """
    return strip_recurring_phrases(
        docs, length=35, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item within an edit distance of 10% of its length.

    Null and empty texts are kept. Rows with identical text are kept or dropped together, regardless of id.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), error_percent=10
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``piece_ids``, ``n_pieces`` and a ``round_trips`` decoding check.

    Null or empty text produces no ids. Existing columns with those three names are overwritten.
    """
    return encode_and_verify(docs, PieceCodec(vocabulary_file(PIECE_MODEL))).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", strip_repeats),
    ("decontamination", decontaminate),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_compressed(stage(spark, docs, sf_dir))
    return docs
