"""Corpus processing jobs over a data directory with ``documents``, ``labels`` and ``benchmark`` tables.

Each job applies one operator to the full text of every document and returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    size,
    trim,
)

from jobloom.llm.columns import or_empty, materialize_compressed
from jobloom.llm.decontamination import find_benchmark_items
from jobloom.llm.inputs import PIECE_MODEL, TOKENIZER, read_table, vocabulary_file
from jobloom.llm.jaccard_join import near_duplicate_groups
from jobloom.llm.licences import scan_licences
from jobloom.llm.phrase_dedup import remove_recurring_phrases
from jobloom.llm.quality_classifier import (
    GOOD_SCORE,
    score_documents,
    train_quality_model,
)
from jobloom.llm.quality_rules import learn_decision_list, verdict
from jobloom.llm.sentence_pieces import PieceCodec, encode_and_verify
from jobloom.llm.sharding import assign_shards, shard_for_key
from jobloom.llm.suffix_dedup import remove_seen_bytes
from jobloom.llm.text_statistics import text_features, text_statistics
from jobloom.llm.token_files import read_token_files, write_token_files
from jobloom.workspace import new_folder_path

# Storage overhead per document in bytes, excluding the text.
RECORD_OVERHEAD = 16


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set excluded from training."""
    return pmod(crc32(col("doc_id").cast("string")), lit(4)).eqNullSafe(2)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the tokenized corpus to Arrow files and read back each document's offset, token count and checksum."""
    output = output or new_folder_path(spark, "tokens")
    write_token_files(
        _documents(spark, data_dir),
        output,
        tokenizer_file or vocabulary_file(TOKENIZER),
        end_id,
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def jaccard_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(
        _documents(spark, data_dir), shingle_words, percent
    ).select("doc_id", "group.*")


def suffix_dedup(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Remove long substrings seen in earlier documents, returning byte counts and a hash of the remaining text."""
    n_bytes = octet_length(or_empty("text")).cast("bigint")
    return remove_seen_bytes(_documents(spark, data_dir), length).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("dedup.kept")).alias("n_removed"),
        size("dedup.spans").cast("bigint").alias("n_spans"),
        sha2("dedup.kept", 256).alias("kept_sha256"),
    )


def quality_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's text statistics and the results of the base filter and the learned quality rules.

    The rules are learned from the quality labels and saved to a new file at ``output``, if provided.
    """
    statistics = col("statistics")
    stats_df = materialize_compressed(
        _documents(spark, data_dir).select(
            "doc_id", text_statistics("text").alias("statistics")
        )
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    rules = learn_decision_list(
        stats_df.join(labels, "doc_id"), text_features(statistics)
    )
    if output:
        rules.save(spark, output)
    count_columns = [
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    evaluated_df = stats_df.withColumn("verdict", verdict(statistics, rules))
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        "verdict.base_failed",
        "verdict.kept",
        "verdict.rejected_by",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, the most restrictive terms, and the matched sentence ids."""
    return scan_licences(_documents(spark, data_dir), "scan").select("doc_id", "scan.*")


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether the ids decode to the original text."""
    codec = PieceCodec(model_file or vocabulary_file(PIECE_MODEL))
    return encode_and_verify(_documents(spark, data_dir), codec).drop("text")


def substring_dedup(spark: SparkSession, data_dir: str, length: int = 35) -> DataFrame:
    """Remove passages repeated anywhere in the corpus, returning word counts and a hash of the remaining words."""
    normalised_text = trim(
        regexp_replace("dedup.kept", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    return remove_recurring_phrases(_documents(spark, data_dir), length).select(
        "doc_id",
        "dedup.n_words",
        "dedup.n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = GOOD_SCORE,
    output: str | None = None,
) -> DataFrame:
    """Train a quality classifier, excluding the labels of the 25% holdout set, and score every document.

    The classifier is saved to a new directory at ``output``, if provided.
    """
    documents = _documents(spark, data_dir)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    if output:
        model.save(spark, output)
    return score_documents(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, error_percent: int = 10
) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and minimum edit distance."""
    matches_df = find_benchmark_items(
        _documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        error_percent,
    )
    return matches_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.distance").alias("distance"),
    )


def jump_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot by id, and also compute its shard for ``shards + 1`` shards."""
    metadata_df = _documents(spark, data_dir).select(
        "doc_id",
        (octet_length(or_empty("text")).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(or_empty("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(metadata_df, shards, ties=["size", "text_crc32"])
    return sharded_df.withColumn("grown_shard", shard_for_key("doc_id", shards + 1))
