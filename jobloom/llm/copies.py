"""Exact deduplication of a corpus, so each distinct text is processed once regardless of its number of duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from jobloom.llm.columns import (
    limit_arrow_batch_size,
    or_empty,
    unused_column_name,
    materialize_compressed,
    materialize_compressed_with,
)
from jobloom.operators.skew import join_lookup

# An owner's fingerprints are shuffled to one task, so ids are used as owner keys only if none exceeds this row count.
MAX_OWNER_ROWS = 16

_ROW_KEY = ["owner", "digest"]


def _owner_key() -> Column:
    """Return a numeric lookup key for each row. Collisions add work but do not affect results."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64(or_empty("text"))).alias(
        "owner"
    )


def text_digest() -> Column:
    """Return the SHA-256 ``digest`` that identifies a document's text."""
    return unhex(sha2(or_empty("text"), 256)).alias("digest")


class DistinctTexts:
    """Groups documents by the SHA-256 of their text. Grouping shuffles and materializes only ids and digests.

    ``rows`` holds the ``owner`` key and ``text`` of every document. ``index`` has one row per distinct text: a unique
    ``text_id``, the minimum document id (``first_id``), the document count (``copies``) and one document's ``owner``.

    No owner has more than ``MAX_OWNER_ROWS`` rows. If any id exceeds that limit, the distinct texts are materialized
    and re-keyed by ``text_id``. ``rows`` then holds each duplicated text twice, which is enough to detect repeats.
    """

    def __init__(self, documents: DataFrame):
        limit_arrow_batch_size(documents.sparkSession)
        self.documents = documents
        self.rows = self._sources = documents.select(
            _owner_key(), or_empty("text").alias("text")
        )
        members = documents.select(
            _owner_key(),
            text_digest(),
            col("doc_id").cast("bigint"),
            octet_length(or_empty("text")).alias("n_bytes"),
        )
        self._members, (n_bytes, max_row_count) = materialize_compressed_with(
            members.groupBy(*members.columns).count(),
            F.sum(col("n_bytes") * col("count")),
            F.max("count"),
        )
        self.total_bytes = n_bytes or 0
        self.has_repeated_rows = (max_row_count or 0) > 1
        text_stats = self._members.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.sum("count").alias("copies"),
            F.min("owner").alias("owner"),
        )
        self.index = materialize_compressed(
            text_stats.withColumn("text_id", monotonically_increasing_id())
        )
        owner_counts = self._members.groupBy("owner").agg(F.sum("count").alias("count"))
        if owner_counts.filter(col("count") > MAX_OWNER_ROWS).count():
            self._own_by_text()

    def _own_by_text(self) -> None:
        self.index = self.index.withColumn("owner", col("text_id"))
        distinct_texts = self.rows.select(text_digest(), "text").dropDuplicates(
            ["digest"]
        )
        keyed_texts = materialize_compressed(
            distinct_texts.join(self.index, "digest").select("owner", "text", "copies")
        )
        capped_copies = array_repeat("text", when(col("copies") > 1, 2).otherwise(1))
        self._sources, self.rows = keyed_texts.drop("copies"), keyed_texts.select(
            "owner", explode(capped_copies).alias("text")
        )

    def fetch(self, index_rows: DataFrame) -> DataFrame:
        """Join the ``text`` column onto the given rows of the index."""
        texts = self._sources.withColumn("digest", text_digest()).join(
            index_rows, _ROW_KEY
        )
        return (
            texts.dropDuplicates(_ROW_KEY) if self.has_repeated_rows else texts
        ).drop(*_ROW_KEY)

    def attach(self, results: DataFrame, output: str) -> DataFrame:
        """Left join ``results`` onto the documents by ``digest``, as a struct ``output`` that is null if unmatched.

        Results are joined to the ids first to avoid skew: a text's duplicates are not all shuffled to one task.
        """
        key_col = unused_column_name(self.documents, "key")
        result_col = unused_column_name(self.documents, "found")
        fields = [name for name in results.columns if name != "digest"]
        results_by_digest = results.select("digest", struct(*fields).alias(result_col))
        results_by_row = join_lookup(
            self._members.select(*_ROW_KEY), results_by_digest, ["digest"]
        )
        return (
            self.documents.withColumn(key_col, struct(_owner_key(), text_digest()))
            .join(
                materialize_compressed(
                    results_by_row.select(struct(*_ROW_KEY).alias(key_col), result_col)
                ),
                key_col,
                "left",
            )
            .withColumn(output, col(result_col))
            .drop(key_col, result_col)
        )
