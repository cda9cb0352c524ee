"""Exact substring deduplication: remove byte strings found in an earlier document, using levelled suffix arrays.

Suffixes are sharded by content, so every long match falls within one shard. Each shard indexes its
text in batches, in document order. The suffix array of a new batch is merge-scanned against the
existing levels and then added as a new level; levels with equal batch counts are merged (the logarithmic
method of Bentley and Saxe, 1980). ``suffix_index`` persists these levels between incremental loads.

Each occurrence of a passage is shuffled with its position, so one shuffle resolves it. A shard with too many occurrences
is split into parts, which resolve later occurrences of identical passages and defer the rest to a second pass.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from jobloom.llm.arrays import Ragged, changes, sizes_to_offsets, sliding_view, ranges
from jobloom.llm.columns import (
    make_arrow_udf,
    or_empty,
    record,
    materialize_compressed,
    materialize_compressed_with,
)
from jobloom.llm.copies import DistinctTexts
from jobloom.llm.passages import (
    SPANS_TYPE,
    ByteWindows,
    covered_spans,
    find_skewed_anchors,
    assign_passage_shards,
    merge_spans,
    find_candidate_passages,
)
from jobloom.operators.skew import join_lookup

SHARD_SUFFIXES = 250_000
SHARD_BATCHES = 8

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_MATCHED_OCCURRENCE_SCHEMA = (
    "text_id bigint, first_id bigint, start bigint, anchor bigint, n_windows bigint,"
    f" earliest bigint, matches {SPANS_TYPE}, passage binary"
)


class Level(NamedTuple):
    """A suffix array covering one or more consecutive batches."""

    suffixes: np.ndarray
    batches: int


class IncrementalSuffixArrays:
    """Suffix arrays built incrementally from left to right, with suffixes sorted by their first ``depth`` bytes.

    Suffixes are deduplicated on that prefix, keeping the leftmost, so entries are unique across all levels.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._prefixes = sliding_view(text, f"S{depth}")
        self._heads = sliding_view(text, ">u8")
        self.levels: list[Level] = []

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix. Presorting on the first eight bytes as an integer speeds up the string sort."""
        suffixes = suffixes[np.argsort(self._heads[suffixes].astype(np.uint64))]
        return suffixes[np.argsort(self._prefixes[suffixes], kind="stable")]

    def _merge(
        self, older: np.ndarray, newer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged suffix array and the indices of the ``newer`` entries within it.

        A stable sort of two sorted runs is a linear-time merge.
        """
        combined = np.concatenate([older, newer])
        order = np.argsort(self._prefixes[combined], kind="stable")
        return combined[order], np.flatnonzero(order >= len(older))

    def _scan(self, level: Level, suffixes: np.ndarray) -> np.ndarray:
        """Map each entry of a suffix array to its match in ``level``, or to itself if it has none."""
        merged, indices = self._merge(level.suffixes, suffixes)
        predecessors = merged[np.maximum(indices - 1, 0)]
        return np.where(
            self._prefixes[predecessors] == self._prefixes[suffixes],
            predecessors,
            suffixes,
        )

    def search(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's sorted suffixes and the leftmost match of each, within the batch or any level."""
        suffixes = self._sort(batch)
        is_group_start = changes(self._prefixes[suffixes])
        leftmost = distinct = np.minimum.reduceat(
            suffixes, np.flatnonzero(is_group_start)
        )
        for level in self.levels:
            leftmost = np.minimum(leftmost, self._scan(level, distinct))
        return suffixes, leftmost[np.cumsum(is_group_start) - 1]

    def add(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``search``, but also index the new suffixes."""
        suffixes, leftmost = self.search(batch)
        level = Level(suffixes[leftmost == suffixes], 1)
        while self.levels and self.levels[-1].batches == level.batches:
            level = Level(
                self._merge(self.levels.pop().suffixes, level.suffixes)[0],
                2 * level.batches,
            )
        self.levels.append(level)
        return suffixes, leftmost


def window_starts(text: Ragged, length: int) -> Ragged:
    """Return the start offsets in ``text`` of each passage's sliding windows of ``length`` bytes."""
    window_counts = text.sizes - length + 1
    return Ragged(
        ranges(text.offsets[:-1], window_counts), sizes_to_offsets(window_counts)
    )


def matched_spans(
    starts: Ragged, is_duplicate: np.ndarray, length: int
) -> pa.ListArray:
    """Return the spans of each passage covered by windows whose start offset is flagged in ``is_duplicate``."""
    row_indices, span_starts, span_stops = covered_spans(
        Ragged(is_duplicate[starts.values], starts.offsets), length
    )
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(starts.sizes)))
    spans = pa.StructArray.from_arrays([span_starts, span_stops], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _find_earlier_matches(shard: pa.Table, length: int, batches: int) -> pa.Table:
    """Find the spans of a shard's distinct passages that also occur in a document before their ``earliest`` one."""
    shard = shard.sort_by("earliest")
    text = Ragged.of_texts(shard["passage"].combine_chunks())
    starts = window_starts(text, length)
    doc_ids = shard["earliest"]
    ranks = np.cumsum(
        changes(doc_ids.fill_null(0).to_numpy())
        | changes(doc_ids.is_null().to_numpy()),
        dtype=np.int32,
    )
    doc_rank_by_offset = np.repeat(ranks, text.sizes)
    is_duplicate = np.zeros(len(text.values), bool)
    suffix_arrays = IncrementalSuffixArrays(text.values, length)
    for batch in np.array_split(starts.values, min(batches, len(starts.values))):
        suffixes, leftmost = suffix_arrays.add(batch)
        is_duplicate[suffixes] = (
            doc_rank_by_offset[leftmost] < doc_rank_by_offset[suffixes]
        )
    matches = matched_spans(starts, is_duplicate, length)
    result = shard.select(["shard", "passage", "earliest"]).append_column(
        "matches", matches
    )
    return result.filter(
        (matches.value_lengths().to_numpy() > 0) | (shard["places"].to_numpy() > 1)
    )


def _match_occurrences(occurrences: pa.Table, length: int, batches: int) -> pa.Table:
    """Return a shard's candidate duplicate occurrences, each with its passage's ``earliest`` document and ``matches``.

    One part of a split shard cannot determine the matches, so it returns the ``passage`` instead.
    """
    occurrences = occurrences.sort_by("first_id")
    passages = occurrences["passage"].combine_chunks()
    _, first_indices, counts = np.unique(
        passages.dictionary_encode().indices, return_index=True, return_counts=True
    )
    distinct = pa.table(
        {
            "shard": occurrences["shard"],
            "passage": passages,
            "earliest": occurrences["first_id"],
        }
    ).take(first_indices)
    if occurrences["part"][0].is_valid:
        match_cols = {
            "matches": pa.nulls(len(distinct), _SPANS_ARROW_TYPE),
            "passage": distinct["passage"],
        }
    else:
        distinct = _find_earlier_matches(
            distinct.append_column("places", pa.array(counts)), length, batches
        )
        match_cols = {
            "matches": distinct["matches"],
            "passage": pa.nulls(len(distinct), passages.type),
        }
    row_indices = pc.index_in(passages, distinct["passage"])
    occurrences, row_indices = (
        occurrences.filter(row_indices.is_valid()),
        row_indices.drop_null(),
    )
    return pa.table(
        {name: occurrences[name] for name in ("text_id", "first_id", "start", "anchor")}
        | {
            "n_windows": Ragged.of_texts(occurrences["passage"].combine_chunks()).sizes
            - length
            + 1
        }
        | {
            name: column.take(row_indices)
            for name, column in {"earliest": distinct["earliest"], **match_cols}.items()
        }
    )


def _is_earliest() -> Column:
    return col("first_id").eqNullSafe(col("earliest"))


def _explode_duplicate_spans(
    matched: DataFrame, length: int, *extra_cols: Column
) -> DataFrame:
    """Return one row per duplicate span, with its ``text_id``, ``start`` and ``stop``.

    Occurrences in a passage's earliest document use ``matches`` if known; all others span the full passage.
    """
    matches = coalesce(
        when(_is_earliest(), col("matches")), _full_span(col("n_windows") + length - 1)
    )
    bounds = [
        (col("start") + col("match")[bound]).alias(bound) for bound in ("start", "stop")
    ]
    return matched.withColumn("match", explode(matches)).select(
        "text_id", *bounds, *extra_cols
    )


def _search_occurrences(
    occurrences: DataFrame, length: int, batches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate spans found within each shard or part, and the occurrences that parts leave unresolved."""

    def search_part(part: pa.Table) -> pa.Table:
        return _match_occurrences(part, length, batches)

    # Keep the anchor only for occurrences in split shards, which may need a second pass.
    anchor = when(col("part").isNotNull(), col("anchor")).alias("anchor")
    parts = occurrences.select(
        "shard", "part", anchor, "text_id", "first_id", "start", "passage"
    ).groupBy("shard", "part")
    unresolved = when(
        _is_earliest() & col("matches").isNull(),
        struct("first_id", "n_windows", "anchor", "passage"),
    )
    spans = materialize_compressed(
        _explode_duplicate_spans(
            parts.applyInArrow(search_part, _MATCHED_OCCURRENCE_SCHEMA),
            length,
            unresolved.alias("undecided"),
        )
    )
    is_resolved = col("undecided").isNull()
    return spans.filter(is_resolved).drop("undecided"), spans.filter(
        ~is_resolved
    ).select("text_id", "start", "undecided.*")


def _search_distinct_passages(
    passages: DataFrame, length: int, batches: int
) -> DataFrame:
    """Find duplicate spans for any number of passages and occurrences, deduplicating before each shard is searched."""

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_earlier_matches(shard, length, batches)

    passages, (n_windows,) = materialize_compressed_with(passages, F.sum("n_windows"))
    n_shards = math.ceil((n_windows or 1) / SHARD_SUFFIXES)
    occurrences = assign_passage_shards(
        passages,
        ByteWindows(length),
        materialize_compressed(find_skewed_anchors(passages)),
        n_shards,
    )
    matches = (
        occurrences.groupBy("shard", "passage", "alone")
        .agg(F.min("first_id").alias("earliest"), count("*").alias("places"))
        .filter(~col("alone") | (col("places") > 1))
        .groupBy("shard")
        .applyInArrow(
            search_shard,
            f"shard bigint, passage binary, earliest bigint, matches {SPANS_TYPE}",
        )
    )
    # Join matches back to their occurrences using the shard and a 96-bit passage hash as the join key.
    hashes = {"long_hash": xxhash64("passage"), "short_hash": F.hash("passage")}
    matches = materialize_compressed(matches.withColumns(hashes).drop("passage"))
    return _explode_duplicate_spans(
        join_lookup(occurrences.withColumns(hashes), matches, [*hashes, "shard"]),
        length,
    )


def find_duplicate_spans(
    texts: DistinctTexts, length: int, batches: int = SHARD_BATCHES
) -> DataFrame:
    """Find the ``spans`` to remove from the first document of each ``text_id``. Identical passages are indexed once."""
    # Shards are half full on average, so only those with a heavily skewed anchor are split.
    occurrences = find_candidate_passages(
        texts,
        ByteWindows(length),
        SHARD_SUFFIXES // 2,
        within_texts=False,
        max_windows=SHARD_SUFFIXES,
    )
    spans, unresolved = _search_occurrences(occurrences, length, batches)
    return merge_spans(
        spans.unionByName(_search_distinct_passages(unresolved, length, batches))
    )


def _full_span(size: Column) -> Column:
    return array(record(start=lit(0), stop=size)).cast(SPANS_TYPE)


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    text_bytes = Ragged.of_texts(texts)
    starts = Ragged.of_lists(spans, "start")
    stops = Ragged.of_lists(spans, "stop")
    text_offsets = text_bytes.offsets[starts.rows]
    return text_bytes.without(
        text_offsets + starts.values, text_offsets + stops.values
    ).to_texts(pa.binary())


def remove_spans(
    texts: DistinctTexts, duplicate_spans: DataFrame, length: int, output: str
) -> DataFrame:
    """Remove the ``spans`` of each ``text_id`` from its first document, and the full text from later duplicates."""
    affected = texts.index.join(duplicate_spans, "text_id", "left")
    affected = affected.filter(col("spans").isNotNull() | (col("copies") > 1)).select(
        "digest", "first_id", "spans"
    )
    matched = col(output)
    size = octet_length(or_empty("text"))
    is_duplicate = (
        matched.isNotNull()
        & ~matched["first_id"].eqNullSafe(col("doc_id"))
        & (size >= length)
    )
    spans = when(is_duplicate, _full_span(size)).otherwise(
        coalesce(matched["spans"], array().cast(SPANS_TYPE))
    )
    remaining_bytes = make_arrow_udf(_strip_spans, "binary")(or_empty("text"), spans)
    return texts.attach(affected, output).withColumn(
        output, record(spans=spans, kept=remaining_bytes)
    )


def remove_seen_bytes(
    documents: DataFrame,
    length: int = 50,
    batches: int = SHARD_BATCHES,
    output: str = "dedup",
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds a struct column ``output``, replacing any existing column of that name. It contains the maximal removed
    ``spans`` (zero-based ``start``, exclusive ``stop``) and the ``kept`` bytes, which may begin or end mid-character.
    Matches are computed on the original input, and repeats within a single document are not removed. ``batches`` is
    the number of indexing batches per shard.

    All rows and their other columns are preserved. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Long texts are not truncated.
    """
    if length < ByteWindows.value_units:
        raise ValueError(f"length must be at least {ByteWindows.value_units}")
    texts = DistinctTexts(documents)
    return remove_spans(
        texts, find_duplicate_spans(texts, length, batches), length, output
    )
