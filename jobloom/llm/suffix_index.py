"""A persistent, log-structured suffix array index for a corpus that is ingested in batches.

Each level is a Parquet table of sharded passages, with one suffix array per shard. A new batch is partitioned into
each level's shards, where its suffix arrays are built and merge-scanned against the stored ones. Adding a batch
creates a new level and compacts into it all levels that are no larger, with sizes bucketed by powers of two. This
keeps both the number of levels and the number of times a byte is re-sorted logarithmic.
"""

import math
import uuid
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, inline, lit, pmod, xxhash64

from jobloom.llm.arrays import Ragged
from jobloom.llm.columns import materialize_compressed, materialize_compressed_with
from jobloom.llm.copies import DistinctTexts
from jobloom.llm.passages import (
    SPANS_TYPE,
    ByteWindows,
    find_skewed_anchors,
    extract_passages,
    assign_passage_shards,
    merge_spans,
)
from jobloom.llm.suffix_dedup import (
    SHARD_SUFFIXES,
    Level,
    IncrementalSuffixArrays,
    matched_spans,
    remove_spans,
    find_duplicate_spans,
    window_starts,
)
from jobloom.operators.skew import join_lookup
from jobloom.sources import storage

# A shard's text is its passages concatenated in ``number`` order. Its suffix array is split across the same rows.
_SUFFIX_ARRAY_SCHEMA = "shard bigint, minimizer bigint, n_windows bigint, passage binary, number bigint, suffixes array<int>"


class StoredLevel(NamedTuple):
    """Level metadata: its folder name within the index, input suffix count and shard count."""

    name: str
    size: int
    shards: int


def _sort_shard(shard: pa.Table, length: int) -> pa.Table:
    """Build a shard's suffix array and return it alongside the passages."""
    text = Ragged.of_texts(shard["passage"].combine_chunks())
    suffixes, leftmost = IncrementalSuffixArrays(text.values, length).search(
        window_starts(text, length).values
    )
    distinct_suffixes = suffixes[leftmost == suffixes].astype(np.int32)
    suffix_chunks = Ragged(
        distinct_suffixes,
        np.arange(len(shard) + 1) * len(distinct_suffixes) // len(shard),
    )
    passage_columns = {
        name: shard[name] for name in ("shard", "minimizer", "n_windows", "passage")
    }
    return pa.table(
        passage_columns
        | {"number": np.arange(len(shard)), "suffixes": suffix_chunks.to_lists()}
    )


def _scan_shard(new: pa.Table, stored: pa.Table, length: int) -> pa.Table:
    """Return the new passages that share substrings with a stored shard, with the shared spans in ``matches``."""
    stored = stored.sort_by("number")
    stored_text, new_text = (
        Ragged.of_texts(table["passage"].combine_chunks()) for table in (stored, new)
    )
    suffix_arrays = IncrementalSuffixArrays(
        np.concatenate([stored_text.values, new_text.values]), length
    )
    suffix_arrays.levels.append(
        Level(Ragged.of_lists(stored["suffixes"].combine_chunks()).values, 1)
    )
    offset = len(stored_text.values)
    starts = window_starts(new_text, length)
    seen = np.zeros(len(new_text.values), bool)
    suffixes, leftmost = suffix_arrays.search(offset + starts.values)
    seen[suffixes - offset] = leftmost < offset
    matches = matched_spans(starts, seen, length)
    result = new.select(["shard", "passage"]).append_column("matches", matches)
    return result.filter(matches.value_lengths().to_numpy() > 0)


class SuffixIndex:
    """An index of every ``length``-byte substring of the documents added so far, stored under ``folder``.

    A level is committed only after it is fully written, so a failed ``add`` leaves the index unchanged. Only one
    application may write at a time. Compacted levels are no longer read, but their files are not deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, length: int = 50):
        if length < ByteWindows.value_units:
            raise ValueError(f"length must be at least {ByteWindows.value_units}")
        if (
            indexed_length := storage.read_state(spark, folder).get("length", length)
        ) != length:
            raise ValueError(
                f"{folder} indexes strings of {indexed_length} bytes, not {length}"
            )
        self.spark = spark
        self.folder = folder
        self.length = length

    def levels(self) -> list[StoredLevel]:
        """Return the active levels, largest first."""
        return [
            StoredLevel(*level)
            for level in storage.read_state(self.spark, self.folder).get("levels", [])
        ]

    def remove_seen_bytes(
        self, documents: DataFrame, output: str = "dedup"
    ) -> DataFrame:
        """Deduplicate like ``suffix_dedup.remove_seen_bytes``, treating indexed documents as earlier regardless of id.

        Nulls, ties, duplicate rows and other columns are handled as in that function. Each level is read once and is
        not modified, so save the result and then ``add`` the documents.
        """
        texts = DistinctTexts(documents)
        span_dfs = [
            find_duplicate_spans(texts, self.length).select("text_id", inline("spans"))
        ]
        if levels := self.levels():
            passages = materialize_compressed(self._passages(texts))
            span_dfs += [self._runs_in(level, passages) for level in levels]
        # Spans from different levels can be nested, so extend each inner span to the end of the enclosing one.
        max_stop = F.max("stop").over(Window.partitionBy("text_id").orderBy("start"))
        duplicate_spans = merge_spans(
            reduce(DataFrame.unionByName, span_dfs).withColumn("stop", max_stop)
        )
        return remove_spans(texts, duplicate_spans, self.length, output)

    def add(self, documents: DataFrame) -> None:
        """Index each full text. Null and short texts are ignored, and re-adding a text does not affect results."""
        columns = ["anchor", "n_windows", "passage"]
        distinct_passages = (
            self._passages(DistinctTexts(documents)).select(columns).distinct()
        )
        passages, (size,) = materialize_compressed_with(
            distinct_passages, F.sum("n_windows")
        )
        if not size:
            return
        levels, to_merge = self.levels(), []
        while levels and levels[-1].size.bit_length() <= size.bit_length():
            size += levels[-1].size
            to_merge.append(
                self._read(levels.pop(), "arrays")
                .withColumnRenamed("minimizer", "anchor")
                .select(columns)
            )
        if to_merge:
            passages = materialize_compressed(
                reduce(DataFrame.union, to_merge, passages).distinct()
            )
        levels.append(self._write_level(passages, size))
        storage.write_state(
            self.spark, self.folder, {"length": self.length, "levels": levels}
        )

    def _passages(self, texts: DistinctTexts) -> DataFrame:
        return extract_passages(texts.fetch(texts.index), ByteWindows(self.length))

    def _read(self, level: StoredLevel, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{level.name}/{table}")

    def _deal(self, passages: DataFrame, level: StoredLevel) -> DataFrame:
        return assign_passage_shards(
            passages,
            ByteWindows(self.length),
            self._read(level, "crowded"),
            level.shards,
        )

    def _write_level(self, passages: DataFrame, size: int) -> StoredLevel:
        length = self.length
        level = StoredLevel(
            f"level-{uuid.uuid4().hex}", size, math.ceil(size / SHARD_SUFFIXES)
        )

        def sort_shard(shard: pa.Table) -> pa.Table:
            return _sort_shard(shard, length)

        find_skewed_anchors(passages).write.parquet(
            f"{self.folder}/{level.name}/crowded"
        )
        sharded = self._deal(
            passages.withColumns({"minimizer": col("anchor"), "start": lit(0)}), level
        )
        suffix_arrays = (
            sharded.drop("start")
            .distinct()
            .groupBy("shard")
            .applyInArrow(sort_shard, _SUFFIX_ARRAY_SCHEMA)
        )
        suffix_arrays.write.parquet(
            f"{self.folder}/{level.name}/arrays", compression="zstd"
        )
        return level

    def _runs_in(self, level: StoredLevel, passages: DataFrame) -> DataFrame:
        """Return the ``text_id``, ``start`` and ``stop`` of each span whose substrings are indexed in a level.

        A shard with more new suffixes than fit in one task is scanned in several parts.
        """
        length = self.length

        def scan_shard(new: pa.Table, stored: pa.Table) -> pa.Table:
            return _scan_shard(new, stored, length)

        sharded = self._deal(passages, level)
        suffix_arrays = self._read(level, "arrays")
        deduped = materialize_compressed(
            sharded.select("shard", "passage", "n_windows").distinct()
        )
        part_counts = deduped.groupBy("shard").agg(
            ceil(F.sum("n_windows") / SHARD_SUFFIXES).alias("parts")
        )
        part_counts = materialize_compressed(
            part_counts.join(suffix_arrays.filter(col("number") == 0), "shard", "semi")
        )
        new = join_lookup(deduped, part_counts, ["shard"]).withColumn(
            "part", pmod(xxhash64("passage"), col("parts"))
        )
        stored = suffix_arrays.join(
            materialize_compressed(new.select("shard", "part").distinct()), "shard"
        )
        cogrouped = new.groupBy("shard", "part").cogroup(
            stored.groupBy("shard", "part")
        )
        matches = materialize_compressed(
            cogrouped.applyInArrow(
                scan_shard, f"shard bigint, passage binary, matches {SPANS_TYPE}"
            )
        )
        exploded = join_lookup(sharded, matches, ["shard", "passage"]).withColumn(
            "match", explode("matches")
        )
        span_bounds = [
            (col("start") + col("match")[bound]).alias(bound)
            for bound in ("start", "stop")
        ]
        return exploded.select("text_id", *span_bounds)
