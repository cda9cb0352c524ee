"""Shard a corpus so that identical text windows are always colocated in the same shard.

A window is a fixed number of consecutive bytes or words. Its anchor is its half-length substring
with the minimum hash (a minimizer; Roberts et al., 2004), so identical windows have identical
anchors. Consecutive windows usually share an anchor and are shuffled together as one passage.
A passage with a unique anchor contains no repeated window and is filtered out before the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from jobloom.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    Words,
    changes,
    mix,
    sizes_to_offsets,
    sliding_view,
)
from jobloom.llm.columns import let, materialize_compressed, materialize_compressed_with
from jobloom.llm.copies import DistinctTexts
from jobloom.llm.fingerprints import find_repeated_fingerprints, fingerprints_to_tags
from jobloom.operators.skew import join_lookup
from jobloom.session import get_task_count

# An anchor with more distinct passages than this is skewed, so its windows are sharded individually.
CROWDED_PASSAGES = 500
# Target passage occurrences per task when repartitioning shards with all their occurrences.
OCCURRENCES_PER_TASK = 200_000
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

# Select anchors in chunks of this many windows so that the arrays fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)
_PASSAGES_PER_BATCH = 20_000
_PASSAGE_SCHEMA = "text_id bigint, first_id bigint, copies bigint, start bigint, n_windows bigint, anchor bigint, passage binary"


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes, where ``length`` must be at least 8."""

    length: int
    usual_unit_bytes = 1
    value_units = 8

    def values(self, texts: Ragged) -> Ragged:
        """Return one integer per byte offset, encoding the ``value_units`` bytes that start there."""
        return Ragged(sliding_view(texts.values, "<u8"), texts.offsets)

    def cut(
        self, texts: Ragged, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[bytes]:
        data = texts.values.tobytes()
        return (data[start:stop] for start, stop in zip(starts, stops))

    def window(self, passage: Column, offset: Column) -> Column:
        return substring(passage, offset + 1, lit(self.length))


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of ``length`` words. Words in extracted passages are separated by single spaces."""

    length: int
    usual_unit_bytes = 6
    value_units = 1

    def values(self, texts: Ragged) -> Ragged:
        return Words.of(texts).hashes()

    def cut(
        self, texts: Ragged, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[bytes]:
        data = texts.values.tobytes()
        words = Words.of(texts)
        byte_ranges = zip(words.starts[starts], words.stops[stops - 1])
        return (b" ".join(data[start:stop].split()) for start, stop in byte_ranges)

    def window(self, passage: Column, offset: Column) -> Column:
        words = F.slice(split(passage.cast("string"), " "), offset + 1, self.length)
        return concat_ws(" ", words).cast("binary")


Windows = ByteWindows | WordWindows


def _anchor_offsets(windows: Windows) -> range:
    """Return the offsets of an anchor's values, relative to the start of the anchor."""
    return range(
        0, max(windows.length // 2 - windows.value_units, 0) + 1, windows.value_units
    )


def _combine(parts: Iterator[np.ndarray]) -> np.ndarray:
    combined = next(parts) * GOLDEN_GAMMA
    for part in parts:
        combined = ((combined >> 29) ^ combined ^ part) * GOLDEN_GAMMA
    return combined


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _anchor_runs(values: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and anchor position of each run of windows sharing an anchor, ignoring text boundaries."""
    offsets = _anchor_offsets(windows)
    n_candidates = windows.length - offsets[-1] - windows.value_units + 1
    n_windows = len(values) - windows.length + 1
    runs = [np.empty((2, 0), np.int64)]
    for start in range(0, n_windows, _WINDOWS_PER_STEP):
        size = min(_WINDOWS_PER_STEP, n_windows - start) + n_candidates - 1
        hashes = _combine(
            values[start + offset : start + offset + size] for offset in offsets
        )
        ranks = hashes & ~_POSITION_MASK | np.arange(size, dtype=np.uint64)
        min_ranks = _sliding_minimum(ranks, n_candidates)
        run_starts = np.flatnonzero(changes(min_ranks))
        runs.append(
            start
            + np.stack(
                [run_starts, (min_ranks[run_starts] & _POSITION_MASK).view(np.int64)]
            )
        )
    run_starts, anchor_positions = np.concatenate(runs, axis=1)
    return (
        run_starts[changes(anchor_positions)],
        anchor_positions[changes(anchor_positions)],
    )


def _passages(
    texts: Ragged, windows: Windows
) -> tuple[Ragged, np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors, batch-relative starts, text-relative starts and window counts of each text's passages."""
    values, text_offsets = windows.values(texts)
    starts, anchor_positions = _anchor_runs(values, windows)
    rows = np.searchsorted(text_offsets, anchor_positions, "right") - 1
    stops = np.minimum(
        np.append(starts, len(values))[1:], text_offsets[rows + 1] - windows.length + 1
    )
    starts = np.maximum(starts, text_offsets[rows])
    starts, stops, anchor_positions, rows = (
        column[starts < stops] for column in (starts, stops, anchor_positions, rows)
    )
    anchors = mix(
        _combine(
            values[anchor_positions + offset] for offset in _anchor_offsets(windows)
        )
    )
    passage_offsets = sizes_to_offsets(
        np.bincount(rows, minlength=len(text_offsets) - 1)
    )
    return (
        Ragged(anchors, passage_offsets),
        starts,
        starts - text_offsets[rows],
        stops - starts,
    )


def _extract_batch_passages(
    batch: pa.RecordBatch, windows: Windows
) -> Iterator[pa.RecordBatch]:
    texts = Ragged.of_texts(batch["text"])
    anchors, starts_in_batch, starts_in_text, window_counts = _passages(texts, windows)
    rows = anchors.rows
    selected = np.arange(len(rows))
    if "tags" in batch.schema.names:
        tags = Ragged.of_lists(batch["tags"])
        selected = selected[
            np.isin(
                rows << 32 | fingerprints_to_tags(anchors.values),
                tags.rows << 32 | tags.values,
            )
        ]
    contents = windows.cut(
        texts,
        starts_in_batch[selected],
        (starts_in_batch + window_counts + windows.length - 1)[selected],
    )
    for offset in range(0, len(selected), _PASSAGES_PER_BATCH):
        indices = selected[offset : offset + _PASSAGES_PER_BATCH]
        yield pa.record_batch(
            {
                name: batch[name].take(rows[indices])
                for name in ("text_id", "first_id", "copies")
            }
            | {
                "start": starts_in_text[indices],
                "n_windows": window_counts[indices],
                "anchor": anchors.values[indices].view(np.int64),
            }
            | {"passage": pa.array([next(contents) for _ in indices], pa.binary())}
        )


def extract_passages(texts: DataFrame, windows: Windows) -> DataFrame:
    """Extract passages from distinct texts. If ``tags`` is present, keep only passages whose anchor matches a tag."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extract_batch_passages(batch, windows)

    return texts.mapInArrow(extract_partition, _PASSAGE_SCHEMA)


def find_skewed_anchors(passages: DataFrame) -> DataFrame:
    """Return each ``anchor`` whose distinct passage count (``variety``) is too large for one shard."""
    distinct_counts_df = passages.groupBy("anchor").agg(
        count_distinct(xxhash64("passage")).alias("variety")
    )
    return distinct_counts_df.filter(col("variety") > CROWDED_PASSAGES)


def assign_passage_shards(
    passages: DataFrame, windows: Windows, skewed_anchors: DataFrame, n_shards: int
) -> DataFrame:
    """Assign each passage a ``shard``, exploding passages of skewed anchors into individually anchored windows."""
    joined_df = join_lookup(passages, skewed_anchors, ["anchor"], "left")
    keep_whole = col("variety").isNull()
    window_offset = explode(
        sequence(
            lit(0), when(keep_whole, 0).otherwise(col("n_windows") - 1).cast("int")
        )
    )
    window = windows.window(col("passage"), col("skipped"))
    return (
        joined_df.withColumn("skipped", window_offset)
        .withColumn("passage", when(keep_whole, col("passage")).otherwise(window))
        .withColumn(
            "anchor",
            when(keep_whole, col("anchor")).otherwise(xxhash64("anchor", "passage")),
        )
        .withColumn("n_windows", when(keep_whole, col("n_windows")).otherwise(1))
        .withColumn("start", col("start") + col("skipped"))
        .select(
            *passages.columns,
            (~keep_whole).alias("alone"),
            pmod("anchor", lit(n_shards)).alias("shard"),
        )
    )


def _repartition_passages(
    passages: DataFrame, n_shards: int, max_windows: int, n_partitions: int
) -> DataFrame:
    """Repartition passages by ``shard`` and ``part``, a salt that is null unless the shard exceeds ``max_windows``."""
    sharded_df = passages.withColumn("shard", pmod("anchor", lit(n_shards)))
    part_counts_df = sharded_df.groupBy("shard").agg(
        ceil(F.sum("n_windows") / max_windows).alias("parts")
    )
    joined_df = join_lookup(
        sharded_df,
        materialize_compressed(part_counts_df.filter(col("parts") > 1)),
        ["shard"],
        "left",
    )
    salt = pmod(xxhash64("text_id", "start"), col("parts"))
    return (
        joined_df.withColumn("part", salt)
        .drop("parts")
        .repartition(n_partitions, "shard", "part")
    )


def find_candidate_passages(
    texts: DistinctTexts,
    windows: Windows,
    windows_per_shard: int,
    within_texts: bool,
    max_windows: int | None = None,
) -> DataFrame:
    """Return passages covering every repeated window, each in a ``shard`` of about ``windows_per_shard`` windows.

    Each row is one occurrence of a ``passage``, with its source text (``text_id``, ``first_id``, ``copies``), its
    ``start`` offset in that text, ``n_windows``, and an ``alone`` flag marking a single window that appears in no
    other distinct passage. ``within_texts`` controls whether repeats within one document count.

    This bounds the distinct passages per shard, but not their occurrences. If ``max_windows`` is set, passages are
    not split and a ``part`` salt column replaces ``alone``. It is null unless a shard's occurrences total more than
    ``max_windows`` windows. Those occurrences are distributed evenly into parts of at most roughly that size, so
    identical windows may end up in different parts.
    """

    def extract_anchors(batch: Ragged) -> Ragged:
        anchors = _passages(batch, windows)[0]
        return anchors if within_texts else anchors.distinct()

    # The anchor changes roughly once per quarter of the window length.
    estimated_anchors = (
        4 * texts.total_bytes // (windows.length * windows.usual_unit_bytes)
    )
    candidates_df = materialize_compressed(
        texts.index.join(
            find_repeated_fingerprints(texts.rows, extract_anchors, estimated_anchors),
            "owner",
        )
    )
    passages, (n_windows, n_occurrences) = materialize_compressed_with(
        extract_passages(texts.fetch(candidates_df), windows),
        F.sum("n_windows"),
        count("*"),
    )
    n_shards = math.ceil((n_windows or 1) / windows_per_shard)
    if max_windows is None:
        return assign_passage_shards(
            passages,
            windows,
            materialize_compressed(find_skewed_anchors(passages)),
            n_shards,
        )
    n_partitions = max(
        min(n_shards, get_task_count(passages.sparkSession)),
        math.ceil(n_occurrences / OCCURRENCES_PER_TASK),
    )
    return _repartition_passages(passages, n_shards, max_windows, n_partitions)


def covered_spans(
    flags: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert each passage's per-window flags to the passage index, start and stop of each run of flagged windows."""
    run_continues = flags.values & flags.following()
    first_windows = np.flatnonzero(flags.values & ~np.roll(run_continues, 1))
    last_windows = np.flatnonzero(flags.values & ~run_continues)
    rows = np.searchsorted(flags.offsets, first_windows, "right") - 1
    return (
        rows,
        first_windows - flags.offsets[rows],
        last_windows - flags.offsets[rows] + length,
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs of windows (``start``, ``stop``) into maximal ``spans`` per ``text_id``.

    Runs are never nested, so each only needs to be compared with its neighbours.
    """

    def merge_sorted_runs(runs: Column) -> Column:
        first_runs = F.filter(
            runs, lambda run, i: (i == 0) | (run["start"] > get(runs, i - 1)["stop"])
        )
        last_index = F.size(runs) - 1
        last_runs = F.filter(
            runs,
            lambda run, i: (i == last_index)
            | (run["stop"] < get(runs, i + 1)["start"]),
        )
        return zip_with(
            first_runs,
            last_runs,
            lambda first, last: struct(
                first["start"].alias("start"), last["stop"].alias("stop")
            ),
        )

    runs_df = spans.groupBy("text_id").agg(
        collect_list(struct("start", "stop")).alias("runs")
    )
    return runs_df.select(
        "text_id", let(sort_array("runs"), merge_sorted_runs).alias("spans")
    )
