"""Remove all occurrences of repeated passages from a corpus using sharded Aho-Corasick automata.

Fingerprints identify candidate passages. Candidates are verified by exact word-level counting,
ignoring their positions, to build a table of repeated phrases that is sharded by content.
Each shard is compiled into an automaton. To locate all occurrences, each document passage is
routed to the only shard that can match it and scanned by that shard's automaton.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from jobloom.llm.arrays import Ragged, Words, sizes_to_offsets
from jobloom.llm.columns import (
    make_arrow_udf,
    or_empty,
    unused_column_name,
    materialize_compressed,
)
from jobloom.llm.copies import DistinctTexts
from jobloom.llm.passages import (
    SPANS_TYPE,
    WordWindows,
    covered_spans,
    merge_spans,
    find_candidate_passages,
)
from jobloom.operators.skew import join_lookup

# An automaton searches a state's transitions linearly, so many small automata are faster than a few large ones.
SHARD_WINDOWS = 8_000
# A shard with more words than this to scan is salted: its automaton is replicated and its text split across replicas.
SCAN_WORDS = 80_000

# The automata read one character per word. The roughly one million code points from here up are all valid.
_FIRST_SYMBOL = 0x10000


def _encode_words(passages: pa.Array) -> tuple[list[str], pa.Array]:
    """Dictionary-encode each word as one character and return the encoded passages and the vocabulary."""
    words = pc.split_pattern(passages, " ")
    encoded_words = words.flatten().dictionary_encode()
    symbols = (
        (encoded_words.indices.to_numpy() + _FIRST_SYMBOL)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    encoded_passages = [
        symbols[start:stop] for start, stop in pairwise(words.offsets.to_pylist())
    ]
    return encoded_passages, encoded_words.dictionary


def _decode_phrases(phrases: list[str], vocabulary: pa.Array) -> pa.Array:
    word_ids = (
        np.frombuffer("".join(phrases).encode("utf-32-le"), "<u4") - _FIRST_SYMBOL
    )
    offsets = pa.array(
        sizes_to_offsets([len(phrase) for phrase in phrases]), pa.int32()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.take(word_ids)), b" "
    )


def _extract_phrases(
    passage: str, counts: Counter, length: int
) -> Iterator[tuple[str, int]]:
    """Merge consecutive repeated windows that always co-occur into phrases, so no phrase has partial occurrences."""
    window_counts = [
        counts[passage[start : start + length]]
        for start in range(len(passage) - length + 1)
    ]
    phrase_start = 0
    for start, (count, next_count) in enumerate(pairwise([*window_counts, 0])):
        if (
            count < 2
            or count != next_count
            or count != counts[passage[start : start + length + 1]]
        ):
            if count > 1:
                yield passage[phrase_start : start + length], count
            phrase_start = start + 1


def _confirm_phrases(shard: pa.Table, length: int) -> pa.Table:
    """Return the repeated phrases in a shard's distinct passages. Each repeated window is in exactly one phrase."""
    passages, vocabulary = _encode_words(shard["passage"].combine_chunks())
    counts = Counter()
    for passage, copies in zip(passages, shard["copies"].to_pylist()):
        for size in (length, length + 1):
            for start in range(len(passage) - size + 1):
                window = passage[start : start + size]
                counts[window] = counts.get(window, 0) + copies
    phrase_counts = dict(
        entry
        for passage in passages
        for entry in _extract_phrases(passage, counts, length)
    )
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(phrase_counts)),
            "phrase": _decode_phrases(list(phrase_counts), vocabulary),
            "occurrences": pa.array(phrase_counts.values(), pa.int64()),
        }
    )


def _locate_phrases(phrases: pa.Table, passages: pa.Table, length: int) -> pa.Table:
    """Build an Aho-Corasick automaton from a shard's phrases and scan the passages for matches."""
    encoded, _ = _encode_words(
        pa.concat_arrays(
            [phrases["phrase"].combine_chunks(), passages["passage"].combine_chunks()]
        )
    )
    offsets = sizes_to_offsets(passages["n_windows"].to_numpy())
    match_mask = np.zeros(offsets[-1], bool)
    if len(phrases):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in encoded[: len(phrases)]:
            automaton.add_word(phrase)
        automaton.make_automaton()
        for offset, passage in zip(offsets.tolist(), encoded[len(phrases) :]):
            for end_index, match_length in automaton.iter(passage):
                match_mask[
                    offset
                    + end_index
                    - match_length
                    + 1 : offset
                    + end_index
                    - length
                    + 2
                ] = True
    rows, starts, stops = covered_spans(Ragged(match_mask, offsets), length)
    passage_starts = passages["start"].to_numpy()[rows]
    return pa.table(
        {
            "text_id": passages["text_id"].to_numpy()[rows],
            "start": passage_starts + starts,
            "stop": passage_starts + stops,
        }
    )


def _passages_and_phrases(
    texts: DistinctTexts, length: int
) -> tuple[DataFrame, DataFrame]:
    def confirm_shard_phrases(shard: pa.Table) -> pa.Table:
        return _confirm_phrases(shard, length)

    if length < 1:
        raise ValueError("length must be at least 1")
    passages = find_candidate_passages(
        texts, WordWindows(length), SHARD_WINDOWS, within_texts=True
    )
    distinct_df = passages.groupBy("shard", "passage", "alone").agg(
        F.sum("copies").alias("copies")
    )
    distinct_df = distinct_df.filter(~col("alone") | (col("copies") > 1))
    return passages, distinct_df.groupBy("shard").applyInArrow(
        confirm_shard_phrases, "shard bigint, phrase binary, occurrences bigint"
    )


def _find_phrase_spans(
    passages: DataFrame, phrases: DataFrame, length: int
) -> DataFrame:
    """Return the ``text_id``, ``start`` and ``stop`` of each span matched by the automata."""

    def locate_shard_phrases(
        shard_phrases: pa.Table, shard_passages: pa.Table
    ) -> pa.Table:
        return _locate_phrases(shard_phrases, shard_passages, length)

    scan_counts_df = passages.groupBy("shard").agg(
        ceil(F.sum(col("n_windows") + length - 1) / SCAN_WORDS).alias("scans")
    )
    skewed_shards_df = materialize_compressed(scan_counts_df.filter(col("scans") > 1))
    n_scans = coalesce("scans", lit(1))
    salted_passages_df = join_lookup(
        passages, skewed_shards_df, ["shard"], "left"
    ).select(
        "shard",
        pmod(xxhash64("text_id", "start"), n_scans).alias("scan"),
        "text_id",
        "start",
        "n_windows",
        "passage",
    )
    replicated_phrases_df = join_lookup(
        phrases, skewed_shards_df, ["shard"], "left"
    ).select("shard", explode(sequence(lit(0), n_scans - 1)).alias("scan"), "phrase")
    cogrouped = replicated_phrases_df.groupBy("shard", "scan").cogroup(
        salted_passages_df.groupBy("shard", "scan")
    )
    return cogrouped.applyInArrow(
        locate_shard_phrases, "text_id bigint, start bigint, stop bigint"
    )


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    content = Ragged.of_texts(texts)
    words = Words.of(content)
    starts = Ragged.of_lists(spans, "start")
    stops = Ragged.of_lists(spans, "stop")
    word_offsets = words.offsets[starts.rows]
    word_starts = np.append(words.starts, len(content.values))
    byte_stops = np.minimum(
        word_starts[word_offsets + stops.values], content.offsets[starts.rows + 1]
    )
    fields = {
        "n_words": np.diff(words.offsets),
        "n_removed": stops.sums() - starts.sums(),
        "spans": spans,
        "kept": content.without(word_starts[word_offsets + starts.values], byte_stops)
        .to_texts(pa.binary())
        .view(pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def recurring_phrases(documents: DataFrame, length: int = 35) -> DataFrame:
    """Return each repeated ``phrase`` of at least ``length`` words with its number of ``occurrences``.

    Useful for inspecting duplication in a corpus. A long repeated passage appears as several overlapping phrases.
    """
    phrases = _passages_and_phrases(DistinctTexts(documents), length)[1]
    return phrases.select(col("phrase").cast("string"), "occurrences")


def remove_recurring_phrases(
    documents: DataFrame, length: int = 35, output: str = "dedup"
) -> DataFrame:
    """Remove every sequence of ``length`` words that also occurs elsewhere, including in the same document.

    Adds or replaces the struct column ``output`` with ``n_words``, ``n_removed``, the maximal removed ``spans``
    (zero-based word offsets, ``stop`` exclusive) and the ``kept`` text. Words are split on ASCII whitespace and
    compared exactly. Each word is removed along with its trailing whitespace; the rest of the text is unchanged.

    Returns one row per input row and preserves all other columns. Null text is treated as empty. Ids are ignored and
    may be null or non-unique, so a repeated row counts as an ordinary duplicate. Long texts are processed in full.
    """
    texts = DistinctTexts(documents)
    passages, phrases = _passages_and_phrases(texts, length)
    spans = merge_spans(
        _find_phrase_spans(passages, materialize_compressed(phrases), length)
    )
    annotated_df = texts.attach(
        texts.index.join(spans, "text_id").select("digest", "spans"), output
    )
    strip_spans_udf = make_arrow_udf(
        _strip_spans,
        f"n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept string",
    )
    return annotated_df.withColumn(
        output,
        strip_spans_udf(
            or_empty("text"), coalesce(col(output)["spans"], array().cast(SPANS_TYPE))
        ),
    )


def strip_recurring_phrases(
    documents: DataFrame, length: int = 35, length_column: str | None = None
) -> DataFrame:
    """Remove repeated passages from ``text`` and return the documents with their original columns.

    If provided, ``length_column`` is set to the remaining character count. Documents with all words removed are
    dropped. Documents with no words removed are left unchanged, even if their text is null or blank.
    """
    temp_column = unused_column_name(documents, "dedup")
    result = col(temp_column)
    is_unchanged = result["n_removed"] == 0
    updates = {"text": result["kept"]} | (
        {length_column: F.length(result["kept"])} if length_column else {}
    )
    return (
        remove_recurring_phrases(documents, length, temp_column)
        .filter(is_unchanged | (result["n_removed"] < result["n_words"]))
        .withColumns(
            {
                column: when(is_unchanged, col(column)).otherwise(value)
                for column, value in updates.items()
            }
        )
        .drop(temp_column)
    )
