"""Substring joins that avoid a cross join.

Each pattern or phrase is assigned an anchor (a blocking key): an n-gram that every matching text must
contain. Texts are split into n-grams the same way and equi-joined on the anchor to generate candidate
pairs. The full predicate is evaluated only on those candidates, with no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    octet_length,
    position,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobloom.functions.literals import array_literal
from jobloom.functions.text import WORD_CHARACTERS, contains_pattern, substrings, words
from jobloom.operators.pruning import prune_join_inputs
from jobloom.operators.set_rows import split_for_broadcast
from jobloom.operators.skew import SAMPLE_BYTES, input_bytes, join_lookup
from jobloom.operators.stacking import union_by_name
from jobloom.workspace import materialize, materialize_with_aggregates

# Anchor lengths, longest first. A pattern uses the longest that fits between its wildcards, so a
# wildcard-only pattern is anchored on the empty string.
_ANCHOR_LENGTHS = (8, 3, 1, 0)


def _with_rarest_anchor(
    search_terms: DataFrame, anchors: Column, on: Sequence[str] = ()
) -> DataFrame:
    """Assign each search term the ``_anchor`` shared by the fewest other terms."""
    candidates = search_terms.withColumn("_anchor", explode(array_distinct(anchors)))
    anchor_counts = candidates.groupBy(*on, "_anchor").agg(count("*").alias("_sharers"))
    return (
        join_lookup(candidates, anchor_counts, [*on, "_anchor"])
        .groupBy(search_terms.columns)
        .agg(F.min(struct("_sharers", "_anchor"))["_anchor"].alias("_anchor"))
    )


def pattern_join(
    texts: DataFrame,
    text: str,
    patterns: DataFrame,
    pattern: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows where the ``on`` columns are equal and ``text`` contains ``pattern``, which may have wildcards.

    ``patterns`` must be deduplicated. Nulls never match. Each text is split only into n-grams of the lengths used
    by the patterns with the same join key, and is skipped if there are no such patterns.
    """
    length = col("_length")
    usable_lengths = [
        when(col(pattern).rlike(f"[^%_]{{{size}}}"), size) for size in _ANCHOR_LENGTHS
    ]
    anchors = F.filter(substrings(pattern, length), lambda ngram: ~ngram.rlike("[%_]"))
    anchored_patterns, (lengths,) = materialize_with_aggregates(
        _with_rarest_anchor(
            patterns.withColumn("_length", coalesce(*usable_lengths)), anchors, on
        ),
        collect_set(length),
    )
    if on:
        texts_with_lengths = join_lookup(
            texts, anchored_patterns.select(*on, length).distinct(), on
        )
    else:
        texts_with_lengths = texts.withColumn(
            "_length", explode(array_literal(list(lengths), "int"))
        )
    last_start = when(length > 0, F.length(text) - length + 1).otherwise(1)
    ngrams = (
        texts_with_lengths.filter(F.length(text) >= length)
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .withColumn("_anchor", substr(text, "_start", length))
    )
    candidates = join_lookup(
        ngrams, anchored_patterns.drop("_length"), [*on, "_anchor"]
    )
    # If the anchor occurs several times in a text, evaluate the match only at its first occurrence.
    is_match = when(position("_anchor", text) != col("_start"), False).otherwise(
        contains_pattern(text, pattern)
    )
    return candidates.filter(is_match).select(
        *dict.fromkeys([*texts.columns, *patterns.columns])
    )


def _mark_word_boundaries(lowercase_col: str) -> Column:
    """Insert ``B`` wherever a phrase may begin and ``E`` wherever it may end.

    A marked text contains a marked phrase if and only if the phrase occurs with no adjacent letter or
    digit. The input is lowercase, so it cannot collide with the markers.
    """
    marked = regexp_replace(lowercase_col, f"[^{WORD_CHARACTERS}]", "E$0B")
    return concat(lit("B"), marked, lit("E"))


def _hash_words(text: str) -> Column:
    return transform(words(text), lambda word: xxhash64(word))


def _hash_bigrams(hashes: Column) -> Column:
    bigram_count = greatest(F.size(hashes) - 1, lit(0))
    left_hashes = F.slice(hashes, 1, bigram_count)
    right_hashes = F.slice(hashes, 2, bigram_count)
    return zip_with(
        left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
    )


def phrase_join(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each text's key with every phrase found in the lowercased text with no adjacent letter or digit.

    ``texts`` has unique key columns followed by a text column. ``phrases`` is a materialized column of distinct,
    non-empty lowercase phrases, which are anchored on word bigrams. Phrases with the most frequent anchors are
    broadcast and matched map-side. For the rest, the candidate join uses only text keys and those phrases' anchors.
    """
    (*key, text), (phrase,) = texts.columns, phrases.columns
    texts = materialize(texts.dropna().withColumn(text, lower(text)))
    fallback_anchor = array(lit(0).cast("long"))
    word_hashes = _hash_words(phrase)
    anchors = (
        when(F.size(word_hashes) > 1, _hash_bigrams(word_hashes))
        .when(F.size(word_hashes) == 1, word_hashes)
        .otherwise(fallback_anchor)
    )
    anchored_phrases = materialize(
        _with_rarest_anchor(
            phrases.withColumn("_phrase", _mark_word_boundaries(phrase)), anchors
        )
    )
    text_anchors = array_distinct(
        concat("_words", _hash_bigrams(col("_words")), fallback_anchor)
    )

    def explode_anchors(df: DataFrame, *columns: Column | str) -> DataFrame:
        df = df.withColumn("_words", _hash_words(text)).select(
            *columns, text_anchors.alias("_offered")
        )
        # Unlike explode, explode_outer does not make the optimizer evaluate the array twice.
        return df.withColumn("_anchor", explode_outer("_offered")).drop("_offered")

    # The sample only determines each phrase's join strategy; it does not affect the result.
    sample = texts.sample(SAMPLE_BYTES / max(input_bytes(texts), SAMPLE_BYTES), seed=0)
    anchor_counts = (
        explode_anchors(sample).groupBy("_anchor").agg(count("*").alias("uses"))
    )
    anchored_phrases = materialize(
        join_lookup(anchored_phrases, anchor_counts, ["_anchor"], "left").fillna(
            0, "uses"
        )
    )
    common_phrases, rare_phrases = split_for_broadcast(
        anchored_phrases, 2 * octet_length("_phrase")
    )
    candidate_dfs = []
    marked_text = _mark_word_boundaries(text).alias("_text")
    if common_phrases is not None:
        candidate_dfs.append(
            explode_anchors(texts, *key, marked_text).join(
                broadcast(common_phrases), "_anchor"
            )
        )
    if rare_phrases is not None:
        (pruned_anchors,) = prune_join_inputs(
            rare_phrases, [explode_anchors(texts, *key)], ["_anchor"]
        )
        rare_candidates = materialize(
            join_lookup(materialize(pruned_anchors), rare_phrases, ["_anchor"]).select(
                *key, phrase, "_phrase"
            )
        )
        (pruned_texts,) = prune_join_inputs(rare_candidates, [texts], key)
        candidate_dfs.append(
            rare_candidates.join(
                pruned_texts.select(*key, marked_text).hint("merge"), key
            )
        )
    return union_by_name(
        *(
            df.filter(contains("_text", "_phrase")).select(*key, phrase)
            for df in candidate_dfs
        )
    )
