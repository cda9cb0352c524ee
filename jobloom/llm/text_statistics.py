"""Counts and shares that tell prose from junk, in built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from jobloom.llm.columns import WORD_PATTERN, let, or_empty, record

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# A text fails the base test with fewer words than this, or with a greater percentage of them repeated.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _count_duplicates(values: Column) -> Column:
    """How many elements of an array equal an earlier one."""
    return let(values, lambda bound: F.size(bound) - F.size(array_distinct(bound)))


def _repeated_words(words: Column) -> Column:
    """The words in windows that occur twice or more. Hashes spare most texts the comparison of the windows."""
    starts = sequence(lit(0), F.size(words) - REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(REPEAT_WINDOW)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (entry["text"] == get(ordered, at - 1)["text"]) | (
                entry["text"] == get(ordered, at + 1)["text"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        reach = transform(
            found,
            lambda start, at: least(get(found, at + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(reach, lit(0), lambda total, size: total + size)

    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    windows = transform(
        starts, lambda start: record(text=concat_ws(" ", *window(start)), start=start)
    )
    exact = let(let(sort_array(windows), repeated_starts), covered)
    return when(
        (F.size(words) > REPEAT_WINDOW) & (_count_duplicates(hashes) > 0), exact
    ).otherwise(0)


def text_statistics(text: Column | str) -> Column:
    """A struct of counts over a whole text. Words are split at ASCII white space; a null text has none.

    ``n_words``; ``word_chars``, the code points in words, with ``n_symbols`` and ``n_capitals`` among them;
    ``n_dup_lines``, the lines with a word that equal an earlier line; ``n_doubled_words``, the words that equal the
    one before; and ``n_repeat_words``, the words in windows of ``REPEAT_WINDOW`` that the text holds twice or more.
    """
    text = or_empty(text)

    def matching(characters: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{characters}+", ""))

    def counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": matching(SYMBOLS),
            "n_dup_lines": _count_duplicates(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
            "n_repeat_words": _repeated_words(words),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
            "n_capitals": matching(r"\p{Lu}"),
        }
        return record(**{name: count.cast("bigint") for name, count in fields.items()})

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), counts)


def text_features(statistics: Column) -> dict[str, Column]:
    """Shares that do not grow with a text's length, by name. They are null for a text without words."""
    shares = {
        "word_length": ("word_chars", "n_words"),
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "doubled_word_share": ("n_doubled_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_lines_per_word": ("n_dup_lines", "n_words"),
    }
    return {
        name: try_divide(statistics[part], statistics[whole])
        for name, (part, whole) in shares.items()
    }


def fails_base_filter(statistics: Column) -> Column:
    """Whether a text is too short or too repetitive, whatever a learned rule says."""
    words = statistics["n_words"]
    return (words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * words
    )
