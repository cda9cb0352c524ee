"""Column expressions for title pattern matching, tokenisation and text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    contains,
    like,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    substring,
    transform,
    trim,
    when,
)

# Unicode letters and decimal digits, for use inside a character class.
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def contains_pattern(text: Column | str, pattern: Column | str) -> Column:
    """Return whether ``text`` contains ``pattern`` (case-sensitive).

    ``%`` matches any sequence of characters and ``_`` matches a single character. Everything else,
    including quotes and backslashes, is matched literally.
    """
    escaped = replace(pattern, lit("\\"), lit("\\\\"))
    has_wildcard = contains(pattern, lit("%")) | contains(pattern, lit("_"))
    # LIKE compiles a regular expression per row when the pattern is a column, so use the cheaper
    # substring check for patterns without wildcards.
    return when(
        has_wildcard, like(text, concat(lit("%"), escaped, lit("%")))
    ).otherwise(contains(text, pattern))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def words(text: Column | str) -> Column:
    """Tokenise the text into lowercase words (maximal runs of letters and digits)."""
    return regexp_extract_all(lower(text), lit(f"[{WORD_CHARACTERS}]++"), 0)


def substrings(text: Column | str, length: Column) -> Column:
    """Return all substrings of the given length from left to right, or null if the text is shorter."""
    starts = sequence(lit(1), F.length(text) - length + 1)
    return when(
        F.length(text) >= length,
        transform(starts, lambda start: substring(text, start, length)),
    )
