"""Recognising licence notices sentence by sentence (German, Manabe and Inoue, 2010), in built-in functions only.

A text is split into sentences, each is normalised and replaced by the identifier of a known licence
sentence, and the rules of ``licence_rules`` are matched in order against the sequence of identifiers.
Merely mentioning a licence, or denying it, matches no sentence and so no rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    contains,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from jobloom.functions.literals import array_literal
from jobloom.llm.columns import let, or_empty, record
from jobloom.llm.licence_rules import LEGAL_STEMS, RULES, SENTENCE_PATTERNS

_OTHER = "other"

# Notices are often wrapped, so a line break ends a sentence only before an empty line or a typical first word.
_COMMENT_PREFIX = r"[ \t\r*#/;-]*+"
_FIRST_WORDS = (
    "Licen[cs]ed|Released|Distributed|Published|Available|This "
    "|Permission|Redistribution|Neither|Copyright|All [Rr]ights"
)
_LIST_OPENING = r":(?<=conditions:|met:|restrictions:|following:)"
_SENTENCE_END = rf"""[.!?](?<!\b[vV]\.)["')]*+(?=\s|$)|{_LIST_OPENING}|\n{_COMMENT_PREFIX}(?=\n|{_FIRST_WORDS})"""
_TAG_LINE = r"(?m)(?:SPDX-License-Identifier|^Licen[cs]e):.*"


def _has_legal_keywords(text: Column) -> Column:
    return lower(text).rlike("|".join(LEGAL_STEMS))


def _normalise(sentence: Column) -> Column:
    """Drop case, punctuation, comment markers and the British spelling of "license"."""
    words = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{Nd}]++", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _classify_sentence(normalised: Column) -> Column:
    cases = when(lit(False), _OTHER)
    for name, pattern in SENTENCE_PATTERNS.items():
        cases = cases.when(normalised.rlike(rf"^(?:\d )?(?:{pattern})$"), name)
    return cases


def _classify_sentences(text: Column) -> Column:
    """The identifier of each sentence that has a letter, in order."""

    def identifier(sentence: Column) -> Column:
        return coalesce(
            when(
                _has_legal_keywords(sentence),
                let(_normalise(sentence), _classify_sentence),
            ),
            lit(_OTHER),
        )

    sentences = split(regexp_replace(text, _TAG_LINE, "\n\n$0\n\n"), _SENTENCE_END)
    return transform(
        F.filter(sentences, lambda sentence: sentence.rlike(r"\p{L}")), identifier
    )


def _apply_rules(identifiers: Column) -> Column:
    """The rules that match, in their order. Each uses up its sentences, and a reservation of rights just before."""
    rules = [
        rule._asdict() | {"sentences": f"<{'><'.join(rule.sentences)}>"}
        for rule in RULES
    ]
    table = array_literal(
        rules, "struct<licence: string, terms: string, sentences: string>"
    )

    def attempt(state: Column, rule: Column) -> Column:
        rest = state["rest"]
        for spent in (
            concat(lit("<rights-reserved>"), rule["sentences"]),
            rule["sentences"],
        ):
            rest = replace(rest, spent, lit(f"<{_OTHER}>"))
        used = record(rest=rest, matched=array_append(state["matched"], rule))
        return when(contains(state["rest"], rule["sentences"]), used).otherwise(state)

    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    return aggregate(
        table, record(rest=sequence, matched=F.slice(table, 1, 0)), attempt
    )["matched"]


def licence_scan(text: Column | str) -> Column:
    """A struct of what a whole text says about its licence. A null or empty text says nothing.

    ``licences`` lists all that are found, the most restrictive first and a bare reservation of rights last.
    ``licence`` and ``terms`` are those of the first, or null. ``sentences`` lists the known sentences, in order.
    """
    text = or_empty(text)

    def report(identifiers: Column) -> Column:
        known = array_remove(identifiers, _OTHER)

        def summary(matched: Column) -> Column:
            first = get(matched, 0)
            licences = coalesce(array_distinct(matched["licence"]), array())
            return record(
                licence=first["licence"],
                terms=first["terms"],
                licences=licences,
                sentences=known,
            )

        return let(when(size(known) > 0, _apply_rules(identifiers)), summary)

    return let(
        when(_has_legal_keywords(text), _classify_sentences(text)).otherwise(array()),
        report,
    )


def scan_licences(documents: DataFrame, output: str = "licence") -> DataFrame:
    """Add the ``licence_scan`` of each ``text`` as ``output``, replacing a column of that name.

    Every row gives one row, whatever its id, and keeps its other columns.
    """
    return documents.withColumn(output, licence_scan("text"))
