"""Brute-force reference implementations of the corpus operators, in plain Python."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

from tests.llm.corpus import Document


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, window_size: int) -> list[tuple]:
    return [
        tuple(items[start : start + window_size])
        for start in range(len(items) - window_size + 1)
    ]


def _coverage_mask(
    window_flags: list[bool], window_size: int, mask_length: int
) -> list[bool]:
    mask = [False] * mask_length
    for start in (start for start, flag in enumerate(window_flags) if flag):
        mask[start : start + window_size] = [True] * window_size
    return mask


def _id_sort_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def _shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
    )


def jaccard_pairs(
    rows: list[Document], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Return each text's minimum ID, intersection size, union size and similarity for similar pairs of distinct texts."""
    first_by_text, pairs = {}, []
    for doc_id, text in sorted(rows, key=lambda row: _id_sort_key(row[0])):
        first_by_text.setdefault(text, (doc_id, _shingles(text, shingle_size)))
    for (doc_id, shingles), (other_id, other_shingles) in combinations(
        first_by_text.values(), 2
    ):
        intersection = len(shingles & other_shingles)
        union = len(shingles) + len(other_shingles) - intersection
        if intersection and 100 * intersection >= threshold_percent * union:
            pairs.append((doc_id, other_id, intersection, union, intersection / union))
    return pairs


def jaccard_groups(
    rows: list[Document],
    shingle_size: int,
    threshold_percent: int,
    one_per_group: bool = False,
) -> list[tuple]:
    """Return the document ID, shingle count and component ID for every row, or for one row per group."""
    shingle_sets = [_shingles(text, shingle_size) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection = len(shingle_sets[a] & shingle_sets[b])
        if intersection and 100 * intersection >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min((rows[member][0] for member in group), key=_id_sort_key),
        )
        for index, ((doc_id, _), shingles, group) in enumerate(
            zip(rows, shingle_sets, groups)
        )
        if index == min(group) or not one_per_group
    ]


def deduplicate_bytes(rows: list[Document], window_size: int) -> list[tuple]:
    """Return each row's document ID, removed span count and retained bytes."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_id_by_window = {}
    results = []
    for doc_id, data in sorted(encoded_rows, key=lambda row: _id_sort_key(row[0])):
        starts = range(len(data) - window_size + 1)
        duplicate_flags = [
            first_id_by_window.setdefault(data[start : start + window_size], doc_id)
            != doc_id
            for start in starts
        ]
        removal_mask = _coverage_mask(duplicate_flags, window_size, len(data))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                retained_bytes,
            )
        )
    return results


def deduplicate_words(rows: list[Document], window_size: int) -> list[tuple]:
    """Return each row's document ID, word count, removed word count and retained text."""
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(split_words(text), window_size)
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removal_mask = _coverage_mask(
            [counts[window] > 1 for window in sliding_windows(words, window_size)],
            window_size,
            len(words),
        )
        retained_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        results.append((doc_id, len(words), sum(removal_mask), retained_text))
    return results


def statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": deduplicate_words([(0, text)], 8)[0][2],
        "n_doubled_words": sum(
            first == second for first, second in sliding_windows(words, 2)
        ),
        "n_capitals": sum(map(str.isupper, text or "")),
    }


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring, using exhaustive dynamic programming."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        previous_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (pattern_char != text_char),
                )
            )
    return min(costs)


def jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard
