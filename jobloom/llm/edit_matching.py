"""Approximate substring matching over batches of texts, using pigeonhole filtering and Myers' algorithm.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one piece exactly.
Short pieces also produce false positives. By the same principle, however, some group of ``g`` adjacent pieces has
fewer than ``g`` edits, and hence an exact piece (Navarro and Baeza-Yates, 1999). Hits are therefore first verified
in bulk against their groups, using one machine word each. Only those that pass are verified against the full item.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np

from jobloom.llm.arrays import sizes_to_offsets, ranges

GROUP_PIECES = 3
_WORD_BITS = 63
# Group verification compares only these low bits of a character, so it may underestimate a distance but never overestimates it.
_CLASS_MASK = 63
_HITS_PER_BATCH = 50_000

Bits = int | np.ndarray


def normalise(text: str) -> str:
    """Lowercase and trim a text, collapsing each run of whitespace to a single space."""
    return " ".join(text.lower().split())


def myers_distances(
    match_masks: Iterable[Bits], pattern_length: Bits
) -> Iterator[Bits]:
    """Yield, for each text position, the minimum edit distance between a pattern and any substring ending there.

    ``match_masks`` has one bitmask per text character, marking the pattern positions that match it. Accepts Python
    integers of any width, or arrays of 64-bit words to process many short patterns at once (Myers, 1999).
    """
    all_ones = (1 << pattern_length) - 1
    last_bit = pattern_length - 1
    vertical_pos = all_ones
    vertical_neg = all_ones ^ all_ones
    distance = pattern_length
    for match_mask in match_masks:
        vertical = match_mask | vertical_neg
        horizontal = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos) | match_mask
        ) & all_ones
        horizontal_pos = vertical_neg | (all_ones ^ (horizontal | vertical_pos))
        horizontal_neg = vertical_pos & horizontal
        distance = (
            distance + (horizontal_pos >> last_bit) - (horizontal_neg >> last_bit)
        )
        horizontal_pos = (horizontal_pos << 1) & all_ones
        horizontal_neg = (horizontal_neg << 1) & all_ones
        vertical_pos = horizontal_neg | (all_ones ^ (vertical | horizontal_pos))
        vertical_neg = horizontal_pos & vertical
        yield distance


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    position_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        position_masks[character] |= 1 << position
    return min(
        myers_distances(
            (position_masks[character] for character in text), len(pattern)
        ),
        default=len(pattern),
    )


def _candidate_slices(
    item_starts: set[int], item_length: int, max_edits: int
) -> Iterator[slice]:
    """Yield the text slices that may contain an item, given the start offsets implied by its piece hits."""
    sorted_starts = np.array(sorted(item_starts))
    for cluster in np.split(
        sorted_starts,
        np.flatnonzero(np.diff(sorted_starts) > item_length + 2 * max_edits) + 1,
    ):
        yield slice(
            max(cluster[0] - max_edits, 0), cluster[-1] + item_length + max_edits
        )


class ItemMatcher:
    """Searches for normalised, non-empty items, allowing edits up to ``error_percent`` of each item's length."""

    def __init__(self, items: list[str], error_percent: int):
        self._items = items
        self._budgets = [len(item) * error_percent // 100 for item in items]
        occurrences_by_piece = defaultdict(list)
        groups = []
        patterns = []
        for item_idx, (item, max_edits) in enumerate(zip(items, self._budgets)):
            piece_offsets = [
                piece_idx * len(item) // (max_edits + 1)
                for piece_idx in range(max_edits + 2)
            ]
            for piece_indices in np.array_split(
                np.arange(max_edits + 1), max((max_edits + 1) // GROUP_PIECES, 1)
            ):
                group_start = piece_offsets[piece_indices[0]]
                for piece_idx in piece_indices:
                    occurrences_by_piece[
                        item[piece_offsets[piece_idx] : piece_offsets[piece_idx + 1]]
                    ].append((len(groups), piece_offsets[piece_idx + 1] - group_start))
                patterns.append(
                    item[group_start : piece_offsets[piece_indices[-1] + 1]][
                        :_WORD_BITS
                    ]
                )
                groups.append(
                    (item_idx, group_start, len(patterns[-1]), len(piece_indices) - 1)
                )
        # One row per group: item index, start offset in the item, pattern length and maximum edits.
        self._groups = np.array(groups)
        self._positions = np.zeros((len(groups), _CLASS_MASK + 1), np.uint64)
        for group_idx, pattern in enumerate(patterns):
            char_classes = (
                np.frombuffer(pattern.encode("utf-32-le"), "<u4") & _CLASS_MASK
            )
            np.bitwise_or.at(
                self._positions[group_idx],
                char_classes,
                1 << np.arange(len(pattern), dtype=np.uint64),
            )
        # One row per piece occurrence: group index and end offset in the group.
        self._uses = np.array(list(chain.from_iterable(occurrences_by_piece.values())))
        self._use_counts = np.array(
            [len(occurrences) for occurrences in occurrences_by_piece.values()]
        )
        self._use_starts = sizes_to_offsets(self._use_counts)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(occurrences_by_piece):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield exact piece hits in bounded batches of (inclusive end positions, group indices, group starts)."""
        hit_iter = self._automaton.iter(text)
        batch_size = max(_HITS_PER_BATCH // self._use_counts.max(), 1)
        while len(
            hits := np.fromiter(
                chain.from_iterable(islice(hit_iter, batch_size)), np.int64
            )
        ):
            end_positions, piece_ids = hits[::2], hits[1::2]
            group_indices, end_offsets = self._uses[
                ranges(self._use_starts[piece_ids], self._use_counts[piece_ids])
            ].T
            end_positions = np.repeat(end_positions, self._use_counts[piece_ids])
            yield end_positions, group_indices, end_positions + 1 - end_offsets

    def _candidates(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Map each (text index, item index) pair with a matching group to the item's candidate start offsets."""
        joined = "\n".join(texts)
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        char_classes = (
            np.frombuffer(joined.encode("utf-32-le"), np.uint8)[::4] & _CLASS_MASK
        )
        candidates = defaultdict(set)
        for end_positions, group_indices, group_starts in self._hits(joined):
            item_indices, group_offsets, pattern_lengths, max_edits = self._groups[
                group_indices
            ].T
            steps = range(-max_edits.max(), (pattern_lengths + max_edits).max())
            match_masks = (
                self._positions[
                    group_indices, char_classes.take(group_starts + step, mode="clip")
                ]
                for step in steps
            )
            is_match = (
                reduce(
                    np.minimum,
                    myers_distances(match_masks, pattern_lengths.astype(np.uint64)),
                )
                <= max_edits
            )
            text_indices = (
                np.searchsorted(text_offsets, end_positions[is_match], "right") - 1
            )
            item_starts = (group_starts - group_offsets)[is_match] - text_offsets[
                text_indices
            ]
            for text_idx, item_idx, item_start in zip(
                text_indices.tolist(),
                item_indices[is_match].tolist(),
                item_starts.tolist(),
            ):
                candidates[text_idx, item_idx].add(item_start)
        return candidates

    def search(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Return the matches in each normalised text as (item index, minimum edit distance) pairs."""
        matches = [[] for _ in texts]
        for (text_idx, item_idx), item_starts in self._candidates(texts).items():
            item, max_edits = self._items[item_idx], self._budgets[item_idx]
            windows = _candidate_slices(item_starts, len(item), max_edits)
            distance = min(
                substring_distance(item, texts[text_idx][window]) for window in windows
            )
            if distance <= max_edits:
                matches[text_idx].append((item_idx, distance))
        return matches
