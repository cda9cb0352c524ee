"""Streaming Viterbi segmentation of text into vocabulary pieces.

A path is a segmentation of the text up to a boundary. Only the best path to each boundary within a
lookahead of the maximum piece length is kept. Once all active paths share a common ancestor, the
segmentation before it is final: its pieces are emitted and its backpointers are dropped.

With a unigram vocabulary, the transition score is the piece's log-probability. With a BPE vocabulary, it is
zero if applying the merges to the previous and current piece reproduces that pair, and -inf otherwise.
Exactly one segmentation has only valid transitions, and it equals the result of running BPE on the whole text
(Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Iterator
from itertools import pairwise

NEG_INF = -math.inf
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# The transition score cache is cleared when it reaches this many piece pairs.
MAX_CACHED_STEPS = 500_000

# Field indices of a path node. Nodes are lists so that the backpointer can be cleared in place.
_SCORE, _BOUNDARY, _PIECE, _BACK = range(4)


def _find_common_ancestor(paths: list[list]) -> list:
    """Return the node at the last boundary shared by all paths."""
    frontier = {path[_BOUNDARY]: path for path in paths}
    while len(frontier) > 1:
        parent = frontier.pop(max(frontier))[_BACK]
        frontier[parent[_BOUNDARY]] = parent
    return frontier.popitem()[1]


def _commit_path(end_node: list) -> list[str]:
    """Return a path's pieces since the previous commit and clear its backpointer."""
    pieces, node = [], end_node
    while node[_BACK]:
        pieces.append(node[_PIECE])
        node = node[_BACK]
    end_node[_BACK] = None
    return pieces[::-1]


class Segmenter:
    """Segments text using piece ``scores``: BPE merge priorities if ``merges`` is set, otherwise log-probabilities."""

    def __init__(self, scores: dict[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._steps: dict[str, dict[str, float]] = {}
        self._known_steps = 0
        self.window = max(map(len, scores))

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        while len(symbols) > 1:
            priorities = [
                self._scores.get(left + right, NEG_INF)
                for left, right in pairwise(symbols)
            ]
            best = priorities.index(max(priorities))
            if priorities[best] == NEG_INF:
                break
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def _step(self, previous: str, piece: str) -> float:
        self._known_steps += 1
        if self._known_steps % MAX_CACHED_STEPS == 0:
            self._steps.clear()
        if not self._merges:
            return self._scores.get(piece, self._unknown)
        return (
            0.0
            if self._merged(previous + piece)
            == ([previous, piece] if previous else [piece])
            else NEG_INF
        )

    def pieces(self, text: str) -> Iterator[str]:
        """Yield the pieces of the best segmentation. Each out-of-vocabulary character becomes its own piece."""
        scores = self._scores
        prefixes = self._prefixes
        text_length = len(text)
        frontier = {0: [0.0, 0, "", None]}
        for start in range(text_length):
            path = frontier.pop(start)
            if not frontier:
                yield from _commit_path(path)
            elif start % self.window == 0:
                yield from _commit_path(
                    _find_common_ancestor([path, *frontier.values()])
                )
            score, _, previous, _ = path
            transitions = self._steps.get(previous) or self._steps.setdefault(
                previous, {}
            )
            for stop in range(start + 1, text_length + 1):
                piece = text[start:stop]
                if piece in scores or stop == start + 1:
                    if (step_score := transitions.get(piece)) is None:
                        step_score = transitions[piece] = self._step(previous, piece)
                    if step_score > NEG_INF and (
                        stop not in frontier
                        or score + step_score > frontier[stop][_SCORE]
                    ):
                        frontier[stop] = [score + step_score, stop, piece, path]
                if piece not in prefixes:
                    break
        yield from _commit_path(frontier[text_length])
