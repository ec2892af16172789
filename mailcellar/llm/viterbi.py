"""Streaming Viterbi segmentation of text into subword pieces.

The best path ending at each character is stored as a piece and a backpointer to an earlier path. Only paths within a
sliding window of the maximum piece length can still be extended. Once they all converge on one boundary, the pieces
before it are final, so they are emitted and released from memory.
"""

from collections import deque
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from math import inf
from operator import add

# Score penalty for an out-of-vocabulary character, whose id is the bitwise complement of its code point.
_UNKNOWN_PENALTY = 10.0

_NEIGHBOUR_CACHE_SIZE = 4096

# Paths are plain lists because many millions are allocated and a finalized path's backpointer is cleared in place.
_PIECE, _EARLIER, _END, _SCORE = range(4)


class BoundedCache(dict):
    """Memoizes a function and evicts all entries when the cache reaches capacity."""

    def __init__(self, function: Callable, capacity: int = 500_000) -> None:
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._function(key)
        return value


@dataclass(frozen=True)
class Pieces:
    """Vocabulary pieces that can match text. Scores are log probabilities, or merge priorities in a BPE model."""

    ids: dict[str, int]
    scores: list[float]
    is_bpe: bool


class StreamingViterbi:
    """Incremental tokenizer. Call ``feed`` any number of times, then ``finish``, which resets it for the next text.

    In a unigram model the best path has the highest total score. In a BPE model a transition scores 0 if running the
    merges on the characters of its piece and the previous one reproduces those two pieces, and is disallowed
    otherwise. Exactly one path to each character passes that check, and it matches the result of running BPE on the
    whole text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, pieces: Pieces) -> None:
        self._pieces = pieces
        self._texts = {piece_id: text for text, piece_id in pieces.ids.items()}
        self._prefixes = {
            text[:size] for text in pieces.ids for size in range(len(text))
        }
        self._unknown_score = (
            min(pieces.scores[piece_id] for piece_id in self._texts) - _UNKNOWN_PENALTY
        )
        self._priorities = {
            text: pieces.scores[piece_id] for text, piece_id in pieces.ids.items()
        }
        self._steps = BoundedCache(self._step)
        self._may_follow = BoundedCache(
            lambda piece_id: BoundedCache(
                partial(self._stays_apart, piece_id), _NEIGHBOUR_CACHE_SIZE
            )
        )
        self.window_size = max(map(len, pieces.ids))
        self._restart()

    def feed(self, text: str) -> list[int]:
        """Consume text and return newly finalized piece ids. Convergence is checked after each window-sized chunk."""
        finalized_ids = []
        for start in range(0, len(text), self.window_size):
            self._advance(text[start : start + self.window_size])
            if self._window[-1][_END] >= self.window_size:
                finalized_ids += _flush_path(self._meeting_point())
        return finalized_ids

    def finish(self) -> list[int]:
        """Return the remaining piece ids and reset the tokenizer."""
        remaining_ids = _flush_path(self._window[-1])
        self._restart()
        return remaining_ids

    def _restart(self) -> None:
        self._window = deque([[None, None, 0, 0.0]], self.window_size)
        self._begun = ""

    def _advance(self, text: str) -> None:
        window = self._window
        transitions = self._steps
        prefix = self._begun
        is_bpe = self._pieces.is_bpe
        for end, char in enumerate(text, window[-1][_END] + 1):
            prefix, candidates = transitions[prefix + char]
            best_path = None
            for offset, piece_id, score, may_follow in candidates:
                prev_path = window[offset]
                if is_bpe:
                    if may_follow[prev_path[_PIECE]]:
                        best_path = [piece_id, prev_path, end, 0.0]
                        break
                elif best_path is None or prev_path[_SCORE] + score > best_path[_SCORE]:
                    best_path = [piece_id, prev_path, end, prev_path[_SCORE] + score]
            window.append(best_path)
        self._begun = prefix

    def _meeting_point(self) -> list:
        """Return the latest common ancestor of the survivor paths, those ending within the current piece prefix."""
        survivors = {
            path[_END]: path for path in list(self._window)[-1 - len(self._begun) :]
        }
        while len(survivors) > 1:
            prev_path = survivors.pop(max(survivors))[_EARLIER]
            survivors[prev_path[_END]] = prev_path
        return survivors.popitem()[1]

    def _step(
        self, context: str
    ) -> tuple[str, list[tuple[int, int, float, BoundedCache]]]:
        """Return the longest suffix that is a proper prefix of a piece, and the pieces ending here, longest first."""
        ids = self._pieces.ids
        scores = self._pieces.scores
        suffixes = [context[start:] for start in range(len(context) + 1)]
        matches = [
            (-len(suffix), ids[suffix], scores[ids[suffix]])
            for suffix in suffixes
            if suffix in ids
        ]
        if context[-1] not in ids:
            matches.append((-1, ~ord(context[-1]), self._unknown_score))
        candidates = [
            (offset, piece_id, score, self._may_follow[piece_id])
            for offset, piece_id, score in matches
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _stays_apart(self, current_id: int, prev_id: int | None) -> bool:
        expected = [
            self._texts.get(piece_id) or chr(~piece_id)
            for piece_id in (prev_id, current_id)
            if piece_id is not None
        ]
        parts = list("".join(expected))
        get_priority = self._priorities.get
        merge_priorities = [
            *map(get_priority, map(add, parts, parts[1:]), repeat(-inf)),
            -inf,
        ]
        while (max_priority := max(merge_priorities)) > -inf:
            i = merge_priorities.index(max_priority)
            parts[i] += parts.pop(i + 1)
            del merge_priorities[i]
            if i:
                merge_priorities[i - 1] = get_priority(parts[i - 1] + parts[i], -inf)
            if i + 1 < len(parts):
                merge_priorities[i] = get_priority(parts[i] + parts[i + 1], -inf)
        return parts == expected


def _flush_path(tail: list) -> list[int]:
    """Return the path's piece ids since the last flush, and clear its backpointer to make it the new root."""
    piece_ids, path = [], tail
    while path[_EARLIER] is not None:
        piece_ids.append(path[_PIECE])
        path = path[_EARLIER]
    tail[_EARLIER] = None
    return piece_ids[::-1]
