"""Task-local BPE encoding of a word without running the merge loop on it.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text. Each
prefix of a word therefore has exactly one possible last token: among the pieces ending there, found by an Aho-Corasick
automaton, the one compatible with the preceding token. The ids are recovered by backtracking through that table.
"""

from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

import ahocorasick

from orderstow.llm.piece_model import BYTE, NORMAL, PieceModel

_PAIR_CACHE_SIZE = 1 << 18


class _MergeState(NamedTuple):
    """One step in a piece's merge history: its first and last symbols, and the score of the next merge."""

    head: str
    tail: str
    next_score: float


class PrefixTableEncoder:
    def __init__(self, model: PieceModel):
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._ids = {
            piece.text: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self._byte_ids = {
            int(piece.text[1:-1], 16): i
            for i, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._histories: dict[str, list[_MergeState]] = {}
        self._automaton = ahocorasick.Automaton()
        for token in {*self._scores, *"".join(self._scores)}:
            history = self._history(token)
            # A piece that is unreachable by merging its own characters never appears in an encoding.
            if history[-1].head == token:
                self._histories[token] = history
                self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Return a word's token ids. Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes."""
        last_tokens = self._last_tokens(word)
        ids = []
        end = len(word)
        while end:
            token = last_tokens[end - 1] or word[end - 1]
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(token.encode()))
            end -= len(token)
        return ids[::-1]

    def _last_tokens(self, word: str) -> list[str | None]:
        """Return the last token of the prefix ending at each character, or None if no piece contains that character.

        A trailing None sentinel represents the empty prefix at index -1.
        """
        table = [None] * (len(word) + 1)
        are_compatible = self._are_compatible
        for end, token in self._automaton.iter(word):
            if table[end] is None:
                previous_token = table[end - len(token)]
                if previous_token is None or are_compatible(previous_token, token):
                    table[end] = token
        return table

    def _history(self, token: str) -> list[_MergeState]:
        """Return the states from fully merging a piece's characters, highest score first and leftmost on ties."""
        symbols, states = list(token), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return states
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay the merge histories of two adjacent tokens and return True if no merge crosses their boundary."""
        left_states = iter(self._histories[left])
        right_states = iter(self._histories[right])
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_score = self._scores.get(left_state.tail + right_state.head, -inf)
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score < right_state.next_score:
                right_state = next(right_states)
            elif left_state.next_score > -inf:
                left_state = next(left_states)
            else:
                return True
