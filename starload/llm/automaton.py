"""An Aho-Corasick automaton backed by flat arrays, for vectorized matching over many words."""

from collections.abc import Iterator, Sequence

import numpy as np

from starload.llm.hash_table import MISSING, HashTable, hash_int64

_CODE_POINTS = 0x110000


class AhoCorasickAutomaton:
    """A multi-pattern matcher in which each state is a prefix of a piece. State 0 is the empty prefix.

    ``output[state]`` is the longest piece ending at that state, and ``output_link[piece]`` is the next shorter one.
    Both hold indices into ``pieces``, or ``no_match`` if there is no such piece.
    """

    def __init__(self, pieces: Sequence[str], no_match: int):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = dict.fromkeys(
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix(text: str, lookup: dict[str, int], default: int) -> int:
            return next(
                (
                    lookup[text[start:]]
                    for start in range(len(text))
                    if text[start:] in lookup
                ),
                default,
            )

        self.output = np.array(
            [find_longest_suffix(prefix, piece_ids, no_match) for prefix in states]
        )
        self.output_link = np.array(
            [find_longest_suffix(piece[1:], piece_ids, no_match) for piece in pieces]
        )
        self._failure = np.array(
            [find_longest_suffix(prefix[1:], states, 0) for prefix in states]
        )
        self._edges = {
            states[text[:-1]] * _CODE_POINTS + ord(text[-1]): dst
            for text, dst in states.items()
            if text
        }
        self._edge_table = HashTable(
            hash_int64(np.array(list(self._edges))),
            np.array(list(self._edges.values())),
        )

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Advance each state by its corresponding character and return the next states."""
        next_states = self._edge_table.get(hash_int64(states * _CODE_POINTS + chars))
        failed = np.flatnonzero((next_states == MISSING) & (states > 0))
        if len(failed):
            next_states[failed] = self.step(
                self._failure[states[failed]], chars[failed]
            )
        return np.maximum(next_states, 0)

    def read(self, chars: Sequence[int]) -> Iterator[int]:
        """Yield the state after each character of a single word."""
        state = 0
        for char in chars:
            while state and state * _CODE_POINTS + char not in self._edges:
                state = self._failure.item(state)
            state = self._edges.get(state * _CODE_POINTS + char, 0)
            yield state
