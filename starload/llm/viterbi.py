"""Segment words into subword pieces in a single Viterbi pass driven by an Aho-Corasick automaton.

The automaton reads each character once, and its output links enumerate every piece ending at that position. Each
match relaxes the position's best score, which is sufficient for a unigram model. BPE scores are merge ranks, and
maximising their sum does not reproduce BPE, so two pieces may only be adjacent if BPE would encode their
concatenation as that same pair. Exactly one path satisfies this constraint: the model's own segmentation.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np

from starload.llm.automaton import AhoCorasickAutomaton
from starload.llm.hash_table import MISSING, HashCache, hash_int64

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# The first two symbol IDs are reserved for the start of a word and for characters that appear in no piece.
_START, _FOREIGN = 0, 1
_NO_TEXT = ["", "\ud800"]
# One vectorised step costs as much as this many scalar steps.
_MIN_VECTORISED_BATCH = 64
_PAIR_BITS = 22


class Segmenter:
    """Segments words into IDs that index ``symbols``: the pieces plus characters that are not themselves pieces."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self.symbols = [
            *_NO_TEXT,
            *scores,
            *sorted(set("".join(scores)) - scores.keys()),
        ]
        self._piece_scores, self._is_bpe = scores, is_bpe
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._scores = np.array(
            [scores.get(symbol, unknown_score) for symbol in self.symbols]
        )
        self._lengths = np.array(list(map(len, self.symbols)))
        self._automaton = AhoCorasickAutomaton(self.symbols, no_match=_FOREIGN)
        self._known_pairs = HashCache(_PAIR_BITS - 1)
        self._merging_keeps = lru_cache(1 << 16)(self._merging_keeps)

        self._may_share_piece = np.zeros(1 << _PAIR_BITS, bool)
        bigrams = code_points(
            "".join(
                first + second for piece in scores for first, second in pairwise(piece)
            )
        )
        self._may_share_piece[_pair_slots(bigrams[::2], bigrams[1::2])] = True

    def word_starts(self, chars: np.ndarray) -> np.ndarray:
        """Return word boundaries: offsets that no piece can span, such as the position before a space."""
        return (
            np.flatnonzero(~self._may_share_piece[_pair_slots(chars[:-1], chars[1:])])
            + 1
        )

    def segment(
        self, chars: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words delimited by ``bounds``; return symbol IDs and the index of each one's last character."""
        longest_first = np.argsort(-np.diff(bounds))
        starts = bounds[longest_first]
        ends = bounds[longest_first + 1]
        last_ids = np.empty(len(chars), np.int64)
        is_end = np.zeros(len(chars), bool)

        # Process the longest words individually: most of their steps would have too few words to vectorise.
        for start, end in zip(
            starts[:_MIN_VECTORISED_BATCH].tolist(),
            ends[:_MIN_VECTORISED_BATCH].tolist(),
        ):
            last_ids[start:end] = self._relax_word(chars[start:end].tolist())
            while end > start:
                is_end[end - 1] = True
                end -= self._lengths.item(last_ids.item(end - 1))

        starts = starts[_MIN_VECTORISED_BATCH:]
        ends = ends[_MIN_VECTORISED_BATCH:]
        self._relax_side_by_side(chars, starts, ends - starts, last_ids)
        while len(ends):
            is_end[ends - 1] = True
            ends = ends - self._lengths[last_ids[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return last_ids[is_end], np.flatnonzero(is_end)

    def _relax_word(self, chars: list[int]) -> list[int]:
        """Run the forward pass on one word, returning the last symbol ID on the best path to each position."""
        automaton = self._automaton
        best_scores = [0.0] + [-math.inf] * len(chars)
        last_ids = [_START] * (len(chars) + 1)
        for end, state in enumerate(automaton.read(chars), start=1):
            symbol = automaton.output.item(state)
            while True:
                start = end - self._lengths.item(symbol)
                score = best_scores[start] + self._scores.item(symbol)
                if score > best_scores[end] and (
                    not self._is_bpe or self._merging_keeps(last_ids[start], symbol)
                ):
                    best_scores[end], last_ids[end] = score, symbol
                if start == end - 1:
                    break
                symbol = automaton.output_link.item(symbol)
        return last_ids[1:]

    def _relax_side_by_side(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_ids: np.ndarray,
    ) -> None:
        """Vectorised ``_relax_word`` over words sorted longest first, one character per step; fills ``last_ids``."""
        best_scores = np.full(len(chars), -np.inf)
        states = np.zeros(len(starts), np.int64)
        for step in range(lengths.max(initial=0)):
            pos = starts[: np.count_nonzero(lengths[: len(states)] > step)] + step
            states = self._automaton.step(states[: len(pos)], chars[pos])
            symbols = self._automaton.output[states]
            while len(pos):
                spans = self._lengths[symbols]
                scores = (
                    np.where(spans > step, 0, best_scores[pos - spans])
                    + self._scores[symbols]
                )
                is_better = scores > best_scores[pos]
                is_active = spans > 1
                if self._is_bpe:
                    is_better &= self._may_follow(
                        np.where(spans > step, _START, last_ids[pos - spans]), symbols
                    )
                    is_active &= ~is_better
                best_scores[pos[is_better]], last_ids[pos[is_better]] = (
                    scores[is_better],
                    symbols[is_better],
                )
                pos = pos[is_active]
                symbols = self._automaton.output_link[symbols[is_active]]

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * len(self.symbols) + right
        results = self._known_pairs.get(hash_int64(pairs))
        misses, indices = np.unique(pairs[results == MISSING], return_inverse=True)
        is_valid = np.array(
            [
                self._merging_keeps(*divmod(pair, len(self.symbols)))
                for pair in misses.tolist()
            ],
            bool,
        )
        self._known_pairs.put(hash_int64(misses), is_valid)
        results[results == MISSING] = is_valid[indices]
        return results > 0

    def _merging_keeps(self, left: int, right: int) -> bool:
        """Check whether applying BPE merges in rank order to two symbols' characters yields the same two symbols."""
        expected = [
            self.symbols[symbol] for symbol in (left, right) if symbol != _START
        ]
        parts = list("".join(expected))
        while scores := [
            self._piece_scores.get(first + second, -math.inf)
            for first, second in pairwise(parts)
        ]:
            if max(scores) == -math.inf:
                break
            merge_index = scores.index(max(scores))
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == expected


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash character pairs to table slots. Collisions are safe: they only make a word longer than necessary."""
    return (first * np.uint32(1021) + second) & np.uint32((1 << _PAIR_BITS) - 1)
