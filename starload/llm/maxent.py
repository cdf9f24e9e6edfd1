"""A maximum-entropy language model on hashed features, with a class-factored softmax.

A token's probability is P(class) * P(output | class) (Goodman, "Classes for Fast Maximum Entropy Training", 2001),
times its relative frequency within that output. Each n-gram or skip-gram feature of the context hashes to one weight
row per softmax (Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models", 2011). The
weights are added to the unigram log probabilities, so a model with all-zero weights is the unigram model. This module
runs inside a task; ``lm_scoring`` handles distributed training and scoring on Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.hash_table import MISSING, HashTable, hash_int64
from starload.llm.text import Parts, get_byte_buffer, hash_texts, words_of

PREFIX_BYTES = 8

_START_OF_TEXT = 1 << 30
_BATCH_TOKENS = 512
_MAX_LOGIT = 40


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    The model has ``classes`` classes of ``classes`` outputs each, and ``2 ** hash_bits`` weight rows per feature and
    softmax. Each feature lists the lags of its context words: (1, 2) is the trigram, and (2,) skips the previous word.
    Training runs for one epoch, during which the weights are averaged across tasks ``steps`` times.
    """

    classes: int = 32
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    hash_bits: int = 13
    steps: int = 4
    learning_rate: float = 0.4


class Tokens(NamedTuple):
    """Dictionary-encoded, ASCII-lowercased tokens of a batch of texts. The empty string marks the end of each text."""

    distinct: pa.Array
    places: np.ndarray
    texts: Parts

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = words_of(pc.ascii_lower(texts))
        distinct, indices = words.distinct()
        indices = np.insert(indices, words.bounds[1:], len(distinct))
        distinct = pa.concat_arrays([distinct, pa.array([""], distinct.type)])
        offsets = words.bounds + np.arange(len(words.bounds))
        return cls(distinct, indices, Parts(pa.array(indices), offsets))


class Outputs:
    """Maps words to output ids in lexicographic order, so that each class holds words with similar prefixes.

    Output 0 is the end-of-text token. Each frequent word has its own even id, and the words that sort between two
    frequent words share an odd id.
    """

    def __init__(self, hashes: np.ndarray, prefixes: pa.Array):
        prefix_keys = _beginnings(prefixes)
        order = np.lexsort((hashes, prefix_keys))
        self._own = HashTable(hashes[order], 2 * np.arange(len(order)) + 2)
        self._beginnings = prefix_keys[order]

    def __len__(self) -> int:
        return 2 * len(self._beginnings) + 2

    def of(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        matches = self._own.get(hashes)
        outputs = np.where(
            matches == MISSING,
            2 * np.searchsorted(self._beginnings, _beginnings(words)) + 1,
            matches,
        )
        return np.where(pc.binary_length(words).to_numpy() > 0, outputs, 0)

    def as_history(self, words: pa.Array, outputs: np.ndarray) -> np.ndarray:
        """Encode words for context features: frequent words by output id, all others by their last two bytes."""
        data, offsets = get_byte_buffer(words)
        data = np.append(data, np.zeros(2, np.uint8))
        last_byte, prev_byte = (
            data[offsets[1:] - n].astype(np.int64) * (np.diff(offsets) >= n)
            for n in (1, 2)
        )
        return np.where(outputs % 2, len(self) + (prev_byte << 8 | last_byte), outputs)


@dataclass
class Model:
    """``masses`` holds the smoothed count of each output, and ``weights`` has one column per class or class member."""

    settings: Settings
    outputs: Outputs
    masses: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(
        cls, settings: Settings, outputs: Outputs, masses: np.ndarray
    ) -> "Model":
        n_rows = 2 * len(settings.features) << settings.hash_bits
        return cls(
            settings, outputs, masses, np.zeros((n_rows, settings.classes), np.float32)
        )

    def log10_per_count(self, tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
        """Return log10(probability / smoothed count) per token, given the ``hashes`` of the distinct tokens."""
        scores, priors = [], self._priors()
        for outputs, rows in self._batches(tokens, hashes):
            exp_logits, totals, targets = self._predict(
                priors, outputs, self.weights.take(rows, axis=0)
            )
            class_logp, member_logp = np.log10(
                exp_logits.take(targets) / totals.astype(np.float64)
            ).reshape(2, -1)
            scores.append(class_logp + member_logp - np.log10(self.masses[outputs]))
        return np.concatenate(scores)

    def learn(
        self, tokens: Tokens, update_counts: np.ndarray, learning_rate: float
    ) -> None:
        """Run mini-batch gradient descent, updating the weights and ``update_counts`` in place.

        Each weight row's step size is ``learning_rate`` divided by the square root of its update count.
        """
        priors = self._priors()
        n_classes = self.settings.classes
        row_view = self.weights.view(f"V{self.weights.strides[0]}")
        last_writer = np.empty(len(update_counts), np.int32)
        # View the weights as complex numbers to add two of them at a time.
        pair_view = self.weights.view(np.complex64).reshape(-1)
        pair_offsets = np.arange(n_classes // 2)
        for outputs, rows in self._batches(tokens, hash_texts(tokens.distinct)):
            weights = self.weights.take(rows, axis=0)
            gradient, totals, targets = self._predict(priors, outputs, weights)
            gradient *= (1 / totals)[:, None]
            gradient.reshape(-1)[targets] -= 1
            np.add.at(update_counts, rows.ravel(), np.float32(1))
            positions = np.arange(len(gradient), dtype=np.int32)
            for row_idx, row_weights, step_sizes in zip(
                rows, weights, -learning_rate / np.sqrt(update_counts[rows])
            ):
                updates = np.einsum("ij,i->ij", gradient, step_sizes)
                # Scatter-add is slow, so write one update per row directly and scatter-add only the duplicates.
                last_writer[row_idx] = positions
                writer_idx = last_writer[row_idx]
                row_view.put(
                    row_idx,
                    (row_weights + updates)
                    .take(writer_idx, axis=0)
                    .view(row_view.dtype),
                )
                duplicates = np.flatnonzero(writer_idx != positions)
                pair_idx = np.add.outer(
                    row_idx[duplicates] * len(pair_offsets), pair_offsets
                )
                np.add.at(
                    pair_view,
                    pair_idx.ravel(),
                    updates.take(duplicates, axis=0).view(np.complex64).ravel(),
                )

    def _batches(
        self, tokens: Tokens, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield mini-batches of output ids and per-feature weight row indices, class rows before member rows."""
        features = self.settings.features
        n_buckets = 1 << self.settings.hash_bits
        outputs = self.outputs.of(tokens.distinct, hashes)
        outputs, words = (
            outputs[tokens.places],
            self.outputs.as_history(tokens.distinct, outputs)[tokens.places],
        )
        positions = np.arange(len(words)) - np.repeat(
            tokens.texts.bounds[:-1], tokens.texts.counts
        )
        class_hashes = hash_int64(outputs // self.settings.classes)

        rows = np.empty((len(features), 2, len(words)), np.int64)
        for feature_idx, lags in enumerate(features):
            context = 1
            for lag in lags:
                context = hash_int64(
                    context
                    + np.where(positions < lag, _START_OF_TEXT, np.roll(words, lag))
                )
            for softmax_idx, hashed in enumerate((context, context + class_hashes)):
                rows[feature_idx, softmax_idx] = (
                    2 * feature_idx + softmax_idx
                ) * n_buckets + (hashed & (n_buckets - 1))
        for start in range(0, len(words), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            yield outputs[batch], rows[:, :, batch].reshape(len(features), -1)

    def _priors(self) -> np.ndarray:
        """Return the unigram log priors: row 0 for the classes, then one row for the members of each class."""
        member_masses = self.masses.reshape(self.settings.classes, -1)
        masses = (
            np.vstack([member_masses.sum(axis=1), member_masses])
            + np.finfo(np.float32).tiny
        )
        return np.log(masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)

    def _predict(
        self, priors: np.ndarray, outputs: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the numerators, denominators and flat target indices of both softmaxes for every token."""
        classes, members = np.divmod(outputs, self.settings.classes)
        logits = priors.take(
            np.concatenate([np.zeros_like(classes), classes + 1]), axis=0
        )
        for feature_weights in weights:
            logits += feature_weights
        exp_logits = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        targets = np.arange(len(exp_logits)) * self.settings.classes + np.concatenate(
            [classes, members]
        )
        return (
            exp_logits,
            exp_logits @ np.ones(self.settings.classes, np.float32),
            targets,
        )


def _beginnings(words: pa.Array) -> np.ndarray:
    """Encode the first ``PREFIX_BYTES`` bytes of each word as an order-preserving integer sort key."""
    data, offsets = get_byte_buffer(words)
    padded = np.append(data, np.zeros(PREFIX_BYTES, np.uint8))
    sliding_windows = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    excess_bits = 8 * np.maximum(PREFIX_BYTES - np.diff(offsets), 0).astype(np.uint64)
    return sliding_windows[offsets[:-1]] >> excess_bits << excess_bits
