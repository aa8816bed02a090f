"""A CNN text classifier with hashed word embeddings, multiple filter widths and global max pooling.

Based on Kim, "Convolutional Neural Networks for Sentence Classification", 2014.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lapsewatch.llm.kernels.ragged import distinct
from lapsewatch.llm.kernels.words import Words, mix64

_STRIP_WORDS = 2**14
_BATCH_SIZE = 16
_PREFIX_LENGTHS = (4, 5, 6)
_SKETCH = 8
_PUNCTUATION = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])


@dataclass(frozen=True)
class NetworkSettings:
    """CNN hyperparameters. Training runs for ``epochs``, or longer to reach about ``min_steps`` batches of 16 texts."""

    hash_bits: int = 20
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    epochs: int = 2
    min_steps: int = 300
    learning_rate: float = 0.2
    embedding_rate: float = 0.02
    seed: int = 0


class TextNetwork:
    """Binary text classifier over hashed word embeddings.

    A word's embedding is the sum of five hash buckets: two for the full word and one each for its 4-, 5- and 6-byte
    prefixes. Two buckets limit the effect of hash collisions, and the prefixes generalise to unseen inflections.
    Texts are lower-cased and split on non-alphanumeric ASCII characters.
    """

    def __init__(self, settings: NetworkSettings):
        self._settings = settings
        self._random = np.random.default_rng(settings.seed)
        self._reach = max(settings.filter_widths)
        embedding_size = settings.embedding_size
        # Pad all filters to the maximum width and mask the taps beyond each filter's own width.
        widths = np.repeat(settings.filter_widths, settings.filters_per_width)
        self._taps = np.repeat(np.arange(self._reach), embedding_size) < widths[:, None]
        self.embeddings = np.zeros((2**settings.hash_bits, embedding_size), np.float32)
        self.filters = (
            self._random.normal(0, 0.1, self._taps.shape) * self._taps
        ).astype(np.float32)
        self.output = np.full(len(widths), 1 / len(widths), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.embeddings, self.filters, self.output, self.output_bias]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts are scored independently and without truncation."""
        pooled = np.array(
            [self._pool(buckets)[0] for buckets in self._rows(texts)], np.float64
        )
        return self._probability(pooled)

    def fit(self, texts: pa.Array, labels: np.ndarray) -> TextNetwork:
        """Minimise the logistic loss, using AdaGrad for the filters and output layer and SGD for the embeddings."""
        positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
        self.output_bias[0] = np.log(positive_rate / (1 - positive_rate))
        if not 0 < labels.sum() < len(labels):
            return self
        self._start_from_counts(texts, labels)
        _, *weights = self.weights()
        accumulators = [np.full_like(weight, 1e-3) for weight in weights]
        epochs = max(
            self._settings.epochs, self._settings.min_steps * _BATCH_SIZE // len(labels)
        )
        order = np.concatenate(
            [self._random.permutation(len(labels)) for _ in range(epochs)]
        )
        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            grads = [
                self._learn(buckets, label)
                for buckets, label in zip(self._rows(texts.take(batch)), labels[batch])
            ]
            for weight, accumulator, sample_grads in zip(
                weights, accumulators, zip(*grads)
            ):
                grad = np.mean(sample_grads, axis=0)
                accumulator += grad**2
                weight -= self._settings.learning_rate * grad / np.sqrt(accumulator)
        return self

    def _start_from_counts(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Initialise the first embedding channel from each bucket's association with label 1.

        Max pooling passes gradients to only one window per filter. With random initialisation, the network would
        rarely find the few predictive words in a long text and would overfit to rare words instead.
        """
        counts = np.zeros((2, len(self.embeddings)), np.float32)
        seen_hashes = set()
        for start in range(0, len(labels), 256):
            for buckets, label in zip(
                self._rows(texts[start : start + 256]), labels[start:]
            ):
                # Count near-duplicates once, or every rare word in a heavily duplicated text would look predictive.
                sketch = set(np.sort(_hash_trigrams(buckets[0]))[:_SKETCH].tolist())
                if 2 * len(sketch & seen_hashes) <= len(sketch):
                    counts[label, distinct(buckets.ravel())] += 1
                seen_hashes |= sketch
        seen_buckets = np.flatnonzero(counts.sum(axis=0))
        (negatives, positives), prior = counts[:, seen_buckets], (
            counts[1].sum() + 0.5
        ) / (counts.sum() + 1)
        precision = (positives + prior) / (positives + negatives + 1)
        adjusted_precision = (precision - prior) / (1 - prior)
        # Among n buckets, some reach a log-likelihood ratio (LLR) of nearly log n by chance alone.
        llr = positives * np.log(precision / prior) + negatives * np.log(
            (1 - precision) / (1 - prior)
        )
        confidence = np.clip(2 * llr / np.log(len(seen_buckets) + 2) - 1, 0, 1)
        # Initialise the other channels randomly, shrinking rare buckets towards zero.
        std = 0.1 * (positives + negatives) / (positives + negatives + 200)
        for channel in self.embeddings.T[1:]:
            channel[seen_buckets] = self._random.normal(0, std)
        self.embeddings[seen_buckets, 0] = confidence * np.clip(
            3 * (adjusted_precision - 0.5), 0, 1
        )
        self.filters[:, 0] += np.resize([1, 0], len(self.filters))

    def _rows(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the hash buckets (embedding row indices) of each word, as one array per text."""
        words = Words(texts, lower=True, separates=_PUNCTUATION.take)
        word_hashes = words.hashes()
        hashes = np.stack(
            [
                word_hashes,
                word_hashes >> 32,
                *(words.hashes(size, first_bytes=size) for size in _PREFIX_LENGTHS),
            ]
        )
        buckets = (hashes & np.uint64(len(self.embeddings) - 1)).view(np.int64)
        return [buckets[:, start:end] for start, end in pairwise(words.offsets)]

    def _windows(self, buckets: np.ndarray, first: int, count: int) -> np.ndarray:
        """Return concatenated embeddings for ``count`` sliding windows, zero-padded past the end of the text."""
        embedded = np.zeros(
            (count + self._reach - 1, self.embeddings.shape[1]), np.float32
        )
        for indices in buckets[:, first : first + len(embedded)]:
            embedded[: len(indices)] += self.embeddings.take(indices, axis=0)
        return np.hstack(
            [embedded[shift : shift + count] for shift in range(self._reach)]
        )

    def _pool(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation and its position. A zero window past the last word acts as a ReLU."""
        n_words = buckets.shape[1]
        filter_ids = np.arange(len(self.filters))
        pooled = np.zeros(len(filter_ids), np.float32)
        positions = np.full(len(filter_ids), n_words)
        for start in range(0, n_words, _STRIP_WORDS):
            activations = (
                self.filters
                @ self._windows(buckets, start, min(_STRIP_WORDS, n_words - start)).T
            )
            argmax = activations.argmax(axis=1)
            chunk_max = activations[filter_ids, argmax]
            positions = np.where(chunk_max > pooled, start + argmax, positions)
            pooled = np.maximum(pooled, chunk_max)
        return pooled, positions

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (
            1
            + np.exp(
                -np.clip(
                    (pooled * self.output).sum(axis=-1) + self.output_bias[0], -30, 30
                )
            )
        )

    def _learn(self, buckets: np.ndarray, label: int) -> list[np.ndarray]:
        """Update the embeddings in the max-pooled windows and return the gradients of the other weights."""
        pooled, positions = self._pool(buckets)
        error = np.float32(self._probability(pooled) - label)
        pooled_grad = error * self.output
        word_indices = positions[:, None] + np.arange(self._reach)
        in_bounds = word_indices < buckets.shape[1]
        active_buckets = buckets[:, word_indices[in_bounds]]
        windows = np.zeros((*word_indices.shape, self.embeddings.shape[1]), np.float32)
        windows[in_bounds] = self.embeddings[active_buckets].sum(axis=0)
        embedding_grad = (pooled_grad[:, None] * self.filters).reshape(windows.shape)[
            in_bounds
        ]
        for indices in active_buckets:
            np.subtract.at(
                self.embeddings, indices, self._settings.embedding_rate * embedding_grad
            )
        return [
            pooled_grad[:, None] * windows.reshape(len(word_indices), -1) * self._taps,
            error * pooled,
            error,
        ]


def _hash_trigrams(word_ids: np.ndarray) -> np.ndarray:
    return mix64(
        ((word_ids[:-2] << 42) ^ (word_ids[1:-1] << 21) ^ word_ids[2:]).view(np.uint64)
    )
