"""A one-layer causal self-attention language model, small enough to be trained on every token of a large corpus.

Each position attends to itself and the earlier positions in its window, using content scores and a learned relative
position bias. Its embedding plus the attention output feeds a softmax over a few latent states, each of which has an
emission distribution over the whole vocabulary. This mixture is exactly normalised, yet reads one table row per token
where a full-vocabulary softmax would read thousands. Attention parameters and embeddings are trained with AdaGrad, and
the emission distributions are estimated from expected counts. Logits are base 2.

The last axis of every array is the batch axis, with one entry per window. The other axes are short, so this layout
keeps NumPy's inner loops long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.kernels.ragged import (
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)

_PSEUDO_COUNT = np.float32(0.002)
_MAX_BITS = np.float32(40)
_SCORING_WINDOWS = 2048


@dataclass(frozen=True)
class ModelSettings:
    """Windows of ``window`` tokens advance by ``stride``; the overlap is context only, so each token is scored once."""

    width: int = 8
    window: int = 16
    stride: int = 12
    learning_rate: float = 0.125
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and no longer than the window"
            )


class Windows(NamedTuple):
    """``tokens`` has one row per window: its inputs plus the final target. Targets beyond ``n_scored`` are padding."""

    tokens: np.ndarray
    n_scored: np.ndarray

    def batches(self, order: np.ndarray, batch_size: int) -> Iterator[Windows]:
        for start in range(0, len(order), batch_size):
            yield Windows(
                *(
                    array.take(order[start : start + batch_size], axis=0)
                    for array in self
                )
            )


class _ForwardPass(NamedTuple):
    """Activations indexed by (position, feature, window).

    ``attention`` holds one array per scored position, with its weights over the visible positions.
    """

    tokens: np.ndarray
    scored: np.ndarray
    inputs: np.ndarray
    queries: np.ndarray
    attention: list[np.ndarray]
    gathered: np.ndarray
    states: np.ndarray
    joint: np.ndarray


class AttentionModel:
    """``weights`` stacks the token embeddings, the query and value projections, and the relative position biases.

    ``counts`` has one row per token, holding its expected emission count for each state.
    """

    def __init__(self, vocabulary: int, end_id: int, settings: ModelSettings):
        self.vocabulary = vocabulary
        self._end_id = end_id
        self._settings = settings
        width = settings.width
        window = settings.window
        rng = np.random.default_rng(settings.seed)
        self.weights = rng.normal(
            0, 0.3, (vocabulary + 2 * width + -(-window // width), width)
        ).astype(np.float32)
        self.weights[vocabulary:] *= 0.2
        self.counts = rng.exponential(0.05, (vocabulary, width)).astype(np.float32)
        self.squares = np.ones(len(self.weights), np.float32)
        self.rescale_counts(1)

    def rescale_counts(self, factor: float) -> None:
        self.counts *= np.float32(factor)
        self._totals = (
            np.ones(self.vocabulary, np.float32) @ self.counts
            + self.vocabulary * _PSEUDO_COUNT
        )

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[Windows, np.ndarray]:
        """Return the texts' sliding windows and each text's offset into them. Texts are left-padded with end tokens."""
        window = self._settings.window
        stride = self._settings.stride
        lengths = np.diff(offsets)
        n_windows = -(-lengths // stride)
        left_padding = window - stride + 1
        padded_offsets = lengths_to_offsets(left_padding + n_windows * stride)
        padded = np.full(padded_offsets[-1] + window + 1, self._end_id, np.int32)
        padded[concat_ranges(padded_offsets[:-1] + left_padding, lengths)] = token_ids
        relative_starts = stride * concat_ranges(np.zeros_like(n_windows), n_windows)
        starts = np.repeat(padded_offsets[:-1], n_windows) + relative_starts
        tokens = np.lib.stride_tricks.sliding_window_view(padded, window + 1)[starts]
        return Windows(
            tokens, np.repeat(lengths, n_windows) - relative_starts
        ), lengths_to_offsets(n_windows)

    def log10_probabilities(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's log10 probability, summed over all its tokens."""
        windows, window_offsets = self.windows(token_ids, offsets)
        forward_passes = map(
            self._forward,
            windows.batches(np.arange(window_offsets[-1]), _SCORING_WINDOWS),
        )
        log2_probs = [
            (np.log2(forward.joint.sum(axis=1)) * forward.scored).sum(axis=0)
            for forward in forward_passes
        ]
        return sum_segments(
            np.concatenate([np.zeros(0), *log2_probs]), window_offsets
        ) * np.log10(2)

    def step(self, batch: Windows) -> None:
        """Run one training step on a batch of windows."""
        (target_ids, expected_counts), (input_ids, grad_embeddings), grad_params = (
            self.gradients(batch)
        )
        self.counts[target_ids] = self.counts.take(target_ids, axis=0) + expected_counts
        self._totals += expected_counts.sum(axis=0)
        self._descend(input_ids, grad_embeddings, self._settings.learning_rate)
        self._descend(
            np.arange(self.vocabulary, len(self.weights)),
            grad_params,
            self._settings.learning_rate / 8,
        )

    def gradients(self, batch: Windows) -> tuple[tuple, tuple, np.ndarray]:
        """Return (target ids, expected counts), (input ids, embedding gradients) and the attention parameter gradients."""
        forward, (query_proj, value_proj, biases), stride = (
            self._forward(batch),
            self._maps(),
            self._settings.stride,
        )
        posterior = (
            forward.joint * (forward.scored / forward.joint.sum(axis=1))[:, None]
        )
        grad_logits = forward.states * forward.scored[:, None] - posterior
        grad_context = value_proj @ grad_logits
        grad_queries = np.empty_like(grad_logits)
        grad_inputs = np.zeros_like(forward.inputs)
        grad_biases = np.zeros_like(biases)
        # Each input is both a key and a value; store both gradient coefficients for each position that attends to it.
        kv_coeffs = np.empty(
            (len(forward.inputs), stride, 2, len(batch.tokens)), np.float32
        )
        for position, attention in enumerate(forward.attention):
            visible = forward.inputs[: len(attention)]
            grad_scores = np.einsum("kfw,fw->kw", visible, grad_context[position])
            grad_scores -= np.einsum("kw,kw->w", grad_scores, attention)
            grad_scores *= attention
            grad_scores *= np.float32(np.log(2))
            np.einsum("kfw,kw->fw", visible, grad_scores, out=grad_queries[position])
            grad_biases[: len(attention)] += np.einsum("kw->k", grad_scores)[::-1]
            (
                kv_coeffs[: len(attention), position, 0],
                kv_coeffs[: len(attention), position, 1],
            ) = (grad_scores, attention)
        kv_grad_terms = np.stack([forward.queries, grad_context], axis=1)
        for position, grad_input in enumerate(grad_inputs):
            attending = slice(max(0, position - len(grad_inputs) + stride), None)
            np.einsum(
                "prw,prfw->fw",
                kv_coeffs[position, attending],
                kv_grad_terms[attending],
                out=grad_input,
            )
        grad_inputs[-stride:] += grad_logits + query_proj @ grad_queries
        grad_params = [
            (forward.inputs[-stride:] @ grad_queries.transpose(0, 2, 1)).sum(axis=0),
            (forward.gathered @ grad_logits.transpose(0, 2, 1)).sum(axis=0),
            grad_biases.reshape(-1, self._settings.width),
        ]
        expected_counts = self._by_token(forward.tokens[-stride:], posterior)
        return (
            expected_counts,
            self._by_token(forward.tokens[:-1], grad_inputs),
            np.concatenate(grad_params),
        )

    def _maps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        params = self.weights[self.vocabulary :]
        width = self._settings.width
        return params[:width], params[width : 2 * width], params[2 * width :].ravel()

    def _forward(self, batch: Windows) -> _ForwardPass:
        (query_proj, value_proj, biases), stride = self._maps(), self._settings.stride
        tokens = np.ascontiguousarray(batch.tokens.T, np.int64)
        inputs = _gather_rows(self.weights, tokens[:-1])
        queries = query_proj.T @ inputs[-stride:]
        attention = []
        context = np.empty_like(queries)
        for position in range(stride):
            # Causal mask: exclude later inputs from this position's softmax.
            visible = inputs[: len(inputs) - stride + position + 1]
            scores = np.einsum("kfw,fw->kw", visible, queries[position])
            scores += biases[: len(visible), None][::-1]
            attention.append(_softmax(scores))
            np.einsum("kfw,kw->fw", visible, scores, out=context[position])
        logits = value_proj.T @ context
        logits += inputs[-stride:]
        state_probs = _softmax(logits)
        joint_probs = _gather_rows(self.counts, tokens[-stride:])
        joint_probs += _PSEUDO_COUNT
        joint_probs *= 1 / self._totals[:, None]
        joint_probs *= state_probs
        target_mask = (np.arange(stride)[:, None] < batch.n_scored).astype(np.float32)
        return _ForwardPass(
            tokens,
            target_mask,
            inputs,
            queries,
            attention,
            context,
            state_probs,
            joint_probs,
        )

    def _by_token(
        self, tokens: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum ``values`` by token, returning the distinct tokens and one row of sums for each."""
        present, group_ids = np.zeros(self.vocabulary, bool), np.empty(
            self.vocabulary, np.int64
        )
        present[tokens] = True
        distinct_tokens = np.flatnonzero(present)
        group_ids[distinct_tokens] = np.arange(len(distinct_tokens))
        group_ids = group_ids[tokens.ravel()]
        by_feature = np.ascontiguousarray(values.transpose(1, 0, 2), np.float64)
        return (
            distinct_tokens,
            np.array(
                [np.bincount(group_ids, feature.ravel()) for feature in by_feature],
                np.float32,
            ).T,
        )

    def _descend(
        self, rows: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        self.squares[rows] += (gradient**2).mean(axis=1)
        self.weights[rows] = (
            self.weights.take(rows, axis=0)
            - gradient * (learning_rate / np.sqrt(self.squares[rows]))[:, None]
        )


def _gather_rows(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(table.take(tokens, axis=0).transpose(0, 2, 1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply a base-2 softmax in place over the second-to-last axis."""
    np.exp2(logits.clip(-_MAX_BITS, _MAX_BITS, out=logits), out=logits)
    logits *= 1 / logits.sum(axis=-2, keepdims=True)
    return logits
