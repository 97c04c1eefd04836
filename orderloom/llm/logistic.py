"""Logistic regression on binary bag-of-words features, for a sample that fits in memory.

Features are scaled by their naive Bayes log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012), so a rare
but informative word can get a large weight while L2 regularization keeps the others near zero.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Minimum G-test statistic for selecting a word as a feature. About 1 in 10,000 words exceeds it by chance.
MIN_EVIDENCE = 15.0

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4
_ENTRIES_PER_BATCH = 2**18


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary document-term matrix in COO format: document `rows[i]` contains word `words[i]`."""

    rows: np.ndarray
    words: np.ndarray
    row_count: int
    word_count: int

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `rows` and `words` in batches to keep temporary arrays much smaller than the matrix."""
        for start in range(0, max(len(self.rows), 1), _ENTRIES_PER_BATCH):
            yield self.rows[start : start + _ENTRIES_PER_BATCH], self.words[
                start : start + _ENTRIES_PER_BATCH
            ]


@dataclass(frozen=True)
class LogisticFit:
    """Fitted weights for the word and dense features, and the predicted probability for each document."""

    word_weights: np.ndarray
    dense_weights: np.ndarray
    probabilities: np.ndarray


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    params = np.zeros(size)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = loss_and_grad(params)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )

        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * (grad @ step):
            step = step / 2
        params = params + step
        improvement = loss - trial[0]
        history.append((step, trial[1] - grad))
        loss, grad = trial
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _log_count_ratios(
    presence: SparseBinaryMatrix, positive: np.ndarray, negative: np.ndarray
) -> np.ndarray:
    """Return each word's positive-to-negative log-count ratio, or zero if the G-test is not significant."""
    class_masks = [mask for mask in (positive, negative) if mask.any()]
    if len(class_masks) < 2:
        return np.zeros(presence.word_count)
    doc_freqs = np.zeros((2, presence.word_count), np.int32)
    for rows, words in presence.pieces():
        for count, mask in zip(doc_freqs, class_masks):
            np.add.at(count, words[mask[rows]], np.int32(1))
    totals = [mask.sum() for mask in class_masks]
    pooled_rate = sum(doc_freqs) / sum(totals)
    g_statistic = 0.0
    for count, total in zip(doc_freqs, totals):
        for observed, expected in (
            (count, total * pooled_rate),
            (total - count, total * (1 - pooled_rate)),
        ):
            g_statistic += (
                2
                * observed
                * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-12))
            )
    # Smooth both classes with the same number of pseudo-documents, equivalent to 0.5 occurrences, so no rate is zero.
    pseudo_docs = 0.5 / np.maximum(pooled_rate, 1e-12)
    positive_rate, negative_rate = [
        (count + 0.5) / (total + pseudo_docs) for count, total in zip(doc_freqs, totals)
    ]
    return np.where(
        g_statistic >= MIN_EVIDENCE, np.log(positive_rate / negative_rate), 0.0
    )


def fit_logistic(
    presence: SparseBinaryMatrix,
    dense: np.ndarray,
    labels: np.ndarray,
    penalty: float = 1.0,
) -> LogisticFit:
    """Fit 0/1 `labels` from word and `dense` features. Documents with NaN labels are scored but not trained on."""
    positive = labels == 1
    has_label = ~np.isnan(labels)
    ratios = _log_count_ratios(presence, positive, has_label & ~positive)
    selected = np.flatnonzero(ratios)
    is_selected = ratios != 0
    feature_ids = np.cumsum(ratios != 0, dtype=np.int32) - 1
    batches = [
        (rows[is_selected[words]], feature_ids[words[is_selected[words]]])
        for rows, words in presence.pieces()
    ]
    scales = ratios[selected]

    def sum_by_word(row_values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(words, row_values[rows], len(selected))
            for rows, words in batches
        )

    # Diagonal preconditioning gives the loss similar curvature along every axis, which saves most iterations.
    squared_norms = np.concatenate(
        [scales**2 * sum_by_word(has_label), has_label @ dense**2]
    )
    preconditioner = (squared_norms / 4 + penalty) ** -0.5

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        word_coefs, dense_coefs = np.split(weights, [len(selected)])
        partial_sums = (
            np.bincount(rows, (scales * word_coefs)[words], presence.row_count)
            for rows, words in batches
        )
        return sum(partial_sums) + dense @ dense_coefs

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = preconditioner * params
        margin = compute_margins(weights)
        error = has_label * (sigmoid(margin) - positive)
        grad = np.concatenate([scales * sum_by_word(error), error @ dense])
        loss = (
            has_label @ np.logaddexp(0, np.where(positive, -margin, margin))
            + penalty * (weights @ weights) / 2
        )
        return loss, preconditioner * (grad + penalty * weights)

    fitted_weights = preconditioner * _minimize_lbfgs(
        loss_and_grad, len(preconditioner)
    )
    word_weights = np.zeros(presence.word_count)
    word_weights[selected] = scales * fitted_weights[: len(selected)]
    return LogisticFit(
        word_weights,
        fitted_weights[len(selected) :],
        sigmoid(compute_margins(fitted_weights)),
    )
