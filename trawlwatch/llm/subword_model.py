"""A text classifier that mean-pools subword embeddings and feeds them to a softmax layer.

The embeddings and softmax layer are trained jointly (Joulin et al., "Bag of Tricks for Efficient
Text Classification", 2017). An out-of-vocabulary word, such as a misspelt insult, still shares most
of its character n-grams with words seen in training.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trawlwatch.llm.batches import concatenated_ranges, iter_text_slices
from trawlwatch.llm.subwords import BUCKET_BITS, subword_bags, word_bags

# Scale the mean to about 100 words, so a few discriminative words in 100 can change the prediction.
SUBWORDS_PER_HUNDRED_WORDS = 2_000
# Smooth every mean with neutral subwords, so a single n-gram cannot get a short text flagged.
PADDING_SUBWORDS = 200
MIN_Z_SCORE, MIN_RATE_RATIO = 3.0, 2.0
TOLERANCE = 1e-5
# A text's n-grams use about 50 times as much memory as the text itself.
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``subwords`` caps the vocabulary; ``sparsity`` shrinks weak embeddings towards 0."""

    dimensions: int = 8
    subwords: int = 2_048
    weight_decay: float = 1.0
    sparsity: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Model weights, with one ``vectors`` row per hash bucket in ``buckets``. Other embeddings are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        features = _SubwordWeights(texts, self.buckets)
        return np.exp(
            _log_softmax(features.times(self.vectors @ self.output) + self.bias)[:, 1]
        )


def fit_subword_model(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> SubwordModel:
    """Train on texts labelled 0 or 1 until the loss converges.

    If either class is absent, the model predicts the same probability for every text.
    """
    buckets = _select_discriminative_subwords(texts, labels, config.subwords)
    features = _SubwordWeights(texts, buckets)
    targets = np.eye(2)[labels]
    shapes = [(len(buckets), config.dimensions), (config.dimensions, 2), (2,)]
    split_indices = np.cumsum([np.prod(shape) for shape in shapes])
    # One pseudo-observation (an empty, probably clean text) keeps the bias finite for any labels.
    prior = np.array([0.9, 0.1])

    def unpack(parameters: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(parameters, split_indices), shapes)
        ]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        vectors, output, bias = unpack(parameters)
        log_probs = _log_softmax(features.times(vectors @ output) + bias)
        norms = np.sqrt((vectors**2).sum(axis=1, keepdims=True) + 1e-4)
        l2_penalty = config.weight_decay / 2 * ((vectors**2).sum() + (output**2).sum())
        loss = l2_penalty + config.sparsity * norms.sum()
        loss -= (targets * log_probs).sum() + prior @ _log_softmax(bias)
        residuals = np.exp(log_probs) - targets
        subword_grads = features.transposed_times(residuals)
        gradients = (
            subword_grads @ output.T
            + (config.weight_decay + config.sparsity / norms) * vectors,
            vectors.T @ subword_grads + config.weight_decay * output,
            residuals.sum(axis=0) + np.exp(_log_softmax(bias)) - prior,
        )
        return loss, np.concatenate(gradients, axis=None)

    rng = np.random.default_rng(config.seed)
    initial_params = np.concatenate(
        [np.zeros(shapes[0]), rng.normal(size=shapes[1]), [0, 0]], axis=None
    )
    return SubwordModel(buckets, *unpack(minimize(loss_and_gradient, initial_params)))


def minimize(
    objective: Callable, point: np.ndarray, history_size: int = 10
) -> np.ndarray:
    """Minimize a positive loss with L-BFGS.

    Stops when the relative improvement over ``history_size`` steps falls below ``TOLERANCE``.
    """
    loss, gradient = objective(point)
    history = deque(maxlen=history_size)
    losses = deque([np.inf], maxlen=history_size)
    while losses[0] - loss > TOLERANCE * loss:
        losses.append(loss)
        step = -_newton_step(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        point, (loss, gradient) = point + step, trial
    return point


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


class _SubwordWeights:
    """Sparse matrix of mean-pooling weights, with a row per text and a column per selected subword."""

    def __init__(self, texts: pa.Array, buckets: np.ndarray):
        self.texts = len(texts)
        self.subwords = len(buckets)
        bucket_to_column = np.full(2**BUCKET_BITS, -1, np.int32)
        bucket_to_column[buckets] = np.arange(len(buckets))
        flat_indices = [np.empty(0, np.int64)]
        ngram_totals = np.zeros(len(texts))
        for rows in iter_text_slices(texts, _SLICE_BYTES):
            words, vocabulary = word_bags(texts[rows])
            ngrams = subword_bags(vocabulary)
            ngram_totals[rows] = words.sums(ngrams.sizes())
            columns = bucket_to_column[ngrams.item]
            counts = np.bincount(ngrams.bag[columns >= 0], minlength=ngrams.count)
            ends = np.cumsum(counts)[words.item]
            counts = counts[words.item]
            matched_columns = columns[columns >= 0][
                concatenated_ranges(ends - counts, ends)
            ]
            flat_indices.append(
                np.repeat(words.bag + rows.start, counts) * len(buckets)
                + matched_columns
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        self.row, self.column = np.divmod(flat_indices, len(buckets))
        self.value = (
            counts
            * SUBWORDS_PER_HUNDRED_WORDS
            / (ngram_totals[self.row] + PADDING_SUBWORDS)
        )

    def times(self, subword_values: np.ndarray) -> np.ndarray:
        products = (self.value * values[self.column] for values in subword_values.T)
        return np.column_stack(
            [np.bincount(self.row, product, self.texts) for product in products]
        )

    def transposed_times(self, text_values: np.ndarray) -> np.ndarray:
        products = (self.value * values[self.row] for values in text_values.T)
        return np.column_stack(
            [np.bincount(self.column, product, self.subwords) for product in products]
        )


def _select_discriminative_subwords(
    texts: pa.Array, labels: np.ndarray, max_subwords: int
) -> np.ndarray:
    """Select the top buckets by z-score among those whose rates differ clearly between classes.

    The remaining buckets would only add noise to each mean, and dropping them keeps the model small.
    """
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return np.empty(0, np.int64)
    rate_0, rate_1, sum_squares = totals = np.zeros((3, 2**BUCKET_BITS), np.float32)
    for rows in iter_text_slices(texts, _SLICE_BYTES):
        words, vocabulary = word_bags(texts[rows])
        ngrams = subword_bags(vocabulary)
        weights = 1 / (words.sums(ngrams.sizes()) + SUBWORDS_PER_HUNDRED_WORDS)
        weights_by_label = [
            weights * (labels[rows] == label) / class_counts[label] for label in (0, 1)
        ]
        for total, text_weights in zip(totals, [*weights_by_label, weights**2]):
            word_weights = np.bincount(words.item, text_weights[words.bag]).astype(
                np.float32
            )
            np.add.at(total, ngrams.item, word_weights[ngrams.bag])
    candidates = np.flatnonzero(
        np.maximum(rate_0, rate_1) > MIN_RATE_RATIO * np.minimum(rate_0, rate_1)
    )
    z_scores = np.abs(rate_1[candidates] - rate_0[candidates]) / np.sqrt(
        sum_squares[candidates] / class_counts.prod()
    )
    top_indices = np.argsort(-z_scores, kind="stable")[:max_subwords]
    return candidates[top_indices[z_scores[top_indices] >= MIN_Z_SCORE]]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
