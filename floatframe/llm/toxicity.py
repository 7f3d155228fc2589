"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). N-grams do not cross word boundaries and words are
deduplicated within each text, so a word's n-grams are hashed and weighted once per batch, not once per occurrence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from floatframe.llm import arrays
from floatframe.llm.arrays import TokenizedTexts
from floatframe.llm.columns import select_id_and_text, map_text_batches
from floatframe.llm.sampling import balanced_sample, collect_texts

NUM_FEATURES = 2**20
SHORTEST_NGRAM, LONGEST_NGRAM = 3, 5
# Sentence punctuation, which is trimmed from both ends of a word.
PUNCTUATION = ".,;:!?\"'()[]"
# Ratios are shrunk by this many standard errors plus a margin, so that noise does not accumulate over a long text.
SHRINKAGE, MIN_RATIO = 2.5, 1.0
# The weight of the L2 penalty in the loss.
REGULARIZATION_STRENGTH = 0.1


class ToxicityModel(NamedTuple):
    """The indices of the selected hashed n-gram features, their log-odds weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _word_sets(texts: pa.Array) -> TokenizedTexts:
    words = arrays.split_words(texts)
    return words.respelled(
        pc.utf8_trim(pc.utf8_lower(words.distinct), PUNCTUATION)
    ).frequencies()[0]


def _ngram_feature_indices(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for n, (hashes, offsets) in enumerate(
        arrays.character_ngrams(words, LONGEST_NGRAM), 1
    ):
        if n >= SHORTEST_NGRAM:
            yield (hashes & np.uint64(NUM_FEATURES - 1)).astype(np.int32), offsets


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_count_ratios(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's rate in toxic texts to its rate in clean texts, shrunk towards zero."""
    # The smoothing pseudocounts are proportional to class size, so that an unseen n-gram has a log ratio of 0.
    prior = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    toxic_counts = toxic_counts + 2 * prior
    clean_counts = clean_counts + 2 * (1 - prior)
    ratios = np.log(toxic_counts / prior) - np.log(clean_counts / (1 - prior))
    std_errors = 1 / np.sqrt((toxic_counts + clean_counts) * prior * (1 - prior))
    return np.sign(ratios) * np.maximum(
        np.abs(ratios) - SHRINKAGE * std_errors - MIN_RATIO, 0
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS from zero on a strictly convex ``objective`` that returns its value and gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=8)
    value, gradient = objective(params)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 4
        if trial[0] >= value:
            break
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params


def fit_toxicity_model(sample: pa.Table, max_iter: int) -> ToxicityModel:
    """Fit the model on a sample with ``text`` and boolean ``label`` columns."""
    labels = sample["label"].to_numpy().astype(np.float64)
    word_sets = _word_sets(sample["text"].combine_chunks())
    text_indices, vocab_size = arrays.row_indices(word_sets.offsets), len(
        word_sets.distinct
    )
    ngrams = list(_ngram_feature_indices(word_sets.distinct))

    def count_ngrams(text_weights: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(
            word_sets.codes, text_weights[text_indices], vocab_size
        )
        return sum(
            np.bincount(indices, np.repeat(word_counts, np.diff(offsets)), NUM_FEATURES)
            for indices, offsets in ngrams
        )

    ratios = log_count_ratios(count_ngrams(labels), count_ngrams(1 - labels))
    active_features = np.flatnonzero(ratios)
    # The feature matrix is never materialized. It is the product of the text-by-word and word-by-feature matrices.
    word_indices = np.concatenate(
        [
            arrays.row_indices(offsets)[ratios[indices] != 0]
            for indices, offsets in ngrams
        ]
    )
    feature_indices = np.searchsorted(
        active_features,
        np.concatenate([indices[ratios[indices] != 0] for indices, _ in ngrams]),
    )
    has_features = (np.bincount(word_indices, minlength=vocab_size) > 0)[
        word_sets.codes
    ]
    text_indices, codes, ratios = (
        text_indices[has_features],
        word_sets.codes[has_features],
        ratios[active_features],
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        word_scores = np.bincount(
            word_indices, (params[:-1] * ratios)[feature_indices], vocab_size
        )
        log_odds = params[-1] + np.bincount(
            text_indices, word_scores[codes], len(labels)
        )
        residuals = _sigmoid(log_odds) - labels
        weight_gradient = ratios * np.bincount(
            feature_indices,
            np.bincount(codes, residuals[text_indices], vocab_size)[word_indices],
            len(active_features),
        )
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        return (
            loss + REGULARIZATION_STRENGTH * (params @ params) / 2,
            np.append(weight_gradient, residuals.sum())
            + REGULARIZATION_STRENGTH * params,
        )

    params = _minimise_lbfgs(objective, len(active_features) + 1, max_iter)
    return ToxicityModel(
        active_features, params[:-1] * ratios, params[-1] if labels.any() else -np.inf
    )


def train_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 50_000,
    sample_bytes: int = 12 * 2**20,
    max_iter: int = 100,
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` is labelled 0 or 1 in ``labels_df.toxic``.

    Samples at most ``sample_rows`` labels, which bounds the broadcast, and at most ``sample_bytes`` of their texts.
    Each class gets half of both budgets. Null labels and duplicate texts are ignored. If there are no toxic examples,
    the model scores every text as 0.
    """
    typed_labels_df = labels_df.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean").alias("label")
    )
    sampled_labels_df = balanced_sample(typed_labels_df, "doc_id", lit(1), sample_rows)
    labelled_df = select_id_and_text(documents_df).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return fit_toxicity_model(collect_texts(labelled_df, sample_bytes), max_iter)


def score_texts(model: ToxicityModel, slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    weights = np.zeros(NUM_FEATURES, np.float32)
    weights[model.slots] = model.weights
    for texts in slices:
        word_sets = _word_sets(texts)
        word_scores = sum(
            arrays.row_sums(weights[indices], offsets)
            for indices, offsets in _ngram_feature_indices(word_sets.distinct)
        )
        yield pa.array(
            _sigmoid(
                model.bias
                + arrays.row_sums(
                    word_scores.astype(np.float64)[word_sets.codes], word_sets.offsets
                )
            )
        )


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that the full text is toxic.

    Null or empty text is scored from the intercept alone. Scores are not normalized by length, so an insult counts as
    much in a long text as in a short one. Rows are scored independently, so duplicates get equal scores.
    """
    return map_text_batches(lambda slices: score_texts(model, slices), text, "double")
