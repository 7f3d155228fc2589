"""Word-level language identification for code-switched text using a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, struct

from floatframe.llm import arrays
from floatframe.llm.arrays import TokenizedTexts
from floatframe.llm.columns import (
    UNDETERMINED_LANGUAGE,
    map_text_batches,
    text_or_empty,
)
from floatframe.llm.crf import forward_backward
from floatframe.llm.sampling import collect_texts

FEATURE_SLOTS = 2**17
LONGEST_NGRAM = 3
LONGEST_AFFIX = 4
# Minimum document frequency in a language's sample for a word to be added to its lexicon.
LEXICON_TEXTS = 5
# Training sequences concatenate runs of words. The language is resampled between runs with probability SWITCH_RATE.
RUN_WORDS, CHAIN_RUNS, SWITCH_RATE = 4, 8, 0.15
BATCH_CHAINS, LEARNING_RATE = 96, 0.2
RESULT = "lang string, score double, spans array<struct<first_word: long, n_words: long, lang: string>>"


class LanguageModel(NamedTuple):
    """CRF parameters. ``weights`` has one row per hashed feature, then one per language for lexicon membership."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: pa.Array
    in_lexicon: np.ndarray

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices into ``weights`` and the per-word offsets for each feature type."""
        for n, (hashes, offsets) in enumerate(
            arrays.character_ngrams(words, LONGEST_AFFIX + 1), 1
        ):
            if n > LONGEST_NGRAM:
                has_ngrams = np.diff(offsets) > 0
                affix_indices = np.column_stack([offsets[:-1], offsets[1:] - 1])[
                    has_ngrams
                ]
                hashes = hashes[affix_indices.ravel()]
                offsets = 2 * arrays.lengths_to_offsets(has_ngrams)
            yield hashes.view(np.int64) & (FEATURE_SLOTS - 1), offsets
        membership = self.in_lexicon[
            pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        ]
        yield FEATURE_SLOTS + np.nonzero(membership)[1], arrays.lengths_to_offsets(
            membership.sum(axis=1)
        )

    def infer(
        self,
        sequences: TokenizedTexts,
        features: Iterator[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal language probabilities of each word and the expected transition counts."""
        scores = sum(
            arrays.row_sums(self.weights.take(indices, axis=0), offsets)
            for indices, offsets in features
        )
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        return forward_backward(
            potentials.take(sequences.codes, axis=0),
            sequences.offsets,
            np.exp(self.transitions),
        )


def _extract_word_sequences(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Lowercase words and strip non-letters. Return the non-empty words and their original positions in each text."""
    words = arrays.split_words(texts.cast(pa.large_string()))
    lowercase = pc.utf8_lower(words.distinct)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowercase))
    normalized = pc.replace_with_mask(
        lowercase,
        has_non_letters,
        pc.replace_substring_regex(lowercase.filter(has_non_letters), r"\PL+", ""),
    )
    words = words.respelled(normalized)
    valid_indices = np.flatnonzero(
        (pc.binary_length(words.distinct).to_numpy() > 0)[words.codes]
    )
    offsets = np.searchsorted(valid_indices, words.offsets)
    return TokenizedTexts(
        words.distinct, words.codes[valid_indices], offsets
    ), valid_indices - np.repeat(words.offsets[:-1], np.diff(offsets))


def _sample_code_switched_batch(
    bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample word positions and labels for code-switched sequences. Language ``i`` spans ``bounds[i]:bounds[i + 1]``."""
    shape = (BATCH_CHAINS, CHAIN_RUNS)
    last_switch = np.maximum.accumulate(
        (rng.random(shape) < SWITCH_RATE) * np.arange(CHAIN_RUNS), axis=1
    )
    labels = np.take_along_axis(
        rng.integers(len(bounds) - 1, size=shape), last_switch, axis=1
    )[..., None]
    sizes = np.diff(bounds)[labels]
    positions = bounds[labels] + (rng.integers(sizes) + np.arange(RUN_WORDS)) % sizes
    return positions.ravel(), np.repeat(labels, RUN_WORDS).reshape(BATCH_CHAINS, -1)


def _descend(
    model: LanguageModel, words: TokenizedTexts, bounds: np.ndarray, steps: int
) -> None:
    """Update the model in place with AdaGrad to maximize the conditional likelihood of synthetic sequences."""
    rng = np.random.default_rng(0)
    n_languages = len(model.languages)
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    for _ in range(steps):
        positions, labels = _sample_code_switched_batch(bounds, rng)
        vocab_ids, codes = np.unique(words.codes[positions], return_inverse=True)
        sequences = TokenizedTexts(
            words.distinct.take(vocab_ids),
            codes,
            np.arange(BATCH_CHAINS + 1) * labels.shape[1],
        )
        features = list(model.features(sequences.distinct))
        emission_grad, transition_grad = model.infer(sequences, iter(features))
        emission_grad[np.arange(len(emission_grad)), labels.ravel()] -= 1
        np.subtract.at(transition_grad, (labels[:, :-1], labels[:, 1:]), 1)

        feature_ids, inverse = np.unique(
            np.concatenate([indices for indices, _ in features]), return_inverse=True
        )
        word_indices = np.concatenate(
            [arrays.row_indices(offsets) for _, offsets in features]
        )
        weight_grad = np.column_stack(
            [
                np.bincount(
                    inverse, np.bincount(codes, emission_grad[:, i])[word_indices]
                )
                for i in range(n_languages)
            ]
        )
        weight_grad_sq[feature_ids] += weight_grad**2
        model.weights[feature_ids] -= (
            LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[feature_ids])
        )
        transition_grad_sq += transition_grad**2
        model.transitions[:] -= transition_grad / np.sqrt(transition_grad_sq)


def fit_language_model(sample: pa.Table, steps: int) -> LanguageModel:
    """Fit a model on ``text`` and ``label``. The sample must be sorted by label. Languages with no words are skipped."""
    words, _ = _extract_word_sequences(sample["text"].combine_chunks())
    non_empty_rows = np.flatnonzero(np.diff(words.offsets))
    label_names = sample["label"].to_numpy()[non_empty_rows]
    languages, first_indices, labels = np.unique(
        label_names, return_index=True, return_inverse=True
    )
    words = words._replace(
        offsets=np.append(words.offsets[non_empty_rows], len(words.codes))
    )

    unique_words, _ = words.frequencies()
    doc_frequencies = np.zeros((len(words.distinct) + 1, len(languages)), np.int32)
    np.add.at(
        doc_frequencies,
        (unique_words.codes, labels[arrays.row_indices(unique_words.offsets)]),
        1,
    )
    in_lexicon = doc_frequencies >= LEXICON_TEXTS
    lexicon_indices = np.flatnonzero(in_lexicon.any(axis=1))
    model = LanguageModel(
        languages=languages.tolist(),
        weights=np.zeros((FEATURE_SLOTS + len(languages), len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages)), np.float32),
        lexicon=words.distinct.take(lexicon_indices),
        in_lexicon=in_lexicon[np.append(lexicon_indices, -1)],
    )
    if len(languages) > 1:
        _descend(
            model,
            words,
            np.append(words.offsets[first_indices], len(words.codes)),
            steps,
        )
    return model


def train_language_model(
    documents: DataFrame, sample_bytes: int = 4 * 2**20, steps: int = 120
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, sampling whole texts up to a total of ``sample_bytes``.

    The byte budget is split evenly across languages. Each document has a single label, so transitions are learned from
    synthetic language switches built by concatenating runs of words. Duplicates and rows missing text or a label are ignored.
    """
    labelled = documents.select(
        nullif("lang", lit(UNDETERMINED_LANGUAGE)).alias("label"),
        text_or_empty().alias("text"),
    )
    return fit_language_model(collect_texts(labelled, sample_bytes), steps)


def label_texts(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    sequences, positions = _extract_word_sequences(texts)
    label_names = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    if model.languages:
        marginals, _ = model.infer(sequences, model.features(sequences.distinct))
    else:
        marginals = np.zeros((len(positions), 1))
    lengths = np.diff(sequences.offsets)
    mean_probs = (
        arrays.row_sums(marginals.astype(np.float64), sequences.offsets)
        / np.maximum(lengths, 1)[:, None]
    )
    text_labels = np.where(lengths > 0, mean_probs.argmax(axis=1), len(model.languages))

    word_labels = marginals.argmax(axis=1)
    span_offsets = np.union1d(arrays.run_offsets(word_labels), sequences.offsets)
    first = positions[span_offsets[:-1]]
    last = positions[span_offsets[1:] - 1]
    spans = [first, last - first + 1, label_names.take(word_labels[span_offsets[:-1]])]
    spans = pa.StructArray.from_arrays(spans, ["first_word", "n_words", "lang"])
    spans = arrays.to_lists(spans, np.searchsorted(span_offsets, sequences.offsets))
    scores = mean_probs.max(axis=1).round(4).clip(0, 1)
    return pa.StructArray.from_arrays(
        [label_names.take(text_labels), scores, spans], ["lang", "score", "spans"]
    )


def detect_language(text: str | Column, model: LanguageModel) -> Column:
    """Return a struct column with the text's dominant ``lang``, its ``score`` and the monolingual word ``spans``.

    Per-word language probabilities come from forward-backward. ``lang`` is the language with the highest mean
    probability, with ties broken alphabetically, and ``score`` is that mean. Spans use zero-based indices of words split
    on ASCII whitespace. The result is ``und`` with score 0 if the text is null, empty or has no letters, or if the model
    had no training data. Rows are scored independently, so duplicates get identical results.
    """
    return map_text_batches(
        lambda batches: (label_texts(model, texts) for texts in batches),
        text,
        RESULT,
        arrays.SMALL_SLICE_BYTES,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows whose ``text`` scores at least ``min_score`` for a known language."""
    scored = documents.select(
        struct("*").alias("row"), detect_language("text", model).alias("found")
    )
    return scored.filter(
        (col("found.lang") != UNDETERMINED_LANGUAGE) & (col("found.score") >= min_score)
    ).select("row.*")
