"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

A text is represented by the mean embedding of its character n-grams, each confined to one word and its
boundaries. The embeddings and classifier are trained jointly by stochastic gradient descent on short snippets.

The model is then calibrated on held-out snippets. Averaging discards the amount of evidence, so the temperature
is fitted as a function of length. The rejection threshold is the lowest confidence at which the accepted
snippets still meet the target precision.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.llm.characters import blocks, lengths_to_offsets, code_points, fold_case
from tallylake.llm.corpus import sanitize_text
from tallylake.llm.fitting import balanced_sample, collect_texts
from tallylake.llm.workers import map_column, iter_strings

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_DIMENSIONS = 16
_TRAINING_WIDTHS = (8, 16, 32, 64)
_CALIBRATION_WIDTHS = (8, 16, 32, 64, 128, 256)
_CHARACTERS_PER_STEP = 1024
_WORD_SEPARATOR = re.compile(r"[\s.,。，]")
_RESULT_SCHEMA = "struct<likeliest: string, score: double, language: string>"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``logits`` has one row per subword bucket: its embedding times the softmax weights."""

    languages: list[str]
    logits: np.ndarray
    scale: float = 1.0
    power: float = 0.0
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        sample_documents: int = 4000,
        sample_bytes: int = 8_000_000,
        precision: float = 0.99,
    ) -> "LanguageModel":
        """Train on rows that have a ``lang`` and at least one letter, sampled within the document and byte limits."""
        labelled_df = documents_df.select(
            "doc_id", sanitize_text().alias("text"), col("lang").alias("label")
        )
        sample_df = balanced_sample(
            labelled_df.dropna(subset="label"), col("doc_id"), sample_documents
        )
        return cls.fit_texts(*collect_texts(sample_df, sample_bytes), precision)

    @classmethod
    def fit_texts(
        cls, texts: Sequence[str], labels: Sequence[str], precision: float = 0.99
    ) -> "LanguageModel":
        texts_by_language: dict[str, list[str]] = {}
        for text, label in zip(texts, labels):
            if _has_letter(text):
                texts_by_language.setdefault(label, []).append(text)
        if not texts_by_language:
            return cls([UNDETERMINED], np.zeros((2**_BUCKET_BITS, 1), np.float32))
        languages = sorted(texts_by_language)
        groups = [texts_by_language[language] for language in languages]
        rng = np.random.default_rng(0)
        # Hold out 10% of each language. Languages with fewer than ten texts are calibrated on their training data.
        train_sampler = _Stretches([group[len(group) // 10 :] for group in groups], rng)
        holdout_sampler = _Stretches(
            [group[: len(group) // 10] or group for group in groups], rng
        )
        return cls(languages, _train(train_sampler, len(languages), rng))._calibrated(
            holdout_sampler, precision
        )

    def identify(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``likeliest`` language, its probability as ``score``, and ``language`` for each row.

        ``language`` is the top prediction, or ``und`` if its score does not exceed the threshold. If the text is
        null or has no letters, or the model had no training data, both columns are ``und`` and the score is 0.
        """
        prediction = map_column(
            documents_df.sparkSession,
            partial(LanguageModel.predict, self),
            _RESULT_SCHEMA,
            sanitize_text(),
        )
        return documents_df.select("doc_id", prediction.alias("found")).select(
            "doc_id", "found.*"
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        logit_sums = np.zeros((len(texts), len(self.languages)))
        subword_counts = np.zeros(len(texts))
        has_letters = np.zeros(len(texts), bool)
        for block in blocks(
            iter_strings(texts), _WORD_SEPARATOR, 2**20 // len(self.languages)
        ):
            block = replace(block, parts=[f" {part} " for part in block.parts])
            buckets = _subword_buckets(fold_case(block.points, "LM"))
            logits = sum(
                self.logits.take(ngram_buckets, axis=0) for ngram_buckets in buckets
            )
            np.add.at(
                logit_sums, block.rows, np.add.reduceat(logits, block.bounds[:-1])
            )
            np.add.at(
                subword_counts,
                block.rows,
                np.add.reduceat(np.count_nonzero(buckets, axis=0), block.bounds[:-1]),
            )
            np.logical_or.at(
                has_letters, block.rows, list(map(_has_letter, block.parts))
            )
        probabilities = self._probabilities(logit_sums, subword_counts)
        top_language = np.where(
            has_letters,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(top_language != UNDETERMINED, probabilities.max(axis=1), 0)
        language = np.where(scores > self.threshold, top_language, UNDETERMINED)
        return pa.StructArray.from_arrays(
            [top_language, scores, language], ["likeliest", "score", "language"]
        )

    def _probabilities(
        self, logit_sums: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        subword_counts = np.maximum(subword_counts, 1)
        # Cap the length at the longest calibration snippet so that longer texts do not inflate confidence.
        inv_temperature = (
            self.scale
            * np.minimum(subword_counts, _MAX_SUBWORD_LENGTH * _CALIBRATION_WIDTHS[-1])
            ** self.power
        )
        return _softmax(logit_sums * (inv_temperature / subword_counts)[:, None])

    def _calibrated(
        self, holdout_sampler: "_Stretches", precision: float
    ) -> "LanguageModel":
        batches = [
            holdout_sampler.draw(100, width)
            for width in _CALIBRATION_WIDTHS
            for _ in range(8)
        ]
        logit_sums = np.concatenate(
            [self.logits[buckets].sum(axis=1) for buckets, _ in batches]
        )
        subword_counts = np.concatenate(
            [np.count_nonzero(buckets, axis=1) for buckets, _ in batches]
        )
        labels = np.concatenate([batch_labels for _, batch_labels in batches])

        def log_likelihood(model: LanguageModel) -> float:
            return np.log(
                model._probabilities(logit_sums, subword_counts)[
                    np.arange(len(labels)), labels
                ]
                + 1e-4
            ).sum()

        param_grid = product(np.geomspace(0.003, 3, 25), (0, 0.25, 0.5, 0.75, 1))
        best_model = max(
            (replace(self, scale=scale, power=power) for scale, power in param_grid),
            key=log_likelihood,
        )
        probabilities = best_model._probabilities(logit_sums, subword_counts)
        confidence = probabilities.max(axis=1)
        order = np.argsort(-confidence)
        cumulative_correct = np.cumsum((probabilities.argmax(axis=1) == labels)[order])
        valid_thresholds = confidence[order][
            cumulative_correct >= precision * np.arange(1, len(labels) + 1)
        ]
        return replace(
            best_model,
            threshold=float(np.clip(valid_thresholds.min(initial=1), 0.5, precision)),
        )


class _Stretches:
    """Samples text snippets uniformly across languages."""

    def __init__(self, text_groups: Sequence[Sequence[str]], rng: np.random.Generator):
        letters = [
            fold_case(code_points(f" {' '.join(texts)} "), "LM")
            for texts in text_groups
        ]
        self._letters = np.concatenate(letters)
        self._bounds = lengths_to_offsets([len(group) for group in letters])
        self._random = rng

    def draw(self, batch_size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample a batch of snippets and return their subword buckets and language indices."""
        labels = self._random.integers(len(self._bounds) - 1, size=batch_size)
        sizes = np.diff(self._bounds)[labels, None]
        positions = (
            self._bounds[labels, None]
            + (self._random.integers(sizes) + np.arange(width)) % sizes
        )
        return np.hstack(_subword_buckets(self._letters[positions])), labels


def _train(
    sampler: _Stretches, num_languages: int, rng: np.random.Generator
) -> np.ndarray:
    # Initialize embeddings to zero so that subwords unseen in training favour no language.
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, num_languages)).astype(
        np.float32
    )
    num_steps = 400 + 150 * num_languages
    for step in range(num_steps):
        width = _TRAINING_WIDTHS[step % len(_TRAINING_WIDTHS)]
        learning_rate = 1 - step / num_steps
        buckets, labels = sampler.draw(_CHARACTERS_PER_STEP // width, width)
        unique_buckets, bucket_indices = np.unique(buckets, return_inverse=True)
        frequencies = np.zeros((len(labels), len(unique_buckets)), np.float32)
        np.add.at(
            frequencies, (np.arange(len(labels))[:, None], bucket_indices), buckets != 0
        )
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
        mean_embeddings = frequencies @ embeddings[unique_buckets]
        error = _softmax(mean_embeddings @ weights)
        error[np.arange(len(labels)), labels] -= 1
        embeddings[unique_buckets] -= (
            learning_rate * frequencies.T @ (error @ weights.T)
        )
        weights -= learning_rate * mean_embeddings.T @ error / len(labels)
    return embeddings @ weights


def _subword_buckets(letters: np.ndarray) -> np.ndarray:
    """Return the hash bucket for each subword length and start position on the last axis, or 0 where there is none."""
    buckets = np.zeros((_MAX_SUBWORD_LENGTH, *letters.shape), np.uint32)
    in_word = letters != 0
    hashes, valid = np.zeros_like(letters), in_word
    for offset in range(_MAX_SUBWORD_LENGTH):
        count = max(letters.shape[-1] - offset, 0)
        hashes = (
            hashes[..., :count] + letters[..., offset:] + np.uint32(1)
        ) * np.uint32(0x9E3779B1)
        if offset == 1:
            valid = in_word[..., :-1] | in_word[..., 1:]
        elif offset > 1:
            valid = valid[..., :count] & in_word[..., offset - 1 : -1]
        buckets[offset][..., :count] = (hashes >> np.uint32(32 - _BUCKET_BITS)) * valid
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
