"""PII detection by weak supervision: labeling functions, a label model and a classifier.

The corpus is unlabeled. Regex, gazetteer and context labelers vote on every candidate span, and
expectation-maximization estimates each labeler's accuracy from their agreement over the whole corpus. This
yields a probabilistic label for each span. A logistic regression is trained on those labels, using the votes,
the span's shape and its context words as features, so it generalizes to spans the labelers do not cover.

Emails, IP addresses, card numbers and international phone numbers that pass validation are always reported.
The classifier adds spans of other entity types unless they overlap a span that is already reported.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from tallylake.llm.corpus import sanitize_text
from tallylake.llm.fitting import balanced_sample, minimize, sigmoid
from tallylake.llm.pii_labelers import LABELERS, Candidate, find_candidates
from tallylake.llm.workers import Batches, map_batches, map_column, slice_batches
from tallylake.sources.scratch import materialize

# Features 0 to 2n - 1 are the positive and negative votes of the n labelers, 2n is the bias, and the rest are hashed.
_BIAS_INDEX = 2 * len(LABELERS)
_NUM_FEATURES = 2**18
# Prior on each labeler's accuracy, and the strength of that prior as a pseudo-count of votes.
_ASSUMED_RELIABILITY, _ASSUMED_VOTES = 0.9, 20
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "base": pa.bool_(),
        "probability": pa.float64(),
    }
)


@dataclass(frozen=True)
class PiiModel:
    reliabilities: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, prior: float = 0.2, sample_spans: int = 50_000
    ) -> "PiiModel":
        """Estimate labeler accuracies from all candidate spans, and train on at most ``sample_spans`` of them.

        ``prior`` is the probability that a candidate span is PII when every labeler abstains.
        """
        texts = documents.select(sanitize_text().alias("text"))
        votes_df = materialize(
            map_batches(
                texts,
                _vote,
                "label string, votes array<byte>, features array<int>, key long",
            )
        )
        # Safe to collect: each vote has three possible values, so there are at most a few thousand distinct vote vectors.
        vote_counts = votes_df.groupBy("votes").count().toArrow()
        accuracies = estimate_labeler_accuracies(
            _to_vote_matrix(vote_counts["votes"]),
            vote_counts["count"].to_numpy(),
            prior,
        )
        sample = (
            balanced_sample(votes_df.distinct(), col("key"), sample_spans)
            .toArrow()
            .sort_by("key")
        )
        weights = _train(sample, _log_odds(accuracies), _log_odds(prior))
        return cls(
            {
                labeler.__name__: float(accuracy)
                for labeler, accuracy in zip(LABELERS, accuracies)
            },
            weights,
        )

    def find(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and PII ``spans``, ordered by kind and start.

        Offsets are in code points, with the end exclusive.
        """
        spans = map_column(
            documents.sparkSession,
            partial(_listed, self),
            _SPANS_SCHEMA,
            sanitize_text(),
        )
        return documents.select("doc_id", spans.alias("spans"))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Replace each PII span with its entity type, such as ``[EMAIL]``, keeping all rows and columns.

        Overlapping spans are merged and take the type of the one that starts first. Null text stays null. If
        there is an ``n_chars`` column, it is updated for the rows whose text changes.
        """
        redacted_text = map_column(
            documents.sparkSession, partial(_masked, self), "string", sanitize_text()
        )
        updates = {"text": coalesce(redacted_text, "text")}
        if "n_chars" in documents.columns:
            updates["n_chars"] = coalesce(
                length(redacted_text).cast(documents.schema["n_chars"].dataType),
                "n_chars",
            )
        return documents.withColumns(updates)

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the spans detected in each text as ``(kind, start, end, base, probability)`` tuples."""
        results = []
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            candidates_by_row = groupby(
                sorted(find_candidates(batch["text"]), key=itemgetter(0)), itemgetter(0)
            )
            accepted_by_row = {
                row: self._accepted([span for _, span in group])
                for row, group in candidates_by_row
            }
            results += [accepted_by_row.get(row, []) for row in range(len(batch))]
        return results

    def _accepted(self, candidates: Sequence[Candidate]) -> list[tuple]:
        probabilities = sigmoid(
            np.array([self.weights[_described(span)[1]].sum() for span in candidates])
        ).tolist()
        covered = bytearray(max(span.end for span in candidates))
        accepted = []
        for index in sorted(
            range(len(candidates)),
            key=lambda index: (not candidates[index].kind.base, -probabilities[index]),
        ):
            span = candidates[index]
            if span.kind.base or (
                probabilities[index] >= 0.5
                and covered.find(1, span.start, span.end) < 0
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                accepted.append(
                    (
                        index,
                        (
                            span.kind.name,
                            span.start,
                            span.end,
                            span.kind.base,
                            probabilities[index],
                        ),
                    )
                )
        return [span for _, span in sorted(accepted)]


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float, steps: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy on its non-abstaining votes, given distinct vote vectors and their counts.

    Labeler errors are assumed to be independent, and accuracies are clipped to [0.5, 0.99]. Vectors with a single
    vote are ignored, because no other labeler confirms or contradicts it.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], _ASSUMED_RELIABILITY)
    total_votes = counts @ (votes != 0)
    for _ in range(steps):
        posteriors = sigmoid(_log_odds(prior) + votes @ _log_odds(accuracies))
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        accuracies = np.clip(
            (correct_votes + _ASSUMED_RELIABILITY * _ASSUMED_VOTES)
            / (total_votes + _ASSUMED_VOTES),
            0.5,
            0.99,
        )
    return accuracies


def _train(sample: pa.Table, vote_weights: np.ndarray, bias: float) -> np.ndarray:
    """Fit a logistic regression to the probabilistic labels, L2-regularized towards the labelers' weighted vote."""
    model_weights = np.zeros(_NUM_FEATURES)
    model_weights[: _BIAS_INDEX + 1] = [*vote_weights, *-vote_weights, bias]
    votes = _to_vote_matrix(sample["votes"])
    feature_lists = sample["features"].combine_chunks()
    active_features, features = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    rows = feature_lists.value_parent_indices().to_numpy()
    # Add a copy of each span without its vote features. Otherwise the votes alone explain the labels and the
    # other features get no training signal.
    is_non_vote = active_features[features] >= _BIAS_INDEX
    rows, features = np.append(rows, rows[is_non_vote] + len(votes)), np.append(
        features, features[is_non_vote]
    )
    targets = np.tile(sigmoid(bias + votes @ vote_weights), 2)
    sample_weights = np.tile(np.where(votes.any(axis=1), 1, 0.1), 2)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        error = sample_weights * (
            sigmoid(np.bincount(rows, weights[features], len(targets))) - targets
        )
        gradient = np.bincount(features, error[rows], len(active_features)) + (
            weights - model_weights[active_features]
        )
        return np.where(active_features == _BIAS_INDEX, 0, gradient)

    model_weights[active_features] = minimize(
        compute_gradient, model_weights[active_features], 60
    )
    return model_weights


def _described(span: Candidate) -> tuple[list[int], list[int]]:
    """Return a span's votes and features.

    Neither depends on the offsets, so those are zeroed to get cache hits on repeated boilerplate.
    """
    return _compute_votes_and_features(span._replace(start=0, end=0))


@lru_cache(maxsize=1024)
def _compute_votes_and_features(span: Candidate) -> tuple[list[int], list[int]]:
    votes = [labeler(span) for labeler in LABELERS]
    shape = re.sub(
        "[0-9]+", "9", re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", span.text))
    )
    feature_names = [
        f"shape {shape[:12]} {len(span.text).bit_length()}",
        *(
            f"before {distance} {word}"
            for distance, word in enumerate(reversed(span.before))
        ),
        *(f"after {word}" for word in span.after),
    ]
    hashes = (zlib.crc32(f"{span.kind.name} {name}".encode()) for name in feature_names)
    vote_features = [
        index + len(LABELERS) * (vote < 0) for index, vote in enumerate(votes) if vote
    ]
    return votes, [
        *vote_features,
        _BIAS_INDEX,
        *(_BIAS_INDEX + 1 + h % (_NUM_FEATURES - _BIAS_INDEX - 1) for h in hashes),
    ]


def _vote(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        spans = [span for _, span in find_candidates(batch["text"])]
        featurized = list(map(_described, spans))
        yield pa.record_batch(
            {
                "label": pa.array([span.kind.name for span in spans], pa.string()),
                "votes": pa.array(
                    [votes for votes, _ in featurized], pa.list_(pa.int8())
                ),
                "features": pa.array(
                    [features for _, features in featurized], pa.list_(pa.int32())
                ),
                "key": pa.array(
                    [
                        zlib.crc32(f"{span.before}{span.text}".encode())
                        for span in spans
                    ],
                    pa.int64(),
                ),
            }
        )


def _listed(model: PiiModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.spans(texts), pa.list_(_SPAN_ARROW_TYPE))


def _masked(model: PiiModel, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid serializing them back to the JVM."""

    def mask_spans(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, *_ in sorted(spans, key=itemgetter(1)):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    redacted = (
        mask_spans(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, model.spans(texts))
    )
    return pa.array(redacted, pa.string())


def _to_vote_matrix(votes: pa.ChunkedArray) -> np.ndarray:
    return votes.combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
