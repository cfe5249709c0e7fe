"""A linear-chain conditional random field (CRF) with binary tags: inside or outside a span.

With two tags, a path's score is the sum of its tagged tokens' scores plus one ``coupling`` for each adjacent
tagged pair; all other transition weights can be absorbed into the token scores. Sequences are concatenated
into one array, and the forward-backward algorithm is vectorized across them.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallylake.llm.fitting import minimize


@dataclass(frozen=True)
class TokenSequences:
    """A batch of sequences. ``opens`` marks their first tokens; token ``tokens[i]`` has feature ``features[i]``."""

    opens: np.ndarray
    tokens: np.ndarray
    features: np.ndarray

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Token indices grouped by position within their sequence, starting from the second position."""
        starts = np.flatnonzero(self.opens)
        lengths = np.diff(starts, append=len(self.opens))
        starts_by_length = starts[np.argsort(-lengths, kind="stable")]
        active_counts = len(starts) - np.cumsum(np.bincount(lengths))
        return [
            starts_by_length[: active_counts[step]] + step
            for step in range(1, len(active_counts) - 1)
        ]


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        sequences: TokenSequences,
        tags: np.ndarray,
        features: int,
        l2_penalty: float = 0.3,
        num_steps: int = 40,
    ) -> "Crf":
        """Maximize the log-likelihood of the tags minus ``l2_penalty`` times half the sum of squared weights."""
        observed_pairs = np.count_nonzero(tags[1:] & tags[:-1] & ~sequences.opens[1:])

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            marginals, expected_pairs = cls(params[2:], *params[:2]).forward_backward(
                sequences
            )
            residuals = marginals - tags
            feature_grad = np.bincount(
                sequences.features, residuals[sequences.tokens], features
            )
            return (
                np.concatenate(
                    [[residuals.sum(), expected_pairs - observed_pairs], feature_grad]
                )
                + l2_penalty * params
            )

        initial_params = np.zeros(features + 2)
        initial_params[0] = np.log((tags.sum() + 1) / (len(tags) + 1000))
        fitted_params = minimize(compute_gradient, initial_params, num_steps)
        return cls(fitted_params[2:], *fitted_params[:2])

    def forward_backward(self, sequences: TokenSequences) -> tuple[np.ndarray, float]:
        """Return each token's marginal probability of being tagged and the expected count of adjacent tagged pairs."""
        scores = self.bias + np.bincount(
            sequences.tokens, self.weights[sequences.features], len(sequences.opens)
        )
        # Messages are odds of tagged versus untagged, so long sequences need no rescaling.
        emission = np.exp(np.clip(scores, -50, 50))
        transition = np.exp(self.coupling)
        forward = emission.copy()
        backward = np.ones(len(emission))
        for indices in sequences.steps:
            prev_odds = forward[indices - 1]
            forward[indices] *= (1 + transition * prev_odds) / (1 + prev_odds)
        for indices in reversed(sequences.steps):
            next_odds = emission[indices] * backward[indices]
            backward[indices - 1] = (1 + transition * next_odds) / (1 + next_odds)
        odds = forward * backward
        marginals = odds / (1 + odds)
        prev_tagged_prob = transition * forward[:-1] / (1 + transition * forward[:-1])
        return marginals, float(
            (marginals[1:] * prev_tagged_prob)[~sequences.opens[1:]].sum()
        )
