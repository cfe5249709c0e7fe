"""Toxic span detection with a linear-chain conditional random field (CRF), and document scoring from its marginals.

The CRF tags the words of each sentence using lexical and neighbouring-word features, and is trained on
token-level labels. Labels are usually document-level, so token labels are inferred first: a noisy-or model
finds the words and prefixes that explain the toxic documents and are absent from clean ones.

A document's score is a logistic function of its expected toxic word count (from forward-backward), its
maximum marginal, and its length. That function is fitted on out-of-fold CRF predictions, so it learns
how much weight to give an isolated offensive word in a long text.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallylake.llm.characters import TextBlock, blocks, lengths_to_offsets, fold_case
from tallylake.llm.corpus import sanitize_text
from tallylake.llm.crf import TokenSequences, Crf
from tallylake.llm.fitting import balanced_sample, collect_texts, minimize, sigmoid
from tallylake.llm.workers import map_column, iter_strings
from tallylake.operators.versions import get_earliest_records

_SENTENCE_TERMINATORS = ".!?\n。"
_SENTENCE_END = re.compile(f"[{_SENTENCE_TERMINATORS}]")
# Longer sentences are split into several sequences, since forward-backward takes one step per token of the longest.
_MAX_SEQUENCE_LENGTH = 100
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_HASH_BASE = 0x9E3779B97F4A7C15
_TRAINING_TOKENS = 150_000
_ASSUMED_CLEAN = 5
_CUE_STEPS = 8
_LEAST_STRENGTH = 0.07
# Intercept, log1p(expected toxic words), max marginal, log1p(word count). One high-confidence word flags a document.
_PRIOR_SCORING_WEIGHTS = np.array([-3.0, 4.0, 1.0, 0.0])
_RESULT_SCHEMA = "struct<score: double, spans: array<struct<start: long, end: long, probability: double>>>"


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each token's row, offsets, sequence-start flag (``opens``) and word type ID (``kinds``).

    ``spellings`` has one row per word type: hashes of the lowercased word and its prefixes, 0 if the word is too short.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opens: np.ndarray
    kinds: np.ndarray
    spellings: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> "Words":
        chars = fold_case(block.points, "LMN")
        in_word = chars != 0
        continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
            : len(in_word) + 1
        ]
        continues_word[block.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        is_start = np.zeros(len(starts) + 1, bool)
        terminators = np.flatnonzero(
            np.isin(
                block.points, [ord(char) for char in _SENTENCE_TERMINATORS], kind="sort"
            )
        )
        is_start[
            np.searchsorted(starts, np.concatenate([block.bounds, terminators]))
        ] = True
        sentence_starts = np.flatnonzero(is_start)
        is_start |= (
            np.arange(len(is_start)) - sentence_starts[np.cumsum(is_start) - 1]
        ) % _MAX_SEQUENCE_LENGTH == 0
        offsets = lengths_to_offsets(ends - starts) * chars.itemsize
        word_chars = chars[in_word]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_chars)]
        type_ids = (
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )
        exemplars = np.zeros(type_ids.max(initial=-1) + 1, int)
        exemplars[type_ids] = np.arange(len(type_ids))
        segment_ids = np.repeat(
            np.arange(len(block.rows)), np.diff(np.searchsorted(starts, block.bounds))
        )
        shift = (block.origins - block.bounds[:-1])[segment_ids]
        positions = (
            array.astype(np.int32)
            for array in (block.rows[segment_ids], starts + shift, ends + shift)
        )
        return cls(
            *positions,
            is_start[:-1],
            type_ids,
            _hash_words_and_prefixes(chars, starts[exemplars], ends[exemplars]),
        )

    def features(self, tokens: np.ndarray) -> np.ndarray:
        """Return the hashes of all features of the given tokens."""
        context_hashes = [
            hashes[self.kinds[neighbours]]
            for hashes, _, neighbours in self._neighbours(tokens)
        ]
        return np.concatenate(
            [self.spellings[self.kinds[tokens]].ravel(), *context_hashes]
        )

    def chains(self, vocabulary: np.ndarray, tokens: np.ndarray) -> TokenSequences:
        """Build CRF input sequences from the given tokens, keeping only the features in ``vocabulary``."""
        lexical_ids = _lookup_indices(self.spellings, vocabulary)
        matched = np.flatnonzero((lexical_ids >= 0).any(axis=1)[self.kinds[tokens]])
        token_ids = [np.repeat(matched, lexical_ids.shape[1])]
        features = [lexical_ids[self.kinds[tokens[matched]]].ravel()]
        for hashes, with_neighbour, neighbours in self._neighbours(tokens):
            token_ids.append(with_neighbour)
            features.append(_lookup_indices(hashes, vocabulary)[self.kinds[neighbours]])
        token_ids = np.concatenate(token_ids)
        features = np.concatenate(features)
        return TokenSequences(
            self.opens[tokens], token_ids[features >= 0], features[features >= 0]
        )

    def _neighbours(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each side, yield the context hash per word type, the indices with a neighbour, and those neighbours."""
        for side, at_boundary in (
            (-1, self.opens),
            (1, np.append(self.opens[1:], True)),
        ):
            indices = np.flatnonzero(~at_boundary[tokens])
            yield self.spellings[:, 0] * np.uint64(_HASH_BASE) + np.uint64(
                2 + side
            ), indices, tokens[indices] + side


@dataclass(frozen=True)
class SpanTagger:
    """A CRF (``field``) and the hashes of the features it has weights for (``known``)."""

    known: np.ndarray
    field: Crf

    @classmethod
    def fit(
        cls,
        texts: Sequence[Words],
        tags: Sequence[np.ndarray],
        train_tokens: Sequence[np.ndarray],
    ) -> "SpanTagger":
        """Train on ``train_tokens``, which form whole sentences. Keep features seen on at least two toxic tokens."""
        toxic_hashes = np.concatenate(
            [
                words.features(idx[tag[idx]])
                for words, tag, idx in zip(texts, tags, train_tokens)
            ]
        )
        hashes, counts = np.unique(toxic_hashes[toxic_hashes != 0], return_counts=True)
        vocab = hashes[counts > 1]
        parts = [words.chains(vocab, idx) for words, idx in zip(texts, train_tokens)]
        offsets = lengths_to_offsets([len(part.opens) for part in parts])
        sequences = TokenSequences(
            np.concatenate([part.opens for part in parts]),
            np.concatenate(
                [part.tokens + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.features for part in parts]),
        )
        return cls(
            vocab,
            Crf.fit(
                sequences,
                np.concatenate([tag[idx] for tag, idx in zip(tags, train_tokens)]),
                len(vocab),
            ),
        )

    def marginals(self, words: Words) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(words.rows))
        return self.field.forward_backward(
            words.chains(self.known, np.arange(len(words.rows)))
        )[0]


@dataclass(frozen=True)
class ToxicityModel:
    tagger: SpanTagger
    scoring: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_documents: int = 6000,
        sample_bytes: int = 10_000_000,
    ) -> "ToxicityModel":
        """Train on a sample of documents labelled ``toxic`` 1 or 0, capped by both document count and size.

        Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic.
        Duplicate IDs keep the text that sorts first. Without toxic examples, the model flags nothing as toxic.
        """
        doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
        doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        sampled_labels = broadcast(
            balanced_sample(doc_labels, col("doc_id"), sample_documents)
        )
        sample = documents.select("doc_id", sanitize_text().alias("text")).join(
            sampled_labels, "doc_id"
        )
        return cls.fit_texts(
            *collect_texts(
                get_earliest_records(sample, ["doc_id"], "text"), sample_bytes
            )
        )

    @classmethod
    def fit_texts(
        cls, texts: Sequence[str], is_toxic: Sequence[bool], num_folds: int = 3
    ) -> "ToxicityModel":
        sample = [Words.of(block) for block in blocks(texts or [""], _SENTENCE_END)]
        is_toxic = np.array(is_toxic or [False])
        fold_ids = np.arange(len(is_toxic)) % num_folds
        features = np.zeros((len(is_toxic), len(_PRIOR_SCORING_WEIGHTS)))
        for held_out in range(num_folds):
            tagger = _train_span_tagger(sample, is_toxic, fold_ids != held_out)
            fold_features = _document_features(
                ((words, tagger.marginals(words)) for words in sample), len(is_toxic)
            )
            features[fold_ids == held_out] = fold_features[fold_ids == held_out]
        # Exclude toxic texts with no detections: they carry no signal about how detections should be weighted.
        is_informative = ~is_toxic | (features[:, 1] > 0)
        features, targets = features[is_informative], is_toxic[is_informative]

        def gradient(weights: np.ndarray) -> np.ndarray:
            return (sigmoid(features @ weights) - targets) @ features + 0.1 * (
                weights - _PRIOR_SCORING_WEIGHTS
            )

        return cls(
            _train_span_tagger(sample, is_toxic, fold_ids >= 0),
            minimize(gradient, _PRIOR_SCORING_WEIGHTS, 500),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, and toxic ``spans`` in code points, end exclusive.

        A span is a run of words that each have a toxic probability of at least 0.5. A text without words scores 0.
        """
        return documents.select(
            "doc_id", self._judged(documents).alias("found")
        ).select("doc_id", "found.*")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return documents.filter(self._judged(documents)["score"] < threshold)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the toxicity score and toxic spans of each text."""
        spans = []

        def tag_blocks() -> Iterator[tuple[Words, np.ndarray]]:
            for words in map(Words.of, blocks(iter_strings(texts), _SENTENCE_END)):
                marginals = self.tagger.marginals(words)
                spans.append(_extract_toxic_spans(words, marginals))
                yield words, marginals

        features = _document_features(tag_blocks(), len(texts))
        rows, *columns = map(np.concatenate, zip(*spans))
        span_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
            pa.StructArray.from_arrays(columns, ["start", "end", "probability"]),
        )
        scores = np.where(features[:, -1] > 0, sigmoid(features @ self.scoring), 0)
        return pa.StructArray.from_arrays([scores, span_lists], ["score", "spans"])

    def _judged(self, documents: DataFrame) -> Column:
        return map_column(
            documents.sparkSession,
            partial(ToxicityModel.judge, self),
            _RESULT_SCHEMA,
            sanitize_text(),
        )


def _hash_words_and_prefixes(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes of words and their prefixes as differences of a single cumulative sum."""
    offsets = lengths_to_offsets(ends - starts)
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], ends - starts)
    powers = np.cumprod(np.full(positions.max(initial=0) + 1, _HASH_BASE, np.uint64))
    terms = chars[np.repeat(starts, ends - starts) + positions] * powers[positions]
    cumulative = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    word_starts = offsets[:-1, None]
    word_ends = offsets[1:, None]
    prefix_ends = word_starts + _PREFIX_LENGTHS
    prefixes = np.where(
        prefix_ends <= word_ends,
        cumulative[np.minimum(prefix_ends, word_ends)] - cumulative[word_starts],
        0,
    )
    return np.hstack(
        [cumulative[word_ends] - cumulative[word_starts] + np.uint64(1), prefixes]
    )


def _lookup_indices(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the index of each hash in a vocabulary of distinct hashes, or -1 if it is absent."""
    return (
        pc.index_in(hashes.ravel(), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )


def _train_span_tagger(
    sample: Sequence[Words], is_toxic: np.ndarray, is_train: np.ndarray
) -> SpanTagger:
    """Infer token labels for the training documents, and fit the CRF on sentences with cues plus a sample of the rest."""
    cues, strengths = _estimate_toxic_cues(sample, is_toxic, is_train)
    clean_probs = np.append(1 - strengths, 1)
    sample_rate = _TRAINING_TOKENS / max(
        sum(np.count_nonzero(is_train[words.rows]) for words in sample), 1
    )
    rng = np.random.default_rng(0)
    tags, train_tokens = [], []
    for words in sample:
        is_cue = (
            clean_probs[_lookup_indices(words.spellings, cues)].prod(axis=1)
            < 1 - _LEAST_STRENGTH
        )[words.kinds]
        sentence_ids = np.cumsum(words.opens) - 1
        is_sampled = rng.random(np.count_nonzero(words.opens)) < sample_rate
        is_sampled[sentence_ids[is_cue]] = True
        tags.append(is_cue & is_toxic[words.rows])
        train_tokens.append(
            np.flatnonzero(is_sampled[sentence_ids] & is_train[words.rows])
        )
    return SpanTagger.fit(sample, tags, train_tokens)


def _estimate_toxic_cues(
    sample: Sequence[Words], is_toxic: np.ndarray, is_train: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return cue hashes and the probability that each makes a document toxic, by EM on a noisy-or model.

    Every word and prefix is smoothed with a pseudo-count of clean documents. This suppresses those that merely
    co-occur with real cues, such as the rare words of a toxic text with near-duplicates. EM stops early because
    at convergence the strongest cues would explain every document, leaving no weight for the other real cues.
    """

    def get_word_hashes(
        words: Words, doc_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.unique(
            (words.rows.astype(np.int64) << 32 | words.kinds)[doc_mask[words.rows]],
            return_counts=True,
        )[0]
        return pairs >> 32, words.spellings[pairs & 0xFFFFFFFF]

    def find_occurrences(
        doc_mask: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = []
        for rows, word_hashes in (get_word_hashes(words, doc_mask) for words in sample):
            indices = _lookup_indices(word_hashes, hashes)
            matches.append((rows[:, None] << 32 | indices)[indices >= 0])
        pairs = np.unique(np.concatenate(matches), return_counts=True)[0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    toxic_hashes = np.concatenate(
        [get_word_hashes(words, is_train & is_toxic)[1].ravel() for words in sample]
    )
    hashes, counts = np.unique(toxic_hashes[toxic_hashes != 0], return_counts=True)
    hashes = hashes[counts > 1]
    doc_ids, cue_ids = find_occurrences(is_train & is_toxic, hashes)
    toxic_freq = np.bincount(cue_ids, minlength=len(hashes))
    doc_freq = (
        toxic_freq
        + np.bincount(
            find_occurrences(is_train & ~is_toxic, hashes)[1], minlength=len(hashes)
        )
        + _ASSUMED_CLEAN
    )
    # Documents containing a neutral word are toxic no more often than the base rate.
    base_rate = is_toxic[is_train].sum() / max(is_train.sum(), 1)
    is_candidate = toxic_freq / doc_freq > base_rate + (1 - base_rate) / 6
    doc_ids = doc_ids[is_candidate[cue_ids]]
    cue_ids = cue_ids[is_candidate[cue_ids]]
    strengths = np.where(is_candidate, 0.1, 0.0)
    for _ in range(_CUE_STEPS):
        toxic_probs = 1 - 0.99 * np.exp(
            np.bincount(doc_ids, np.log1p(-strengths)[cue_ids], len(is_toxic))
        )
        strengths *= (
            np.bincount(cue_ids, 1 / toxic_probs[doc_ids], len(hashes)) / doc_freq
        )
    return hashes[strengths > 0.01], strengths[strengths > 0.01]


def _document_features(
    tagged_blocks: Iterable[tuple[Words, np.ndarray]], num_texts: int
) -> np.ndarray:
    """Compute the scoring features of each text. Marginals below 2% are ignored as noise found in any long text."""
    expected_toxic, max_marginals, word_counts = np.zeros((3, num_texts))
    for words, marginals in tagged_blocks:
        above_noise = marginals >= 0.02
        np.add.at(expected_toxic, words.rows[above_noise], marginals[above_noise])
        np.maximum.at(max_marginals, words.rows[above_noise], marginals[above_noise])
        word_counts += np.bincount(words.rows, minlength=num_texts)
    return np.column_stack(
        [
            np.ones(num_texts),
            np.log1p(expected_toxic),
            max_marginals,
            np.log1p(word_counts),
        ]
    )


def _extract_toxic_spans(words: Words, marginals: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and maximum marginal of each run of toxic words within a sentence."""
    toxic_tokens = np.flatnonzero(marginals >= 0.5)
    run_starts = np.flatnonzero(
        (np.diff(toxic_tokens, prepend=-2) > 1) | words.opens[toxic_tokens]
    )
    ends = np.maximum.reduceat(words.ends[toxic_tokens], run_starts)
    offsets = (
        words.starts[toxic_tokens[run_starts]].astype(np.int64),
        ends.astype(np.int64),
    )
    return (
        words.rows[toxic_tokens[run_starts]],
        *offsets,
        np.maximum.reduceat(marginals[toxic_tokens], run_starts),
    )
