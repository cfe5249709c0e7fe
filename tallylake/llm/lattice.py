"""SentencePiece encoding as a Viterbi search for the maximum-weight path through a lattice of pieces.

In a unigram model, an edge's weight is the score of its piece. A BPE model has no such scores, but its encoding
is the only segmentation in which every adjacent pair of pieces re-encodes to the same pair. A BPE edge therefore
has weight 0 if its piece may follow the previous one and -inf otherwise, so one search handles both model types.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallylake.llm.characters import TextBlock, lengths_to_offsets, code_points
from tallylake.llm.tokenizer import WordEncoder, split_ids

_SPACE = "▁"
_WORD_END = re.compile(f"[^{_SPACE}](?={_SPACE})")
# A Unicode noncharacter, so it never occurs in a piece.
_SEPARATOR = "\U0010ffff"
# Appending these protobuf fields to a serialized model disables its dummy prefix and whitespace trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x04\x18\x00\x20\x00"
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_HASH_BITS = 21
# Maximum lattice cells per search. A long run of whitespace can give every chunk around a hundred entry states.
_MAX_CELLS = 2**23


class BoundaryState(NamedTuple):
    """A piece covering the character before a chunk boundary, and its character counts on each side of it."""

    piece: int
    behind: int
    ahead: int


class _Segment(NamedTuple):
    """A text segment that is searched once per entry state."""

    text: str
    entries: Sequence[BoundaryState]


class _ViterbiPaths(NamedTuple):
    """The weight, last piece and last piece length of the best path to each position in a batch of texts.

    These three arrays store ``lanes`` consecutive values per position, one for each entry state of the text.
    """

    lanes: int
    origins: np.ndarray
    points: np.ndarray
    weight: np.ndarray
    last: np.ndarray
    length: np.ndarray


class PieceLattice(WordEncoder):
    """Encoder for normalized text. Words are split between adjacent characters that form no bigram of any piece."""

    def __init__(self, model: bytes):
        super().__init__()
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._verbatim = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALIZER_SPEC
        )
        self._names = processor.id_to_piece(list(range(processor.get_piece_size())))
        self._is_unigram = _is_unigram(processor)
        self.unknown = processor.unk_id()
        self._byte_ids = np.array(
            [piece for piece in range(len(self._names)) if processor.is_byte(piece)],
            np.int32,
        )
        self.has_byte_pieces = bool(len(self._byte_ids))
        self._pieces = {self._names[piece]: piece for piece in self._reachable_pieces()}
        self.longest = max(map(len, self._pieces))
        self.boundary = (
            re.compile("(?!)")
            if any(map(_WORD_END.search, self._pieces))
            else _WORD_END
        )
        self._scores = np.array(
            [processor.get_score(piece) for piece in range(len(self._names))]
        )
        self._scores[self.unknown] = (
            self._scores[list(self._pieces.values())].min() - _UNKNOWN_PENALTY
        )
        self._edges, self._piece_at_node = _build_trie(self._pieces)
        self._joinable = np.zeros(2**_HASH_BITS, bool)
        bigrams = code_points(
            "".join(
                left + right for name in self._pieces for left, right in pairwise(name)
            )
        )
        self._joinable[_hash_bigrams(bigrams[::2], bigrams[1::2])] = True
        # Direct-mapped cache of the piece pairs checked so far and whether each re-encodes to the same pair.
        self._tried = np.full(2**_HASH_BITS, -1)
        self._stay_apart = np.zeros(2**_HASH_BITS, bool)
        self._surfaces = pa.array(
            map(self._surface, range(len(self._names))), pa.binary()
        )

    def normalize(self, text: str) -> str:
        return self._library.normalize(text)

    def word_starts(self, block: TextBlock) -> np.ndarray:
        is_start = np.concatenate([[True], self._separates(block.points), [True]])
        is_start[block.bounds] = True
        return is_start[: len(block.points)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word by running a Viterbi search and backtracing the best path."""
        initial_states = [BoundaryState(self.unknown, 0, 0)]
        groups = self._groups(_Segment(word, initial_states) for word in words)
        return [
            ids for group in groups for ids in self._trace_back(self._search(group))
        ]

    def states(self, text: str, position: int) -> list[BoundaryState]:
        """Return the possible states at a chunk boundary. Each end of the text has a single placeholder state."""
        if position in (0, len(text)):
            return [BoundaryState(self.unknown, 0, 0)]
        states = [
            BoundaryState(
                self._pieces[text[start:end]], position - start, end - position
            )
            for start in range(max(position - self.longest, 0), position)
            for end in range(position, min(start + self.longest, len(text)) + 1)
            if text[start:end] in self._pieces
        ]
        return (
            states
            if text[position - 1] in self._pieces
            else [*states, BoundaryState(self.unknown, 1, 0)]
        )

    def transfer_matrices(
        self, chunks: Sequence[tuple[str, int, int]]
    ) -> list[tuple[np.ndarray, list[BoundaryState]]]:
        """Return the transfer matrix and exit states of each chunk ``text[start:end]``.

        A matrix holds the best path weight from each entry state to each exit state, up to an additive constant:
        all paths agree between the first and last word boundary, so that span is skipped.
        """
        unique_chunks = list(dict.fromkeys(chunks))
        segments = []
        exit_states = []
        matrices = []
        for text, start, end in unique_chunks:
            inner_start = start + self.longest
            splits = (
                inner_start
                + 1
                + np.flatnonzero(
                    self._separates(
                        code_points(text[inner_start : max(end - self.longest, 0)])
                    )
                )
            )
            search_text = (
                text[start : splits[0]] + _SEPARATOR + text[splits[-1] : end]
                if len(splits)
                else text[start:end]
            )
            segments.append(_Segment(search_text, self.states(text, start)))
            exit_states.append(self.states(text, end))
        for group in self._groups(segments):
            paths = self._search(group)
            for segment, end in zip(group, paths.origins[1:] - 1):
                pieces, behind, _ = np.array(exit_states[len(matrices)]).T
                cells = (end - behind) * paths.lanes + np.arange(len(segment.entries))[
                    :, None
                ]
                exit_weights = self._weights(
                    paths.last[cells].ravel(), np.tile(pieces, len(cells))
                )
                matrices.append(paths.weight[cells] + exit_weights.reshape(cells.shape))
        results_by_chunk = dict(zip(unique_chunks, zip(matrices, exit_states)))
        return [results_by_chunk[chunk] for chunk in chunks]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes, stripping the leading space added by normalization."""
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids.flatten())), b""
        )
        if not self.normalize("a").startswith(_SPACE):
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def _separates(self, points: np.ndarray) -> np.ndarray:
        return ~self._joinable[_hash_bigrams(points[:-1], points[1:])]

    def _groups(self, segments: Iterable[_Segment]) -> Iterator[list[_Segment]]:
        """Batch consecutive segments to fit one search. A position uses one cell per lane and at most two per piece."""
        group, num_positions, num_lanes = [], 0, 0
        for segment in segments:
            num_positions = num_positions + len(segment.text)
            num_lanes = max(num_lanes, len(segment.entries))
            if group and num_positions * (num_lanes + 2 * self.longest) > _MAX_CELLS:
                yield group
                group = []
                num_positions = len(segment.text)
                num_lanes = len(segment.entries)
            group.append(segment)
        if group:
            yield group

    def _search(self, segments: Sequence[_Segment]) -> _ViterbiPaths:
        """Run the Viterbi (max-plus) forward pass, vectorized over all segments and entry states."""
        texts, entry_states = zip(*segments)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        entry_counts = np.fromiter(map(len, entry_states), int)
        points = code_points(_SEPARATOR.join([*texts, ""]))
        positions = np.arange(len(points)) - np.repeat(offsets[:-1], np.diff(offsets))
        ends, lengths, pieces = self._matches(points, np.flatnonzero(positions[1:] > 0))
        steps = positions[ends].astype(np.min_scalar_type(positions.max()))
        edge_order = np.argsort(steps, kind="stable")

        num_lanes = int(entry_counts.max())
        best_weight = np.full(len(points) * num_lanes, -np.inf)
        last_piece = np.full(len(points) * num_lanes, self.unknown, np.int32)
        last_length = np.zeros(len(best_weight), np.int16)
        entry_pieces, _, ahead = (
            np.fromiter(chain.from_iterable(chain.from_iterable(entry_states)), int)
            .reshape(-1, 3)
            .T
        )
        entry_lanes = np.arange(len(ahead)) - np.repeat(
            lengths_to_offsets(entry_counts)[:-1], entry_counts
        )
        entry_cells = (
            np.repeat(offsets[:-1], entry_counts) + ahead
        ) * num_lanes + entry_lanes
        best_weight[entry_cells], last_piece[entry_cells] = 0, entry_pieces
        for start, stop in pairwise(lengths_to_offsets(np.bincount(steps))):
            edges = edge_order[start:stop]
            source = (
                ((ends[edges] - lengths[edges]) * num_lanes)[:, None]
                + np.arange(num_lanes)
            ).ravel()
            reachable = np.flatnonzero(best_weight[source] > -np.inf)
            source = source[reachable]
            edges = edges[reachable // num_lanes]
            target = ends[edges] * num_lanes + reachable % num_lanes
            piece = pieces[edges]
            path_weight = best_weight[source] + self._weights(last_piece[source], piece)
            np.maximum.at(best_weight, target, path_weight)
            # Edges are ordered shortest first, so ties resolve to the path with the longest last piece.
            best = np.flatnonzero(path_weight == best_weight[target])
            last_piece[target[best]], last_length[target[best]] = (
                piece[best],
                lengths[edges[best]],
            )
        return _ViterbiPaths(
            num_lanes, offsets, points, best_weight, last_piece, last_length
        )

    def _trace_back(self, paths: _ViterbiPaths) -> list[bytes]:
        on_path = np.zeros(len(paths.last), bool)
        positions = paths.origins[1:] - 1
        while len(positions := positions[paths.length[positions] > 0]):
            on_path[positions] = True
            positions = positions - paths.length[positions]
        ends = np.flatnonzero(on_path)
        ids = paths.last[ends]
        id_counts = np.ones(len(ends), int)
        if self.has_byte_pieces:
            is_unknown = ids == self.unknown
            utf8_chars = [
                chr(point).encode() for point in paths.points[ends[is_unknown] - 1]
            ]
            id_counts[is_unknown] = [len(char_bytes) for char_bytes in utf8_chars]
            ids = np.repeat(ids, id_counts)
            ids[ids == self.unknown] = self._byte_ids[
                np.frombuffer(b"".join(utf8_chars), np.uint8)
            ]
        return split_ids(
            ids,
            np.diff(
                lengths_to_offsets(id_counts)[np.searchsorted(ends, paths.origins)]
            ),
        )

    def _matches(
        self, points: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the end, length and id of every piece at ``starts``. Out-of-vocabulary characters match as unknown."""
        matches = []
        nodes = np.zeros(len(starts), np.int64)
        for length in range(1, self.longest + 1):
            nodes = (
                pc.index_in(nodes << 21 | points[starts + length - 1], self._edges)
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            pieces = self._piece_at_node[nodes]
            if length == 1:
                pieces[pieces < 0] = self.unknown
            matched = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    starts[matched] + length,
                    np.full(len(matched), length, np.int16),
                    pieces[matched],
                )
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0].astype(np.int64)
            if not len(starts):
                break
        return tuple(map(np.concatenate, zip(*matches)))

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._is_unigram:
            return self._scores[pieces]
        pair_keys = prev_pieces.astype(np.int64) << 32 | pieces
        slots = _hash_bigrams(prev_pieces, pieces)
        is_allowed = self._stay_apart[slots]
        misses = np.flatnonzero(self._tried[slots] != pair_keys)
        if len(misses):
            new_pairs, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_pairs = np.column_stack(
                [new_pairs >> 32, new_pairs & 0xFFFFFFFF]
            ).tolist()
            pair_texts = [
                self._names[left] + self._names[right] for left, right in new_pairs
            ]
            reencoded = self._verbatim.encode(pair_texts, num_threads=1)
            is_allowed[misses] = np.array(
                [
                    ids == pair or self.unknown in pair
                    for ids, pair in zip(reencoded, new_pairs)
                ]
            )[inverse]
            self._tried[slots[misses]], self._stay_apart[slots[misses]] = (
                pair_keys[misses],
                is_allowed[misses],
            )
        return np.where(is_allowed, 0, -np.inf)

    def _reachable_pieces(self) -> list[int]:
        special_checks = (
            self._library.is_control,
            self._library.is_unknown,
            self._library.is_byte,
            self._library.is_unused,
        )
        pieces = [
            piece
            for piece in range(len(self._names))
            if not any(check(piece) for check in special_checks)
        ]
        if self._is_unigram:
            return pieces
        reencoded = self._verbatim.encode(
            [self._names[piece] for piece in pieces], num_threads=1
        )
        return [piece for piece, ids in zip(pieces, reencoded) if ids == [piece]]

    def _surface(self, piece: int) -> bytes:
        if self._library.is_byte(piece):
            return bytes([int(self._names[piece][1:-1], 16)])
        if self._library.is_control(piece) or piece == self.unknown:
            return self._library.decode([piece]).encode()
        return self._names[piece].replace(_SPACE, " ").encode()


@lru_cache(maxsize=1)
def load_lattice(model: bytes) -> PieceLattice:
    """Build the lattice for a serialized model, cached so that a worker reuses it across tasks."""
    return PieceLattice(model)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary of consecutive transfer matrices, including both ends.

    Max-plus multiplication is associative, so adjacent matrices are multiplied pairwise in a tree reduction. As
    the recursion unwinds, the entry and exit states of each product determine the state between its two factors.
    """
    if len(matrices) == 1:
        return [0, 0]
    pair_weights = [
        left[:, :, None] + right[None, :, :]
        for left, right in zip(matrices[::2], matrices[1::2])
    ]
    outer_states = find_best_states(
        [
            *(weights.max(axis=1) for weights in pair_weights),
            *matrices[2 * len(pair_weights) :],
        ]
    )
    states = []
    for weights, entry_state, exit_state in zip(
        pair_weights, outer_states, outer_states[1:]
    ):
        states += [entry_state, int(weights[entry_state, :, exit_state].argmax())]
    return states + outer_states[len(pair_weights) :]


def _build_trie(pieces: dict[str, int]) -> tuple[pa.Array, np.ndarray]:
    """Return the trie's edges and each node's piece id (or -1). Edge ``i`` (parent, char) leads to node ``i + 1``."""
    nodes = {"": 0}
    for name in pieces:
        for length in range(1, len(name) + 1):
            nodes.setdefault(name[:length], len(nodes))
    edges = [nodes[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in nodes if prefix]
    return pa.array(edges, pa.int64()), np.array(
        [pieces.get(prefix, -1) for prefix in nodes], np.int32
    )


def _hash_bigrams(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = (
        left.astype(np.uint32) * np.uint32(0x85EBCA6B) + right.astype(np.uint32)
    ) * np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - _HASH_BITS)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True
