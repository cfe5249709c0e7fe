"""Tokenization that encodes each distinct word once.

A subword tokenizer never merges characters across certain boundaries, such as the start of a word. The segments
between those boundaries repeat throughout a corpus, so each distinct one is encoded once and its ids are reused.
Token ids are packed as little-endian uint32 bytes, which Spark can slice and check without unpacking them.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from itertools import groupby, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallylake.llm.characters import TextBlock, blocks, lengths_to_offsets

ID_BYTES = 4

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64
# The tokenizers library uses hundreds of bytes of memory per input byte, so limit each call to about this size.
_CHARACTERS_PER_CALL = 2**14

_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _BLANK = range(5)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def split_ids(ids: Iterable[int], counts: Iterable[int]) -> list[bytes]:
    """Split token ids into consecutive runs of the given lengths, each packed as bytes."""
    packed = np.asarray(ids, "<u4").tobytes()
    return [
        packed[start:end]
        for start, end in pairwise((lengths_to_offsets(counts) * ID_BYTES).tolist())
    ]


class WordEncoder(ABC):
    """Encodes texts word by word, with a bounded cache of encoded words shared across calls."""

    # A long text can safely be split after any match of this pattern.
    boundary: re.Pattern

    def __init__(self) -> None:
        self._known: dict[str, bytes] = {}

    def normalize(self, text: str) -> str:
        """Normalize a complete text before it is split into words."""
        return text

    @abstractmethod
    def word_starts(self, block: TextBlock) -> np.ndarray:
        """Return a boolean mask of the characters that start a word. Every part of the block starts a new word."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word."""

    def words(self, block: TextBlock) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the block's words in order, dictionary-encoded, and the word offsets that delimit its parts."""
        utf8_bytes = block.text.encode()
        starts = self.word_starts(block)
        byte_starts = np.zeros(len(utf8_bytes), bool)
        byte_starts[np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80] = starts
        offsets = np.append(np.flatnonzero(byte_starts), len(utf8_bytes)).astype(
            np.int32
        )
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
        )
        return words.dictionary_encode(), np.searchsorted(
            np.flatnonzero(starts), block.bounds
        )

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Return the packed token ids of each text. The texts must be complete and already normalized."""
        parts_by_row: dict[int, list[bytes]] = {}
        for block in blocks(texts, self.boundary):
            words, bounds = self.words(block)
            ids = pa.array(
                self._recall(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
                pa.binary(),
            )
            parts = pc.binary_join(
                pa.ListArray.from_arrays(bounds, ids.take(words.indices)), b""
            )
            for row, part in zip(block.rows.tolist(), parts.to_pylist()):
                parts_by_row.setdefault(row, []).append(part)
        return [b"".join(parts) for parts in parts_by_row.values()]

    def _recall(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            cache_misses, self.encode_words([words[index] for index in cache_misses])
        ):
            ids[index] = encoded
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = encoded
        return ids


class ByteLevelTokenizer(WordEncoder):
    """A byte-level BPE backed by the ``tokenizers`` library, whose pre-tokens are used as words.

    The ids match the library's ``encode(text, add_special_tokens=False)`` without truncation or padding. As in the
    library, a special token's string inside a text is encoded as that token.
    """

    boundary = re.compile(r"[\w!-~](?=[ \n])")

    def __init__(self, definition: bytes, call_characters: int = _CHARACTERS_PER_CALL):
        super().__init__()
        self._call_characters = call_characters
        config = json.loads(definition)
        require_byte_level(config)
        self._library = Tokenizer.from_buffer(definition)
        self._library.no_truncation()
        self._library.no_padding()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def word_starts(self, block: TextBlock) -> np.ndarray:
        classes = self._classify(block.points)
        special_spans = [
            match.span()
            for start, end in pairwise(block.bounds.tolist())
            for match in self._special.finditer(block.text, start, end)
        ]
        # No pre-tokenization rule applies across the boundary of a part or a special token.
        boundaries = np.zeros(len(classes) + 1, bool)
        boundaries[block.bounds] = True
        boundaries[np.array(special_spans, int)] = True
        starts = boundaries.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run. A space prefixes the next word; any other is its own word.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~boundaries[1:-1]
        )
        starts[last_whitespace] = True
        starts[last_whitespace + 1] = block.points[last_whitespace] != ord(" ")
        for start, end in map(re.Match.span, _CONTRACTION.finditer(block.text)):
            if starts[start] and not boundaries[start + 1 : end].any():
                starts[start + 1], starts[end] = False, True
        for start, end in special_spans:
            starts[start + 1 : end] = False
        return starts[:-1]

    def encode_words(self, words: list[str]) -> list[bytes]:
        encoded = []
        for is_long, group in groupby(words, self._is_long):
            encoded += (
                map(self._encode_long_word, group)
                if is_long
                else self._encode_short_words(list(group))
            )
        return encoded

    def _is_long(self, word: str) -> bool:
        return len(word) > self._call_characters and not self._special.fullmatch(word)

    def _encode_short_words(self, words: list[str]) -> list[bytes]:
        encoded = []
        batch_ids = np.cumsum(list(map(len, words))) // self._call_characters
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(words)]
        ):
            encoding = self._library.encode(
                words[start:end], is_pretokenized=True, add_special_tokens=False
            )
            encoded += split_ids(
                encoding.ids, np.bincount(encoding.word_ids, minlength=end - start)
            )
        return encoded

    def _encode_long_word(self, word: str) -> bytes:
        """Encode a long word one window at a time, re-encoding the last few tokens along with each window.

        A BPE encoding is the only segmentation in which every adjacent pair of tokens re-encodes to itself. It is
        therefore enough to check the pair at the boundary, doubling the lookback until that check passes.
        """
        ids = array("I")
        pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        for start in range(0, len(word), self._call_characters):
            ((window, _),) = pre_tokenizer.pre_tokenize_str(
                word[start : start + self._call_characters]
            )
            lookback = 2
            while True:
                prefix_length = max(len(ids) - lookback, 0)
                tail = self._merged(ids[prefix_length:], window)
                if (
                    not prefix_length
                    or self._merged(boundary_pair := [ids[prefix_length - 1], tail[0]])
                    == boundary_pair
                ):
                    break
                lookback *= 2
            ids[prefix_length:] = array("I", tail)
        return np.asarray(ids, "<u4").tobytes()

    def _merged(self, ids: Iterable[int], suffix: str = "") -> list[int]:
        """Re-encode the text of the given tokens followed by ``suffix``, which must be in the byte-level alphabet."""
        text = "".join(map(self._library.id_to_token, ids)) + suffix
        return [token.id for token in self._library.model.tokenize(text)]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNSEEN]):
            self._classes[code_point] = self._class_of(chr(code_point))
        return self._classes.take(code_points)

    def _class_of(self, character: str) -> int:
        """Classify a character by probing the library's pre-tokenizer, whose Unicode tables may differ from Python's."""
        for character_class, example in (
            (_LETTER, "a"),
            (_NUMBER, "1"),
            (_SYMBOL, "!"),
        ):
            if (
                len(self._library.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return character_class
        return _BLANK


def require_byte_level(config: dict) -> None:
    """Raise ``ValueError`` if :class:`ByteLevelTokenizer` cannot reproduce this tokenizer config's pre-tokenization."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\S\s", token["content"])
        for token in config["added_tokens"]
    )
    if (
        not is_standard_byte_level
        or has_unsupported_tokens
        or config["normalizer"]
        or "merges" not in config["model"]
    ):
        raise ValueError(
            "only byte-level BPE is supported, without a normalizer or special tokens that take in blanks"
        )
