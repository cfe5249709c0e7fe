"""Load word encoders from vocabulary files, either ``tokenizers`` JSON or SentencePiece models."""

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path

from tallylake.llm.lattice import PieceLattice
from tallylake.llm.tokenizer import (
    ByteLevelTokenizer,
    WordEncoder,
    require_byte_level,
    split_ids,
)


class SentencePieceWordEncoder(PieceLattice):
    """Splits words like ``PieceLattice``, but encodes them with SentencePiece, which handles words of any length."""

    def encode_words(self, words: list[str]) -> list[bytes]:
        encoded = self._verbatim.encode(words, num_threads=1)
        return split_ids(list(chain.from_iterable(encoded)), list(map(len, encoded)))


def read_tokenizer_definition(path: str) -> bytes:
    """Read and validate a vocabulary file, returning bytes that are serialized with the tasks that need them.

    A SentencePiece model must have byte pieces. Without them, a single unknown piece can span several words.
    """
    definition = Path(path).read_bytes()
    if _is_json(definition):
        require_byte_level(json.loads(definition))
    elif not SentencePieceWordEncoder(definition).has_byte_pieces:
        raise ValueError("the SentencePiece model must have byte pieces")
    return definition


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> WordEncoder:
    """Build the tokenizer for a definition. The result is cached so that a worker reuses it across tasks."""
    return (
        ByteLevelTokenizer(definition)
        if _is_json(definition)
        else SentencePieceWordEncoder(definition)
    )


def _is_json(definition: bytes) -> bool:
    return definition.lstrip().startswith(b"{")
