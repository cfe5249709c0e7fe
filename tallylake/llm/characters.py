"""Utilities for processing text as arrays of Unicode code points, in blocks of bounded size."""

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

BLOCK_CHARACTERS = 2**20


@dataclass(frozen=True)
class TextBlock:
    """Concatenated texts or chunks of long texts. Part ``i`` starts at offset ``origins[i]`` in text ``rows[i]``."""

    parts: list[str]
    rows: np.ndarray
    origins: np.ndarray

    @cached_property
    def text(self) -> str:
        return "".join(self.parts)

    @cached_property
    def points(self) -> np.ndarray:
        return code_points(self.text)

    @cached_property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets([len(part) for part in self.parts])


def blocks(
    texts: Iterable[str], boundary: re.Pattern, size: int = BLOCK_CHARACTERS
) -> Iterator[TextBlock]:
    """Batch texts into blocks of about ``size`` characters, splitting long texts with :func:`split_text`."""
    parts = []
    row_indices = []
    offsets = []
    buffered_chars = 0
    for row_index, text in enumerate(texts):
        for offset, part in split_text(text, boundary, size):
            parts.append(part)
            row_indices.append(row_index)
            offsets.append(offset)
            buffered_chars += len(part)
            if buffered_chars >= size:
                yield TextBlock(parts, np.array(row_indices), np.array(offsets))
                parts = []
                row_indices = []
                offsets = []
                buffered_chars = 0
    if parts:
        yield TextBlock(parts, np.array(row_indices), np.array(offsets))


def split_text(
    text: str, boundary: re.Pattern, size: int = BLOCK_CHARACTERS
) -> Iterator[tuple[int, str]]:
    """Yield (offset, part) pairs, splitting after the first ``boundary`` match beyond each ``size`` characters.

    Callers must choose a boundary that their processing carries no state across, so splitting does not affect results.
    """
    offset = 0
    while match := boundary.search(text, offset + size):
        yield offset, text[offset : match.end()]
        offset = match.end()
    yield offset, text[offset:]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def fold_case(points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase the code points in the given major Unicode categories and map all others to 0."""
    return _case_folding_table(categories).take(points)


@cache
def _case_folding_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded_points = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0
        for char in characters
    )
    return np.fromiter(folded_points, np.uint32)
