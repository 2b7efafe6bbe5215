"""Convert texts to arrays of vocabulary character ids and split them into pre-tokens.

A piece cannot span two characters that are never adjacent in any vocabulary piece. Splitting at
those points yields short *pre-tokens*, mostly words, that can be segmented independently without
affecting the result.

Segmentation uses about 100 bytes of memory per character, so long texts are processed in *chunks*
of complete pre-tokens.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from rxmirror.llm.vocabulary import PieceVocabulary

_NUM_CODE_POINTS = 0x110000
_CHARACTERS_AT_ONCE = 1 << 20
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.digitize(code_points, _UTF8_LENGTH_THRESHOLDS)


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack pairs of 32-bit integers into 64-bit hash table keys."""
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class SymbolSequence:
    """A batch of concatenated text chunks, each enclosed by separator symbols.

    ``characters`` holds the code points and ``symbols`` their piece ids. ``borders`` holds the
    separator positions and ``cuts`` the pre-token start positions; a separator is its own pre-token.
    For each chunk, ``texts`` holds the index of its text and ``offsets`` its start within that text.
    """

    characters: np.ndarray
    symbols: np.ndarray
    borders: np.ndarray
    cuts: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray


class Alphabet:
    """Maps single characters to piece ids.

    ``unknown`` and ``border`` (the separator) are sentinel ids outside the vocabulary range.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        self.unknown = len(vocabulary.scores)
        self.border = len(vocabulary.scores) + 1
        self._ids = np.full(_NUM_CODE_POINTS, self.unknown, np.int32)
        for piece, piece_id in vocabulary.ids.items():
            if len(piece) == 1:
                self._ids[ord(piece)] = piece_id
        bigrams = {
            ord(a) << 32 | ord(b)
            for piece in vocabulary.ids
            for a, b in pairwise(piece)
        }
        self._neighbours = pd.Index(list(bigrams), np.int64)

    def spell(self, texts: Sequence[str]) -> Iterator[SymbolSequence]:
        """Yield ``texts`` in order as symbol batches, prefixing a space and skipping empty texts."""
        batch, batch_chars = [], 0
        for text_idx, text in enumerate(texts):
            for offset, chunk in self._stretches(f" {text}" if text else ""):
                batch.append((chunk, text_idx, offset))
                batch_chars += len(chunk)
                if batch_chars >= _CHARACTERS_AT_ONCE:
                    yield self._spell(*zip(*batch))
                    batch, batch_chars = [], 0
        if batch:
            yield self._spell(*zip(*batch))

    def _stretches(self, text: str) -> Iterator[tuple[int, str]]:
        start = 0
        while start < len(text):
            end = start + _CHARACTERS_AT_ONCE
            while (
                end < len(text)
                and ord(text[end - 1]) << 32 | ord(text[end]) in self._neighbours
            ):
                end += 1
            yield start, text[start:end]
            start = end

    def _spell(
        self, chunks: Sequence[str], text_indices: Sequence[int], offsets: Sequence[int]
    ) -> SymbolSequence:
        delimited = [f"\0{chunk}" for chunk in [*chunks, ""]]
        lengths = np.array([len(text) for text in delimited])
        separator_idx = np.cumsum(lengths) - lengths
        code_points = np.frombuffer(
            "".join(delimited).encode("utf-32-le"), np.uint32
        ).copy()
        symbols = self._ids.take(code_points)
        code_points[separator_idx], symbols[separator_idx] = (
            _NUM_CODE_POINTS,
            self.border,
        )
        is_boundary = (
            self._neighbours.get_indexer(
                pack_pair_keys(code_points[:-1], code_points[1:])
            )
            < 0
        )
        pre_token_starts = np.flatnonzero(np.append(True, is_boundary))
        return SymbolSequence(
            code_points,
            symbols,
            separator_idx,
            pre_token_starts,
            np.array(text_indices),
            np.array(offsets),
        )
