"""Count unigram tokens without materializing them, using dynamic programming over a trie.

The best segmentation of a prefix is independent of its suffix. The distinct pre-tokens in a batch
of texts are therefore inserted into a trie, with one forward score per node shared by all
pre-tokens with that prefix. Each terminal node stores a token count, and a text's count is the sum
over its pre-tokens. The trie is built level by level with vectorized NumPy operations.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from rxmirror.llm.documents import valid_utf8_text
from rxmirror.llm.spelling import Alphabet, SymbolSequence, pack_pair_keys, utf8_lengths
from rxmirror.llm.vocabulary import PieceVocabulary
from rxmirror.llm.workers import add_columns_by_batch

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Deeper levels have too few nodes to vectorize, so each remaining branch is processed separately.
_WIDE_LEVELS = 32


@dataclass(frozen=True)
class _TrieLevel:
    """The trie nodes at one depth. Column j describes the ancestor j levels up (0 is the node).

    ``scores`` and ``tokens`` hold the score and token count of the ancestor's best segmentation.
    ``matches`` holds the id of the piece prefix matching the characters after it, or -1 if none.
    """

    scores: np.ndarray
    tokens: np.ndarray
    matches: np.ndarray


class UnigramCounter:
    """Counts the tokens in each text using a unigram vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._alphabet = Alphabet(vocabulary)
        self._pieces = vocabulary.log_probabilities()
        self._longest = max(map(len, self._pieces))
        self._unknown_score = min(self._pieces.values()) - _UNKNOWN_PENALTY
        prefixes = sorted(
            {piece[: n + 1] for piece in self._pieces for n in range(len(piece))}
        )
        prefix_ids = {prefix: i for i, prefix in enumerate([*prefixes, ""])}
        self._steps = pd.Index(
            [prefix_ids[prefix[:-1]] << 32 | ord(prefix[-1]) for prefix in prefixes]
        )
        self._match_scores = np.array(
            [self._pieces.get(prefix, -np.inf) for prefix in prefix_ids]
        )
        self._empty_match = prefix_ids[""]

    def count(self, texts: Sequence[str]) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for symbols in self._alphabet.spell(texts):
            np.add.at(counts, symbols.texts, self._count_stretches(symbols))
        return counts

    def _count_stretches(self, symbols: SymbolSequence) -> np.ndarray:
        offsets = 4 * np.append(symbols.cuts, len(symbols.characters))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbols.characters)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(symbols.cuts), buffers
        )
        encoded = pre_tokens.dictionary_encode()
        _, offsets, characters = encoded.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // 4
        counts = self._terminal_counts(np.frombuffer(characters, np.uint32), offsets)
        cumulative_counts = np.cumsum(counts[encoded.indices.to_numpy()])
        boundaries = np.searchsorted(symbols.cuts, symbols.borders)
        return (
            cumulative_counts[boundaries[1:] - 1] - cumulative_counts[boundaries[:-1]]
        )

    def _terminal_counts(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token delimited by ``offsets`` in ``characters``."""
        lengths = np.diff(offsets)
        counts = np.zeros_like(lengths)
        pending = np.arange(len(lengths))
        nodes = np.zeros_like(pending)
        level = _TrieLevel(
            np.zeros((1, 1)), np.zeros((1, 1), int), np.full((1, 1), self._empty_match)
        )
        for depth in range(min(lengths.max(), _WIDE_LEVELS)):
            nodes, edges = pd.factorize(
                pack_pair_keys(nodes, characters[offsets[pending] + depth])
            )
            level = self._children(level, edges >> 32, edges & 0xFFFFFFFF)
            is_terminal = lengths[pending] == depth + 1
            counts[pending[is_terminal]] = level.tokens[nodes[is_terminal], 0]
            pending = pending[~is_terminal]
            nodes = nodes[~is_terminal]
        for index, node in zip(pending, nodes, strict=True):
            text = (
                characters[offsets[index] : offsets[index + 1]]
                .tobytes()
                .decode("utf-32-le")
            )
            counts[index] = self._follow(text, level.scores[node], level.tokens[node])
        return counts

    def _children(
        self, level: _TrieLevel, parents: np.ndarray, characters: np.ndarray
    ) -> _TrieLevel:
        """Score each child node over all pieces ending at it. Ties go to the longest piece."""
        scores = level.scores[parents]
        tokens = level.tokens[parents]
        keys = pack_pair_keys(level.matches[parents], characters[:, None])
        matches = self._steps.get_indexer(keys.ravel()).reshape(keys.shape)
        piece_scores = self._match_scores[matches]
        is_unknown = np.isinf(piece_scores[:, 0])
        piece_scores[is_unknown, 0] = self._unknown_score
        totals = scores + piece_scores
        nodes = np.arange(len(parents))
        best = totals.shape[1] - 1 - totals[:, ::-1].argmax(axis=1)
        added_tokens = np.where(is_unknown & (best == 0), utf8_lengths(characters), 1)
        empty_matches = np.full_like(best, self._empty_match)
        child_state = (
            totals[nodes, best],
            tokens[nodes, best] + added_tokens,
            empty_matches,
        )
        matrices = map(
            np.column_stack, zip(child_state, (scores, tokens, matches), strict=True)
        )
        return _TrieLevel(*(matrix[:, : self._longest] for matrix in matrices))

    def _follow(self, pre_token: str, scores: np.ndarray, tokens: np.ndarray) -> int:
        """Continue the recurrence from the last vectorized level to the end of ``pre_token``."""
        ancestors = deque(
            zip(scores.tolist(), tokens.tolist(), strict=True), self._longest
        )
        for position in range(_WIDE_LEVELS, len(pre_token)):
            score, count = ancestors[0]
            best = score + self._unknown_score, count + len(
                pre_token[position].encode()
            )
            for lookback, (score, count) in enumerate(ancestors):
                piece_score = self._pieces.get(
                    pre_token[position - lookback : position + 1]
                )
                if piece_score is not None and score + piece_score >= best[0]:
                    best = score + piece_score, count + 1
            ancestors.appendleft(best)
        return ancestors[0][1]


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each text's most likely segmentation.

    ``model_path`` is a SentencePiece model, scored by ``PieceVocabulary.log_probabilities``. An
    out-of-vocabulary character counts as one token per UTF-8 byte.

    Rows are counted independently, without truncation or deduplication, and regardless of id. Null
    and empty texts count as 0. An existing ``n_tokens`` is replaced; other columns are preserved.
    """
    sc = docs.sparkSession.sparkContext
    counter = sc.broadcast(UnigramCounter(PieceVocabulary.read(model_path)))

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(counter.value.count(texts.to_pylist()))]

    return add_columns_by_batch(
        docs, "n_tokens long", lambda: count_batch, valid_utf8_text()
    )
