"""SentencePiece encoding with seeded BPE-dropout, and decoding.

A text starts as single characters. A priority queue holds the candidate merges of adjacent symbols,
which are popped by highest score, then leftmost position, until the queue is empty. With dropout, a
hash of the document key, the position and the merged piece determines whether a merge is skipped.
The same word can therefore be segmented differently at each occurrence, while a retried task still
produces the same ids.

Each pre-token has its own queue, and pre-tokens of equal length are processed as a vectorized batch.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from rxmirror.llm.documents import valid_utf8_text
from rxmirror.llm.spelling import Alphabet, SymbolSequence, pack_pair_keys, utf8_lengths
from rxmirror.llm.vocabulary import PieceVocabulary
from rxmirror.llm.workers import add_columns_by_batch

_NO_MERGE = np.iinfo(np.int32).max
# Scanning for each best merge is quadratic in pre-token length, so longer pre-tokens use a heap.
_MAX_LINEAR_SCAN_LENGTH = 20
# The increment and the multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_UINT64_MASK = (1 << 64) - 1


def keyed_hash(key, value):
    """Return a well-mixed 64-bit hash of two integers, or element-wise of two uint64 arrays."""
    mixed = (key + value * _STEP) & _UINT64_MASK
    mixed = (mixed ^ mixed >> 30) * _FIRST_MIX & _UINT64_MASK
    return (mixed ^ mixed >> 27) * _SECOND_MIX & _UINT64_MASK


def is_merge_dropped(key, position, piece, dropout: float):
    """Return whether dropout skips the merge into ``piece`` at ``position`` for pre-token ``key``."""
    return keyed_hash(key, position << 32 | piece) >> 32 < round(dropout * (1 << 32))


class MergeTable(Alphabet):
    """Lookup table from a pair of pieces to the merged piece and its merge rank."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__(vocabulary)
        ids = vocabulary.ids
        # Sentinel for a position whose character was merged into the symbol on its left.
        self.absorbed = self.border + 1
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.merges = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        rank = np.unique(np.negative(vocabulary.scores), return_inverse=True)[1]
        self.urgency = np.append(rank, _NO_MERGE).astype(np.int32)
        self._pairs = pd.Index(list(self.merges), np.int64)
        self._products = np.array([*self.merges.values(), self.unknown], np.int64)

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or ``unknown`` if there is no merge."""
        return self._products[self._pairs.get_indexer(pack_pair_keys(left, right))]


def _merge_vectorized(
    table: MergeTable, pre_tokens: np.ndarray, keys: np.ndarray, dropout: float
) -> np.ndarray:
    """Merge all rows of ``pre_tokens``, popping one candidate per row per step until none remain.

    The rows form a single doubly linked list of symbols, with a separator after each row.
    """
    padded = np.pad(pre_tokens, ((0, 0), (0, 1)), constant_values=table.border)
    symbols, width = padded.ravel(), padded.shape[1]
    prev_idx = np.arange(-1, symbols.size - 1)
    next_idx = np.arange(1, symbols.size + 1)
    candidates = table.products(symbols, np.roll(symbols, -1))
    ranks = table.urgency[candidates]
    active_rows = np.arange(len(padded))
    while active_rows.size:
        positions = ranks.reshape(-1, width).take(active_rows, axis=0).argmin(axis=1)
        left = active_rows * width + positions
        merged_ids = candidates[left]
        has_candidate = ranks[left] < _NO_MERGE
        is_dropped = is_merge_dropped(
            keys[active_rows],
            positions.view(np.uint64),
            merged_ids.view(np.uint64),
            dropout,
        )
        ranks[left] = _NO_MERGE
        active_rows = active_rows.compress(has_candidate)
        left = left.compress(has_candidate & ~is_dropped)
        right = next_idx[left]
        successor = next_idx[right]
        symbols[left], symbols[right], ranks[right] = (
            candidates[left],
            table.absorbed,
            _NO_MERGE,
        )
        next_idx[left], prev_idx[successor] = successor, left
        pair_left = np.append(prev_idx[left], left)
        pair_right = np.append(left, successor)
        new_candidates = table.products(symbols[pair_left], symbols[pair_right])
        candidates[pair_left], ranks[pair_left] = (
            new_candidates,
            table.urgency[new_candidates],
        )
    return padded[:, :-1]


def _merge_by_heap(
    table: MergeTable, pre_token: list[int], key: int, dropout: float
) -> list[int]:
    symbols = [*pre_token, table.border]
    prev_idx = list(range(-1, len(pre_token)))
    next_idx = [*range(1, len(symbols)), 0]
    heap: list[tuple[int, int, int]] = []

    def get_candidate(left: int) -> int | None:
        return table.merges.get(symbols[left] << 32 | symbols[next_idx[left]])

    def push_candidate(left: int) -> None:
        if (piece := get_candidate(left)) is not None:
            heapq.heappush(heap, (int(table.urgency[piece]), left, piece))

    for left in range(len(pre_token)):
        push_candidate(left)
    while heap:
        _, left, piece = heapq.heappop(heap)
        if get_candidate(left) == piece and not is_merge_dropped(
            key, left, piece, dropout
        ):
            right = next_idx[left]
            symbols[left], symbols[right] = piece, table.absorbed
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return symbols[:-1]


def _to_piece_ids(
    table: MergeTable, merged: SymbolSequence
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece ids, with byte fallback for unknown characters, and the count per chunk."""
    positions = np.flatnonzero(merged.symbols <= table.unknown)
    symbols = merged.symbols[positions]
    is_unknown = symbols == table.unknown
    unknown_chars = merged.characters[positions[is_unknown]]
    ids_per_symbol = np.ones(len(symbols), np.int64)
    ids_per_symbol[is_unknown] = utf8_lengths(unknown_chars)
    ids = np.repeat(symbols, ids_per_symbol)
    fallback_bytes = np.frombuffer(
        unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ids == table.unknown] = table.byte_ids[fallback_bytes]
    offsets = np.append(0, np.cumsum(ids_per_symbol))[
        np.searchsorted(positions, merged.borders)
    ]
    return ids, np.diff(offsets)


def _merge_in_place(
    table: MergeTable, sequence: SymbolSequence, keys: np.ndarray, dropout: float
) -> None:
    """Apply merges in place, keying pre-tokens by full-text offset so chunking has no effect."""
    symbols = sequence.symbols
    starts = sequence.cuts[:-1]
    lengths = np.diff(sequence.cuts)
    chunk_idx = np.cumsum(symbols[starts] == table.border) - 1
    text_offsets = starts - sequence.borders[chunk_idx] + sequence.offsets[chunk_idx]
    keys = keyed_hash(
        keys.view(np.uint64)[sequence.texts][chunk_idx], text_offsets.view(np.uint64)
    )
    for length in range(2, min(lengths.max(initial=0), _MAX_LINEAR_SCAN_LENGTH) + 1):
        batch_idx = np.flatnonzero(lengths == length)
        positions = starts[batch_idx, None] + np.arange(length)
        symbols[positions] = _merge_vectorized(
            table, symbols[positions], keys[batch_idx], dropout
        )
    for i in np.flatnonzero(lengths > _MAX_LINEAR_SCAN_LENGTH):
        positions = slice(starts[i], starts[i] + lengths[i])
        symbols[positions] = _merge_by_heap(
            table, symbols[positions].tolist(), int(keys[i]), dropout
        )


def encode_texts(
    table: MergeTable, texts: Sequence[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode each text as a list of piece ids. ``keys`` holds one 64-bit dropout key per text."""
    parts = [np.array([], np.int32)]
    counts = np.zeros(len(texts), np.int32)
    for sequence in table.spell(texts):
        _merge_in_place(table, sequence, keys, dropout)
        ids, chunk_counts = _to_piece_ids(table, sequence)
        parts.append(ids)
        np.add.at(counts, sequence.texts, chunk_counts)
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts))


class Decoder:
    """Decodes lists of piece ids back to text."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._nothing = len(vocabulary.scores)
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in vocabulary.ids.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        self._surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self._nothing + 1)]
        )

    def texts(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.values.fill_null(self._nothing).to_numpy()
        is_known = (ids >= 0) & (ids < self._nothing)
        parts = self._surfaces.take(np.where(is_known, ids, self._nothing))
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, parts), b"")
        texts = [
            text.decode(errors="replace").removeprefix(" ")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
    vary_by: Sequence[Column | str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Add a ``piece_ids`` column by encoding each text with the SentencePiece BPE ``model_path``.

    Each candidate merge is skipped with probability ``dropout``, keyed by ``seed`` and the
    ``vary_by`` columns. Without dropout the ids match SentencePiece's, except that a literal U+2581
    uses byte fallback so that it doesn't decode to a space. If ``verify`` is set, the ids are also
    decoded in the same task, and a ``round_trip`` column reports whether the text was recovered.

    Texts are never truncated; null and empty texts produce no ids. Rows with the same text and
    ``vary_by`` values (nulls compare equal) get the same ids. Existing columns are preserved unless
    they share a name with an output column.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    vocabulary = PieceVocabulary.read(model_path)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (MergeTable(vocabulary), Decoder(vocabulary))
    )

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        table, decoder = tokenizer_broadcast.value
        ids = encode_texts(table, texts.to_pylist(), keys.to_numpy(), dropout)
        return [ids, pc.equal(decoder.texts(ids), texts)] if verify else [ids]

    output_schema = "piece_ids array<int>" + ", round_trip boolean" * verify
    dropout_key = xxhash64(lit(seed).cast("long"), *vary_by)
    return add_columns_by_batch(
        docs, output_schema, lambda: encode_batch, valid_utf8_text(), dropout_key
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ``piece_ids``.

    A null or empty list decodes to an empty string. Null, control and out-of-vocabulary ids are
    skipped, and invalid UTF-8 bytes decode to the replacement character. Existing columns are
    preserved unless they are named ``decoded``.
    """
    decoder = Decoder(PieceVocabulary.read(model_path))

    def decode_batch(id_lists: pa.ListArray) -> list[pa.Array]:
        return [decoder.texts(id_lists)]

    ids = col("piece_ids").cast("array<int>")
    return add_columns_by_batch(encoded, "decoded string", lambda: decode_batch, ids)
