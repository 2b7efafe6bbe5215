"""Load tokenizer files, which are read on the driver and broadcast to the executors."""

import base64
import math
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# The character SentencePiece uses to represent a space within a piece.
_SPACE_MARK = "▁"


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the TOKENIZER_DIR directory."""
    if path is not None:
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"pass the path of a file like {default_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)


def read_byte_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a tiktoken file."""
    lines = resolve_tokenizer_path(path, BYTE_RANKS_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@dataclass(frozen=True)
class PieceVocabulary:
    """The vocabulary of a SentencePiece model.

    ``ids`` maps the text of each non-special piece, with literal spaces, to its id. ``scores`` is
    indexed by id, and ``byte_ids`` by byte value.
    """

    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]

    @classmethod
    def read(cls, path: str | None = None) -> "PieceVocabulary":
        """Read a lossless model: it must have byte fallback and only add a leading space."""
        from sentencepiece import SentencePieceProcessor

        model_path = resolve_tokenizer_path(path, PIECE_MODEL_FILE)
        model = SentencePieceProcessor(model_proto=model_path.read_bytes())
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        sample_text = "Aﬁ  \t"
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} has no byte fallback")
        if model.normalize(sample_text).replace(_SPACE_MARK, " ") != f" {sample_text}":
            raise ValueError(
                f"{model_path} changes text in other ways than by a leading space"
            )
        return cls(ids, [model.get_score(piece_id) for piece_id in piece_ids], byte_ids)

    def log_probabilities(self) -> dict[str, float]:
        """Return the unigram log probability of each piece.

        Scores from a unigram model are returned unchanged. A BPE model only ranks its pieces, so
        probabilities follow Zipf's law: proportional to 1/n for the piece at rank n.
        """
        scores = {piece: self.scores[piece_id] for piece, piece_id in self.ids.items()}
        if not all(score.is_integer() for score in scores.values()):
            return scores
        ranked = sorted(scores, key=scores.get, reverse=True)
        total = sum(1 / rank for rank in range(1, len(ranked) + 1))
        return {piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)}
