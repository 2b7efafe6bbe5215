"""Score document quality with a factorization machine.

The features are hashed words, structural text statistics and metadata. Pairwise interactions let
the model learn, for example, that a small vocabulary is acceptable in a short text but not in a long
one. The model is trained on a bounded sample of labelled documents and scores the corpus in one scan.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    floor,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from rxmirror.files import Folder
from rxmirror.functions.rows import unique_column_name
from rxmirror.llm.documents import text_or_empty
from rxmirror.llm.factorization import FactorizationMachine, SparseRow, TrainingConfig
from rxmirror.llm.words import split_at_word_boundaries, words_of
from rxmirror.llm.workers import add_columns_by_batch, add_columns_by_row

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            set(string.punctuation) - set(_PROSE_PUNCTUATION),
            "\n",
        )
    ],
    np.float64,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_SHORT_WORD = 3
_LONG_WORD = 20
_MANY_WORDS = 100_000

_NUM_BINS = 10
_METADATA_BUCKETS = 1 << 10
# Word features are numerous and sparse, so they are regularized more strongly than the others.
_WORD_PENALTY, _OTHER_PENALTY = 10.0, 0.5


def _duplicate_ratio(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1]) / max(
        len(hashes), 1
    )


def _word_hashes_and_lengths(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the CRC32 hash and byte length of each word, in text order."""
    hashes, lengths = [], []
    for words in map(words_of, split_at_word_boundaries(data)):
        hashes.append(np.fromiter(map(crc32, words), np.int64, len(words)))
        lengths.append(np.fromiter(map(len, words), np.int32, len(words)))
    return np.concatenate(hashes), np.concatenate(lengths)


def _compute_text_statistics(
    data: bytes, hashes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute text statistics in [0, 1], square-root scaled because small ratios matter most."""
    lines = [line for line in map(bytes.strip, data.splitlines()) if line]
    n_words = max(len(hashes), 1)
    n_lines = max(len(lines), 1)
    byte_counts = sum(
        np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
        for chunk in split_at_word_boundaries(data)
    )
    statistics = [
        *(_BYTE_CLASSES @ byte_counts / max(len(data), 1)),
        (np.log(n_words) / np.log(_MANY_WORDS)) ** 2,
        lengths.sum() / n_words / _LONG_WORD,
        np.count_nonzero(lengths <= _SHORT_WORD) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        _duplicate_ratio(hashes),
        _duplicate_ratio((hashes[:-2] << 30) + (hashes[1:-1] << 15) + hashes[2:]),
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]
    return np.sqrt(np.minimum(statistics, 1))


_NUM_STATISTICS = len(_compute_text_statistics(b"", *_word_hashes_and_lengths(b"")))
_BIN_OFFSETS = _NUM_STATISTICS + (_NUM_BINS + 1) * np.arange(_NUM_STATISTICS)
_METADATA_OFFSET = _NUM_STATISTICS * (_NUM_BINS + 2)
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts a document to a sparse feature vector.

    Words are hashed into ``word_buckets`` buckets. Each statistic contributes both its value and a
    one-hot bin. Each ``metadata`` entry, a column name or SQL expression, is hashed by value, with
    numeric values first binned by order of magnitude. Null is treated as a regular value.
    """

    metadata: Sequence[str] = ()
    word_buckets: int = 1 << 14

    def inputs(self, docs: DataFrame) -> list[Column]:
        """Return the column expressions that supply the arguments to ``row``."""
        buckets_per_field = _METADATA_BUCKETS // max(len(self.metadata), 1)
        buckets = []
        for i, value in enumerate(map(expr, self.metadata)):
            if isinstance(docs.select(value).schema[0].dataType, NumericType):
                value = floor(log2(F.abs(value.cast("double")) + 1))
            buckets.append(
                i * buckets_per_field + pmod(xxhash64(value), lit(buckets_per_field))
            )
        return [text_or_empty().cast("binary"), array(*buckets).cast("array<int>")]

    def row(self, data: bytes, metadata: list[int]) -> SparseRow:
        hashes, lengths = _word_hashes_and_lengths(data)
        buckets, counts = np.unique(hashes % self.word_buckets, return_counts=True)
        statistics = _compute_text_statistics(data, hashes, lengths)
        indices = (
            np.arange(_NUM_STATISTICS),
            _BIN_OFFSETS + (statistics * _NUM_BINS).astype(np.int64),
            _METADATA_OFFSET + np.array(metadata, np.int64),
            _WORD_OFFSET + buckets,
        )
        indicator_values = np.full(
            _NUM_STATISTICS + len(metadata), _NUM_STATISTICS**-0.5
        )
        values = (
            2 * statistics,
            indicator_values,
            np.sqrt(counts / max(len(hashes), 1)),
        )
        return np.concatenate(indices, dtype=np.int32), np.concatenate(
            values, dtype=np.float32
        )

    def penalties(self) -> np.ndarray:
        return np.repeat(
            [_OTHER_PENALTY, _WORD_PENALTY], [_WORD_OFFSET, self.word_buckets]
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Its size depends only on its configuration, not the corpus."""

    features: FeatureExtractor
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: FeatureExtractor = FeatureExtractor(),
        training: TrainingConfig = TrainingConfig(),
        max_examples: int = 10_000,
    ) -> "QualityModel":
        """Train on ``labels``, which has ``doc_id`` and ``label`` (1 for good, 0 for bad) columns.

        At most ``max_examples`` labelled documents, sampled by id hash, are featurized and
        collected to the driver. Other label values, null ids and ids with conflicting labels are
        ignored, and rows are deduplicated by id. If no examples remain, every document scores 0.5.
        """
        sampled_labels_df = (
            labels.select("doc_id", col("label").cast("double"))
            .where(col("doc_id").isNotNull() & col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
            .where(col("label").isin(0, 1))
            .orderBy(xxhash64("doc_id", lit(training.seed)), "doc_id")
            .limit(max_examples)
        )
        training_df = (
            docs.select("doc_id", struct(*features.inputs(docs)).alias("inputs"))
            .join(broadcast(sampled_labels_df), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("inputs").alias("inputs"))
        )
        examples = (
            add_columns_by_row(
                training_df,
                "features array<int>, values array<float>",
                lambda: features.row,
                col("inputs.col1"),
                col("inputs.col2"),
            )
            .drop("inputs")
            .toArrow()
            .sort_by("doc_id")
        )
        rows = zip(
            examples["features"].to_numpy(), examples["values"].to_numpy(), strict=True
        )
        model = FactorizationMachine.fit(
            list(rows), examples["label"].to_numpy(), features.penalties(), training
        )
        return cls(features, model)

    def save(self, spark: SparkSession, folder: str, name: str) -> None:
        """Save the model as a new entry ``name`` under ``folder``."""
        weights = {
            "bias": self.machine.bias,
            "parameters": self.machine.parameters.tolist(),
        }
        Folder(spark, folder).commit_note(
            name, {"features": asdict(self.features), **weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> "QualityModel":
        state = Folder(spark, folder).child(name).note()
        model = FactorizationMachine(
            state["bias"], np.array(state["parameters"], np.float32)
        )
        return cls(FeatureExtractor(**state["features"]), model)

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add a column ``name`` with the probability that each document is high quality.

        Every row is scored independently and without truncation, regardless of its id or any
        duplicates. Null text is scored as an empty string. Existing columns are preserved unless
        they share the output column's name.
        """

        def score_batch(texts: pa.Array, metadata: pa.Array) -> list[pa.Array]:
            rows = list(map(self.features.row, texts.to_pylist(), metadata.to_pylist()))
            return [pa.array(self.machine.probabilities(rows))]

        inputs = self.features.inputs(docs)
        return add_columns_by_batch(
            docs, f"`{name}` double", lambda: score_batch, *inputs
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, preserving the input columns."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .where(col(score_col) >= threshold)
            .drop(score_col)
        )
