"""Group near-duplicate documents using SimHash (Charikar, 2002).

Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in
more than half of the XXH64 hashes of the full text's word shingles, including repeats. A text with
fewer words than the shingle size is a single shingle. A null text or one with no words has
fingerprint 0 and is matched like any other.

Documents with fingerprints within the maximum Hamming distance are linked, and each connected
component forms a group identified by its smallest non-null ``doc_id``. Repeated rows are treated as
regular duplicates. Only the ``doc_id`` and ``text`` columns are read.
"""

from itertools import chain, islice, repeat, tee

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, isnull, struct
from xxhash import xxh64_intdigest

from rxmirror.llm.anchors import find_hamming_edges
from rxmirror.llm.documents import document_key, filter_retained_docs, text_or_empty
from rxmirror.llm.words import split_at_word_boundaries, words_of
from rxmirror.llm.workers import add_columns_by_row
from rxmirror.operators.graphs import connected_components
from rxmirror.operators.joins import lookup_join
from rxmirror.scratch import written

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 13


def simhash(data: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer."""
    words = chain.from_iterable(map(words_of, split_at_word_boundaries(data)))
    first_shingle = list(islice(words, shingle_words))
    word_iters = enumerate(tee(chain(first_shingle, words), len(first_shingle)))
    shingles = map(
        b" ".join,
        zip(*(islice(word_iter, offset, None) for offset, word_iter in word_iters)),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group ``leader`` (null for singletons)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprint(data: bytes) -> tuple[int]:
        return (simhash(data, shingle_words),)

    texts_df = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    hashed_df = add_columns_by_row(
        texts_df, "fingerprint long", lambda: compute_fingerprint, col("data")
    )
    fingerprints_df = written(hashed_df.drop("data")).rows
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct_df = written(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("copies")
        )
    ).rows

    edges_df = written(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance).distinct()
    ).rows
    nodes_df = edges_df.select(explode(array("a", "b")).alias("node")).distinct()
    components_df = connected_components(nodes_df, edges_df).selectExpr(
        "node AS fingerprint", "component"
    )
    duplicates_df = written(
        distinct_df.join(components_df.hint("merge"), "fingerprint", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    ).rows
    leaders_df = duplicates_df.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments_df = lookup_join(
        duplicates_df, leaders_df, ["component"], "fingerprint"
    ).select("fingerprint", "leader")
    return lookup_join(fingerprints_df, assignments_df, ["fingerprint"], "key")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (its group id).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        coalesce("leader", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per group, the one with the smallest id, preserving the input columns."""
    duplicates_df = _assign_groups(docs, shingle_words, max_distance).where(
        "leader IS NOT NULL"
    )
    return filter_retained_docs(
        docs, duplicates_df.selectExpr("key", "key = leader AS kept")
    )
