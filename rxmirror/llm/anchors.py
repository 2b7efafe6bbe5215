"""Connect 64-bit fingerprints within a Hamming distance threshold using an anchor-point join.

The anchors (Afrati et al., 2012) are the codewords of a covering code. Every point is assigned to a
*home* anchor within the covering radius, and probes every anchor within that radius plus the
threshold. By the triangle inequality, this includes the home anchor of every point within the
threshold. In column names, ``resident`` is the assigned point and ``visitor`` the probing point.

A code over all 64 bits would need many thousands of probes per fingerprint, so each half is covered
separately: fingerprints at most 4 bits apart are at most 2 apart in the lower half or at most 1 in
the upper. The code is the perfect Hamming code on 31 bits of a half, with radius 1 and 2^26
anchors, which takes about 172 probes. There are no false negatives.

Halves are deduplicated before the join, so no anchor gets more than 32 assigned halves and 4,992
probes, regardless of the number of near-duplicates. The fingerprints of matching halves are
compared in block pairs of bounded size.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    xxhash64,
)

from rxmirror.llm.sieve import split_by_slot
from rxmirror.llm.workers import configure_workers
from rxmirror.operators.joins import lookup_join
from rxmirror.scratch import written
from rxmirror.session import estimate_task_count

MAX_DISTANCE = 7
_PARITY_BITS, _CODE_BITS, _RADIUS = 5, 31, 1
_BLOCK_SIZE = 256
_PAIRS_PER_BATCH = 1 << 20
_PROBES_PER_TASK = 20_000_000


def compute_anchor_offsets(radius: int) -> list[list[int]]:
    """Return, per syndrome, all XOR masks of up to ``radius`` bits that map a word to an anchor.

    A word's syndrome is the XOR of the 1-based positions of its set bits; anchors have syndrome 0.
    The first mask in each list maps to the home anchor.
    """
    offsets: list[list[int]] = [[] for _ in range(1 << _PARITY_BITS)]
    for num_bits in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), num_bits):
            offsets[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    return offsets


def _syndrome(half: Column) -> Column:
    def parity(bit: int) -> Column:
        parity_mask = sum(
            1 << pos - 1 for pos in range(1, _CODE_BITS + 1) if pos >> bit & 1
        )
        return shiftleft(bit_count(half.bitwiseAND(parity_mask)) % 2, bit)

    return reduce(add, map(parity, range(_PARITY_BITS)))


def _anchor_id(codeword: Column) -> Column:
    """Pack the side bit and codeword into 27 bits, dropping parity bits (positions 1, 2, 4...)."""
    bit_fields = ((2, 1, 0), (4, 3, 1), (8, 7, 4), (16, 16, 11))
    return reduce(
        add,
        (
            shiftleft(shiftright(codeword, start).bitwiseAND((1 << width) - 1), target)
            for start, width, target in bit_fields
        ),
    )


def _explode_anchors(halves: DataFrame, radius: int) -> DataFrame:
    """Return one row per ``half`` and ``anchor`` within Hamming distance ``radius``."""
    offsets = from_json(
        lit(json.dumps(compute_anchor_offsets(radius))), "array<array<long>>"
    )
    masks = halves.select(
        "half", explode(get(offsets, _syndrome(col("half")))).alias("mask")
    )
    anchor = _anchor_id(col("half").bitwiseXOR(col("mask")))
    return masks.select("half", anchor.alias("anchor"))


def _find_close_halves(
    halves: DataFrame, num_halves: int, thresholds: list[int]
) -> DataFrame:
    """Pair each ``resident`` half with itself and every smaller ``visitor`` within threshold."""
    side = shiftright("half", _CODE_BITS).cast("int")
    probes_per_half = len(compute_anchor_offsets(_RADIUS + thresholds[0])[0])
    repartitioned = halves.repartition(
        estimate_task_count(
            halves.sparkSession, num_halves * probes_per_half, _PROBES_PER_TASK
        ),
        "half",
    )
    home_anchors = _explode_anchors(halves, _RADIUS)
    probes = reduce(
        DataFrame.union,
        (
            _explode_anchors(repartitioned.where(side == i), _RADIUS + threshold)
            for i, threshold in enumerate(thresholds)
        ),
    )
    assignments = home_anchors.withColumnRenamed("half", "resident").hint("merge")
    distance = bit_count(col("half").bitwiseXOR(col("resident")))
    # Drop probes of anchors with no assigned halves before the shuffle.
    probes, _ = split_by_slot(probes, home_anchors, col("anchor"))
    return (
        probes.join(assignments, "anchor")
        .where(
            (col("half") <= col("resident")) & (distance <= get(lit(thresholds), side))
        )
        .select("resident", col("half").alias("visitor"))
    )


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest linking each node to the smallest in its connected component."""
    nodes, edges = np.unique(np.append(src, dst), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    non_root = nodes != nodes[parent]
    return nodes[non_root], nodes[parent[non_root]]


def _iter_block_pairs(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each left block and its right block in bounded batches."""
    left_offsets, right_offsets = (
        side.offsets.to_numpy().astype(np.int64) for side in (left, right)
    )
    right_sizes = np.diff(right_offsets)
    pair_offsets = np.append(0, np.cumsum(np.diff(left_offsets) * right_sizes))
    for batch_start in range(0, pair_offsets[-1], _PAIRS_PER_BATCH):
        pair_idx = np.arange(
            batch_start, min(batch_start + _PAIRS_PER_BATCH, pair_offsets[-1])
        )
        block_idx = np.searchsorted(pair_offsets, pair_idx, side="right") - 1
        left_idx, right_idx = np.divmod(
            pair_idx - pair_offsets[block_idx], right_sizes[block_idx]
        )
        yield (
            left.values.to_numpy()[left_offsets[block_idx] + left_idx],
            right.values.to_numpy()[right_offsets[block_idx] + right_idx],
        )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of the similarity graph.

    Two fingerprints are adjacent if they differ in at most ``max_distance`` bits. ``fingerprints``
    must have distinct longs in ``fingerprint`` and is scanned several times. Each task emits only a
    spanning forest of the edges it finds, never all pairs in a component.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    configure_workers(spark)

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src = dst = np.array([], np.int64)
            for left, right in _iter_block_pairs(batch["residents"], batch["visitors"]):
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                src, dst = compute_spanning_edges(
                    np.append(src, left[is_match]), np.append(dst, right[is_match])
                )
            yield pa.record_batch([src, dst], ["a", "b"])

    # Encode each half as 31 fingerprint bits plus a side bit (0 = lower, 1 = upper) above them.
    half_cols = (
        shiftright("fingerprint", 32 * i).bitwiseAND((1 << _CODE_BITS) - 1)
        + (i << _CODE_BITS)
        for i in range(2)
    )
    members = fingerprints.select(
        "fingerprint", explode(array(*half_cols)).alias("half")
    )
    halves = written(
        members.groupBy("half").agg(ceil(count("*") / _BLOCK_SIZE).alias("blocks"))
    )
    skewed_halves = halves.where(col("blocks") > 1)
    num_blocks = coalesce("blocks", lit(1))
    blocks = written(
        lookup_join(members, skewed_halves, ["half"], "fingerprint")
        .groupBy("half", pmod(xxhash64("fingerprint"), num_blocks).alias("block"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    thresholds = [max_distance // 2, max(max_distance - 1, 0) // 2]
    block_pairs = written(
        _find_close_halves(halves.rows.select("half"), halves.count, thresholds)
    ).rows
    for half_col, other_col in (("resident", "visitor"), ("visitor", "resident")):
        with_block_counts = lookup_join(
            block_pairs,
            skewed_halves.select(col("half").alias(half_col), "blocks"),
            [half_col],
            other_col,
        )
        block = explode(sequence(lit(0), num_blocks - 1)).alias(f"{half_col}_block")
        block_pairs = with_block_counts.select(*block_pairs.columns, block)
    same_half = col("resident") == col("visitor")
    block_pairs = block_pairs.where(
        ~same_half | (col("visitor_block") <= col("resident_block"))
    )
    if blocks.is_small:
        # Broadcast joins don't shuffle, so repartition to distribute a skewed half's block pairs.
        block_pairs = block_pairs.repartition(
            spark.sparkContext.defaultParallelism, *block_pairs.columns
        )
    for half_col in ("resident", "visitor"):
        join_keys = [half_col, f"{half_col}_block"]
        block_pairs = block_pairs.join(
            blocks.join_side.toDF(*join_keys, f"{half_col}s"), join_keys
        )
    has_pairs = (size("residents") > 1) | (col("residents") != col("visitors"))
    block_pairs = block_pairs.where(has_pairs).select("residents", "visitors")
    return block_pairs.mapInArrow(compare_blocks, "a long, b long")
