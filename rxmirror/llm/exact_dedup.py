"""Exact text deduplication using a cuckoo filter index that supports inserts and deletes.

The SHA-256 digests of the indexed texts are hash-partitioned into *shards*, each with its own
filter. A digest that misses its filter is guaranteed to be new, so its text is never compared. A
*hit* is either a duplicate or a false positive, so those texts are bucketed and compared in full.

Texts are duplicates if they are identical, regardless of length; null is treated as empty. Among
duplicates the largest ``doc_id`` is kept, with null ids sorting lowest. A repeated row is treated
like any other duplicate: it counts towards its group, and at most one occurrence is kept. Other
columns are never read.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    first,
    lit,
    pmod,
    row_number,
    sha2,
    unhex,
    when,
    xxhash64,
)

from rxmirror.files import Folder
from rxmirror.llm.cuckoo import CuckooFilter
from rxmirror.llm.documents import document_key, filter_retained_docs, text_or_empty
from rxmirror.llm.sieve import SLOTS, prefiltered_join, split_by_slot
from rxmirror.llm.workers import configure_workers
from rxmirror.operators.joins import lookup_join, salt
from rxmirror.scratch import Saved, written
from rxmirror.session import get_salt_factor

_DIGESTS_PER_SHARD = 500_000
_STORED_BUCKETS = 64
_TABLES = ("content", "keys", "filters", "hits")
# Values of the ``role`` column, which tags the input and output rows of a shard task.
_FILTER = "filter"
_STORED = "stored"
_ASKED = "asked"
_HIT = "hit"

ShardStep = Callable[
    [CuckooFilter, list[bytes], list[bytes]], tuple[CuckooFilter, Iterable[bytes]]
]


class _FilterOverflowError(Exception):
    """Raised when a filter is full and its task lacks the stored keys needed to rebuild it."""


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _bucket() -> Column:
    return pmod(F.hash("digest"), lit(_STORED_BUCKETS))


def _shard_id(shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(shards))


def _build_content_rows(docs: DataFrame) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    return texts.withColumn("digest", _digest(col("text"))).withColumn(
        "bucket", _bucket()
    )


def _drop_excess_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop a digest once the task has emitted it twice in a batch, which guarantees a hit."""
    emitted_twice: set[bytes] = set()
    for batch in batches:
        counts = Counter(
            d for d in batch["digest"].to_pylist() if d not in emitted_twice
        )
        duplicates = [digest for digest, count in counts.items() if count > 1]
        emitted_twice.update(duplicates)
        yield pa.record_batch(
            [pa.array([*counts, *duplicates], pa.binary())], ["digest"]
        )


def _select_incoming_digests(keys: DataFrame) -> DataFrame:
    return keys.select("digest").mapInArrow(_drop_excess_digests, "digest binary")


def _prefilter_stored_digests(keys: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the distinct digests of ``keys`` found in ``lookup``, plus a few false positives."""
    candidates, _ = split_by_slot(
        keys.select("digest"), lookup, pmod(xxhash64("digest"), lit(SLOTS))
    )
    return candidates.distinct()


def _insert_digests(
    live: CuckooFilter, stored: list[bytes], arrivals: list[bytes], resize: bool = True
):
    """Insert ``arrivals`` into the ``live`` filter and return the updated filter and the hits.

    ``stored`` must contain the shard's existing digests that also appear in ``arrivals``, or all of
    the shard's digests if ``resize`` is set.
    """

    def add_digest(digest: bytes) -> CuckooFilter:
        stored.append(digest)
        if live.add(digest):
            return live
        if not resize:
            raise _FilterOverflowError
        return CuckooFilter.of(stored, room_for=live.capacity)

    hits = set()
    for digest in arrivals:
        if digest in live:
            hits.add(digest)
        else:
            live = add_digest(digest)
    # A false positive needs its own tag, or deleting the colliding digest causes a false negative.
    for digest in hits.difference(stored):
        live = add_digest(digest)
    return live, hits


def _delete_digests(live: CuckooFilter, _: list[bytes], dead: list[bytes]):
    for digest in dead:
        live.remove(digest)
    return live, ()


def _probe_digests(live: CuckooFilter, _: list[bytes], asked: list[bytes]):
    return live, filter(live.__contains__, asked)


def _run_shards(
    step: ShardStep,
    shards: int,
    filters: DataFrame,
    stored: DataFrame,
    asked: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Apply ``step`` to each shard's filter and digests, and return the new filters and the hits.

    A shard that overflows is returned with null ``tags`` and no hits.
    """

    def process_shard(shard_rows: pa.Table) -> pa.Table:
        serialized_filters, *digests = (
            shard_rows["value"].filter(pc.equal(shard_rows["role"], role)).to_pylist()
            for role in (_FILTER, _STORED, _ASKED)
        )
        try:
            updated_filter, hits = step(
                (
                    CuckooFilter(*serialized_filters)
                    if serialized_filters
                    else CuckooFilter.of(())
                ),
                *digests,
            )
            values = pa.array([bytes(updated_filter), *hits])
        except _FilterOverflowError:
            values = pa.nulls(1, pa.binary())
        roles = [_FILTER] + [_HIT] * (len(values) - 1)
        return pa.table(
            {
                "shard": [shard_rows["shard"][0]] * len(values),
                "role": roles,
                "value": values,
            }
        )

    inputs = filters.select(
        "shard", lit(_FILTER).alias("role"), col("tags").alias("value")
    )
    for role, digests in ((_STORED, stored), (_ASKED, asked)):
        inputs = inputs.union(digests.select(_shard_id(shards), lit(role), "digest"))
    results = written(
        inputs.groupBy("shard").applyInArrow(process_shard, inputs.schema.toNullable())
    ).rows
    return (
        results.where(col("role") == _FILTER).select(
            "shard", col("value").alias("tags")
        ),
        results.where(col("role") == _HIT).select(col("value").alias("digest")),
    )


@dataclass(frozen=True)
class DedupIndex:
    """An immutable deduplication index: ``insert`` and ``delete`` return a new instance.

    ``content`` holds the indexed texts, ``keys`` their keys and digests, ``filters`` one row per
    shard, and ``hits`` the digests that hit on insertion. Until the index is saved, it reads texts
    lazily from its source DataFrames, so these must not change in the meantime.
    """

    content: DataFrame
    keys: DataFrame
    filters: DataFrame
    hits: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame, shards: int | None = None) -> "DedupIndex":
        """Index ``docs``. A task holds one shard's digests; more ``shards`` allow for growth."""
        spark = docs.sparkSession
        content = _build_content_rows(docs)
        configure_workers(spark)
        keys = written(content.select("key", "digest"))
        shards = shards or max(get_salt_factor(spark), keys.count // _DIGESTS_PER_SHARD)
        empty_keys = keys.rows.limit(0)
        empty_filters = empty_keys.selectExpr("0L AS shard", "digest AS tags")
        filters, hits = _run_shards(
            _insert_digests,
            shards,
            empty_filters,
            empty_keys,
            _select_incoming_digests(keys.rows),
        )
        return cls(content, keys.rows, filters, hits, shards)

    def insert(self, docs: DataFrame) -> "DedupIndex":
        """Add documents. A filter that overflows is rebuilt twice as large from its stored keys.

        For the other shards, the only stored keys shuffled are those whose digest is inserted
        again, plus a few false positives.
        """
        content = _build_content_rows(docs)
        keys = written(content.select("key", "digest")).rows
        insert_in_place = partial(_insert_digests, resize=False)
        stored = _prefilter_stored_digests(self.keys, keys)
        filters, hits = _run_shards(
            insert_in_place,
            self.shards,
            self.filters,
            stored,
            _select_incoming_digests(keys),
        )
        full_shards = written(
            filters.where("tags IS NULL").select(col("shard").alias("full_shard"))
        )
        if full_shards.count:
            resized_filters, resized_hits = self._resize(full_shards, keys)
            filters = filters.where("tags IS NOT NULL").union(resized_filters)
            hits = hits.union(resized_hits)
        content = self.content.unionByName(content)
        keys = self.keys.union(keys)
        return DedupIndex(content, keys, filters, self.hits.union(hits), self.shards)

    def _resize(
        self, full_shards: Saved, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Retry inserting ``keys`` into ``full_shards``, with all stored keys for the rebuild."""

        def filter_to_full_shards(df: DataFrame, shard: Column) -> DataFrame:
            return df.join(
                full_shards.join_side, shard == col("full_shard"), "left_semi"
            )

        filters = filter_to_full_shards(self.filters, col("shard"))
        shard = _shard_id(self.shards)
        stored = filter_to_full_shards(self.keys, shard).select("digest").distinct()
        return _run_shards(
            _insert_digests,
            self.shards,
            filters,
            stored,
            _select_incoming_digests(filter_to_full_shards(keys, shard)),
        )

    def delete(self, docs: DataFrame) -> "DedupIndex":
        """Remove documents by ``doc_id``. A digest is removed once no document references it."""
        ids = written(docs.select("doc_id").distinct()).join_side
        id_matches = col("key.doc_id").eqNullSafe(col("doc_id"))
        keys = written(self.keys.join(ids, id_matches, "left_anti")).rows
        affected_digests = written(
            self.keys.join(ids, id_matches, "left_semi").select("digest").distinct()
        ).rows
        referenced_digests = _prefilter_stored_digests(keys, affected_digests).hint(
            "merge"
        )
        orphaned_digests = written(
            affected_digests.join(referenced_digests, "digest", "left_anti")
        )
        filters, _ = _run_shards(
            _delete_digests,
            self.shards,
            self.filters,
            keys.limit(0),
            orphaned_digests.rows,
        )
        hits = self.hits.join(orphaned_digests.join_side, "digest", "left_anti")
        content = self.content.join(ids, id_matches, "left_anti")
        return replace(self, content=content, keys=keys, filters=filters, hits=hits)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and matching ``keep_id`` of the ``docs`` whose text is indexed.

        The index is not modified. For a saved index, only the buckets with hits are read.
        """
        queries = _build_content_rows(docs)
        digests = queries.select("digest").distinct()
        _, hits = _run_shards(
            _probe_digests, self.shards, self.filters, digests.limit(0), digests
        )
        buckets = [bucket for (bucket,) in hits.select(_bucket()).distinct().collect()]
        hits, stored = written(hits), self.content.where(col("bucket").isin(buckets))
        keep_ids = (
            prefiltered_join(stored, hits, "digest", "left_semi")
            .groupBy("digest", "text")
            .agg(F.max("key.doc_id").alias("keep_id"))
        )
        queries = prefiltered_join(queries, hits, "digest", "left_semi")
        matches = lookup_join(
            queries, written(keep_ids), ["digest", "text"], "key", "inner"
        )
        return matches.select("key.doc_id", "keep_id")

    def _suspects(self) -> Saved:
        hits = written(self.hits.distinct())
        return written(
            lookup_join(self.keys, hits, ["digest"], "key", "left_semi").distinct()
        )

    def _verify(self, candidates: Saved) -> DataFrame:
        """Group candidates by full text: within salted buckets, then across the bucket leaders."""
        texts = prefiltered_join(self.content.select("key", "text"), candidates, "key")
        bucket_window = Window.partitionBy("digest", "salt", "text").orderBy(
            desc("key")
        )
        unbounded_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        members = texts.withColumn("salt", salt(texts, "key")).withColumns(
            {
                "leader": first("key").over(unbounded_window),
                "members": F.count("*").over(unbounded_window),
                "leads": row_number().over(bucket_window) == 1,
            }
        )
        members = written(
            members.withColumn("text", when(col("leads"), col("text")))
        ).rows
        # Each text has at most one leader per salt, which bounds the collected list.
        groups = (
            members.where("leads")
            .groupBy("digest", "text")
            .agg(
                collect_list("key").alias("leaders"),
                F.sum("members").alias("group_size"),
            )
            .selectExpr("leaders", "array_max(leaders) AS keeper", "group_size")
            .selectExpr("explode(leaders) AS leader", "keeper", "group_size")
        )
        is_kept = col("leads") & (col("key") == col("keeper"))
        return members.join(groups.hint("merge"), "leader").select(
            "key", "keeper", "group_size", is_kept.alias("kept"), "digest"
        )

    def verified_hits(self) -> DataFrame:
        """Return the ``key`` and ``kept`` flag of each document whose digest hit its filter."""
        return self._verify(self._suspects()).select("key", "kept")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row."""
        candidates = self._suspects()
        singletons = self.keys.join(candidates.join_side, "key", "left_anti")
        assignments = self._verify(candidates).union(
            singletons.selectExpr("key", "key", "1L", "true", "digest")
        )
        return assignments.select(
            "key.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            "kept",
            "digest",
        )

    def save(self, folder: str, name: str) -> None:
        """Write the index, including a copy of its texts, to a new subdirectory of ``folder``."""
        parent = Folder(self.keys.sparkSession, folder)
        with parent.commit(name, {"shards": self.shards}) as path:
            bucketed = self.content.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            for table, df in zip(
                _TABLES, (bucketed, self.keys, self.filters, self.hits)
            ):
                df.write.parquet(f"{path}/{table}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, name: str) -> "DedupIndex":
        configure_workers(spark)
        index_dir = Folder(spark, folder).child(name)
        tables = (spark.read.parquet(index_dir.child(table).path) for table in _TABLES)
        return cls(*tables, index_dir.note()["shards"])


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per distinct text, preserving the input columns."""
    return filter_retained_docs(docs, DedupIndex.of(docs).verified_hits())
