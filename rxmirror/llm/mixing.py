"""Mix sources to target weights using weighted fair queueing, implemented entirely in Spark SQL.

Each source is a queue of documents, reshuffled every epoch. A document's *virtual finish time* is
the cumulative word count of its queue, inclusive, divided by the source's target weight. Sorting
all queues by finish time interleaves them so that any contiguous range of the mix approximates the
target proportions. The mix ends when the total budget is exhausted. Documents are never truncated.

Both running totals are computed over range partitions, so neither a large source nor the global
ordering goes through a single task, and only ids and sizes are sorted.

A null source is treated as a separate source, and a null ``doc_id`` as a regular id. Rows with the
same id, text and source count as one document. Documents with no words, including null texts, are
never sampled. Ties are broken by document id and content, so results are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rxmirror.functions.rows import unique_column_name
from rxmirror.llm.documents import document_key, deduplicate_by_key, text_or_empty
from rxmirror.operators.joins import lookup_join
from rxmirror.operators.sequences import Sequences, count_before, sum_before
from rxmirror.scratch import Saved, checkpoint_with_metrics, written
from rxmirror.session import get_shuffle_partitions


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _source_join_key() -> Column:
    """Wrap the source in a non-null join key that sorts null sources last."""
    return struct(isnull("source").alias("unnamed"), "source").alias("queue")


def _document_source_key() -> Column:
    return document_key().withField("origin", xxhash64("source"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources, in code point order, nulls last."""
    source_keys = checkpoint_with_metrics(
        docs.select("source").distinct().select(_source_join_key())
    )
    ranked_df = (
        Sequences.of(source_keys, [], ["queue"]).measure(rank=count_before()).rows
    )
    weight = get(lit([float(w) for w in cycle]), (col("rank") % len(cycle)).cast("int"))
    return ranked_df.select("queue.source", weight.alias("weight"))


def _allocate_budget(sources: Saved, budget: float, max_epochs: int) -> Saved:
    """Allocate the budget by weight, redistributing any excess over a source's capacity."""
    capacity = max_epochs * col("source_size")
    size_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = capacity <= size_per_weight * col("weight")
        num_capped, capped_size, uncapped_weight = sources.rows.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped
    target = least(capacity.cast("double"), size_per_weight * col("weight"))
    return sources.select("queue", "source_size", target.alias("target"))


def _build_sampling_schedule(
    documents: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return the document ``key`` and output ``position`` of every sample."""
    # Schedule one extra epoch to cover any budget that other queues leave unused.
    epochs = least(ceil(col("target") / col("source_size")) + 1, lit(max_epochs))
    sort_key = struct(
        "epoch", xxhash64("key", "epoch", lit(seed)).alias("shuffled"), "key"
    )
    entries = written(
        documents.where("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(1), epochs)))
        .select("queue", sort_key.alias("turn"), "size", "target")
    )
    queued = Sequences.of(entries, ["queue"], ["turn"]).measure(
        ahead=sum_before(col("size"))
    )
    finish_time = ((col("ahead") + col("size")) / col("target")).alias("finish")
    scheduled = written(
        queued.rows.select(struct(finish_time, "turn").alias("at"), "size")
    )
    interleaved = Sequences.of(scheduled, [], ["at"]).measure(
        spent=sum_before(col("size")), position=count_before()
    )
    # Include the last document only if it brings the total closer to the budget.
    selected_df = interleaved.rows.where(col("spent") + col("size") / 2 <= budget)
    return selected_df.select("at.turn.key", "position")


@dataclass(frozen=True)
class Mix:
    """A data mixture plan: which ``docs`` are sampled, and in what order."""

    docs: DataFrame
    _documents: DataFrame
    _draws: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        size: Column | None = None,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix with a budget of ``budget_share`` times the total size of ``docs``.

        ``docs`` must have a ``source`` column. ``weights`` has ``source`` and ``weight`` columns;
        weights are summed per source, and sources without a positive weight are excluded. Each
        document is sampled at most ``max_epochs`` times. ``size`` is the document size and
        defaults to the word count; a token count column also works.
        """
        if budget_share < 0 or max_epochs < 1:
            raise ValueError(
                "budget_share must not be negative, and max_epochs at least 1"
            )
        size = word_count() if size is None else greatest(size.cast("long"), lit(0))
        doc_sizes = written(
            docs.select(
                _document_source_key().alias("key"),
                _source_join_key(),
                size.alias("size"),
            ).distinct()
        )
        source_weights = (
            weights.where("weight > 0")
            .groupBy(_source_join_key())
            .agg(F.sum("weight").alias("weight"))
        )
        sources = checkpoint_with_metrics(
            doc_sizes.rows.groupBy("queue")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights.hint("merge"), "queue", "left")
            .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0))),
            size=F.sum("source_size"),
        )
        budget = budget_share * (sources.totals["size"] or 0)
        documents = lookup_join(
            doc_sizes.rows,
            _allocate_budget(sources, budget, max_epochs),
            ["queue"],
            "key",
        )
        return cls(
            docs,
            documents,
            _build_sampling_schedule(documents, budget, max_epochs, seed),
        )

    def allocation(self) -> DataFrame:
        """Return one row per document, including documents that were not sampled.

        The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken``
        (total sampled size, including repeats), ``source``, ``copies`` and ``first_position``.
        """
        sample_stats_df = self._draws.groupBy("key").agg(
            count("*").alias("draws"), F.min("position").alias("first_position")
        )
        copies = zeroifnull("draws")
        return self._documents.join(
            sample_stats_df.hint("merge"), "key", "left"
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "queue.source",
            copies.alias("copies"),
            "first_position",
        )

    def documents(self) -> DataFrame:
        """Return one row of ``docs`` per sample, in mix order and with the original columns."""
        key_col = unique_column_name(self.docs, "key")
        position_col = unique_column_name(self.docs, "position")
        samples = written(self._draws.toDF(key_col, position_col))
        sampled_df = self.docs.withColumn(key_col, _document_source_key()).join(
            samples.join_side, key_col
        )
        # Positions are contiguous, so they can be range-partitioned without a sampling pass.
        num_partitions = get_shuffle_partitions(self.docs.sparkSession)
        partition_id = floor(
            col(position_col) * num_partitions / max(samples.count, 1)
        ).cast("int")
        partitioned_df = sampled_df.withColumn(key_col, partition_id).repartitionById(
            num_partitions, key_col
        )
        return (
            deduplicate_by_key(partitioned_df, key_col, position_col)
            .sortWithinPartitions(key_col, position_col)
            .drop(key_col, position_col)
        )
