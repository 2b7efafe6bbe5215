"""Deduplicate cumulative snapshots of logged conversations and render them for training.

A service that logs every request stores the same conversation repeatedly, with more turns each
time. A rolling hash over the turns identifies every prefix; a conversation whose final hash matches
a proper prefix of another is a snapshot and is dropped by an anti-join. Only hashes are shuffled up
to that point, and afterwards text is shuffled almost exclusively for the retained conversations.
Everything runs in Spark SQL.

Turns are rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are never read. A null
text is treated as empty and a null role as "unknown". Rows with a null ``conv_id`` are dropped, and
duplicate rows count once. Turns are sorted by ``turn`` (nulls last), then by role (system, user,
assistant, then all others), then by a digest of their content.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from rxmirror.llm.documents import text_or_empty
from rxmirror.llm.sieve import prefiltered_join, split_by_key
from rxmirror.operators.sequences import (
    WindowMeasure,
    Sequences,
    lead_value,
    count_before,
)
from rxmirror.scratch import written

_ROLE_ORDER = ["system", "user", "assistant"]
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render a turn. The defaults are ChatML.

    A turn renders as ``opening``, role, ``after_role``, text, ``closing`` and ``after_turn``.
    Loss spans cover the text and ``closing`` of the turns whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def _place(turn: Column) -> Column:
    """Build a turn's sort key. Within a conversation, only duplicate turns share a key."""
    turn_number = turn["turn"]
    role = turn["role"]
    text = turn["text"]
    digest = unhex(sha2(concat_ws(":", F.length(role), role, text), 256))
    return struct(
        isnull(turn_number).alias("unnumbered"),
        turn_number.alias("turn"),
        (-array_position(lit(_ROLE_ORDER[::-1]), role)).alias("role_rank"),
        substring(digest, 1, _DIGEST_BYTES).alias("digest"),
    ).alias("place")


def _add_turn_sort_key(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, content struct (``said``) and sort key (``place``)."""
    role = coalesce("role", lit("unknown")).alias("role")
    turn = struct("turn", role, text_or_empty().alias("text"))
    valid_turns = turns.where(col("conv_id").isNotNull())
    return valid_turns.select("conv_id", turn.alias("said"), _place(turn))


def _sort_turns(turns: Column) -> Column:
    """Sort an array of turns. Digests don't compress, so they are recomputed, not shuffled."""
    keyed_turns = transform(
        turns, lambda turn: struct(_place(turn), turn.alias("said"))
    )
    return array_distinct(sort_array(keyed_turns))["said"]


def _rolling_hash(seed: int) -> WindowMeasure:
    """Build a running XOR of the position-keyed turn hashes, including the current turn.

    Unlike a chained hash, it can be merged from partial results, so a conversation of any length
    is hashed in parallel.
    """
    turn_hash = xxhash64(lit(seed), "position", "place.digest")
    zero = lit(0).cast("long")
    return WindowMeasure(
        turn_hash,
        lambda value, window: bit_xor(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda value, _: bit_xor(value),
        lambda local, carry: turn_hash.bitwiseXOR(coalesce(local, zero)).bitwiseXOR(
            coalesce(carry, zero)
        ),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each turn's ``position``, the 128-bit hash of its ``prefix``, and ``is_last``."""
    turn_keys = written(_add_turn_sort_key(turns).select("conv_id", "place").distinct())
    hashed = (
        Sequences.of(turn_keys, ["conv_id"], ["place"])
        .measure(position=count_before(), continues=lead_value(lit(True)))
        .measure(high=_rolling_hash(0), low=_rolling_hash(1))
    )
    prefix = struct("position", "high", "low").alias("prefix")
    is_last = isnull("continues").alias("is_last")
    return written(
        hashed.rows.select("conv_id", "place", "position", prefix, is_last)
    ).rows


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    proper_prefixes = prefixes.where("NOT is_last").select("prefix").distinct()
    return (
        prefixes.where("is_last")
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
        .join(proper_prefixes.hint("merge"), "prefix", "left_anti")
        .select("conv_id", (col("prefix.position") + 1).alias("n_turns"), "copies")
    )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Find the conversations that are not a proper prefix of another.

    Returns ``conv_id``, ``n_turns`` and ``copies``. Conversations are compared by roles and texts,
    not by turn numbers. Among duplicates, the smallest ``conv_id`` is kept.
    """
    return _filter_maximal(_compute_prefix_hashes(turns))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = concat(lit(template.opening), turn["role"], lit(template.after_role))
    return concat(header, turn["text"], lit(template.closing + template.after_turn))


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def merge_turn(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(_render_turn(turn, template))
        end = length - len(template.after_turn)
        start = end - len(template.closing) - F.length(turn["text"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(length.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(turns, initial, merge_turn, lambda acc: acc["spans"])


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render the maximal conversations without truncating any text.

    Returns ``conv_id``, ``part``, the conversation's ``n_turns`` and ``copies``, the ``text``, its
    ``trained_spans`` (0-based code point offsets, end exclusive) and ``has_markers``, which flags
    that a turn contains the template's own markers. A conversation longer than ``turns_per_part``
    turns is split into parts, so that no single row or task has to hold all of it.
    """
    prefixes = _compute_prefix_hashes(turns).withColumn(
        "part", expr(f"position DIV {turns_per_part:d}")
    )
    parts = explode(sequence(lit(0), expr(f"(n_turns - 1) DIV {turns_per_part:d}")))
    maximal = written(_filter_maximal(prefixes))
    turn_key = struct("conv_id", "place").alias("address")
    later_parts = written(prefixes.where("part > 0").select(turn_key, "part"))
    candidates, _ = split_by_key(
        turns.select("conv_id", "turn", "role", "text"), maximal, "conv_id"
    )
    grouped = (
        prefiltered_join(
            _add_turn_sort_key(candidates).select("conv_id", "said", turn_key),
            later_parts,
            "address",
            "left",
        )
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(collect_set("said").alias("turns"))
        .join(maximal.rows.withColumn("part", parts).hint("merge"), ["conv_id", "part"])
        .withColumn("turns", _sort_turns(col("turns")))
    )

    def has_marker(turn: Column) -> Column:
        content = concat(turn["role"], turn["text"])
        markers = [
            marker for marker in (template.opening, template.closing) if marker.strip()
        ]
        return exists(
            lit(markers).cast("array<string>"), lambda marker: content.contains(marker)
        )

    text = array_join(transform("turns", lambda turn: _render_turn(turn, template)), "")
    return grouped.withColumns(
        {
            "text": text,
            "trained_spans": _compute_loss_spans(col("turns"), template),
            "has_markers": exists("turns", has_marker),
        }
    ).drop("turns")
