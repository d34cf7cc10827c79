"""Format chat logs as training text, dropping snapshots that are a prefix of a longer conversation.

Many loggers store the full history again after each turn. A rolling hash over the turns assigns a 128-bit hash to every
conversation prefix. An anti-join then keeps the conversations whose hash matches no proper prefix of another.

The input has one row per turn: `conv_id`, an integer `turn`, `role` and `text`. Other columns are ignored.

- Rows are deduplicated. A null role becomes `unknown` and null text becomes empty. Null IDs form one conversation.
- Turns are ordered by number, nulls first. Ties are broken by `ROLE_ORDER`, then by a hash of the turn.
- Comparisons use turn order rather than turn numbers, so matching conversations may be numbered differently.
- Long conversations are hashed in blocks and rendered in parts, so no task or row has to hold an entire one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.spreading import (
    broadcast_if_small,
    sort_into_range_blocks,
    with_preceding_block_totals,
)
from farehouse.sources.scratch import materialize

ROLE_ORDER = ("system", "user", "assistant", "tool")
DEFAULT_TURNS_PER_PART = 4096
_TURN_ORDER = ("turn", "role_rank", "digest")
_HASH_HALVES = ("high", "low")
_REPEAT_THRESHOLD = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, defaulting to ChatML.

    Each turn is the concatenation of `before_role`, role, `after_role`, text, `end_of_turn` and `separator`.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = DEFAULT_TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations that are not a proper prefix of another.

    Among identical conversations, the smallest ID is kept, with nulls ordered last.

    Returns `conv_id`, `part` (0 for the first `turns_per_part` turns), `copies` (the number of identical conversations,
    including this one), and the part's `n_turns`, `text` and `trained_spans`. Each span holds the `start` and `end`
    code point offsets of a message from the trained role, including its end-of-turn marker. Empty input gives no rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    normalized = _with_turn_order(_normalize_turns(turns))
    prefixes = _prefix_hashes(normalized)
    retained_parts = _maximal_chats(prefixes).selectExpr(
        "chat",
        "copies",
        f"explode(sequence(0, (length - 1) div {turns_per_part})) AS part",
    )
    retained_turns = (
        _with_parts(normalized, prefixes, turns_per_part)
        .join(retained_parts.hint("merge"), ["chat", "part"])
        .distinct()
    )

    turn_body = F.concat("text", F.lit(template.end_of_turn))
    rendered_turn = F.concat(
        F.lit(template.before_role),
        "role",
        F.lit(template.after_role),
        turn_body,
        F.lit(template.separator),
    )
    running_window = (
        Window.partitionBy("chat", "part")
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.length(turn_body)).alias("start"), "end")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered_turn.alias("text")))
    )
    return (
        _with_turn_order(retained_turns)
        .withColumn(
            "end",
            F.sum(F.length(rendered_turn)).over(running_window)
            - len(template.separator),
        )
        .groupBy("chat", "part", "copies")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(sorted_turns["text"], "").alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == template.trained_role, span))
            ).alias("trained_spans"),
        )
        .select("chat.conv_id", "part", "copies", "n_turns", "text", "trained_spans")
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    """Fill null roles and text, and wrap the ID and turn number in structs to make them null-safe join keys."""
    return turns.select(
        F.struct("conv_id").alias("chat"),
        F.struct("turn").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _with_turn_order(turns: DataFrame) -> DataFrame:
    role_rank = F.array_position(
        F.array(*map(F.lit, ROLE_ORDER), "role"), F.col("role")
    )
    digest = F.unhex(
        F.substring(
            F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256), 1, 32
        )
    )
    return turns.withColumns({"role_rank": role_rank, "digest": digest})


def _with_parts(
    turns: DataFrame, prefixes: DataFrame, turns_per_part: int
) -> DataFrame:
    """Assign each turn its `part` and deduplicate heavily repeated turns.

    Most turns default to part 0, so they need no lookup entry and no shuffle.
    """
    join_keys = ["chat", *_TURN_ORDER]
    columns = ("chat", "part", "turn", "role", "text")
    parts = prefixes.withColumn("part", F.expr(f"(position - 1) div {turns_per_part}"))
    part_lookup = broadcast_if_small(
        parts.filter(f"part > 0 OR repeats > {_REPEAT_THRESHOLD}").select(
            *join_keys, "part"
        )
    )
    unmatched_turns = turns.join(part_lookup, join_keys, "left_anti").withColumn(
        "part", F.lit(0)
    )
    return unmatched_turns.select(*columns).union(
        turns.join(part_lookup, join_keys).select(*columns).distinct()
    )


def _maximal_chats(prefixes: DataFrame) -> DataFrame:
    """Return `chat`, `copies` and `length` for each distinct conversation that is not a proper prefix of another.

    Only hashes are shuffled, not the text.
    """
    hash_aggs = (F.bit_xor(half).alias(half) for half in _HASH_HALVES)
    chat_hashes = prefixes.groupBy("chat").agg(*hash_aggs, F.count("*").alias("length"))
    # XORing out a turn's hash gives the hash of the prefix before that turn.
    proper_prefixes = prefixes.filter("position > 1").selectExpr(
        *(f"prefix_{half} ^ {half} AS {half}" for half in _HASH_HALVES)
    )
    return (
        chat_hashes.groupBy(*_HASH_HALVES)
        .agg(
            F.min("chat.conv_id").alias("conv_id"),
            F.count("*").alias("copies"),
            F.max("length").alias("length"),
        )
        .join(proper_prefixes.distinct(), list(_HASH_HALVES), "left_anti")
        .select(F.struct("conv_id").alias("chat"), "copies", "length")
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's `position`, hash (`high`, `low`) and inclusive prefix hash (`prefix_high`, `prefix_low`).

    A turn's hash covers its content and position. The prefix hash is the cumulative XOR of the turn hashes, so the
    blocks of a conversation can be hashed independently.
    """
    running_window = (
        Window.partitionBy("chat", "block")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    distinct_turns = turns.groupBy("chat", *_TURN_ORDER).agg(
        F.count("*").alias("repeats")
    )
    blocks = sort_into_range_blocks(distinct_turns, "chat", *_TURN_ORDER)
    turn_hashes = materialize(
        with_preceding_block_totals(blocks, "chat", turns_before=F.count("*"))
        .withColumn(
            "position", F.col("turns_before") + F.row_number().over(running_window)
        )
        .withColumns(
            {
                half: F.xxhash64(F.lit(half), "position", "digest")
                for half in _HASH_HALVES
            }
        )
        .withColumns(
            {
                f"prefix_{half}": F.bit_xor(half).over(running_window)
                for half in _HASH_HALVES
            }
        )
    )
    with_carry = with_preceding_block_totals(
        turn_hashes,
        "chat",
        F.bit_xor,
        **{f"earlier_{half}": F.bit_xor(half) for half in _HASH_HALVES},
    )
    return with_carry.withColumns(
        {
            f"prefix_{half}": F.expr(f"earlier_{half} ^ prefix_{half}")
            for half in _HASH_HALVES
        }
    )
