"""Convert conversations into training examples: one per assistant turn, with all earlier turns as context.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped by
adding a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes. This prevents marker injection,
is reversible, and leaves other text unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searoom.llm.spans import let, prefix_scan
from searoom.operators.joins import spread_out

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Output size is quadratic in conversation length, so cap the examples per task for each conversation to limit skew.
EXAMPLES_PER_TASK = 32


def escape_markers(text: Column) -> Column:
    """Escape ``text`` so that it contains no turn markers."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_markers(text: Column) -> Column:
    """Reverse :func:`escape_markers`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original ``role, text`` of each turn."""

    def parse_turn(parts: Column) -> Column:
        return F.struct(
            F.url_decode(parts[0]).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    raw_turns = F.filter(
        F.split(formatted, re.escape(TURN_END)), lambda turn: turn != ""
    )
    return F.transform(
        raw_turns,
        lambda turn: let(
            F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2), parse_turn
        ),
    )


def trainable_text() -> Column:
    """Return the unescaped reply covered by an example's loss mask."""
    return unescape_markers(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation and compute its example boundaries, as ``conv_id, transcript, all_turns, cuts``."""
    coalesced_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    sortable_turn = F.struct(F.isnull("turn"), "turn", *coalesced_columns)

    def format_turn(turn: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
        formatted = F.concat(header, escape_markers(turn["text"]), F.lit(TURN_END))
        is_trainable = turn["role"] == target_role
        return F.struct(
            formatted.alias("whole"),
            F.length(header).alias("header"),
            is_trainable.alias("trained"),
        )

    def build_boundary(end: Column, index: Column) -> Column:
        turn = F.col("turns")[index]
        loss_end = end - len(TURN_END)
        loss_start = F.when(
            turn["trained"], end - F.length(turn["whole"]) + turn["header"]
        ).otherwise(loss_end)
        fields = {
            "n_turns": index + 1,
            "trainable": turn["trained"],
            "loss_start": loss_start,
            "loss_end": loss_end,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def should_emit(boundary: Column) -> Column:
        return boundary["trainable"] | (
            F.lit(keep_unanswered) & (boundary["n_turns"] == F.size("turns"))
        )

    end_offsets = prefix_scan(
        F.transform("turns", lambda turn: F.length(turn["whole"]))
    )
    return (
        turns.groupBy("conv_id")
        .agg(
            F.transform(F.sort_array(F.collect_list(sortable_turn)), format_turn).alias(
                "turns"
            )
        )
        .select(
            "conv_id",
            F.array_join("turns.whole", "").alias("transcript"),
            F.size("turns").alias("all_turns"),
            F.filter(F.transform(end_offsets, build_boundary), should_emit).alias(
                "cuts"
            ),
        )
    )


def build_prefix_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build training examples from ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, n_turns, text, loss_start, loss_end, trainable, complete``. Each example contains the first
    ``n_turns`` turns of its conversation, and the loss mask covers the text of the last one. ``complete`` is true if
    it contains every turn. With ``keep_unanswered``, a conversation that does not end in a reply gets a final example
    with an empty loss range and ``trainable`` set to false, so that no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and other columns are
    ignored. Nothing is truncated: a conversation must fit in one row, since its last example contains all of it.
    """
    transcripts = _build_transcripts(turns, target_role, keep_unanswered)
    is_long = F.col("all_turns") > 2 * EXAMPLES_PER_TASK
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("cuts"), F.lit(1)), F.lit(EXAMPLES_PER_TASK)
    )
    chunks = transcripts.where(is_long).withColumn("first", F.explode(chunk_starts))
    chunks = spread_out(
        chunks.withColumn("cuts", F.slice("cuts", "first", EXAMPLES_PER_TASK)),
        "conv_id",
        "first",
    )
    return (
        transcripts.where(~is_long)
        .unionByName(chunks.drop("first"))
        .select("conv_id", "transcript", "all_turns", F.inline("cuts"))
        .select(
            "conv_id",
            "n_turns",
            F.left("transcript", F.col("loss_end") + len(TURN_END)).alias("text"),
            "loss_start",
            "loss_end",
            "trainable",
            (F.col("n_turns") == F.col("all_turns")).alias("complete"),
        )
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Summarise examples as one row per conversation, for reconciliation against the input or an earlier build.

    ``n_turns`` and ``turns_sha256`` (over each role and text, newline-terminated) come from parsing the complete
    example, and are null if there is none. ``loss_chars`` and ``loss_sha256`` cover the trainable texts in order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    parsed = examples.select(
        "conv_id",
        F.when(F.col("complete"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    serialised_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(F.sha2(F.array_join(serialised_turns, ""), 256)).alias(
                "turns_sha256"
            ),
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
                "loss"
            ),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )
