"""Format conversations into training windows of a bounded number of tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import null_safe_key, prefix_sums

START, END = "<|im_start|>", "<|im_end|>\n"
ESCAPED = r"<\\(\\*)\|"
TURNS_PER_BLOCK = 256


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, so no control string is left in a text.

    ``<|`` behind backslashes gets one more, which makes the step reversible.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks: an estimate that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def chat_windows(
    conversations: DataFrame, budget: int = 2048, history: int = 256, long_turn: int = 512, tokens=count_tokens
) -> DataFrame:
    """Training windows of conversations given as rows (conv_id, turn, role, text).

    The running sum of turn tokens cuts a conversation into spans of whole turns. A span
    starts ``history`` tokens or less after the first turn that its window repeats before it,
    and a system turn that opens the conversation heads every window. With these, a window
    stays within ``budget``. Two cases can exceed it, since no text is cut: a turn of more
    than ``long_turn`` tokens, which is a span by itself, and a long system turn.

    Returns conv_id, window (number of tokens before its span), text, repeated (how many
    turns at the start are only context) and mask: the lengths in characters of the runs of
    ``text``, each with whether it counts for the loss. Every assistant text counts once, in
    the window where it is new.

    A null text or role is empty, a null conv_id is one conversation, and turns are ordered
    by turn with null last, then role and text; repeated rows are separate turns. Other
    columns are ignored, and an empty table gives no windows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), escape(text).alias("body"), header.alias("header")).withColumns(
        {
            "_conv": null_safe_key(F.col("conv_id")),
            "_block": F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit((1 << 62))),
            "_tokens": tokens(F.col("body")) + 4,
        }
    )
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.col("body")]
    long = (F.col("_tokens") > long_turn).cast("int")
    turns = prefix_sums(turns, "_conv", ["_block"], order, {"_at": F.col("_tokens"), "_nth": F.lit(1), "_long_before": long})
    system = turns.where((F.col("_nth") == 0) & (F.col("role") == "system")).select(
        "_conv", F.struct("header", "body").alias("_system"), F.col("_tokens").alias("_system_tokens")
    )
    turns = turns.join(system, "_conv", "left")
    room = F.greatest(F.lit(budget - history - long_turn) - F.coalesce("_system_tokens", F.lit(0)), F.lit(long_turn))
    turns = turns.withColumns({"_room": room, "_zone": F.floor(F.col("_at") / room), "_span": 2 * F.col("_long_before") + long})

    spans = turns.groupBy("_conv", "_zone", "_span").agg(F.min("_at").alias("window"))
    # A turn can be history for spans that start in its own zone or in the next one.
    near = F.explode(F.array(F.col("_zone"), F.col("_zone") + 1))
    placed = turns.withColumn("_near", near)
    windows = spans.select("_conv", F.col("_zone").alias("_near"), F.col("_zone").alias("_in"), F.col("_span").alias("_as"), "window")
    new = (F.col("_in") == F.col("_zone")) & (F.col("_as") == F.col("_span"))
    before = (F.col("_at") < F.col("window")) & (F.col("_at") >= F.col("window") - history) & ~((F.col("_nth") == 0) & F.col("_system").isNotNull())
    placed = placed.join(windows, ["_conv", "_near"]).where(new | before)
    piece = F.struct("_at", "_nth", "header", "body", (new & (F.col("role") == "assistant")).alias("loss"), new.alias("new"))
    built = placed.groupBy("_conv", "window").agg(
        F.first("conv_id").alias("conv_id"), F.first("_system").alias("_system"), F.array_sort(F.collect_list(piece)).alias("_turns")
    )
    heads = F.when(
        (F.col("window") > 0) & F.col("_system").isNotNull(),
        F.array(F.struct(F.col("_system.header"), F.col("_system.body"), F.lit(False).alias("loss"), F.lit(False).alias("new"))),
    ).otherwise(F.array())
    kept = F.transform("_turns", lambda t: F.struct(t["header"], t["body"], t["loss"], t["new"]))
    built = built.withColumn("_turns", F.concat(heads, kept))
    runs = F.transform(
        "_turns",
        lambda t: F.array(
            F.struct(F.length(t["header"]).alias("length"), F.lit(False).alias("loss")),
            F.struct(F.length(t["body"]).alias("length"), t["loss"].alias("loss")),
            F.struct(F.lit(len(END)).alias("length"), F.lit(False).alias("loss")),
        ),
    )
    return built.select(
        "conv_id",
        "window",
        F.array_join(F.transform("_turns", lambda t: F.concat(t["header"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("_turns", lambda t: ~t["new"])).alias("repeated"),
        F.flatten(runs).alias("mask"),
    )


def read_window(window: Mapping) -> Iterator[tuple[str, str, str]]:
    """(role, text, text under the loss mask) of every turn that is new in a window."""
    unescape = lambda text: re.sub(ESCAPED, r"<\1|", text)
    at, counted = 0, []
    for run in window["mask"]:
        if run["loss"]:
            counted.append((at, at + run["length"]))
        at += run["length"]
    at = 0
    for number, turn in enumerate(window["text"].split(END)[:-1]):
        role, _, body = turn.removeprefix(START).partition("\n")
        end = at + len(turn)
        if number >= window["repeated"]:
            loss = "".join(window["text"][max(a, at) : min(b, end)] for a, b in counted if a < end and b > at)
            yield unquote_plus(role), unescape(body), unescape(loss)
        at = end + len(END)
