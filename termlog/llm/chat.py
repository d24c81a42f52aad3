"""Chat formatting: one training string per conversation, with its loss mask.

A conversation reads ``<|im_start|>role`` newline, text, ``<|im_end|>`` newline per
speaker; neighbouring turns of one role share a block and are parted by ``<|im_sep|>``.
A control string inside a text is broken by a backslash (``<|`` becomes ``<\\|``, and
``<\\|`` gets one backslash more), so a text can never open or close a turn and
:func:`read_turns` gets every turn back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, NEXT, CLOSE, NEWLINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format rows (conv_id, turn, role, text) as one row per conversation.

    Returns conv_id, ``segments`` (array of text and ``loss``: whether the model is
    trained on it) and ``formatted``, the segments in one string. Turns are ordered by
    (turn, role, text), so repeated turn numbers and repeated rows are all kept in a
    fixed order. A null role or text counts as empty; a null turn comes first; rows
    with a null conv_id form one conversation. Other columns are ignored. A
    conversation is one output row and must fit in memory.
    """
    rows = turns.select(
        "conv_id", F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def opening(turn: Column, i: Column) -> Column:
        """What stands between the text before and this one."""
        header = F.concat(F.lit(OPEN), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
        return (F.when(i == 0, header)
                .when(F.get("said", i - 1)["role"] == turn["role"], NEXT)
                .otherwise(F.concat(F.lit(f"{CLOSE}\n"), header)))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.flatten(F.transform("said", lambda turn, i: F.array(
        segment(opening(turn, i), F.lit(False)),
        segment(escape(turn["text"]), turn["role"] == trained_role))))
    end = F.array(segment(F.lit(f"{CLOSE}\n"), F.lit(False)))
    return (talks.select("conv_id", F.concat(parts, end).alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(role) + 2), r"<\|im_sep\|>")
        plain = unescape(F.replace(F.substr(role, F.lit(len(OPEN) + 1)), F.lit(NEWLINE), F.lit("\n")))
        return F.transform(texts, lambda text: F.struct(plain.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says and trains on, read back from it, as digests and sizes."""
    said = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                     lambda s: unescape(s["text"])), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
