"""Chat conversations as training examples: one for each reply, with all earlier turns as its context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings: backslashes are doubled, then ``<|`` gets a single one."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def escaped_role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(escaped(role), F.lit("\n"), F.lit("<\\n>"))


def unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("<\\n>"), F.lit("\n")))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text, reply_start, reply_end``: an example for each assistant turn.

    ``text`` holds all turns up to and including the reply, each as
    ``<|im_start|>role``, a line break, its text and ``<|im_end|>``; control strings
    inside texts and roles are escaped so that they can be restored. Only the
    characters from ``reply_start`` to ``reply_end`` (from 0, end exclusive) are to
    be trained on. Turns after the last reply end in one more example with an
    empty reply, so that no turn is lost.

    Turns are ordered by number, then role, then text; null numbers come first.
    Null texts and roles count as empty, repeated rows as turns of their own, and
    rows without a conv_id as one conversation. An empty table gives no rows;
    other columns are ignored. An example grows with its conversation, so the
    examples of a conversation take the square of its length.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    head = lambda t: F.concat(F.lit(START), escaped_role(t["role"]), F.lit("\n"))
    parts = turns.select(
        "conv_id",
        F.size("turns").alias("turns"),
        F.transform("turns", lambda t: F.concat(head(t), escaped(t["text"]), F.lit(END))).alias("parts"),
        F.transform("turns", lambda t: F.length(escaped(t["text"]))).alias("lengths"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
    )
    ends = F.filter(F.sequence(F.lit(1), F.col("turns")), lambda i: F.get("replies", i - 1) | (i == F.col("turns")))
    examples = parts.select("conv_id", F.explode(ends).alias("n_turns"), "parts", "lengths", "replies").select(
        "conv_id",
        "n_turns",
        F.array_join(F.slice("parts", 1, F.col("n_turns")), "").alias("text"),
        F.when(F.get("replies", F.col("n_turns") - 1), F.get("lengths", F.col("n_turns") - 1)).otherwise(0).alias("length"),
    )
    stop = F.length("text") - len(END)
    return examples.select(
        "conv_id", "n_turns", "text", (stop - F.col("length")).alias("reply_start"), stop.alias("reply_end")
    )


def restored_conversations(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Returns ``conv_id``, its ``turns`` (array of role and text), the texts of all
    ``replies`` in order, and ``formatted_chars``, the length of its examples.
    """
    reply = F.substring("text", F.col("reply_start") + 1, F.col("reply_end") - F.col("reply_start"))
    held = examples.select(
        "conv_id", "n_turns", "text", unescaped(reply).alias("reply"), F.length("text").cast("long").alias("chars")
    )
    gathered = held.groupBy("conv_id").agg(
        F.max(F.struct("n_turns", "text"))["text"].alias("text"),
        F.transform(F.array_sort(F.collect_list(F.struct("n_turns", "reply"))), lambda x: x["reply"]).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )

    blocks = F.filter(F.split("text", r"<\|im_start\|>"), lambda _, i: i > 0)
    turn = lambda b: F.struct(
        unescaped_role(F.substring_index(b, "\n", 1)).alias("role"),
        unescaped(F.regexp_extract(b, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
    )
    return gathered.select("conv_id", F.transform(blocks, turn).alias("turns"), "replies", "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each conversation as its training examples give it back."""
    back = restored_conversations(reply_examples(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("replies", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
