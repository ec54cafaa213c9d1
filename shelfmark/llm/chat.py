"""Chat conversations as training examples, one for each assistant turn.

Every assistant turn ends an example of its own: all turns before it are the
context, and only its text is trainable. Turns are written as
<|im_start|>role<|im_sep|>text<|im_end|>. Inside roles and texts every "<|"
becomes "<||", which no control string contains, so no input can open or end a
turn, and turning "<||" back into "<|" restores it exactly.

``format_turns`` stores the marked-up turns once, each assistant turn with the
place of its trainable text; the example's context is the turns before it. So a
conversation of n turns takes n rows. ``write_out`` puts every example's full
text in a row, which takes n * n / 2 turns for such a conversation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv_id, position, markup, loss_from, loss_chars), one row per turn.

    ``position`` counts a conversation's turns from 1. ``markup`` is the turn as
    written. An assistant turn is an example: characters ``loss_from`` (from 1)
    to ``loss_from + loss_chars - 1`` of its markup are trainable, and the markup
    of all lower positions is the context. Other turns have NULL there.

    Turns go by number; equal or NULL numbers and repeated rows are all kept,
    in order of role and text. NULL roles and texts are written as empty ones.
    Rows with a NULL conversation id form one conversation. An empty table gives
    no rows. Other columns are ignored.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        *[escape(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(name)
                          for c, name in ((role_col, "role"), (text_col, "text"))])
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    trained = F.col("role") == "assistant"
    return rows.select(
        "conv_id", F.row_number().over(in_order).alias("position"),
        F.concat(F.lit(START), "role", F.lit(SEPARATOR), "text", F.lit(END)).alias("markup"),
        F.when(trained, F.length("role") + len(START) + len(SEPARATOR) + 1).alias("loss_from"),
        F.when(trained, F.length("text")).alias("loss_chars"))


def _written(formatted: DataFrame) -> DataFrame:
    """The rows of write_out, and each turn after a conversation's last reply with its markup as ``context`` and
    no target. ``newest`` marks these turns and the last reply, which together hold every turn once."""
    conversation = Window.partitionBy("conv_id")
    before = conversation.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    example = F.col("loss_from").isNotNull()
    context = F.concat(F.array_join(F.collect_list("markup").over(before), ""),
                       F.substring("markup", F.lit(1), F.col("loss_from") - 1))
    last_reply = F.coalesce(F.max(F.when(example, F.col("position"))).over(conversation), F.lit(0))
    return (formatted.withColumn("context", context).withColumn("newest", F.col("position") >= last_reply)
            .where(example | F.col("newest"))
            .select("conv_id", "position", F.when(example, F.col("context")).otherwise(F.col("markup")).alias("context"),
                    F.substring("markup", F.col("loss_from"), F.col("loss_chars")).alias("target"),
                    F.when(example, END).otherwise("").alias("ending"), "newest"))


def write_out(formatted: DataFrame) -> DataFrame:
    """(conv_id, position, context, target, ending): every example's text in three parts, the target trainable."""
    return _written(formatted).where("target IS NOT NULL").drop("newest")


def read_turn(markup: Column) -> Column:
    """(role, text) of a marked-up turn."""
    inner = F.substring(markup, F.lit(len(START) + 1), F.length(markup) - len(START) - len(END))
    role = F.substring_index(inner, SEPARATOR, 1)
    return F.struct(unescape(role).alias("role"), unescape(F.substring(
        inner, F.length(role) + len(SEPARATOR) + 1, F.length(inner))).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the written-out examples of each conversation hold, read back from their text.

    ``formatted_chars`` counts every example with its whole context, and the
    turns after the last reply once.
    """
    text = F.concat("context", F.coalesce("target", F.lit("")), "ending")
    read = _written(format_turns(turns)).select("conv_id", "position", F.length(text).cast("long").alias("chars"),
                                                F.when(F.col("newest"), text).otherwise("").alias("text"),
                                                F.coalesce(unescape(F.col("target")), F.lit("")).alias("loss"))
    whole = read.groupBy("conv_id").agg(F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list(
        F.struct("position", "text", "loss"))).alias("t"))
    # No role or text contains END, so it splits the text into its turns; nothing follows the last one.
    markups = F.array_remove(F.split(F.array_join("t.text", ""), re.escape(END)), "")
    parts = whole.select("conv_id", "formatted_chars", F.array_join("t.loss", "").alias("loss"),
                         F.transform(markups, lambda m: read_turn(F.concat(m, F.lit(END)))).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parts.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars")
