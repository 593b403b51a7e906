"""Format conversations for training by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trained on.  Turns after the last reply come as one
more example without a target, so no turn is lost.

A turn is written ``<|im_start|>role`` + newline + text + ``<|im_end|>`` + newline.
Control strings inside a text get a backslash after their first character, and one
more if they had some, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Strings with which common chat templates steer a model.
_CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def format_conversations(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """(conv_id, example, text, loss_start, loss_chars) for rows (conv_id, turn, role, text).

    ``loss_start`` counts code points from 0 and, with ``loss_chars``, marks the reply
    in ``text``; both are 0 in an example without a target.  ``example`` counts from 1.

    Turns are ordered by ``turn``, equal ones by role and text, and nulls first.
    Repeated rows stay.  A null text or role counts as empty.  Other columns are
    ignored.  An example holds all turns before its reply, so a conversation is
    gathered whole.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    written = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            role.alias("role"),
            F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("head"),
            escape(text).alias("body"),
        ).alias("t"),
    )
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == target_role)
    tail = F.when(F.element_at("turns", -1)["role"] != target_role, F.array(F.size("turns") + 1)).otherwise(F.array().cast("array<int>"))
    examples = whole.select("conv_id", "turns", F.posexplode(F.concat(places, tail)).alias("example", "reply"))
    before = F.transform(F.slice("turns", F.lit(1), F.col("reply") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END)))
    target = F.get("turns", F.col("reply") - 1)
    parts = examples.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        F.concat(F.concat_ws("", before), F.coalesce(target["head"], F.lit(""))).alias("context"),
        target["body"].alias("body"),
    )
    return parts.select(
        "conv_id",
        "example",
        F.concat("context", F.coalesce(F.concat("body", F.lit(TURN_END)), F.lit(""))).alias("text"),
        F.when(F.col("body").isNull(), 0).otherwise(F.length("context")).alias("loss_start"),
        F.coalesce(F.length("body"), F.lit(0)).alias("loss_chars"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of every conversation, read from its formatted examples alone.

    ``turns_sha256`` covers role, newline, text, newline of all turns, and
    ``loss_sha256`` the text under the loss mask, each reply once and in order.
    """
    last = F.max("example").alias("last")
    ends = examples.groupBy("conv_id").agg(last).withColumnRenamed("conv_id", "of")
    turns = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda t: t != "")
    head = len(TURN_START) + 1
    told = F.transform(
        turns,
        lambda t: F.concat(
            F.url_decode(F.substring_index(F.substring(t, head, 1 << 30), "\n", 1)),
            F.lit("\n"),
            unescape(F.substring(t, F.locate("\n", t) + 1, F.lit(1 << 30))),
            F.lit("\n"),
        ),
    )
    is_last = F.col("example") == F.col("last")
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    rows = examples.join(ends, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id",
        F.when(is_last, F.size(turns)).alias("n_turns"),
        F.when(is_last, F.sha2(F.concat_ws("", told), 256)).alias("turns_sha256"),
        F.struct("example", reply.alias("reply")).alias("loss"),
        F.length("text").alias("chars"),
    )
    grouped = rows.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("loss"))["reply"]).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    return grouped.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )
