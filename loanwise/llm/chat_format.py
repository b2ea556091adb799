r"""Chat examples: one per assistant turn, with every earlier turn as its context.

A turn is written ``<s>role``, a line feed, the text, ``</s>`` and a line
feed.  Control strings inside a text, those of this template and of other
common ones, get a backslash after their first character (``<\/s>``); one
more is added where backslashes are there already, so the texts can be read
back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>\n"
# What follows the first character of <s>, [INST], <<SYS>>, <|im_end|> and their like.
CONTROL = r"(?=\\*(?:/?s>|/?INST\]|</?SYS>>|\|\w+\|>))"


def escape_control(text: Column) -> Column:
    """Make control strings in ``text`` harmless; ``unescape_control`` undoes it."""
    return F.regexp_replace(text, r"([<\[])" + CONTROL, r"$1\\")


def unescape_control(text: Column) -> Column:
    """The text that ``escape_control`` was given."""
    return F.regexp_replace(text, r"([<\[])\\" + CONTROL, "$1")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_length, complete)`` from rows of single turns.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Every assistant turn
    ends one example, whose text also has all turns before it; only the reply,
    ``loss_length`` characters from character ``loss_start`` (counted from 1),
    is trainable.  Turns after the last reply, or a conversation without one,
    end in a last example with nothing trainable, so no turn is lost.  The
    example that holds every turn is marked ``complete``.

    Turns are ordered by ``turn``, a null first, then by role and text.
    Repeated rows are turns of their own.  A null role or text is empty, and
    rows with a null ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")))
    bodies = F.transform("turns", lambda t: escape_control(t["text"]))
    parts = turns.select("conv_id", "turns", heads.alias("heads"), bodies.alias("bodies"))
    written = F.array_join(F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit(CLOSE))), "")
    lengths = F.zip_with("heads", "bodies", lambda h, b: F.length(h) + F.length(b) + F.lit(len(CLOSE)))
    ends = F.aggregate(
        lengths, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
    spans = F.transform("turns", lambda t, i: F.struct(
        (t["role"] == "assistant").alias("reply"),
        (F.get("ends", i) + F.length(F.get("heads", i)) + 1).alias("loss_start"),
        F.length(F.get("bodies", i)).alias("loss_length"),
        F.get("ends", i + 1).alias("end"),
        (i == F.size("turns") - 1).alias("complete"),
    ))
    kept = F.filter(spans, lambda s: s["reply"] | s["complete"])
    whole = parts.select("conv_id", "turns", "heads", "bodies", written.alias("written"), ends.alias("ends"))
    examples = whole.select("conv_id", "written", F.posexplode(kept).alias("example", "span"))
    return examples.select(
        "conv_id", "example",
        F.substring("written", F.lit(1), F.col("span.end")).alias("text"),
        "span.loss_start",
        F.when(F.col("span.reply"), F.col("span.loss_length")).otherwise(0).alias("loss_length"),
        F.col("span.complete").alias("complete"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of ``(role, text)``."""
    written = F.filter(F.split(text, CLOSE), lambda t: t != "")
    return F.transform(written, lambda t: F.struct(
        F.url_decode(F.substr(F.substring_index(t, "\n", 1), F.lit(len(OPEN) + 1))).alias("role"),
        unescape_control(F.substr(t, F.position(F.lit("\n"), t) + 1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    ``turns_sha256`` is over role, line feed, text and line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` are over all trainable text in order;
    ``formatted_chars`` counts the characters of all examples.
    """
    turns = read_turns(F.col("text"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.substr("text", F.col("loss_start"), F.col("loss_length"))
    # Only these short columns reach the grouping, not the examples' text.
    read = examples.select("conv_id", "example", F.struct(
        F.length("text").cast("long").alias("chars"),
        F.when(F.col("loss_length") > 0, unescape_control(trained)).otherwise("").alias("trained"),
        F.when(F.col("complete"), F.size(turns).cast("long")).alias("n_turns"),
        F.when(F.col("complete"), F.sha2(said, 256)).alias("turns_sha256"),
    ).alias("read"))
    in_order = F.sort_array(F.collect_list(F.struct("example", "read.trained")))
    loss = F.array_join(F.transform("replies", lambda r: r["trained"]), "")
    return (
        read.groupBy("conv_id")
        .agg(F.max("read.n_turns").alias("n_turns"), F.max("read.turns_sha256").alias("turns_sha256"),
             in_order.alias("replies"), F.sum("read.chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
                F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
    )
