"""Chat formatting with typed content parts, for training on assistant turns.

A message is a list of parts: text, images, audio or documents.  Each kind has its own
visit: text is escaped, anything else becomes a placeholder whose source and number of
tokens are recorded in order.  Turns are then written one after another between control
strings, as segments that either count towards the loss or don't.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE_BREAK = "<|n|>"
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"
#: Tokens that a model spends on a tile, a second and a page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 700.0}


def escape(text: Column) -> Column:
    """Text in which no control string can occur; ``unescape`` gives the text back.

    Every ``<`` is escaped by itself, so texts that are joined later form none either.
    """
    return F.replace(text, F.lit("<"), F.lit("<_"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<_"), F.lit("<"))


def text_parts(text: Column) -> Column:
    """A message that is one text; a null text is an empty one."""
    nothing = F.lit(None)
    return F.array(F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
        nothing.cast("string").alias("ref"), nothing.cast("double").alias("units"),
    )).cast(PARTS)


def visited(parts: Column, tokens: Mapping[str, float] = TOKENS_PER_UNIT) -> Column:
    """Each part as (written, attachment); parts of other kinds than those known are texts."""
    written = lambda kind: F.concat(F.lit("<|"), kind, F.lit("|>"))

    def visit(part: Column) -> Column:
        cost = F.coalesce(*[F.when(part["kind"] == kind, F.lit(n)) for kind, n in tokens.items()])
        attached = F.when(part["kind"].isin(*tokens), F.struct(
            part["kind"].alias("kind"), part["ref"].alias("ref"),
            F.ceil(F.coalesce(part["units"], F.lit(1.0)) * cost).cast("long").alias("tokens"),
        ))
        return F.struct(
            F.when(attached.isNotNull(), written(part["kind"]))
            .otherwise(escape(F.coalesce(part["text"], F.lit("")))).alias("written"),
            attached.alias("attachment"),
        )

    return F.transform(F.coalesce(parts, F.array().cast(PARTS)), visit)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    parts: str = "parts", trained: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``segments`` (text, loss), ``attachments``, ``media_tokens``.

    Turns follow their number, then role and content where numbers repeat; missing numbers
    come first.  A null role is empty, a null message has no parts, and rows without a
    conversation form one together.  Each turn is escaped before the rows meet, and a
    conversation is one row, so the longest must fit a task.
    """
    seen = turns.select(
        F.col(conversation),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        visited(F.col(parts)).alias("visited"),
    ).select(
        conversation,
        F.struct(
            "turn", "role",
            F.array_join(F.transform("visited", lambda v: v["written"]), "").alias("body"),
            F.filter(F.transform("visited", lambda v: v["attachment"]), lambda a: a.isNotNull())
            .alias("attachments"),
        ).alias("message"),
    )

    def segments(message: Column) -> Column:
        name = F.replace(escape(message["role"]), F.lit("\n"), F.lit(LINE_BREAK))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(START), name, F.lit("\n")), F.lit(False)),
            piece(message["body"], message["role"] == trained),
            piece(F.lit(END + "\n"), F.lit(False)),
        )

    grouped = seen.groupBy(conversation).agg(F.sort_array(F.collect_list("message")).alias("messages"))
    attachments = F.flatten(F.transform("messages", lambda m: m["attachments"]))
    return grouped.select(
        conversation,
        F.flatten(F.transform("messages", segments)).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda s, a: s + a["tokens"]).alias("media_tokens"),
    )


def formatted(segments: Column) -> Column:
    """The text that a model reads."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed_turns(text: Column) -> Column:
    """Role and content of each turn of a formatted conversation, unescaped."""
    pieces = F.split(text, r"<\|im_end\|>\n", -1)

    def turn(piece: Column) -> Column:
        inner = F.substring(piece, F.lit(len(START) + 1), F.char_length(piece))
        name = F.substring_index(inner, "\n", 1)
        return F.struct(
            unescape(F.replace(name, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substring(inner, F.char_length(name) + 2, F.char_length(inner))).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and describe what the output says.

    Everything but the id is read back from the formatted text and its loss marks.
    """
    done = format_conversations(turns.withColumn("parts", text_parts(F.col("text"))))
    learned = unescape(formatted(F.filter("segments", lambda s: s["loss"])))
    said = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (
        done.withColumns({"written": formatted(F.col("segments")), "learned": learned})
        .withColumn("turns", parsed_turns(F.col("written")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            digest(said).alias("turns_sha256"),
            F.char_length("learned").cast("long").alias("loss_chars"),
            digest(F.col("learned")).alias("loss_sha256"),
            F.char_length("written").cast("long").alias("formatted_chars"),
            "media_tokens",
        )
    )
