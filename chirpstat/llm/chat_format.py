"""Render conversations of typed content parts as training text, and read them back.

A message holds a list of parts: text, or a reference to an image, an audio clip
or a document. Each kind of part has one rendering rule; visiting the parts in
order yields the message's text with a placeholder for every attachment, the
attachment's reference, and the number of tokens the placeholder expands to.

A rendered turn is ``<turn ROLE>TEXT</turn>`` and a newline. ``\\``, ``<`` and ``>`` in
roles and texts are written ``\\s``, ``\\l`` and ``\\g``, so no text can imitate a control
string, and reading back restores every text exactly.

Null roles, texts and part lists count as empty. Turns are ordered by turn number,
then role and text, so ties and repeated rows have one defined order. Messages with
a null conversation id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,units:bigint>>"
TURN_END = "</turn>\n"

# Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    out = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\s"))
    return F.replace(F.replace(out, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    out = F.replace(F.replace(text, F.lit("\\g"), F.lit(">")), F.lit("\\l"), F.lit("<"))
    return F.replace(out, F.lit("\\s"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A message that is one plain text, as a list of parts."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("bigint").alias("units"))).cast(PARTS_TYPE)


def _render(part: Column) -> Column:
    """Text of one part: escaped text, or the placeholder of an attachment."""
    is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
    return F.when(is_text, escape(part["text"])).otherwise(F.concat(F.lit("<"), escape(part["kind"]), F.lit(">")))


def _expanded(part: Column) -> Column:
    """Tokens that the placeholder of one attachment stands for."""
    per_unit = F.lit(1)
    for kind, tokens in TOKENS_PER_UNIT.items():
        per_unit = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(per_unit)
    return (F.coalesce(part["units"], F.lit(1)) * per_unit).cast("bigint")


def format_conversations(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One training text per conversation from ``conv_id, turn, role, parts``.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and length, in
    characters, of the texts a model should learn to write), ``attachments`` (turn
    index, kind, reference and expanded tokens, in order of their placeholders) and
    ``attachment_tokens``. One shuffle by conversation serves the offsets and the
    grouping; a conversation is one output row and so is built in one task.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce(F.col("parts").cast(PARTS_TYPE), F.array().cast(PARTS_TYPE))
    turns = messages.select(
        "conv_id", "turn", role.alias("role"),
        F.concat(F.lit("<turn "), escape(role), F.lit(">")).alias("head"),
        F.array_join(F.transform(parts, _render), "").alias("body"),
        F.transform(F.filter(parts, lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"),
                    lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"),
                                       _expanded(p).alias("tokens"))).alias("attached"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.col("attached").cast("string"))
    size = F.length("head") + F.length("body") + len(TURN_END)
    placed = turns.select(
        "*", F.row_number().over(ordered).alias("no"),
        (F.sum(size.cast("bigint")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - size
         + F.length("head")).alias("start"))
    grouped = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "no", "role", F.concat("head", "body", F.lit(TURN_END)).alias("piece"), "start",
        F.length("body").cast("bigint").alias("length"), "attached"))).alias("t"))
    learned = F.filter("t", lambda t: t["role"] == loss_role)
    attachments = F.flatten(F.transform("t", lambda t: F.transform(t["attached"], lambda a: F.struct(
        (t["no"] - 1).alias("turn_index"), a["kind"].alias("kind"), a["ref"].alias("ref"),
        a["tokens"].alias("tokens")))))
    return grouped.select(
        "conv_id", F.array_join(F.transform("t", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        attachments.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]))


def parse_turns(formatted: Column) -> Column:
    """Roles and texts read back from a formatted conversation, as a list of structs."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda p: p != "")
    head = len("<turn ")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(head + 1)), ">", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, F.lit(">")) + 1)).alias("text")))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def digests(chats: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, all read back from their text."""
    turns = parse_turns(F.col("formatted"))
    read = chats.select("conv_id", "formatted", turns.alias("turns"),
                        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
