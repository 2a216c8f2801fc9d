"""Chat formatting that can always be read back.

A conversation is rendered as one text in a small grammar::

    conversation := turn*
    turn         := "### " role ": " text "</turn>" newline

Every rendered turn is parsed again and compared with its source. Turns whose content collides with
the grammar (control strings or escape codes inside a role or a text) are rendered with that content
escaped, and the whole conversation is compared once more, so the output always parses to exactly the
turns that went in. The loss mask marks the assistants' texts.

Nulls: a null role or text counts as empty; a null turn number sorts first. Repeated rows are repeated
turns; rows with the same turn number are ordered by role, then text. An empty table gives no rows.
Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>"
#: Escape codes by the string that they stand for; the backslash is escaped first and restored last.
CODES = {"\\": "\\b", START: "\\h", END: "\\t", MIDDLE: "\\c"}


def escape(value: Column) -> Column:
    """Write control strings and backslashes as escape codes."""
    return reduce(lambda v, pair: F.replace(v, F.lit(pair[0]), F.lit(pair[1])), CODES.items(), value)


def unescape(value: Column) -> Column:
    """Undo :func:`escape`."""
    return reduce(lambda v, pair: F.replace(v, F.lit(pair[1]), F.lit(pair[0])), reversed(CODES.items()), value)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MIDDLE), text, F.lit(END + "\n"))


def rendered_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, still escaped and without their end marks."""
    pieces = F.split(formatted, END + "\n?", -1)
    return F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))


def parse_conversation(formatted: Column) -> Column:
    """Recover ``array<struct<role, text>>`` from a rendered conversation.

    The parser reads what stands between a start mark and the next control string, so unescaped marks
    inside a text show up as a difference from the source.
    """
    def turn(piece: Column) -> Column:
        body = F.get(F.split(piece, START, -1), F.lit(1))
        cut = F.instr(body, MIDDLE)
        return F.struct(unescape(F.substring(body, F.lit(1), cut - 1)).alias("role"),
                        unescape(F.substring(body, cut + len(MIDDLE), F.length(body))).alias("text"))

    return F.transform(rendered_turns(formatted), turn)


def masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    turns = rendered_turns(formatted)
    # Pairing each mask entry with its turn keeps this linear in the length of the conversation.
    marked = F.filter(F.arrays_zip(turns.alias("piece"), loss_mask.alias("mask")), lambda x: x["mask"]["learn"])
    return F.transform(marked, lambda x: unescape(F.substring(
        x["piece"], (x["mask"]["start"] - x["mask"]["turn_start"] + 1).cast("int"),
        (x["mask"]["end"] - x["mask"]["start"]).cast("int"))))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as one text per conversation.

    Returns conv_id, n_turns, formatted and loss_mask: for each turn its start in ``formatted``, the
    start and end of its text (code points, end exclusive) and whether the text is learned.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.array(F.struct("role", "text"))
    plain = _render(F.col("role"), F.col("text"))
    rows = rows.withColumn("clear", F.coalesce(parse_conversation(plain) == source, F.lit(False)))
    body = F.when(F.col("clear"), F.col("text")).otherwise(escape(F.col("text")))
    head = F.when(F.col("clear"), F.col("role")).otherwise(escape(F.col("role")))
    rows = rows.withColumn("body_chars", F.length(body)).withColumn("rendered", _render(head, body))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = F.sum(F.length("rendered").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("stop", upto)
    text_end = F.col("stop") - len(END) - 1
    item = F.struct((F.col("stop") - F.length("rendered")).alias("turn_start"), "rendered", "role", "text",
                    (text_end - F.col("body_chars")).alias("start"), text_end.alias("end"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    whole = whole.withColumn("formatted", F.array_join(F.col("items.rendered"), ""))
    recovered = parse_conversation(F.col("formatted"))
    wanted = F.transform("items", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    checked = F.when(recovered == wanted, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not read back: "), F.col("conv_id").cast("string"))))
    mask = F.transform("items", lambda x: F.struct(
        x["turn_start"].alias("turn_start"), x["start"].alias("start"), x["end"].alias("end"),
        (x["role"] == learn_role).alias("learn")))
    return whole.select("conv_id", F.size("items").cast("long").alias("n_turns"), checked.alias("formatted"),
                        mask.alias("loss_mask"))
