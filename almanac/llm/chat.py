"""Chat formatting: conversations as one string each, with a loss mask that can be read back.

A conversation's turns are collected as structs, sorted, and adjacent turns of
one role merged into one block.  A block is

    <s>[ROLE] text</s>           for the user, the system and any other role
    <s>[assistant] text</s>      whose text is what a model is trained on

and turns merged into one block are parted by ``<t>``.  Every ``<`` and ``~`` of
a text is written as ``~1`` and ``~0``, so a text can hold any control string
without being taken for one, and :func:`read_turns` gives back exactly the
turns that went in.  Everything is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
OPEN, CLOSE, PART = "<s>[", "</s>", "<t>"


def escape(text: Column) -> Column:
    """``text`` without any ``<``; null counts as empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("~"), F.lit("~0")), F.lit("<"), F.lit("~1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("~1"), F.lit("<")), F.lit("~0"), F.lit("~"))


def _role(role: Column) -> Column:
    """A role's name as it is written: escaped, and with ``]`` as ``~2``."""
    return F.replace(escape(role), F.lit("]"), F.lit("~2"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merged(turns: Column) -> Column:
    """Adjacent turns of one role as one ``(role, texts)`` block.

    Blocks start where the role changes and reach to the next such place, so
    every turn is copied once.
    """
    changes = lambda i: (i == 0) | (F.get(turns, i - 1)["role"] != F.get(turns, i)["role"])
    starts = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), changes)

    def blocks(starts: Column) -> Column:
        def block(start: Column, nth: Column) -> Column:
            own = F.slice(turns, start + 1, F.coalesce(F.get(starts, nth + 1), F.size(turns)) - start)
            return F.struct(F.get(turns, start)["role"].alias("role"), F.transform(own, lambda t: t["text"]).alias("texts"))

        return F.transform(starts, block)

    return _let(starts, blocks)


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for the turns ``conv_id, turn, role, text``.

    ``loss_spans`` lists ``(start, length)`` in code points of the assistant's
    texts, one span a turn.  Turns of equal number are ordered by role and
    text; null roles and texts count as empty; repeated rows are repeated
    turns; rows with a null ``conv_id`` form one conversation.  Other columns
    are left out.
    """
    turn = F.struct("turn", _role(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    blocks = (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", _merged(F.col("turns")).alias("blocks"))
    )
    written = F.transform(
        "blocks", lambda b: F.concat(F.lit(OPEN), b["role"], F.lit("] "), F.array_join(b["texts"], PART), F.lit(CLOSE))
    )
    return blocks.select("conv_id", F.array_join(written, "").alias("formatted")).withColumn("loss_spans", loss_spans(F.col("formatted")))


def _running(numbers: Column) -> Column:
    """Sums of an array's numbers up to each place.

    Each step adds the sums that lie 1, 2, 4, ... places before, so a long array
    takes a few passes, not one copy for each number.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(2)))).cast("int"))
    back = F.transform(steps, lambda step: F.pow(F.lit(2), step).cast("int"))
    return F.aggregate(back, numbers, lambda sums, by: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - by), F.lit(0))))


def _pieces(formatted: Column) -> Column:
    """The written turns: the role of their block, their text and the place where it starts."""
    opens = lambda piece: F.startswith(piece, F.lit(OPEN))

    def turns(pieces: Column) -> Column:
        # a piece is `<s>[role] text</s>`, or a part of it that ends in <t> or follows one
        roles = F.transform(F.filter(pieces, opens), lambda p: F.regexp_extract(p, r"^<s>\[([^\]]*)\] ", 1))
        ends, opened = _running(F.transform(pieces, F.length)), _running(F.transform(pieces, lambda p: opens(p).cast("int")))

        def turn(known: Column) -> Column:
            def one(piece: Column, i: Column) -> Column:
                head = F.when(opens(piece), F.instr(piece, "] ") + 1).otherwise(0)
                tail = F.when(F.endswith(piece, F.lit(CLOSE)), len(CLOSE)).otherwise(len(PART))
                start = F.get(known["ends"], i) - F.length(piece) + 1
                role = F.get(known["roles"], F.get(known["opened"], i) - 1)
                text = F.substring(piece, head + 1, F.length(piece) - head - tail)
                return F.struct(role.alias("role"), text.alias("text"), (start + head).alias("start"))

            return F.transform(pieces, one)

        return _let(F.struct(roles.alias("roles"), ends.alias("ends"), opened.alias("opened")), turn)

    return _let(F.regexp_extract_all(formatted, F.lit(r"(?s)(?:<s>)?[^<]*(?:</s>|<t>)"), F.lit(0)), turns)


def loss_spans(formatted: Column) -> Column:
    """``(start, length)`` of the texts under the loss mask; the first code point is 1."""
    trained = F.filter(_pieces(formatted), lambda p: p["role"] == TRAINED_ROLE)
    return F.transform(trained, lambda p: F.struct(p["start"].alias("start"), F.length(p["text"]).alias("length")))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, as they went in."""
    role = lambda r: unescape(F.replace(r, F.lit("~2"), F.lit("]")))
    return F.transform(_pieces(formatted), lambda p: F.struct(role(p["role"]).alias("role"), unescape(p["text"]).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order.

    Each span is read from the turn that it lies in, as looking it up in the
    whole string would read that from its start every time.
    """
    trained = F.filter(_pieces(formatted), lambda p: p["role"] == TRAINED_ROLE)
    return F.array_join(F.zip_with(trained, spans, lambda p, s: unescape(F.substring(p["text"], s["start"] - p["start"] + 1, s["length"]))), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Sizes and digests of each conversation as read back from its formatted string."""
    read = format_conversations(rows).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss_text", read_loss_text(F.col("formatted"), F.col("loss_spans"))
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
