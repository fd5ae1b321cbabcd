"""Rendering logged conversations as chat transcripts, each dialogue once.

A chat service often logs a snapshot of the conversation after every turn, so
one dialogue appears as many conversations, each the beginning of the next.
Every turn gets a hash of its position, role and text; the running exclusive or
of these is a rolling hash of each prefix.  A conversation whose whole hash is
the hash of a proper prefix elsewhere is a snapshot and falls to an anti-join.
Equal conversations leave the one with the smallest id.  Only the conversations
that remain are rendered.

Two independent 64-bit hashes stand for each prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.sources.staging import staged
from callsift.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_HASHES = ["h1", "h2"]


def _numbered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """conv_id, position (from 1), role, text, the prefix hashes up to this turn, and whether it is the last."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    picked = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = F.lag(F.struct("turn", "role", "text")).over(order).eqNullSafe(F.struct("turn", "role", "text"))
    placed = picked.withColumn("_again", same).filter("NOT _again").withColumn("position", F.row_number().over(order))
    up_to_here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = {h: F.bit_xor(F.xxhash64(F.lit(h), "position", "role", "text")).over(up_to_here) for h in _HASHES}
    return placed.withColumns(hashes | {"last": F.lead("position").over(order).isNull()}).drop("_again", "turn")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, n_turns, n_copies, chat): every maximal conversation, rendered.

    Turns are taken in order of `turn`, then role and text; exact repeats of a
    turn count once.  A null role or text is empty.  Turns without a
    conversation id belong to no conversation.  `n_copies` counts the logged
    conversations equal to this one, itself included.  Turn markers inside a
    role or text are broken up with a space, so that none can forge a turn.
    """
    prefixes = staged(_numbered_turns(turns, conv_col, turn_col, role_col, text_col).select("conv_id", "position", *_HASHES, "last"), "turn-prefixes")
    whole = prefixes.filter("last").groupBy(*_HASHES).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = prefixes.filter("NOT last").select(*_HASHES).distinct()
    kept = whole.join(begun, _HASHES, "left_anti").select("conv_id", "n_copies")
    plain = lambda name: F.replace(F.col(name), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit(TURN_START), plain("role"), F.lit("\n"), plain("text"), F.lit(TURN_END + "\n"))
    numbered = _numbered_turns(turns, conv_col, turn_col, role_col, text_col).select("conv_id", F.struct("position", line.alias("line")).alias("turn"))
    lines = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["line"])
    rendered = numbered.join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_join(lines, "").alias("chat"))
    return rendered.join(kept, "conv_id").select("conv_id", "n_turns", "n_copies", "chat")


def run_format_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All maximal conversations of `conversations` as chat transcripts."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
