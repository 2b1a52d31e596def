"""Collapse logged snapshots of growing conversations and render the longest ones as training text.

Chat logs often hold a conversation many times, once for every turn at which it was saved. A rolling
hash of the turns names each prefix. A conversation whose last hash names a proper prefix of another
one is a snapshot of it and is dropped; of equal conversations the one with the smallest id stays.
All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources.tables import read_table

# Turns handled and rendered together: bounds a row and a task, however long a conversation is.
BLOCK_TURNS = 512

TURN_TEMPLATE = "<|{role}|>\n{text}\n<|end|>\n"


def _blocked(turns: DataFrame) -> DataFrame:
    turn = F.coalesce("turn", F.lit(-1))
    return turns.select("conv_id", turn.alias("turn"), F.greatest(F.floor(turn / BLOCK_TURNS), F.lit(0)).alias("block"), "role", "text").distinct()


def turn_prefixes(blocked: DataFrame) -> DataFrame:
    """(conv_id, turn, p1, p2): two hashes that name the ordered turns of a conversation up to ``turn``.

    A turn's hash covers its number, role and text, so the sum over turns names an ordered prefix.
    Sums run within blocks of turns and then over the blocks, so that a very long conversation does
    not gather in one task. Forty bits of a hash leave room to add eight million turns.
    """
    hashed = blocked.select(
        "conv_id", "turn", "block", F.shiftrightunsigned(F.xxhash64("turn", "role", "text"), 24).alias("h1"),
        F.shiftrightunsigned(F.xxhash64(F.lit("second"), "turn", "role", "text"), 24).alias("h2"))
    by_turn = hashed.groupBy("conv_id", "block", "turn").agg(F.sum("h1").alias("h1"), F.sum("h2").alias("h2"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = by_turn.groupBy("conv_id", "block").agg(F.sum("h1").alias("h1"), F.sum("h2").alias("h2")).select(
        F.col("conv_id").alias("in_conv"), F.col("block").alias("in_block"),
        F.coalesce(F.sum("h1").over(earlier), F.lit(0)).alias("b1"),
        F.coalesce(F.sum("h2").over(earlier), F.lit(0)).alias("b2"))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return (by_turn.withColumns({"s1": F.sum("h1").over(inside), "s2": F.sum("h2").over(inside)})
            .join(blocks, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("block") == F.col("in_block")))
            .select("conv_id", "turn", (F.col("s1") + F.col("b1")).alias("p1"), (F.col("s2") + F.col("b2")).alias("p2")))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """(conv_id, copies) of conversations that are no proper prefix of another, one of each set of equals."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("turn", "p1", "p2")).alias("last"))
    whole = last.groupBy("last.p1", "last.p2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    ends = last.select(F.col("conv_id").alias("in_conv"), F.col("last.turn").alias("last_turn"))
    proper = (prefixes.join(ends, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("turn") < F.col("last_turn")))
              .select("p1", "p2").distinct())
    return whole.join(proper, ["p1", "p2"], "left_anti").select("conv_id", "copies")


def render_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Render the maximal conversations of ``turns`` (conv_id, turn, role, text) as training text.

    Returns (conv_id, part, n_turns, copies, text). A conversation has one row per ``BLOCK_TURNS``
    turn numbers, so nearly always one. Repeated rows count once; several rows with one turn number
    are rendered by role and text; a null turn number comes first, a null role reads ``unknown``, a
    null text is empty, and rows with a null id form one conversation. ``<|`` in a text is broken up
    with a space, so that a text can't pass for a turn of its own. Other columns are ignored.
    """
    blocked = _blocked(turns)
    kept = maximal_conversations(turn_prefixes(blocked)).withColumnRenamed("conv_id", "kept_id")
    before_role, rest = template.split("{role}")
    before_text, after_text = rest.split("{text}")
    turn = F.concat(F.lit(before_role), F.coalesce("role", F.lit("unknown")), F.lit(before_text),
                    F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")), F.lit(after_text))
    parts = (blocked.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
             .groupBy("conv_id", "block").agg(
                 F.first("copies").alias("copies"), F.count("*").alias("n_turns"),
                 F.sort_array(F.collect_list(F.struct("turn", "role", turn.alias("rendered")))).alias("rows")))
    return parts.select("conv_id", F.col("block").alias("part"), "n_turns", "copies",
                        F.array_join(F.col("rows.rendered"), "").alias("text"))


def run_conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of all maximal conversations in ``conversations``."""
    return render_conversations(read_table(spark, root, "conversations"))
