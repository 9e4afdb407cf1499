"""Training texts of logged conversations, each kept once at its full length.

Chat logs often hold one conversation many times, saved anew after each turn.
Such a snapshot is a prefix of a longer conversation and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planledger.llm.tables import written

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                          role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation that no other one continues: its id, turns, equal copies and the rendered text.

    A conversation's rolling hash after each turn is the exclusive or of 128-bit
    hashes of (place, role, text), so equal beginnings have equal hashes.  Of equal
    conversations the smallest id stays.

    Turns are ordered by turn, then role and text; a row delivered twice counts
    once.  A null role is rendered as ``unknown`` and a null text as empty.  Turns
    without a conversation id belong to no conversation and are left out.  Signs in
    a text that would open or close a turn lose their bars.

    Columns: conv_col, n_turns, n_copies, text.
    """
    clean = lambda c: F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(F.nullif(F.trim(clean(role_col)), F.lit("")), F.lit("unknown")).alias("role"),
        clean(text_col).alias("text"))
    hashed = rows.select("conv", "turn", "role", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("b"), "text").alias("h2")).distinct()
    order = Window.partitionBy("conv").orderBy("turn", "role", "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.withColumn("place", F.row_number().over(order))
    prefixes = written(placed.select(
        "conv", "place", (F.lead("place").over(order).isNull()).alias("last"),
        F.bit_xor(F.xxhash64("place", "role", "h1")).over(so_far).alias("p1"),
        F.bit_xor(F.xxhash64("role", "h2", "place")).over(so_far).alias("p2")), "turn-prefixes")
    key = ["place", "p1", "p2"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_copies"))
    inner = prefixes.where("not last").select(*key).distinct()
    kept = whole.join(inner, key, "left_anti").select("conv", F.col("place").alias("n_turns"), "n_copies")
    turn = F.concat(F.lit(TURN_START), "role", F.lit("\n"), "text", F.lit(TURN_END), F.lit("\n"))
    ordered = F.array_sort(F.collect_set(F.struct(
        "turn", "role", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("b"), "text").alias("h2"), turn.alias("shown"))))
    texts = rows.join(kept, "conv").groupBy("conv", "n_turns", "n_copies").agg(
        F.concat_ws("", F.transform(ordered, lambda x: x["shown"])).alias("text"))
    return texts.withColumnRenamed("conv", conv_col)
