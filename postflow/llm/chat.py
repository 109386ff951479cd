"""Training texts from logged conversations, without logged snapshots.

A service that logs a conversation after every turn leaves one record for each
length. A rolling hash of each conversation's turns names every prefix; a
conversation whose full hash is a proper prefix of another one is a snapshot and
goes. The others are rendered with turn markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import staged

#: A rendered part covers so many turn numbers, so a part stays small however
#: long the conversation is.
PART_TURNS = 256


def _digest(*seeds: int) -> list[Column]:
    """Hashes of role and text; the flags tell a null from an empty string."""
    return [F.xxhash64(F.lit(s), F.isnull("role"), "role", F.isnull("text"), "text") for s in seeds]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id of each conversation that isn't a prefix of a longer one.

    ``turns`` has conv_id, turn, role, text. Of equal conversations the smallest
    conv_id stays. Turns are ordered by turn number (null first), then by hash;
    exact repeats of a turn count once. Turns with a null conv_id form one
    conversation.
    """
    first, second = _digest(1, 2)
    part = F.floor(F.col("turn") / PART_TURNS).alias("part")
    rows = turns.select("conv_id", part, "turn", first.alias("x"), second.alias("y")).distinct()
    sizes = rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    parts = Window.partitionBy("conv_id").orderBy("part")
    sizes = sizes.select("conv_id", "part", (F.sum("n").over(parts) - F.col("n")).alias("start"), F.sum("n").over(Window.partitionBy("conv_id")).alias("length"))
    same = lambda a, b: a.conv_id.eqNullSafe(b.conv_id) & a.part.eqNullSafe(b.part)
    inside = Window.partitionBy("conv_id", "part").orderBy("turn", "x", "y")
    rows = rows.withColumn("place", F.row_number().over(inside))
    rows = rows.join(sizes, same(rows, sizes)).select(rows.conv_id, rows.part, "length", (F.col("start") + F.col("place")).alias("place"), "x", "y")
    rows = staged(rows.select("conv_id", "part", "length", "place", F.xxhash64("place", "x").alias("x"), F.xxhash64("place", "y").alias("y")), "chat")

    #: The hash of a prefix is the XOR of its turns' hashes, each tied to its place,
    #: so the parts of a long conversation are hashed apart and then combined.
    before = parts.rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    whole = whole.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "xy"])
    so_far = Window.partitionBy("conv_id", "part").orderBy("place")
    rolled = rows.select("conv_id", "part", "length", "place", *[F.bit_xor(c).over(so_far).alias(c) for c in "xy"])
    rolled = rolled.join(whole, same(rolled, whole)).select(rolled.conv_id, "length", "place", *[F.col(c).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "xy"])
    rolled = staged(rolled, "chat")

    full = rolled.where("place = length").groupBy("place", "x", "y").agg(F.min("conv_id").alias("conv_id"))
    prefixes = rolled.where("place < length").select("place", "x", "y").distinct()
    return full.join(prefixes, ["place", "x", "y"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns``.

    Returns conv_id, n_turns (of the conversation), part (its turn numbers
    divided by 256, rounded down) and text; most conversations have one part, and
    the parts of a longer one, in order, make up its text. A turn is written as
    ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a new line; a
    null role is "unknown", a null text empty. Other columns are ignored.
    """
    kept = maximal_conversations(turns)
    piece = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    x, y = _digest(1, 2)
    rows = turns.select("conv_id", F.floor(F.col("turn") / PART_TURNS).cast("long").alias("part"), F.struct("turn", x.alias("x"), y.alias("y"), piece.alias("piece")).alias("t"))
    rows = rows.join(kept.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
    text = F.array_join(F.transform(F.sort_array(F.collect_set("t")), lambda t: t["piece"]), "")
    return rows.groupBy("conv_id", "n_turns", "part").agg(text.alias("text"))
