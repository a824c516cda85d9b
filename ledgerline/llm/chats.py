"""Chat formatting: collapse logged snapshots of growing conversations, then render the rest.

A chat service often logs a conversation again after every turn. Such a snapshot is a prefix of a
longer one. A rolling hash over the turns names each prefix; a conversation whose whole hash is a
prefix of another goes, and of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every conversation that no longer one continues, from rows of conv_id, turn, role, text.

    One row per conversation kept: conv_id, n_turns, n_copies (conversations equal to it, itself
    included) and chat, its turns as `<|role|>`, line feed, text, `<|end|>`, joined by line feeds.

    Turns follow their number, then role and text, nulls first; repeated rows count once. A null
    role is rendered as `unknown`, a null text as empty, and `<|` inside a text as `< |`, so that no
    text can pass for a turn. Rows without conv_id are left out, other columns ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("n", F.row_number().over(order))
    turn = [F.col("n"), F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))]
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    key = [F.bit_xor(F.xxhash64(F.lit(seed), *turn)).over(upto).alias(name) for seed, name in ((1, "low"), (2, "high"))]
    last = F.lead("n").over(order).isNull().alias("last")
    prefixes = turns.select("conv_id", F.col("n").alias("n_turns"), *key, last)
    prefix = ["n_turns", "low", "high"]
    whole = prefixes.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    kept = whole.join(prefixes.where("not last").select(*prefix).distinct(), prefix, "left_anti")

    text = F.replace(turn[2], F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|"), turn[1], F.lit("|>\n"), text, F.lit("<|end|>"))
    rendered = turns.select("conv_id", F.struct("n", line.alias("line")).alias("line")).join(kept, "conv_id")
    rendered = rendered.groupBy("conv_id", "n_turns", "n_copies").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    return rendered.select("conv_id", F.col("n_turns").cast("long"), "n_copies", F.array_join("lines.line", "\n").alias("chat"))
