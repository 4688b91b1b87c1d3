"""Training examples from pairs of a preferred and a rejected conversation.

The turns that both conversations begin with become the prompt, rendered once. What
follows becomes two completions, cut into pieces that say whether the loss counts
them: only what the assistant says is trained.

Only built-in expressions run here. The first turn that differs is found by
comparing hashes turn by turn, so the texts of a long conversation need not meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURNS_PER_ROW = 1024
ASSISTANT = "assistant"


def _heading(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per pair of conversations with the same key: key, part, prompt, chosen, rejected.

    Both inputs hold ``key``, turn, role and text, one row per turn; other columns are
    ignored. ``chosen`` and ``rejected`` are arrays of (text, trained), in order.
    A conversation of over ``TURNS_PER_ROW`` turns goes on in further rows, whose
    ``part`` counts from 0; putting the parts one after another gives the whole.

    Equal conversations give a prompt and no completions. A conversation that only one
    side has gives an empty prompt. Rows without a turn number come first. A null role
    is rendered as ``unknown``, a null text as empty. Several rows with one turn number
    are one turn, in order of role and text. Rows with a null key form one conversation.
    """
    def turns(df: DataFrame, kept: bool) -> DataFrame:
        return df.select(F.struct(F.col(key).alias("key")).alias("of"), F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
                         F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                         F.lit(kept).alias("kept"))

    both = turns(chosen, True).union(turns(rejected, False))
    code = F.xxhash64("role", "text").cast("decimal(20,0)")
    sides = both.groupBy("of", "turn").agg(
        F.sum(F.when(F.col("kept"), code)).alias("one"), F.sum(F.when(~F.col("kept"), code)).alias("other"))
    differs = sides.where(~F.col("one").eqNullSafe(F.col("other"))).groupBy("of").agg(F.min("turn").alias("differs"))

    shared = F.col("differs").isNull() | (F.col("turn") < F.col("differs"))
    rows = both.join(differs, "of", "left").withColumn("shared", shared).where("kept or not shared")
    turn = F.struct("turn", "role", "text")
    grouped = rows.groupBy("of", F.greatest(F.floor(F.col("turn") / TURNS_PER_ROW), F.lit(0)).alias("part")).agg(
        *(F.sort_array(F.collect_list(F.when(condition, turn))).alias(name) for name, condition in (
            ("prompt", F.col("shared")), ("chosen", ~F.col("shared") & F.col("kept")),
            ("rejected", ~F.col("shared") & ~F.col("kept")))))

    def completion(name: str) -> Column:
        return F.flatten(F.transform(name, lambda t: F.array(
            F.struct(_heading(t["role"]).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(t["text"], F.lit("<|end|>\n")).alias("text"), (t["role"] == ASSISTANT).alias("trained")))))

    prompt = F.array_join(F.transform("prompt", lambda t: F.concat(_heading(t["role"]), t["text"], F.lit("<|end|>\n"))), "")
    return grouped.select(F.col("of.key").alias(key), "part", prompt.alias("prompt"),
                          completion("chosen").alias("chosen"), completion("rejected").alias("rejected"))
