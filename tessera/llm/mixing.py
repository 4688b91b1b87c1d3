"""Mixing text sources to target weights, by temperature.

Each source's share of all tokens is raised to an exponent and normalised again:
1 keeps the shares, 0 makes all sources equal. The exponent is searched so that
the mix has a wanted entropy, or so that no text is repeated more often than a
limit. The weights become whole passes over a source plus a part of one more.

Texts fall into blocks by a hash of their id. The part of a pass takes blocks in
hash order until the source's token budget is used, and cuts the last block at a
text. Every pass puts the blocks, and the texts in each block, into a new order.

Only built-in expressions run here. The texts are never shuffled: what joins them
is one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.storage import Scratch
from tessera.tables import read_table

BLOCK_BITS = 12    # 4,096 blocks per source
SECTIONS = 32      # exponents tried at once
ROUNDS = 4         # of the search: exponents are exact to 32^-4
MAX_REPEATS = 2.0


def estimated_tokens(text: str = "text") -> Column:
    """About one token per four bytes; 0 for null and empty texts."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def _exponent(shares: DataFrame, entropy: float | None, repeats: float, budget: float | None) -> float:
    """The smallest exponent that keeps the limit.

    The limit is a largest number of passes, or, where ``entropy`` is given, a
    largest entropy in bits. Passes are fewest at 1. Entropy goes on falling beyond,
    towards that of the largest sources alone; a limit below that is an error.
    """
    log_share = F.ln(F.col("tokens") / F.col("all_tokens"))

    def smallest(tried: list[float]) -> float | None:
        power = F.exp(log_share * F.col("exponent"))
        sums = (shares.withColumn("exponent", F.explode(F.array(*map(F.lit, tried)))).groupBy("exponent")
                .agg(F.sum(power).alias("total"), F.sum(power * log_share).alias("logs"),
                     F.max(log_share).alias("largest"), F.min(log_share).alias("smallest"),
                     F.first("all_tokens").alias("all_tokens")))
        bits = (F.ln("total") - F.col("exponent") * F.col("logs") / F.col("total")) / F.ln(F.lit(2.0))
        spread = F.exp((1 - F.col("exponent")) * (F.col("largest") - F.col("smallest")))
        passes = spread if budget is None else (
            budget / F.col("all_tokens") * F.exp((F.col("exponent") - 1) * F.col("smallest")) / F.col("total"))
        kept = bits <= entropy if entropy is not None else passes <= repeats
        return sums.where(kept).agg(F.min("exponent")).first()[0]

    low, width = 0.0, 1.0
    if entropy is not None and not shares.isEmpty():
        # Doubled until the limit is met; beyond this exponent smaller sources have no weight left.
        width = smallest([float(2 ** i) for i in range(11)])
        if width is None:
            raise ValueError(f"no mix of these sources has an entropy of {entropy} bits")
    for _ in range(ROUNDS):
        best = smallest([low + width * i / SECTIONS for i in range(SECTIONS + 1)])
        if best is None:
            return 1.0
        if best == low:
            return low
        low, width = max(best - width / SECTIONS, 0.0), width / SECTIONS
    return low + width


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id", tokens: Column | None = None,
                entropy: float | None = None, max_repeats: float = MAX_REPEATS, budget: int | None = None,
                seed: int = 0) -> DataFrame:
    """``docs`` mixed to temperature weights: each row once per pass that takes it.

    Adds ``mix_pass`` (from 0), ``mix_block`` and ``mix_row``; sorting by the three
    gives the training order. Columns of these names are replaced.

    ``budget`` is the size of the mix in tokens. Without it the mix is as small as
    it can be while every text is used at least once. ``tokens`` counts a row's
    tokens, by default :func:`estimated_tokens`. Rows without a source form one
    source of their own. Sources without tokens are passed on once. Rows with equal
    keys share their place in the order.
    """
    spark = docs.sparkSession
    added = ["mix_pass", "mix_block", "mix_row"]
    docs = docs.drop(*added)
    tokens = estimated_tokens() if tokens is None else tokens
    place = F.xxhash64(F.lit(seed), F.col(key))
    block = F.shiftrightunsigned(place, 64 - BLOCK_BITS)
    # A struct compares equal to another with a null inside; a bare null does not.
    rows = docs.select(F.struct(F.col(source).alias("name")).alias("of"), place.alias("place"), block.alias("block"),
                       tokens.alias("tokens"))
    with Scratch(spark, "mixing") as scratch:
        blocks = scratch.store(rows.groupBy("of", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
        sources = blocks.groupBy("of").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
        whole = sources.agg(F.sum("tokens")).first()[0] or 0
        sources = scratch.store(sources.withColumn("all_tokens", F.lit(whole)), "sources")
        exponent = _exponent(sources, entropy, max_repeats, budget)
        power = F.pow(F.col("tokens") / F.col("all_tokens"), F.lit(exponent))
        sums = sources.agg(F.sum(power).alias("total"), F.max(F.col("tokens") / power).alias("once")).first()
        size = F.lit(float(budget if budget is not None else (sums.once or 0))) * (1 if budget is None else 1 / sums.total)
        wanted = sources.withColumn("passes", F.round(power * size / F.col("tokens"), 9)).select(
            "of", F.floor("passes").alias("passes"),
            ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("rest"))

        running = Window.partitionBy("of").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        cut = (blocks.withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0))).join(wanted, "of")
               .where("rest > before").groupBy("of", "passes", "rest")
               .agg(F.max(F.struct("block", "before")).alias("last")).select("of", "passes", "rest", "last.*"))
        cut = scratch.store(wanted.join(cut.drop("passes", "rest"), "of", "left"), "cut")
        within = Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        ends = (rows.join(cut.where("block is not null"), ["of", "block"])
                .withColumn("used", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
                .where("used < rest").groupBy("of").agg(F.max("place").alias("last_place")))
        plan = scratch.keep(cut.join(ends, "of", "left").select("of", "passes", "block", "last_place"), "plan")

    plan = plan.select("of", "passes", F.col("block").alias("last_block"), "last_place")
    joined = docs.withColumns({"mix_place": place, "mix_of": F.struct(F.col(source).alias("name"))}).join(
        plan, F.col("mix_of") == F.col("of"), "left")
    own = F.shiftrightunsigned("mix_place", 64 - BLOCK_BITS)
    extra = (own < F.col("last_block")) | ((own == F.col("last_block")) & (F.col("mix_place") <= F.col("last_place")))
    times = F.coalesce(F.col("passes"), F.lit(1)) + F.coalesce(extra, F.lit(False)).cast("long")
    mixed = joined.withColumn("mix_times", times).where("mix_times > 0").withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(0), (F.col("mix_times") - 1).cast("int"))))
    return mixed.select(
        *docs.columns, "mix_pass", F.xxhash64(F.lit(seed), "mix_pass", "mix_of", own).alias("mix_block"),
        F.xxhash64(F.lit(seed), "mix_pass", "mix_place").alias("mix_row"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of ``documents`` so that no text is used more than twice."""
    docs = read_table(spark, tables_dir, "documents").withColumn("tokens", estimated_tokens())
    return mix_sources(docs.select("doc_id", "source", "tokens"), tokens=F.col("tokens"))
