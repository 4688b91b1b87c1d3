"""Order-dependent building blocks that stay parallel under hot keys.

Arrival order matters to running totals, last-writer-wins folds and dense
id assignment. A plain ``Window.partitionBy(key)`` sends all rows of a key
to one task, so a key holding a third of the rows would stall the job.
These helpers split each key into chunks of the ordering column, work
inside the chunks in parallel, and carry the state across chunk borders
through a small per-(key, chunk) summary. The ordering column must be
numeric and unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# Rows of one key that share a chunk are handled by one task; chunks span
# this many values of the ordering column.
DEFAULT_CHUNK_WIDTH = 1 << 16

# Chunk of rows whose ordering value is null; they sort first, as in the window.
_NULL_CHUNK = -(1 << 63)


def _chunked(df: DataFrame, keys: Sequence[str], order: str, chunk_width: int, used: Sequence[str]) -> DataFrame:
    """Add ``__group``, a struct of the key columns (an ordinary equi-join on
    it matches null key members, so both sides keep one hash partitioning),
    and ``__chunk``, the range of ``order`` the row falls in. Key columns not
    in ``used`` are left out, so that a shuffle carries them once."""
    chunk = F.coalesce(F.floor(F.col(order) / F.lit(chunk_width)).cast("long"), F.lit(_NULL_CHUNK))
    return df.withColumns({"__group": F.struct(*keys), "__chunk": chunk}).drop(*[k for k in keys if k not in used])


def _restored(df: DataFrame, chunked: DataFrame) -> list[Column]:
    """The columns of ``df``, those left out of ``chunked`` read from its ``__group``."""
    return [F.col(c) if c in chunked.columns else F.col("__group")[c].alias(c) for c in df.columns]


def _running(df: DataFrame, keys: Sequence[str], order: str, value: str, alias: str, chunk_width: int,
             fold: Callable[[Column], Column], combine: Callable[[Column, Column], Column],
             chunk_end: Column | None = None) -> DataFrame:
    """Add ``alias``: ``fold`` of ``value`` over rows of the same key up to this one.

    One shuffle on (key, chunk) feeds a window inside each chunk; the chunk
    results are read off that window's output without another shuffle, folded
    over earlier chunks per key (one small row per chunk), and joined back on
    the same partitioning. Where ``chunk_end``, an aggregate over a chunk's rows
    in any order, gives the same chunk results, they are combined before a shuffle."""
    d = _chunked(df, keys, order, chunk_width, used=(order, value))
    local = Window.partitionBy("__group", "__chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__local", fold(F.col(value)).over(local))
    if chunk_end is None:
        chunk_end = F.max_by("__local", F.struct(F.col(order).isNotNull(), F.col(order)))
    chunks = d.groupBy("__group", "__chunk").agg(chunk_end.alias("__chunk_end"))
    earlier = Window.partitionBy("__group").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("__group", "__chunk", fold(F.col("__chunk_end")).over(earlier).alias("__carry"))
    out = d.join(carry, ["__group", "__chunk"], "inner")
    return out.select(*_restored(df, d), combine(F.col("__carry"), F.col("__local")).alias(alias))


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str,
                alias: str, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over rows of the same key whose
    ``order`` is not greater than this row's. Nulls add nothing."""
    return _running(df, keys, order, value, alias, chunk_width,
                    lambda v: F.sum(F.coalesce(v.cast("double"), F.lit(0.0))),
                    lambda before, here: F.coalesce(before, F.lit(0.0)) + here)


def running_max(df: DataFrame, keys: Sequence[str], order: str, value: str,
                alias: str, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``alias``: the largest ``value`` of rows of the same key up to this one in ``order``."""
    return _running(df, keys, order, value, alias, chunk_width, F.max, F.greatest, chunk_end=F.max(value))


def rank_distinct(df: DataFrame, keys: Sequence[str], order: str, alias: str,
                  chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Keep one row per distinct (key, ``order``) and add ``alias``: its
    position 1, 2, ... among the key's distinct ``order`` values.

    Chunked as :func:`running_sum`: copies share their chunk, so they are
    dropped inside the window that numbers the rows. Only chunks with earlier
    ones are joined, since most keys have a single chunk."""
    d = _chunked(df, keys, order, chunk_width, used=(order,))
    w = Window.partitionBy("__group", "__chunk").orderBy(order)
    d = d.select("*", F.dense_rank().over(w).alias("__local"),
                 F.lag(F.struct(F.col(order).alias("v")), 1).over(w).alias("__prev"))
    d = d.where(F.col("__prev").isNull() | ~F.col("__prev")["v"].eqNullSafe(F.col(order)))
    counts = d.groupBy("__group", "__chunk").agg(F.max("__local").alias("__n"))
    earlier = Window.partitionBy("__group").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select("__group", "__chunk", F.sum("__n").over(earlier).alias("__carry")).where("__carry is not null")
    out = d.join(carry, ["__group", "__chunk"], "left")
    return out.select(*_restored(df, d), (F.coalesce("__carry", F.lit(0)) + F.col("__local")).cast("long").alias(alias))


def previous_non_null(df: DataFrame, keys: Sequence[str], order: str,
                      cols: Sequence[str], prefix: str = "prev_",
                      chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add ``prefix + col`` for each column: the last non-null value of the
    column among rows of the same key with a smaller ``order``.

    Wrap a value in a struct to carry nulls too: the last non-null struct is
    the previous row's value, whatever it holds. Chunked as
    :func:`running_sum`."""
    d = _chunked(df, keys, order, chunk_width, used=df.columns)
    local = Window.partitionBy("__group", "__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[F.last(c, ignorenulls=True).over(local).alias(f"__in_{c}") for c in cols])
    ordering = F.struct(F.col(order).isNotNull(), F.col(order))
    summary = d.groupBy("__group", "__chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), ordering)).alias(f"__last_{c}") for c in cols])
    earlier = Window.partitionBy("__group").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "__group", "__chunk",
        *[F.last(f"__last_{c}", ignorenulls=True).over(earlier).alias(f"__carry_{c}") for c in cols])
    out = d.join(carry, ["__group", "__chunk"], "inner")
    return out.select(
        *df.columns,
        *[F.coalesce(F.col(f"__in_{c}"), F.col(f"__carry_{c}")).alias(f"{prefix}{c}") for c in cols])


def flag_first(df: DataFrame, keys: Sequence[str], order: str, alias: str) -> DataFrame:
    """Add boolean ``alias``: the row has the smallest ``order`` of its key.

    A row with a null key member is alone and so first. The per-key minimum
    is found by a partial aggregation and matched back on (key, order), so
    the join spreads a hot key over many tasks."""
    keys = list(keys)
    not_null = None
    for k in keys:
        part = F.col(k).isNotNull()
        not_null = part if not_null is None else not_null & part
    firsts = (df.where(not_null).groupBy(*keys).agg(F.min(order).alias(order))
              .withColumn("__is_first", F.lit(True)))
    out = df.join(firsts, on=[*keys, order], how="left")
    return out.withColumn(alias, F.coalesce(F.col("__is_first"), ~not_null)).drop("__is_first")


def dense_ids(df: DataFrame, order: str, start: int, alias: str) -> DataFrame:
    """Add ``alias`` = start + k - 1 for the row with the k-th smallest
    ``order`` (unique), numbered as in :func:`global_positions`."""
    numbered = global_positions(df, [F.col(order)], alias)
    return numbered.withColumn(alias, F.col(alias) + F.lit(start - 1).cast("long"))


def global_positions(df: DataFrame, order: Sequence[Column], alias: str) -> DataFrame:
    """Add ``alias`` = 1..n following a total order, without a single-task window.

    Rows are range-partitioned by sampled row counts and sorted on ``order``;
    each row's index within its range comes from
    ``monotonically_increasing_id`` (partition index in the upper bits), and a
    broadcast table of per-range counts, at most one row per partition,
    supplies the offsets. The ranges are stored before they are counted: a
    second pass over ``df`` could draw other borders. ``order`` must end in a
    unique column so that reruns number rows alike."""
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("__part", F.shiftrightunsigned("__mid", 33)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)).alias("__before"))
    out = ranged.join(F.broadcast(offsets), on="__part", how="inner")
    return out.withColumn(alias, (F.col("__before") + F.col("__local") + 1).cast("long")).drop(
        "__mid", "__part", "__local", "__before")
