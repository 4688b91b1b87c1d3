"""Parquet layout for lookups on any one of several columns.

Sorting by (a, b, c) lets only filters on ``a`` skip data. Here each row gets
a position on a Z-order curve over its ranks in all columns, and rows are
stored along that curve. Neighbouring rows then lie close in every column, so
the minimum and maximum of a row group are narrow in each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.time import literal

# Rows sampled to place the borders between ranks; they shape only the layout.
SAMPLE_ROWS = 20_000
# Each column's rank has this many bits.
RANK_BITS = 5
# A table is cut into about this many row groups, as far as the two sizes allow.
TARGET_GROUPS = 1024
MIN_GROUP_ROWS = 4_096
MAX_GROUP_ROWS = 1_000_000


def rank_borders(df: DataFrame, columns: Sequence[str], total: int) -> dict[str, dict]:
    """For each column, the values at which a new rank begins, with that rank, in order.

    Ranks cut the non-null rows into equal parts. A value that fills several parts has the last
    of their ranks, so that half of the ranks still stand for about half of the rows."""
    sample = df.select(*columns).sample(min(1.0, SAMPLE_ROWS / max(total, 1)), seed=7)
    values = sample.agg(*[F.array_sort(F.collect_list(c)).alias(c) for c in columns]).first()
    parts = 1 << RANK_BITS
    return {c: {values[c][rank * len(values[c]) // parts]: rank for rank in range(1, parts)} if values[c] else {}
            for c in columns}


def curve_position(df: DataFrame, borders: dict[str, dict]) -> Column:
    """Z-order position: the ranks' bits, taken from the columns in turn, the first column's first. A null has rank 0."""
    position = F.lit(0).cast("long")
    for place, (column, ranks) in enumerate(reversed(borders.items())):
        kind = df.schema[column].dataType
        passed = F.lit(0)
        for border in ranks:
            passed = passed + F.coalesce(F.col(column) >= literal(border).cast(kind), F.lit(False)).cast("int")
        # The bits of each rank, moved apart so that those of the other columns fit between them.
        spread = [sum((rank >> b & 1) << (b * len(borders) + place) for b in range(RANK_BITS))
                  for rank in (0, *ranks.values())]
        position = position + F.get(F.array(*[F.lit(s).cast("long") for s in spread]), passed)
    return position


def lookup_sink(df: DataFrame, path: str, columns: Sequence[str], key: str, group_rows: int | None = None) -> None:
    """Write ``df`` once, so that an equality or range filter on any of ``columns`` skips most row groups.

    Rows that are equal in ``key`` are copies and are written once; being equal, they have
    one position, so the shuffle that sorts the rows also brings them together. ``key`` also
    splits positions that hold very many rows. An existing ``path`` is an error."""
    total = df.count()
    rows = group_rows or min(max(total // TARGET_GROUPS, MIN_GROUP_ROWS), MAX_GROUP_ROWS)
    placed = df.withColumn("__position", curve_position(df, rank_borders(df, columns, total)))
    placed = placed.repartitionByRange("__position", key).dropDuplicates(["__position", key])
    (placed.sortWithinPartitions("__position", key).drop("__position").write.mode("errorifexists")
     .option("parquet.block.row.count.limit", str(rows)).parquet(path))
