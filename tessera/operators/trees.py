"""Trees stored as parent links: roots, depths, cycles and subtree totals.

Following links one level at a time takes as many joins as the tree is deep. Here
every row keeps a pointer to an ancestor, and each round replaces it by that
ancestor's own pointer, so distances double and the rounds grow with the logarithm of
the depth. Rows that lead into a cycle never meet a root, however long they are
followed.

Keys must be unique and not null. Each round's rows are checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tessera.operators.changes import checkpointed


def _links(rows: DataFrame, key: str, parent: str, extra: Sequence[str] = ()) -> DataFrame:
    """(key, up, dangling): ``up`` is the parent if it exists; ``dangling`` marks a link that leads nowhere."""
    found = rows.select(F.col(key).alias("up"), F.lit(True).alias("exists"))
    links = rows.select(F.col(key).alias("key"), F.col(parent).alias("up"), *extra).join(found, "up", "left")
    return links.select("key", F.when(F.col("exists"), F.col("up")).alias("up"),
                        (F.col("up").isNotNull() & F.col("exists").isNull()).alias("dangling"), *extra)


def roots_and_depths(rows: DataFrame, key: str, parent: str, dangling_is_root: bool = True) -> DataFrame:
    """Per row: ``key``, ``root`` and ``depth``, the number of links up to it; a root has itself and 0.

    A row without a parent is a root. So is one whose parent does not exist, unless
    ``dangling_is_root`` is false: then it and all rows below it have no root. Rows on
    a cycle or below one have no root either. Both columns are null without a root."""
    links = _links(rows, key, parent)
    if not dangling_is_root:
        links = links.where("not dangling")
    is_root = F.col("up").isNull()
    state = checkpointed(links.select("key", F.coalesce("up", "key").alias("at"),
                                      F.when(is_root, 0).otherwise(1).cast("long").alias("steps"), is_root.alias("done")))
    # The rows that finish in a round are about as deep as the distance that it spans.
    # Without any, no row left has a root.
    pending = state.where("not done").count()
    while pending:
        ahead = state.select(F.col("key").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"),
                             F.col("done").alias("reached"))
        moved = state.where("not done").join(ahead, "at").select(
            "key", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("reached").alias("done"))
        state = checkpointed(state.where("done").unionByName(moved))
        left = state.where("not done").count()
        if left == pending:
            break
        pending = left
    found = state.where("done").select(F.col("key").alias(key), F.col("at").alias("root"), F.col("steps").cast("int").alias("depth"))
    return rows.select(key).join(found, key, "left")


def cycle_members(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Rows on a cycle of parent links: ``key`` and ``cycle``, the smallest key on it.

    Among rows that never meet a root, those still reached after more steps than there
    are rows lie on cycles; the smallest key met on the way round names the cycle."""
    lost = roots_and_depths(rows, key, parent).where("root is null").select(key)
    links = rows.join(lost, key, "left_semi").select(F.col(key).alias("key"), F.col(parent).alias("at"), F.col(key).alias("low"))
    state = checkpointed(links)
    count, distance = state.count(), 1
    while distance < count:
        ahead = state.select(F.col("key").alias("at"), F.col("at").alias("next"), F.col("low").alias("next_low"))
        state = checkpointed(state.join(ahead, "at").select("key", F.col("next").alias("at"), F.least("low", "next_low").alias("low")))
        distance *= 2
    return state.join(state.select(F.col("at").alias("key")).distinct(), "key", "left_semi").select(
        F.col("key").alias(key), F.col("low").alias("cycle"))


def subtree_totals(rows: DataFrame, key: str, parent: str, values: Sequence[str]) -> DataFrame:
    """Per row: ``key`` and the sum of each of ``values`` over its subtree, the row itself included.

    The subtree holds every row that reaches this one by parent links, each once, so
    rows on one cycle share theirs. A cycle counts as one node. Then each round adds,
    to the rows within some distance below a node, those within twice that distance.
    Nulls add nothing; values must be numbers and keep their types, so choose them wide
    enough for the totals."""
    types = dict(rows.dtypes)
    cycles = checkpointed(cycle_members(rows, key, parent))
    named = cycles.select(F.col(key).alias("node"), "cycle")
    nodes = _links(rows, key, parent, values).join(named, F.col("key") == F.col("node"), "left").drop("node")
    nodes = nodes.join(named.toDF("node", "above"), F.col("up") == F.col("node"), "left").drop("node")
    total = [F.coalesce(F.sum(v), F.lit(0)).cast(types[v]).alias(v) for v in values]
    # All members of a cycle become one root.
    nodes = nodes.select(F.coalesce("cycle", "key").alias("key"),
                         F.when(F.col("cycle").isNull(), F.coalesce("above", "up")).alias("up"), *values)
    state = checkpointed(nodes.groupBy("key").agg(F.max("up").alias("up"), *total))
    while not state.where("up is not null").isEmpty():
        below = state.where("up is not null").groupBy(F.col("up").alias("key")).agg(
            *[F.sum(v).alias(f"below_{i}") for i, v in enumerate(values)])
        ahead = state.where("up is not null").select(F.col("key").alias("up"), F.col("up").alias("next"))
        state = checkpointed(state.join(below, "key", "left").join(ahead, "up", "left").select(
            "key", F.col("next").alias("up"),
            *[(F.col(v) + F.coalesce(f"below_{i}", F.lit(0))).cast(types[v]).alias(v) for i, v in enumerate(values)]))
    found = state.select(F.col("key").alias("node"), *values)
    shown = rows.select(key).join(cycles, key, "left").withColumn("node", F.coalesce("cycle", key))
    return shown.join(found, "node").select(key, *values)
