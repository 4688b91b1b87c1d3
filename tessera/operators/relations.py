"""Key lookups and parent-child relations between entity tables.

Every relation is an equi-join on a key that reads each table once. Hot
parents, and the rows without one, are split by adaptive execution's skew
handling, and per-parent top-k lists keep at most ``limit`` rows per map
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def lookup_by_id(table: DataFrame, ids: DataFrame, key: str, id_col: str,
                 columns: Sequence[str]) -> DataFrame:
    """For each id: outcome 200 and the row's columns, or 404 and nulls."""
    found = table.select(F.col(key).alias("__k"), *columns, F.lit(200).alias("outcome"))
    out = ids.join(found, ids[id_col] == found["__k"], "left").drop("__k")
    return out.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit(404)))


def resolve_reference(child: DataFrame, parent: DataFrame, fk: str, parent_key: str,
                      parent_columns: dict[str, str]) -> DataFrame:
    """Each child row with its parent's columns (renamed by ``parent_columns``,
    parent name to output name); null or dangling keys give nulls."""
    right = parent.select(F.col(parent_key).alias("__pk"),
                          *[F.col(src).alias(dst) for src, dst in parent_columns.items()])
    return child.join(right, F.col(fk) == F.col("__pk"), "left").drop("__pk")


def resolve_self_reference(df: DataFrame, key: str, fk: str, columns: dict[str, str]) -> DataFrame:
    """The parent from the same table, one hop; roots and dangling ids keep nulls."""
    return resolve_reference(df, df, fk, key, columns)


def find_orphans(child: DataFrame, parent: DataFrame, fk: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null key matches no parent."""
    keyed = child.where(F.col(fk).isNotNull())
    keys = parent.select(F.col(parent_key).alias("__pk"))
    return keyed.join(keys, keyed[fk] == keys["__pk"], "left_anti")


def find_referenced(parent: DataFrame, parent_key: str,
                    children: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Parent keys referenced by at least one child row, with the number of
    referencing rows; counts are combined map-side before any shuffle."""
    refs = None
    for child, fk in children:
        part = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("__fk"))
        refs = part if refs is None else refs.unionByName(part)
    counts = refs.groupBy("__fk").agg(F.count(F.lit(1)).alias("references"))
    keys = parent.select(parent_key)
    return keys.join(counts, keys[parent_key] == counts["__fk"], "inner").drop("__fk")


def collect_children(parent: DataFrame, parent_key: str, child: DataFrame, fk: str,
                     child_key: str, columns: Sequence[str], limit: int,
                     list_alias: str = "children", count_alias: str = "child_count") -> DataFrame:
    """Each parent with the number of its children and a list of the
    ``limit`` children with the smallest keys, ascending; empty, never null,
    when it has none."""
    keyed = child.where(F.col(fk).isNotNull())
    counts = keyed.groupBy(fk).agg(F.count(F.lit(1)).alias(count_alias))
    ranked = keyed.withColumn("__rn", F.row_number().over(Window.partitionBy(fk).orderBy(child_key)))
    firsts = ranked.where(F.col("__rn") <= limit)
    item = F.struct(*[F.col(c) for c in [child_key, *columns]])
    lists = firsts.groupBy(fk).agg(F.array_sort(F.collect_list(item)).alias(list_alias))
    per_parent = counts.join(lists, fk, "inner").withColumnRenamed(fk, "__fk")
    item_type = lists.schema[list_alias].dataType
    out = parent.select(parent_key).join(
        per_parent, F.col(parent_key) == F.col("__fk"), "left").drop("__fk")
    return out.select(
        parent_key,
        F.coalesce(F.col(count_alias), F.lit(0)).cast("long").alias(count_alias),
        F.coalesce(F.col(list_alias), F.array().cast(item_type)).alias(list_alias))
