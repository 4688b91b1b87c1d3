"""Loading related tables as one batch, parents first.

The rows of a batch refer to each other by their own keys. A row is taken only if every
row it refers to was taken, at any depth, and the stored tables hold new ids instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from tessera.functions.ordered import dense_ids, flag_first
from tessera.operators.changes import apply_defaults
from tessera.operators.quality import classify_outcomes, error_map
from tessera.operators.trees import roots_and_depths
from tessera.spec import Spec


def parents_first(specs: Sequence[Spec]) -> list[Spec]:
    """The specs in an order in which each follows the tables it refers to; self references are allowed."""
    ordered, left = [], list(specs)
    names = {spec.name for spec in specs}
    while left:
        placed = {spec.name for spec in ordered}
        ready = [spec for spec in left if all(
            f.references in placed | {spec.name} for f in spec.fields if f.references in names)]
        if not ready:
            raise ValueError(f"these tables refer to each other in a circle: {sorted(spec.name for spec in left)}")
        ordered += ready
        left = [spec for spec in left if spec not in ready]
    return ordered


@dataclass
class Loaded:
    """What became of one table of a batch."""

    outcomes: DataFrame  # key, outcome, new_id, and new_<field> per reference
    table: DataFrame     # the stored table, under new ids
    refused: DataFrame   # the batch's refused rows with their outcome


def _unique_groups(spec: Spec) -> list[tuple[str, ...]]:
    return [(f.name,) for f in spec.fields if f.unique] + list(spec.composite_unique)


def load_related(batch: Sequence[tuple[Spec, DataFrame]], out_dir: str) -> dict[str, Loaded]:
    """Load the tables of ``batch`` into empty tables below ``out_dir``, one folder per table.

    Outcomes, in the order of checks: 400 for a row that breaks a rule of its spec; 404
    if a reference into the batch names no accepted row; 409 if an accepted row with a
    lower key holds the same unique values; else 201. A row on a cycle of references, or
    anywhere below a refused row, is refused, whatever the order of rows. Accepted rows
    are numbered from 1 by key, get their defaults and version 0. A row whose unique
    values include a null clashes with none.

    Keys must be unique and not null. A table that refers to itself cannot have unique
    fields, nor can a table have more than one group of them: which row comes first
    would then depend on other refusals."""
    loaded: dict[str, Loaded] = {}
    tables = {spec.name: rows for spec, rows in batch}
    for spec in parents_first([spec for spec, _ in batch]):
        rows, key = tables[spec.name], spec.key
        references = [f for f in spec.fields if f.references in tables]
        own = [f for f in references if f.references == spec.name]
        groups = _unique_groups(spec)
        if len(groups) > 1 or len(own) > 1 or (groups and own):
            raise ValueError(f"{spec.name}: only one group of unique fields or one self reference can be loaded")
        invalid = F.size(error_map(spec.fields)) > 0
        rows = rows.withColumn("__invalid", invalid).withColumn("__missing", F.lit(False))
        for f in references:
            if f in own:
                continue
            parents = loaded[f.references].outcomes.where("outcome = 201")
            parents = parents.select(parents[0].alias(f.name), F.col("new_id").alias(f"__new_{f.name}"))
            rows = rows.join(parents, f.name, "left").withColumn(
                "__missing", F.col("__missing") | (F.col(f.name).isNotNull() & F.col(f"__new_{f.name}").isNull()))
        passed = ~F.col("__invalid") & ~F.col("__missing")
        for f in own:
            rooted = roots_and_depths(rows.where(passed), key, f.name, dangling_is_root=False).where("root is not null")
            rows = rows.join(rooted.select(key, F.lit(True).alias("__rooted")), key, "left").withColumn(
                "__missing", F.col("__missing") | F.col("__rooted").isNull()).drop("__rooted")
        rows = rows.withColumn("__repeated", F.lit(False))
        for group in groups:
            firsts = flag_first(rows.where(passed).select(key, *group), group, key, "__first").where("not __first")
            rows = rows.join(firsts.select(key, F.lit(True).alias("__later")), key, "left").withColumn(
                "__repeated", F.coalesce("__later", F.lit(False))).drop("__later")
        rows = rows.withColumn("outcome", classify_outcomes(
            [(F.col("__invalid"), 400), (F.col("__missing"), 404), (F.col("__repeated"), 409)], 201))

        folder = f"{out_dir}/{spec.name}"
        decided = _stored(rows.drop("__invalid", "__missing", "__repeated"), f"{folder}/decided")
        ids = _stored(dense_ids(decided.where("outcome = 201").select(key), key, 1, "new_id"), f"{folder}/ids")
        decided = decided.join(ids, key, "left")
        for f in own:
            decided = decided.join(ids.toDF(f.name, f"__new_{f.name}"), f.name, "left")
        accepted = decided.where("outcome = 201")
        new_ids = {key: F.col("new_id")} | {f.name: F.col(f"__new_{f.name}") for f in references}
        columns = [new_ids.get(c, F.lit(0).cast("long") if c == spec.version else F.col(c)).alias(c) for c in tables[spec.name].columns]
        loaded[spec.name] = Loaded(
            outcomes=decided.select(key, "outcome", "new_id", *[
                F.when(F.col("outcome") == 201, F.col(f"__new_{f.name}")).alias(f"new_{f.name}") for f in references]),
            table=_stored(apply_defaults(accepted.select(*columns), spec), f"{folder}/table"),
            refused=_stored(decided.where("outcome <> 201").select(*tables[spec.name].columns, "outcome"), f"{folder}/refused"))
    return loaded


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
