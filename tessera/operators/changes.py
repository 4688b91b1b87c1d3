"""Applying batches of changes to entity tables.

A batch is a DataFrame of requests with a unique ``seq`` giving arrival
order. Each operator returns per-request outcomes (HTTP-style codes) and
the pieces needed to write the new table; nothing is updated in place, so
a failed run is simply rerun against the same inputs.

Order-dependent rules are expressed set-wise:

* the first claim of a unique value wins: a per-value minimum of ``seq``
  (a partial aggregation) matched back on (value, seq);
* field folds take, per row and field, the last value set before it
  (:func:`tessera.functions.ordered.previous_non_null`), which splits hot
  rows into ranges of ``seq``;
* rules whose outcome depends on earlier outcomes (a version that must
  match, a key and an email claimed together) are resolved in rounds, each
  deciding at least the earliest open request; every round's state is
  checkpointed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.ordered import dense_ids, flag_first, previous_non_null
from tessera.functions.time import literal
from tessera.spec import Field, Spec


def apply_defaults(df: DataFrame, spec: Spec) -> DataFrame:
    """Nulls in columns with a declared default take that default (insert semantics)."""
    out = []
    for c in df.columns:
        f = next((x for x in spec.fields if x.name == c), None)
        if f is not None and f.default is not None:
            out.append(F.coalesce(F.col(c), literal(f.default).cast(f.spark_type)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def stamp_audit(df: DataFrame, spec: Spec, at: dt.datetime, changed: Column | None = None,
                created: Column | None = None) -> DataFrame:
    """Set the creation time on created rows and the update time on changed
    rows to ``at``; the time is an argument, so reruns agree."""
    at_lit = literal(at)
    cols = {}
    if spec.created and created is not None:
        cols[spec.created] = F.when(created, at_lit).otherwise(F.col(spec.created))
    if spec.updated and changed is not None:
        cols[spec.updated] = F.when(changed, at_lit).otherwise(F.col(spec.updated))
    return df.withColumns(cols) if cols else df


def next_id(table: DataFrame, key: str) -> int:
    """max(key) + 1, or 1 for an empty table."""
    top = table.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1


def assign_ids(df: DataFrame, seq: str, start: int, alias: str) -> DataFrame:
    """Dense ids from ``start`` in ``seq`` order; reruns give the same ids."""
    return dense_ids(df, seq, start, alias)


def exists_flag(df: DataFrame, column: str, table: DataFrame, key: str, alias: str,
                unique: bool = False) -> DataFrame:
    """Add boolean ``alias``: ``column`` is non-null and a key of ``table``.
    With ``unique`` (``key`` is the table's primary key) no de-duplication
    of the keys is needed."""
    keys = table.select(F.col(key).alias("__ek"))
    if not unique:
        keys = keys.distinct()
    keys = keys.withColumn(alias, F.lit(True))
    out = df.join(keys, df[column] == keys["__ek"], "left").drop("__ek")
    return out.withColumn(alias, F.coalesce(F.col(alias), F.lit(False)))


def first_claims(df: DataFrame, value: str, owner: str, seq: str, alias: str) -> DataFrame:
    """Add ``alias``: the owner of the earliest row (by ``seq``) holding each
    non-null ``value``; rows with a null value get null."""
    firsts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.min_by(owner, seq).alias(alias)))
    return df.join(firsts, on=value, how="left")


def fold_changes(stored: DataFrame, accepted: DataFrame, key: str, target: str, seq: str,
                 fields: Sequence[str], at: dt.datetime, version: str = "version",
                 updated: str | None = "updated_at", count_every_change: bool = False) -> DataFrame:
    """Apply accepted changes to ``stored`` in ``seq`` order.

    ``accepted`` holds, per change, the new value of each field or null
    where the change leaves it alone. A field ends with the last value set;
    the version rises by the number of changes that altered some value (or
    by every change with ``count_every_change``), and ``updated`` becomes
    ``at`` when the version rose."""
    fields = list(fields)
    ch = accepted.select(target, seq, *fields)
    if not count_every_change:
        base = stored.select(F.col(key).alias(target), *[F.col(f).alias(f"__old_{f}") for f in fields])
        prev = previous_non_null(ch, [target], seq, fields, prefix="__prev_")
        prev = prev.join(base, on=target, how="left")
        altered = F.lit(False)
        for f in fields:
            before = F.coalesce(F.col(f"__prev_{f}"), F.col(f"__old_{f}"))
            altered = altered | (F.col(f).isNotNull() & ~F.col(f).eqNullSafe(before))
        counted = prev.withColumn("__altered", altered)
    else:
        counted = ch.withColumn("__altered", F.lit(True))
    per_row = counted.groupBy(target).agg(
        F.count_if("__altered").alias("__bump"),
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col(seq))).alias(f"__new_{f}") for f in fields])
    out = stored.join(per_row, stored[key] == per_row[target], "left")
    bump = F.coalesce(F.col("__bump"), F.lit(0))
    cols = []
    for c in stored.columns:
        if c in fields:
            cols.append(F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c))
        elif c == version:
            cols.append((F.col(c) + bump).cast("long").alias(c))
        elif updated and c == updated:
            cols.append(F.when(bump > 0, literal(at)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def evolve_table(df: DataFrame, new_fields: Sequence[Field]) -> DataFrame:
    """Add the columns of ``new_fields`` missing from ``df`` with their
    defaults (null when none, even if required); existing columns keep
    names, types and values. Idempotent."""
    present = set(df.columns)
    adds = {}
    for f in new_fields:
        if f.name in present:
            continue
        value = literal(f.default) if f.default is not None else F.lit(None)
        adds[f.name] = value.cast(f.spark_type)
    return df.withColumns(adds) if adds else df


def delete_outcomes(requests: DataFrame, target: str, seq: str, exists: str,
                    referenced: str | None = None) -> DataFrame:
    """Outcome of hard deletes judged against the tables before the batch:
    404 absent, 409 still referenced, 204 for the first request of an id,
    404 for later ones."""
    firsts = flag_first(requests.where(F.col(exists)), [target], seq, "__first")
    firsts = firsts.select("request_id", "__first")
    out = requests.join(firsts, on="request_id", how="left")
    stages = [(~F.col(exists), 404)]
    if referenced:
        stages.append((F.col(referenced), 409))
    stages.append((~F.coalesce(F.col("__first"), F.lit(False)), 404))
    status = None
    for cond, code in stages:
        status = F.when(cond, F.lit(code)) if status is None else status.when(cond, F.lit(code))
    return out.withColumn("outcome", status.otherwise(F.lit(204))).drop("__first")


def delete_rows(table: DataFrame, key: str, requests: DataFrame, target: str, seq: str,
                children: Sequence[tuple[DataFrame, str]] = ()) -> tuple[DataFrame, DataFrame]:
    """Hard deletes: (the table without the deleted rows, ``requests`` with
    ``outcome``). A request is 404 when its id is absent, 409 while a row of
    a ``(child, foreign key)`` pair references it, 204 for the first request
    of an id and 404 for later ones."""
    reqs = exists_flag(requests, target, table, key, "__exists", unique=True)
    referenced = None
    if children:
        refs = None
        for child, fk in children:
            part = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("__ref"))
            refs = part if refs is None else refs.unionByName(part)
        reqs = exists_flag(reqs, target, refs, "__ref", "__referenced")
        referenced = "__referenced"
    decided = delete_outcomes(reqs, target, seq, "__exists", referenced=referenced)
    decided = decided.drop("__exists", *([referenced] if referenced else []))
    gone = decided.where(F.col("outcome") == 204).select(F.col(target).alias(key))
    return table.join(gone, key, "left_anti"), decided


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage through the session's reliable checkpoint folder."""
    return df.checkpoint(eager=True)
