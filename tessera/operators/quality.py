"""Constraint checks and row validation.

Row rules (required, not blank, positive, bounds, lengths, enums, storage
fit) are Column expressions, so any number of them is evaluated in one
projection without a shuffle. Uniqueness needs the other rows: a partial
aggregation per value, then a join back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.text import code_points, fits_precision, is_blank, round_decimal
from tessera.spec import STRING_STORAGE_LENGTH, Field, Spec

# Rule names, in the order in which they are reported for one field.
RULE_ORDER = ("required", "not_blank", "positive", "min", "max", "min_length", "max_length", "enum")


def _is_nan(f: Field, c: Column) -> Column:
    return F.isnan(c) if f.is_floating else F.lit(False)


def rule_failures(f: Field, c: Column | None = None, present_only: bool = False) -> list[tuple[str, Column]]:
    """(rule, failing condition) for every rule of a field, in report order.

    With ``present_only``, a null value passes every rule (patch semantics)."""
    c = F.col(f.name) if c is None else c
    out: list[tuple[str, Column]] = []
    if f.required and not present_only:
        out.append(("required", c.isNull()))
    if f.not_blank:
        out.append(("not_blank", is_blank(c) if not present_only else c.isNotNull() & is_blank(c)))
    if f.positive:
        out.append(("positive", c.isNotNull() & ((c <= F.lit(0)) | _is_nan(f, c))))
    if f.min is not None:
        out.append(("min", c.isNotNull() & ((c < F.lit(f.min)) | _is_nan(f, c))))
    if f.max is not None:
        out.append(("max", c.isNotNull() & ((c > F.lit(f.max)) | _is_nan(f, c))))
    if f.min_length is not None:
        out.append(("min_length", c.isNotNull() & (code_points(c) < F.lit(f.min_length))))
    if f.max_length is not None:
        out.append(("max_length", c.isNotNull() & (code_points(c) > F.lit(f.max_length))))
    if f.values is not None:
        out.append(("enum", c.isNotNull() & ~c.isin(list(f.values))))
    return out


def _violations(df: DataFrame, spec: Spec, rules: Sequence[str], key: str | None = None,
                extra: dict[str, callable] | None = None) -> DataFrame:
    """One row per (key, field, rule) failing one of ``rules``: a single
    projection and explode, whatever the number of fields."""
    key = key or spec.key
    extra = extra or {}
    entries = []
    for f in spec.fields:
        for name, cond in rule_failures(f):
            if name not in rules:
                continue
            parts = [F.lit(f.name).alias("field"), F.lit(name).alias("rule")]
            parts += [fn(F.col(f.name)).alias(alias) for alias, fn in extra.items()]
            entries.append(F.when(cond, F.struct(*parts)))
    if not entries:
        parts = [F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("rule")]
        parts += [fn(F.lit(None).cast("string")).alias(alias) for alias, fn in extra.items()]
        entries = [F.when(F.lit(False), F.struct(*parts))]
    hits = F.explode(F.array_compact(F.array(*entries))).alias("__v")
    return df.select(key, hits).select(key, "__v.*")


def check_required(df: DataFrame, spec: Spec) -> DataFrame:
    """Rows whose required fields are null: (key, field, rule)."""
    return _violations(df, spec, ["required"])


def check_not_blank(df: DataFrame, spec: Spec) -> DataFrame:
    """Text null or without a character above U+0020."""
    return _violations(df, spec, ["not_blank"])


def check_positive(df: DataFrame, spec: Spec) -> DataFrame:
    """Numbers not above zero, or NaN; null passes."""
    return _violations(df, spec, ["positive"])


def check_range(df: DataFrame, spec: Spec) -> DataFrame:
    """Inclusive numeric bounds, NaN failing; null passes. Rules 'min' and 'max'."""
    return _violations(df, spec, ["min", "max"])


def check_length(df: DataFrame, spec: Spec) -> DataFrame:
    """Text longer (or shorter) than declared, in code points; with the length."""
    return _violations(df, spec, ["max_length", "min_length"],
                       extra={"length": lambda c: code_points(c).cast("int")})


def check_enum(df: DataFrame, spec: Spec) -> DataFrame:
    """Values that are not one of the declared constants (exact text); with the value."""
    return _violations(df, spec, ["enum"], extra={"value": lambda c: c.cast("string")})


def check_storage_fit(df: DataFrame, key: str, column: str, precision: int, scale: int,
                      positive: bool = False) -> DataFrame:
    """Decimal-shaped text that, rounded half up to ``scale``, does not fit
    ``decimal(precision, scale)`` ('precision'), or that was above zero and is
    not once stored ('positive'). Text of another shape is not considered."""
    c = F.col(column)
    stored = round_decimal(c, scale)
    shaped = c.isNotNull() & c.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    too_wide = ~fits_precision(stored, precision, scale)
    rule = F.when(too_wide, F.lit("precision"))
    if positive:
        # On the decimal shape, a value is above zero when it has no sign
        # and some non-zero digit.
        incoming_positive = ~F.startswith(c, F.lit("-")) & c.rlike("[1-9]")
        rule = rule.when(incoming_positive & (stored <= 0), F.lit("positive"))
    return (df.where(shaped).select(key, F.lit(column).alias("field"), rule.alias("rule"))
            .where(F.col("rule").isNotNull()))


def check_unique(df: DataFrame, key: str, columns: Sequence[str], rule: str,
                 field: str | None = None, existing: DataFrame | None = None) -> DataFrame:
    """Rows whose value of ``columns`` repeats one held by a lower key (or by
    any row of ``existing``). Exact comparison; a null member never clashes.

    Returns (key, [field,] rule, kept_id): kept_id is the lowest key with the
    value, null when the value is held by ``existing`` only."""
    columns = list(columns)
    not_null = None
    for c in columns:
        part = F.col(c).isNotNull()
        not_null = part if not_null is None else not_null & part
    held = df.where(not_null)
    owners = held.groupBy(*columns).agg(F.min(key).alias("kept_id"), F.count(F.lit(1)).alias("__n"))
    if existing is not None:
        stored = existing.where(not_null).select(*columns).distinct().withColumn("__stored", F.lit(True))
        owners = owners.join(stored, on=columns, how="left")
        clash = (F.col("__n") > 1) | F.col("__stored").isNotNull()
    else:
        clash = F.col("__n") > 1
    owners = owners.where(clash)
    cols = [key] + ([F.lit(field).alias("field")] if field else []) + [F.lit(rule).alias("rule"), "kept_id"]
    out = held.join(owners, on=columns, how="inner")
    if existing is not None:
        out = out.where((F.col(key) != F.col("kept_id")) | F.col("__stored").isNotNull())
        out = out.withColumn("kept_id", F.when(F.col("__stored").isNull(), F.col("kept_id")))
    else:
        out = out.where(F.col(key) != F.col("kept_id"))
    return out.select(*cols)


def check_composite_unique(df: DataFrame, spec: Spec, group: Sequence[str], rule: str) -> DataFrame:
    """Uniqueness over a group of two or more columns; as :func:`check_unique`."""
    return check_unique(df, spec.key, group, rule)


def later_repeats(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys of the rows whose ``columns`` repeat those of a row with a lower key, null being equal to null."""
    # Structs with nulls inside compare equal, where bare nulls do not.
    held = df.select(key, F.struct(*columns).alias("__values"))
    owners = held.groupBy("__values").agg(F.min(key).alias("__first"), F.count("*").alias("__rows")).where("__rows > 1")
    return held.join(owners, "__values").where(F.col(key) > F.col("__first")).select(key)


def broken_constraints(df: DataFrame, spec: Spec, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(key, field, rule) for every constraint of a strict database that a stored row breaks.

    Rules: 'not_null' for required and not blank fields; 'length' for text beyond its
    maximum, by default that of a plain text column; 'check' for values out of bounds,
    where null passes; 'reference' for a key that ``parents`` (table name to table and
    key) lacks; 'unique', with null equal to null, for all but the lowest key. Each rule
    is judged by itself. All but the last two share one pass over the table."""
    entries = []
    for f in spec.fields:
        c = F.col(f.name)
        tests = {"not_null": c.isNull() if f.required or f.not_blank else None,
                 "length": code_points(c) > (f.max_length or STRING_STORAGE_LENGTH) if f.type in ("string", "text") else None}
        bounds = [bad for rule, bad in rule_failures(f, present_only=True) if rule != "max_length"]
        tests["check"] = reduce(Column.__or__, bounds) if bounds else None
        entries += [F.when(bad, F.struct(F.lit(f.name).alias("field"), F.lit(rule).alias("rule")))
                    for rule, bad in tests.items() if bad is not None]
    found = df.select(spec.key, F.inline(F.array_compact(F.array(*entries))))
    for f in spec.fields:
        if f.references in parents:
            table, parent_key = parents[f.references]
            orphans = df.where(F.col(f.name).isNotNull()).select(spec.key, F.col(f.name).alias("__parent")).join(
                table.select(F.col(parent_key).alias("__parent")), "__parent", "left_anti")
            found = found.union(orphans.select(spec.key, F.lit(f.name), F.lit("reference")))
    for group in [(f.name,) for f in spec.fields if f.unique] + list(spec.composite_unique):
        found = found.union(later_repeats(df, spec.key, group).select(spec.key, F.lit(",".join(group)), F.lit("unique")))
    return found


def error_map(fields: Sequence[Field], present_only: bool = False,
              columns: dict[str, Column] | None = None) -> Column:
    """A map from each failing field to its first failing rule; empty when none fails."""
    columns = columns or {}
    entries = []
    for f in fields:
        failures = rule_failures(f, columns.get(f.name), present_only=present_only)
        if not failures:
            continue
        first = None
        for name, cond in failures:
            first = F.when(cond, F.lit(name)) if first is None else first.when(cond, F.lit(name))
        entries.append(F.when(first.isNotNull(), F.struct(F.lit(f.name).alias("key"), first.alias("value"))))
    if not entries:
        return F.create_map().cast("map<string,string>")
    return F.map_from_entries(F.array_compact(F.array(*entries)))


def validate_rows(df: DataFrame, spec: Spec, key: str | None = None) -> DataFrame:
    """Every row rule of the spec in one projection: (key, valid, errors)."""
    key = key or spec.key
    errors = error_map(spec.fields)
    return df.select(key, errors.alias("errors")).select(
        key, (F.size("errors") == 0).alias("valid"), "errors")


def validate_patches(df: DataFrame, spec: Spec, key: str) -> DataFrame:
    """As :func:`validate_rows` on present (non-null) values only."""
    errors = error_map(spec.fields, present_only=True)
    return df.select(key, errors.alias("errors")).select(
        key, (F.size("errors") == 0).alias("valid"), "errors")


def split_valid(df: DataFrame, spec: Spec, present_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with an ``errors`` map), from one projection."""
    checked = df.withColumn("errors", error_map(spec.fields, present_only=present_only))
    return (checked.where(F.size("errors") == 0).drop("errors"),
            checked.where(F.size("errors") > 0))


def classify_outcomes(stages: Sequence[tuple[Column, int]], success: int) -> Column:
    """The status of the first failing stage, else ``success``. Stages are
    (failure condition, status) in check order."""
    out = None
    for cond, status in stages:
        out = F.when(cond, F.lit(status)) if out is None else out.when(cond, F.lit(status))
    return F.lit(success) if out is None else out.otherwise(F.lit(success))
