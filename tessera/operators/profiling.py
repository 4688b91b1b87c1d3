"""What the stored rows of existing tables have in common: the rules each
column keeps, the column pairs that identify a row, and likely references.

Everything brought to the Spark driver is one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tessera.functions.text import VISIBLE_CHAR

# Rows in which repeats are looked for first: most sets of columns show one there.
FIRST_ROWS = 10_000
# Then one in this many values, chosen by hash.
SLICES = 64
INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
DEFINITION = ("table_name string, field string, required boolean, unique boolean, not_blank boolean, positive boolean, "
              "max_length int, unique_with array<string>, references string")


def _comparable(field: T.StructField) -> Column:
    """The column with 0.0 and -0.0 made equal; NaN already equals NaN in a hash."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.when(c == 0, F.lit(0.0).cast(field.dataType)).otherwise(c)
    return c


def _repeats(df: DataFrame, sets: Sequence[tuple[str, ...]], slices: int = 1, rare: bool = False) -> DataFrame:
    """Rows with ``i``, a place in ``sets``, for non-null values that two rows hold in the columns of that set.

    Values are compared by two 64-bit hashes. With ``slices``, only values in the first slice are.
    Counting before the shuffle leaves little to send where values repeat much. Where repeats are
    ``rare`` it would hold a count for nearly every row in memory, so there each value is sent as
    it is, and compared with the one before it in the order of the hashes."""
    entries = []
    for i, names in enumerate(sets):
        values = [_comparable(df.schema[n]) for n in names]
        first = F.xxhash64(*values)
        counted = reduce(and_, [v.isNotNull() for v in values])
        if slices > 1:
            counted = counted & (F.pmod(first, F.lit(slices)) == 0)
        entries.append(F.when(counted, F.struct(F.lit(i).alias("i"), first.alias("a"),
                                                F.xxhash64(F.lit(1), *values).alias("b"))))
    rows = df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*")
    if rare:
        before = F.lag("b").over(Window.partitionBy("a", "i").orderBy("b"))
        return rows.withColumn("before", before).where("before = b").select("i")
    return rows.groupBy("i", "a", "b").count().where("count > 1").select("i")


def identifying_sets(df: DataFrame, sets: Sequence[tuple[str, ...]], total: int) -> set[tuple[str, ...]]:
    """The sets of columns that never hold the same non-null values in two rows.

    A repeat in some of the rows is a repeat in all of them, so only sets that pass two
    small searches are compared over the whole table."""
    left = list(sets)
    searches = [(df, 1, False)]
    if total > FIRST_ROWS:
        searches = [(df.sample(FIRST_ROWS / total, seed=7), 1, False), (df, SLICES, False), (df, 1, True)]
    for rows, slices, rare in searches:
        if left:
            repeated = {left[r.i] for r in _repeats(rows, left, slices, rare).distinct().collect()}
            left = [s for s in left if s not in repeated]
    return set(left)


def column_rules(df: DataFrame) -> tuple[int, dict[str, dict]]:
    """(row count, per column the single-column rules that all rows keep), in one pass."""
    facts = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        facts.append(F.count(c).alias(f"held_{i}"))
        if isinstance(field.dataType, T.StringType):
            facts += [F.max(F.char_length(c)).alias(f"longest_{i}"),
                      F.count_if(~c.rlike(VISIBLE_CHAR)).alias(f"broken_{i}")]
        elif isinstance(field.dataType, T.NumericType):
            bad = ~(c > 0)
            if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                bad = bad | F.isnan(c)
            facts.append(F.count_if(bad).alias(f"broken_{i}"))
    seen = df.agg(*facts).first().asDict()
    rules = {}
    for i, field in enumerate(df.schema.fields):
        required = seen[f"held_{i}"] == seen["rows"]
        sound = seen.get(f"broken_{i}") == 0
        rules[field.name] = {
            "required": required, "max_length": seen.get(f"longest_{i}"),
            "not_blank": isinstance(field.dataType, T.StringType) and required and sound,
            "positive": isinstance(field.dataType, T.NumericType) and sound}
    return seen["rows"], rules


def contained_in(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]],
                 keys: dict[str, str]) -> dict[tuple[str, str], set[str]]:
    """For each integer column with values, the tables whose key holds all of them.

    Distinct values of all columns meet the keys in one join on the value."""
    if not columns or not keys:
        return {}
    held = []
    for name, df in tables.items():
        mine = [c for t, c in columns if t == name]
        if mine:
            pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("long").alias("value")) for c in mine])
            held.append(df.select(F.lit(name).alias("table_name"), F.explode(pairs).alias("p")).select("table_name", "p.*"))
    values = reduce(DataFrame.union, held).where("value is not null").distinct()
    ids = reduce(DataFrame.union, [tables[t].select(F.col(f"`{k}`").cast("long").alias("value"), F.lit(t).alias("owner"))
                                   for t, k in keys.items()])
    owners = ids.groupBy("value").agg(F.collect_set("owner").alias("owners"))
    found = values.join(owners, "value", "left").groupBy("table_name", "field").agg(
        *[F.min(F.coalesce(F.array_contains("owners", t), F.lit(False))).alias(f"in_{i}") for i, t in enumerate(keys)])
    return {(r.table_name, r.field): {t for i, t in enumerate(keys) if r[f"in_{i}"]} for r in found.collect()}


def draft_definitions(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column with the rules that all stored rows keep.

    A table's key is its first column, if required and unique. ``unique_with`` names the columns
    that identify a row together with this one, where neither does alone. ``references`` is the
    smallest table whose key holds all values of an integer column (ties: the first name)."""
    sizes, rules, keys = {}, {}, {}
    for name, df in tables.items():
        sizes[name], rules[name] = column_rules(df)
        alone = identifying_sets(df, [(c,) for c in df.columns], sizes[name])
        pairs = identifying_sets(df, list(combinations([c for c in df.columns if (c,) not in alone], 2)), sizes[name])
        for column, rule in rules[name].items():
            rule["unique"] = (column,) in alone
            rule["unique_with"] = sorted(other for pair in pairs if column in pair for other in pair if other != column)
        first = df.columns[0]
        if rules[name][first]["required"] and rules[name][first]["unique"]:
            keys[name] = first
    integers = [(t, f.name) for t, df in tables.items() for f in df.schema.fields
                if isinstance(f.dataType, INTEGERS) and keys.get(t) != f.name]
    owners = contained_in(tables, integers,
                          {t: k for t, k in keys.items() if isinstance(tables[t].schema[k].dataType, INTEGERS)})
    out = []
    for table, columns in rules.items():
        for column, r in columns.items():
            parent = min(owners.get((table, column), ()), key=lambda t: (sizes[t], t), default=None)
            out.append((table, column, r["required"], r["unique"], r["not_blank"], r["positive"], r["max_length"],
                        r["unique_with"], parent))
    return next(iter(tables.values())).sparkSession.createDataFrame(out, DEFINITION)
