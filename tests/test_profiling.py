"""Drafted definitions against a plain look at every row."""

from __future__ import annotations

import math
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.operators import profiling
from tessera.plans import definitions


def _same(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    return v


def _unique(*columns):
    seen = [t for t in zip(*columns) if None not in t]
    return len(seen) == len(set(seen))


def _expected(folder):
    tables = {t: pq.read_table(f"{folder}/{t}.parquet") for t in definitions.SALES_TABLES}
    data = {t: {c: [_same(v) for v in table[c].to_pylist()] for c in table.column_names} for t, table in tables.items()}
    keys = {}
    for t, columns in data.items():
        first = tables[t].column_names[0]
        if None not in columns[first] and _unique(columns[first]):
            keys[t] = (first, set(columns[first]))
    out = set()
    for t, columns in data.items():
        alone = {c for c in columns if _unique(columns[c])}
        pairs = [p for p in combinations([c for c in columns if c not in alone], 2)
                 if _unique(columns[p[0]], columns[p[1]])]
        for c, values in columns.items():
            kind = tables[t].schema.field(c).type
            held = [v for v in values if v is not None]
            text, number = pa.types.is_string(kind), pa.types.is_integer(kind) or pa.types.is_floating(kind)
            parents = [(tables[o].num_rows, o) for o, (key, ids) in keys.items()
                       if pa.types.is_integer(kind) and held and keys.get(t, ("",))[0] != c and ids.issuperset(held)]
            out.add((t, c, len(held) == len(values), c in alone,
                     text and len(held) == len(values) and all(any(x > " " for x in v) for v in held),
                     number and all(v != "NaN" and v > 0 for v in held),
                     max(map(len, held)) if text and held else None,
                     tuple(sorted(o for p in pairs if c in p for o in p if o != c)), min(parents)[1] if parents else None))
    return out


@pytest.mark.parametrize("first_rows", [100_000, 500])
@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_drafts_match_every_row(spark, request, folder, first_rows, monkeypatch):
    monkeypatch.setattr(profiling, "FIRST_ROWS", first_rows)
    path = request.getfixturevalue(folder)
    got = {(*r[:7], tuple(r.unique_with), r.references) for r in definitions.draft_entity_definitions(spark, path).collect()}
    assert got == _expected(path)


def test_empty_columns_zeros_and_self_references(spark):
    # Made-up rows: signed zeros, NaN twice, a column without values, a parent in the same table.
    rows = [(1, None, 0.0, "x", None), (2, 1, -0.0, "\t", None), (3, 1, float("nan"), "y", None)]
    df = spark.createDataFrame(rows, "id long, parent int, size double, label string, none string")
    got = {r.field: r for r in profiling.draft_definitions({"part": df, "empty": df.where("id > 9")}).collect()
           if r.table_name == "part"}
    assert got["id"].unique and got["id"].references is None
    assert got["parent"].references == "part" and got["parent"].positive and not got["parent"].required
    assert not got["size"].unique and not got["size"].positive
    assert not got["label"].not_blank and got["label"].unique
    assert got["none"].unique and got["none"].max_length is None
    assert got["parent"].unique_with == ["size"]


def test_the_search_of_all_rows_counts_nothing_before_the_shuffle(spark):
    # A count for each of many different values would fill a task's memory.
    df = spark.range(100).selectExpr("id", "id % 7 AS day")
    plans = {rare: profiling._repeats(df, [("id",), ("id", "day")], rare=rare)._jdf.queryExecution().executedPlan().toString()
             for rare in (False, True)}
    assert "partial_count" in plans[False]
    assert "Aggregate" not in plans[True] and plans[True].count("Exchange") == 1


@pytest.mark.parametrize("rare", [False, True])
def test_repeats_ignore_nulls_and_hold_rows_that_come_twice(spark, rare):
    # Made-up rows: nulls twice, signed zeros, NaN twice, one row that comes twice.
    nan = float("nan")
    rows = [(1, None, 0.0, "a"), (2, None, -0.0, "b"), (3, 5, nan, None), (4, 6, nan, None), (5, 7, 1.0, "c"), (5, 7, 1.0, "c")]
    df = spark.createDataFrame(rows, "id long, parent int, size double, label string")
    sets = [("id",), ("parent",), ("size",), ("label",), ("parent", "size"), ("size", "label")]
    found = lambda rows: {sets[r.i] for r in profiling._repeats(rows, sets, rare=rare).collect()}
    assert found(df) == set(sets)
    assert found(df.dropDuplicates()) == {("size",)}
    assert found(df.where("id > 9")) == set()


def test_a_single_repeat_among_many_rows_is_found(spark, monkeypatch):
    monkeypatch.setattr(profiling, "FIRST_ROWS", 10)
    df = spark.range(3000).selectExpr("id", "if(id = 2999, 17, id) AS code", "id % 50 AS day", "id div 50 AS week")
    sets = [("id",), ("code",), ("day", "week"), ("day", "code")]
    assert profiling.identifying_sets(df, sets, 3000) == {("id",), ("day", "week"), ("day", "code")}
