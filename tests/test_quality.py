"""Row rules, uniqueness and validation on small built rows."""

from __future__ import annotations

import decimal

from tessera.operators import quality
from tessera.plans.specs import ACCOUNTS, PRODUCTS
from tessera.spec import Field, Spec

SPEC = Spec(name="t", key="id", fields=(
    Field("name", "string", not_blank=True, max_length=5),
    Field("price", "decimal(12,2)", required=True, positive=True),
    Field("weight", "float", positive=True),
    Field("stock", "int", min=0),
    Field("status", "enum", values=("A", "B")),
))

SCHEMA = "id long, name string, price decimal(12,2), weight float, stock int, status string"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_blank_means_no_character_above_space(spark):
    rows = [(1, "\t", decimal.Decimal("1"), 1.0, 0, "A"),
            (2, "a\nb", decimal.Decimal("1"), 1.0, 0, "A"),
            (3, " ", decimal.Decimal("1"), 1.0, 0, "A"),
            (4, None, decimal.Decimal("1"), 1.0, 0, "A"),
            (5, " \r\n ", decimal.Decimal("1"), 1.0, 0, "A")]
    got = sorted(r.id for r in quality.check_not_blank(_df(spark, rows), SPEC).collect())
    assert got == [1, 4, 5]


def test_positive_fails_nan_zero_negative_not_null(spark):
    rows = [(1, "x", decimal.Decimal("0"), float("nan"), 0, "A"),
            (2, "x", decimal.Decimal("-1"), 0.0, 0, "A"),
            (3, "x", None, None, 0, "A"),
            (4, "x", decimal.Decimal("0.01"), 0.5, 0, "A")]
    got = sorted((r.id, r.field) for r in quality.check_positive(_df(spark, rows), SPEC).collect())
    assert got == [(1, "price"), (1, "weight"), (2, "price"), (2, "weight")]


def test_range_length_enum(spark):
    rows = [(1, "abcdef", decimal.Decimal("1"), 1.0, -1, "a"),
            (2, "é́́́", decimal.Decimal("1"), 1.0, 0, None),
            (3, "ééééé", decimal.Decimal("1"), 1.0, 0, " A")]
    df = _df(spark, rows)
    assert [(r.id, r.rule) for r in quality.check_range(df, SPEC).collect()] == [(1, "min")]
    lengths = sorted((r.id, r.length) for r in quality.check_length(df, SPEC).collect())
    assert lengths == [(1, 6)]
    assert sorted((r.id, r.value) for r in quality.check_enum(df, SPEC).collect()) == [(1, "a"), (3, " A")]


def test_validate_reports_first_rule_per_field(spark):
    rows = [(1, " ", None, -1.0, 3, "A"), (2, "ok", decimal.Decimal("2"), 1.0, 0, "B")]
    got = {r.id: (r.valid, dict(r.errors)) for r in quality.validate_rows(_df(spark, rows), SPEC).collect()}
    assert got[1] == (False, {"name": "not_blank", "price": "required", "weight": "positive"})
    assert got[2] == (True, {})


def test_patch_validation_checks_present_values_only(spark):
    df = spark.createDataFrame([(1, None, None), (2, " ", "x" * 151), (3, "n", None)],
                               "request_id long, name string, email string")
    got = {r.request_id: (r.valid, dict(r.errors)) for r in quality.validate_patches(df, ACCOUNTS, "request_id").collect()}
    assert got == {1: (True, {}), 2: (False, {"name": "not_blank", "email": "max_length"}), 3: (True, {})}


def test_storage_fit_rounds_half_up(spark):
    df = spark.createDataFrame([(1, "0.001"), (2, "1.005"), (3, "99999999999"), (4, "9999999999.995"),
                                (5, "-0.001"), (6, "abc"), (7, "12.5")], "request_id long, total string")
    got = sorted((r.request_id, r.rule) for r in quality.check_storage_fit(df, "request_id", "total", 12, 2, True).collect())
    assert got == [(1, "positive"), (3, "precision"), (4, "precision")]


def test_unique_nulls_never_clash_and_lowest_keeps(spark):
    df = spark.createDataFrame([(1, "a@x"), (2, "A@x"), (3, "a@x"), (4, None), (5, None), (6, "a@x ")],
                               "account_id long, email string")
    got = [(r.account_id, r.kept_id) for r in quality.check_unique(df, "account_id", ["email"], "unique", "email").collect()]
    assert got == [(3, 1)]


def test_composite_unique(spark):
    df = spark.createDataFrame([(1, "s", "w"), (2, "s", "w"), (3, "s", None), (4, "s", None), (5, "S", "w")],
                               "product_id long, sku string, warehouse string")
    got = [(r.product_id, r.kept_id) for r in quality.check_composite_unique(df, PRODUCTS, ["sku", "warehouse"], "u").collect()]
    assert got == [(2, 1)]


def test_wide_table_rules_in_one_projection(spark):
    fields = tuple(Field(f"f{i}", "string", not_blank=True, max_length=3) for i in range(273))
    spec = Spec(name="wide", key="id", fields=fields)
    row = tuple([1] + ["ok"] * 272 + ["toolong"])
    schema = "id long, " + ", ".join(f"f{i} string" for i in range(273))
    df = spark.createDataFrame([row], schema)
    got = quality.validate_rows(df, spec).collect()[0]
    assert dict(got.errors) == {"f272": "max_length"}
