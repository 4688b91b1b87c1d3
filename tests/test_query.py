"""Equality filters, sorting and paging."""

from __future__ import annotations

import decimal

import pytest

from tessera.operators import query
from tessera.spec import Field, Spec

SPEC = Spec(name="t", key="id", fields=(
    Field("flag", "boolean"), Field("amount", "decimal(12,2)"), Field("ratio", "float"),
    Field("parent_id", "reference"), Field("label", "string")))


def _df(spark):
    d = decimal.Decimal
    return spark.createDataFrame(
        [(1, True, d("2.00"), 0.1, 7, "a"), (2, False, None, 0.2, 7, "b"), (3, None, d("1.00"), 0.1, 8, None),
         (4, False, d("1.00"), 0.3, None, "B")],
        "id long, flag boolean, amount decimal(12,2), ratio float, parent_id long, label string")


def test_any_text_but_true_means_false(spark):
    got = [r.id for r in query.filter_equals(_df(spark), SPEC, {"flag": "yes"}).orderBy("id").collect()]
    assert got == [2, 4]
    got = [r.id for r in query.filter_equals(_df(spark), SPEC, {"flag": "TRUE"}).collect()]
    assert got == [1]


def test_float_filter_compares_as_float(spark):
    got = sorted(r.id for r in query.filter_equals(_df(spark), SPEC, {"ratio": "0.1"}).collect())
    assert got == [1, 3]


def test_camel_keys_blank_and_unknown(spark):
    got = sorted(r.id for r in query.filter_equals(_df(spark), SPEC, {"parentId": "7", "label": " ", "x": "1"}).collect())
    assert got == [1, 2]


@pytest.mark.parametrize("params", [{"parentId": " 5"}, {"amount": "1e3"}, {"parentId": "1.5"}, {"amount": "12,50"}])
def test_malformed_number_refuses_query(spark, params):
    with pytest.raises(query.BadRequest):
        query.filter_equals(_df(spark), SPEC, params)


def test_sort_nulls_last_ascending_then_key(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 1.0), (4, 1.0)], "id long, amount double")
    spec = Spec(name="s", key="id", fields=(Field("amount", "double"),))
    assert [r.id for r in query.sort_rows(df, spec, [("amount", "asc")]).collect()] == [3, 4, 1, 2]
    assert [r.id for r in query.sort_rows(df, spec, [("amount", "desc")]).collect()] == [2, 1, 3, 4]


def test_unknown_sort_field_and_bad_pages_refused(spark):
    with pytest.raises(query.BadRequest):
        query.sort_rows(_df(spark), SPEC, [("colour", "asc")])
    for page, size in [(-1, 5), (0, 0), (0, 101)]:
        with pytest.raises(query.BadRequest):
            query.list_page(_df(spark), SPEC, {}, page, size)


def test_pages_are_slices_of_one_order(spark):
    df = spark.range(1, 58).selectExpr("id", "CAST(id % 5 AS DECIMAL(12,2)) AS amount")
    spec = Spec(name="p", key="id", fields=(Field("amount", "decimal(12,2)"),))
    full = [r.id for r in query.sort_rows(df, spec, [("amount", "desc")]).collect()]
    paged = []
    for page in range(7):
        rows = query.list_page(df, spec, {}, page, 9, [("amount", "desc")]).orderBy("position").collect()
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        paged += [r.id for r in rows]
    assert paged == full


def test_page_totals_zero_pages_when_empty(spark):
    got = query.page_totals(_df(spark), SPEC, {"label": "zzz"}, 5).first()
    assert (got.total_elements, got.total_pages) == (0, 0)
