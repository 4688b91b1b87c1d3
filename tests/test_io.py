"""CSV export, clustered layout, schema evolution and the database sink's fit check."""

from __future__ import annotations

import decimal
import glob
import os

import pyarrow.parquet as pq

from tessera.operators import query
from tessera.sources.files import clustered_sink, csv_sink, read_csv_text
from tessera.sources.jdbc import split_fitting

D = decimal.Decimal
CARS = "id long, marca string, modelo string, anio int, precio decimal(10,2), matricula string"


def test_export_golden_lines(spark, scratch):
    cars = [(3, "Seat", "Ibiza", 2019, D("12999.90"), "9876xyz"), (1, "Toyota", "Corolla", 2021, D("21500.00"), "1234abc"),
            (2, "Ford", "Focus", 2020, D("18250.50"), "5678def"), (5, "Kia", "Ceed", 2022, D("19990"), "2468jkl"),
            (4, "Renault", "Clio", 2018, D("9800.5"), "1357ghi")]
    df = query.normalize_upper(spark.createDataFrame(cars, CARS), ["matricula"])
    path = os.path.join(scratch, "cars")
    csv_sink(df, path, ["id", "marca", "modelo", "anio", "precio", "matricula"], ["id"])
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            body = fh.read().splitlines()
        if body:
            header, *records = body
            lines += records
    assert header == "id,marca,modelo,anio,precio,matricula"
    assert lines[0] == "1,Toyota,Corolla,2021,21500.00,1234ABC"
    assert [ln.split(",")[0] for ln in lines] == ["1", "2", "3", "4", "5"]
    assert lines[3].split(",")[4] == "9800.50"


def test_export_round_trips_awkward_text(spark, scratch):
    # Made-up values with commas, quotes, line breaks and padding.
    data = [(1, " pad ", 'say "hi"', "a,b", D("12.50")), (2, None, "line\nbreak", "\tx", None),
            (3, "ß", "", "ok", D("-0.10"))]
    df = spark.createDataFrame(data, "id long, a string, b string, c string, p decimal(12,2)")
    path = os.path.join(scratch, "odd")
    cols = ["id", "a", "b", "c", "p"]
    csv_sink(df, path, cols, ["id"])
    back = {r.id: r for r in read_csv_text(spark, path, cols).collect()}
    assert (back["1"].a, back["1"].b, back["1"].c, back["1"].p) == (" pad ", 'say "hi"', "a,b", "12.50")
    assert (back["2"].a, back["2"].b, back["2"].c, back["2"].p) == (None, "line\nbreak", "\tx", None)
    assert (back["3"].a, back["3"].b, back["3"].p) == ("ß", None, "-0.10")


def test_clustered_files_hold_sorted_disjoint_ranges(spark, tables, scratch):
    df = spark.read.parquet(f"{tables}/products.parquet")
    path = os.path.join(scratch, "by_sku")
    clustered_sink(df, path, ["sku"], partitions=4)
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        skus = pq.read_table(f, columns=["sku"]).column("sku").to_pylist()
        values = [s for s in skus if s is not None]
        nulls = [i for i, s in enumerate(skus) if s is None]
        assert nulls == list(range(len(nulls)))
        assert values == sorted(values, key=lambda s: s.encode("utf-8"))
        if values:
            ranges.append((values[0], values[-1]))
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi.encode("utf-8") <= lo.encode("utf-8")
    assert spark.read.parquet(path).count() == df.count()


def test_rows_too_long_for_a_column_are_set_aside(spark):
    df = spark.createDataFrame([(1, "a" * 100, "e"), (2, "a" * 101, "e"), (3, "ok", "x" * 151)],
                               "account_id long, name string, email string")
    fits, rejected = split_fitting(df, {"name": 100, "email": 150}, "account_id")
    assert [r.account_id for r in fits.collect()] == [1]
    assert sorted((r.account_id, list(r.fields)) for r in rejected.collect()) == [(2, ["name"]), (3, ["email"])]
