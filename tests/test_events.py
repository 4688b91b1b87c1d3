"""Keyed event operators on small built rows, and hot-key splitting."""

from __future__ import annotations

import json

from pyspark.sql import Window, functions as F

from tessera.functions.ordered import previous_non_null, rank_distinct, running_max, running_sum
from tessera.operators import events
from tessera.plans import order_events


def _events(spark, rows):
    return spark.createDataFrame(rows, "offset long, customer string, amount double")


def _totals(df, threshold=None):
    if threshold is not None:
        df = events.filter_threshold(df, "amount", ">", threshold)
    keyed = events.rekey(df, "customer")
    out = events.running_total(keyed, "key", "amount", "total", "offset")
    return [(r.offset, r.key, r.total) for r in out.orderBy("offset").collect()]


def test_total_includes_current_event(spark):
    assert _totals(_events(spark, [(1, "C1", 50.0), (2, "C1", 30.0)])) == [(1, "C1", 50.0), (2, "C1", 80.0)]


def test_separate_keys(spark):
    got = _totals(_events(spark, [(1, "C1", 50.0), (2, "C2", 200.0), (3, "C1", 25.0)]))
    assert got[-1] == (3, "C1", 75.0)
    assert got[1] == (2, "C2", 200.0)


def test_null_key_shares_unknown_and_empty_is_own_key(spark):
    got = _totals(_events(spark, [(1, None, 5.0), (2, "UNKNOWN", 7.0), (3, "", 1.0)]))
    assert got == [(1, "UNKNOWN", 5.0), (2, "UNKNOWN", 12.0), (3, "", 1.0)]


def test_threshold_drops_small_and_null_and_nan(spark):
    df = _events(spark, [(1, "C", 9.0), (2, "C", None), (3, "C", float("nan")), (4, "C", 11.0)])
    assert _totals(df, threshold=10) == [(4, "C", 11.0)]
    kept = events.filter_threshold(df, "amount", "!=", 10).select("offset").orderBy("offset").collect()
    assert [r.offset for r in kept] == [1, 3, 4]


def test_null_measure_adds_nothing(spark):
    got = _totals(_events(spark, [(1, "K", None), (2, "K", 4.0), (3, "K", None)]))
    assert [t for _, _, t in got] == [0.0, 4.0, 4.0]


def test_keyed_totals(spark):
    df = events.rekey(_events(spark, [(1, None, 5.0), (2, "UNKNOWN", 7.0), (3, "", 1.0)]), "customer")
    got = {r.key: (r.total, r.n) for r in events.keyed_totals(df, "key", "amount", "total", "n").collect()}
    assert got == {"UNKNOWN": (12.0, 2), "": (1.0, 1)}


def test_hot_key_split_matches_single_window(spark):
    # One key holds most rows; tiny chunks force many ranges per key.
    rows = [(i, "HOT" if i % 5 else f"K{i % 7}", float(i % 13) + 0.25) for i in range(2000)]
    df = _events(spark, rows)
    split = running_sum(df, ["customer"], "offset", "amount", "total", chunk_width=37)
    w = Window.partitionBy("customer").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("expected", F.sum("amount").over(w))
    joined = split.join(plain.select("offset", "expected"), "offset")
    assert joined.count() == 2000
    assert joined.where(F.abs(F.col("total") - F.col("expected")) > 1e-6).count() == 0


def test_chunked_helpers_match_plain_windows_with_nulls(spark):
    # Null keys form their own group, negative and null values are allowed,
    # and one key spans many chunks.
    rows = [(i, None if i % 11 == 0 else ("HOT" if i % 3 else f"K{i % 5}"),
             None if i % 17 == 0 else float((i % 9) - 4)) for i in range(1500)]
    df = _events(spark, rows)
    w = Window.partitionBy("customer").orderBy("offset")
    plain = df.select(
        "offset",
        F.sum(F.coalesce("amount", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("exp_total"),
        F.last("amount", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("exp_prev"))
    split = running_sum(df, ["customer"], "offset", "amount", "total", chunk_width=23)
    split = previous_non_null(split, ["customer"], "offset", ["amount"], chunk_width=23)
    joined = split.join(plain, "offset")
    assert joined.count() == 1500
    assert joined.where(F.abs(F.col("total") - F.col("exp_total")) > 1e-9).count() == 0
    assert joined.where(~F.col("prev_amount").eqNullSafe(F.col("exp_prev"))).count() == 0


def test_rank_distinct_counts_copies_once_across_chunks(spark):
    # A hot key over many chunks, a null key, and every fifth row sent twice.
    base = [(i, None if i % 13 == 0 else ("HOT" if i % 4 else f"K{i % 3}")) for i in range(0, 3000, 2)]
    rows = base + [r for r in base if r[0] % 5 == 0]
    df = spark.createDataFrame(rows, "rid long, client string")
    got = {(r.rid, r.client): r.rank for r in rank_distinct(df, ["client"], "rid", "rank", chunk_width=29).collect()}
    expected, seen = {}, {}
    for rid, client in sorted(set(base)):
        seen[client] = seen.get(client, 0) + 1
        expected[(rid, client)] = seen[client]
    assert got == expected


def test_decode_is_strict_about_json_types(spark):
    # Made-up payloads covering each decoding case.
    payloads = [
        (1, json.dumps({"orderId": "O1", "customerId": "C1", "amount": 12.5})),
        (2, json.dumps({"orderId": 7, "customerId": None, "amount": "12"})),
        (3, '{"orderId": "O3", "amount": 3'),
        (4, None),
        (5, "[1, 2]"),
        (6, json.dumps({"OrderId": "x", "amount": 1})),
        (7, json.dumps({})),
        (8, ' \n {"orderId": "O8", "amount": 11}'),
        (9, '"text"'),
        (10, '{"amount": 1e400}'),
    ]
    df = spark.createDataFrame(payloads, "offset long, payload string").withColumn("key", F.lit("k"))
    got = {r.offset: r for r in order_events.decoded_orders(df).collect()}
    assert (got[1].order_id, got[1].customer_id, got[1].amount, got[1].decodable) == ("O1", "C1", 12.5, True)
    assert (got[2].order_id, got[2].customer_id, got[2].amount, got[2].decodable) == (None, None, None, True)
    assert got[3].decodable is False and got[3].tombstone is False
    assert got[4].tombstone is True and got[4].decodable is True
    assert got[5].decodable is False
    assert got[6].order_id is None and got[6].amount == 1.0
    assert got[7].decodable is True and got[7].tombstone is False
    assert got[8].decodable is True and (got[8].order_id, got[8].amount) == ("O8", 11.0)
    assert got[9].decodable is False and got[9].order_id is None
    assert got[10].decodable is True


def test_encode_round_trips_values(spark, small_tables):
    totals = order_events.order_running_total_batch(spark, small_tables)
    encoded = order_events.encode_customer_totals(spark, small_tables)
    by_offset = {r.offset: r for r in totals.collect()}
    for r in encoded.collect():
        value = json.loads(r.value)
        assert set(value) == {"orderId", "customerId", "amount", "totalAmount"}
        row = by_offset[r.offset]
        assert (value["orderId"], value["customerId"], value["amount"], value["totalAmount"]) == (
            row.order_id, row.customer_id, row.amount, row.total_amount)
        assert r.key == row.key


def test_keyed_totals_equal_last_running_total(spark, tables):
    totals = {r.key: r.total_amount for r in order_events.order_keyed_totals_batch(spark, tables).collect()}
    running = order_events.order_running_total_batch(spark, tables)
    last = running.groupBy("key").agg(F.max_by("total_amount", "offset").alias("t")).collect()
    assert len(last) == len(totals)
    for r in last:
        assert abs(totals[r.key] - r.t) < 1e-6


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_max_matches_plain_window_with_nulls(spark):
    # A null key, null values, and one key over many chunks.
    rows = [(i, None if i % 11 == 0 else ("HOT" if i % 3 else f"K{i % 5}"),
             None if i % 7 == 0 else float((i * 37) % 1009 - 500)) for i in range(1500)]
    df = _events(spark, rows)
    w = Window.partitionBy("customer").orderBy("offset")
    got = running_max(df, ["customer"], "offset", "amount", "highest", chunk_width=23)
    assert got.columns == [*df.columns, "highest"]
    want = df.withColumn("highest", F.max("amount").over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_rows_are_not_shuffled_again_for_the_results_of_their_chunks(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS client", "id div 9 AS minute")
    # One window over the rows, one over the earlier chunks.
    assert _plan(running_max(df, ["client"], "id", "minute", "latest")).count("- Window") == 2
    # Only chunks that follow others of their key are sent to the rows.
    assert "LeftOuter" in _plan(rank_distinct(df, ["client", "minute"], "id", "rank"))
