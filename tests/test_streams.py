"""Stream jobs equal their batch twins across micro-batch splits and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators import traffic
from tessera.plans import order_events, streams
from tessera.streaming import carried
from tests.helpers import rows, spark_rows


def _split(table_path, folder, column, parts):
    """Write the table as ``parts`` files in ``column`` order; return their paths."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, [(column, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i,) * 2)  # streams take files by age
        paths.append(path)
    return paths


def _staged(tables, scratch, name, column, parts=6):
    """All chunks in a holding folder; the stream folder gets them in two steps."""
    hold = os.path.join(scratch, "hold")
    paths = _split(os.path.join(tables, f"{name}.parquet"), hold, column, parts)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    return paths, live


def _move(paths, live):
    for p in paths:
        os.replace(p, os.path.join(live, os.path.basename(p)))


def test_running_total_stream_equals_batch_across_restart(spark, tables, scratch):
    paths, live = _staged(tables, scratch, "order_stream", "offset")
    out = os.path.join(scratch, "out")
    _move(paths[:2], live)
    streams.run_order_running_total(spark, live, out, name=None, max_files=1)
    _move(paths[2:], live)
    got = streams.run_order_running_total(spark, live, out, name=None, max_files=1)
    assert spark_rows(got) == spark_rows(order_events.order_running_total_batch(spark, tables))
    assert spark.read.parquet(f"{out}/quarantine").count() == (
        order_events.decoded_orders(spark.read.parquet(f"{tables}/order_stream.parquet"))
        .where(~F.col("decodable")).count())


def test_repeated_and_broken_attempts_at_a_batch_change_nothing(spark, small_tables, scratch, monkeypatch):
    monkeypatch.setattr(carried, "SNAPSHOT_EVERY", 2)
    paths, live = _staged(small_tables, scratch, "order_stream", "offset", parts=7)
    out = os.path.join(scratch, "out")
    _move(paths[:3], live)
    streams.run_order_running_total(spark, live, out, name=None, max_files=1)
    for folder in ("results", "state"):
        for name in os.listdir(os.path.join(out, folder)):
            whole = os.path.join(out, folder, name)
            # A second whole attempt at the batch, and one that stopped before its end.
            shutil.copytree(whole, os.path.join(out, folder, f"{name}b"))
            shutil.copytree(whole, os.path.join(out, folder, f"{name[:13]}0"), ignore=shutil.ignore_patterns("*_SUCCESS*"))
    _move(paths[3:], live)
    got = streams.run_order_running_total(spark, live, out, name=None, max_files=1)
    assert spark_rows(got) == spark_rows(order_events.order_running_total_batch(spark, small_tables))


def test_unfiltered_running_total_stream_equals_batch(spark, tables, scratch):
    paths, live = _staged(tables, scratch, "order_stream", "offset", parts=3)
    _move(paths, live)
    got = streams.run_order_running_total(spark, live, os.path.join(scratch, "out"), name=None,
                                          threshold=None, max_files=1)
    kept = order_events.kept_order_events(spark.read.parquet(f"{tables}/order_stream.parquet"), threshold=None)
    batch = order_events.events.running_total(kept, "key", "amount", "total_amount", "offset")
    assert spark_rows(got) == spark_rows(batch)


def test_totals_stream_equals_batch_across_restart(spark, tables, scratch):
    paths, live = _staged(tables, scratch, "order_stream", "offset", parts=4)
    out = os.path.join(scratch, "out")
    _move(paths[:1], live)
    streams.run_order_totals(spark, live, out, name=None, max_files=1)
    _move(paths[1:], live)
    got = streams.run_order_totals(spark, live, out, name=None, max_files=1)
    batch = order_events.order_keyed_totals_batch(spark, tables).select("key", "total_amount")
    assert spark_rows(got) == spark_rows(batch)


def test_relay_keeps_stored_key(spark, tables, scratch):
    paths, live = _staged(tables, scratch, "order_stream", "offset", parts=2)
    _move(paths, live)
    got = streams.run_order_relay(spark, live, os.path.join(scratch, "out"), name=None, max_files=1)
    decoded = order_events.decoded_orders(spark.read.parquet(f"{tables}/order_stream.parquet"))
    live_rows = decoded.where(~F.col("tombstone") & F.col("decodable")).select(*streams.ORDER_COLUMNS)
    assert spark_rows(got) == spark_rows(live_rows)


def test_idempotent_stream_keeps_first_valid_request(spark, tables, scratch, duck):
    paths, live = _staged(tables, scratch, "change_requests", "seq", parts=5)
    out = os.path.join(scratch, "out")
    _move(paths[:3], live)
    streams.run_idempotent_creates(spark, live, out, name=None, max_files=1)
    _move(paths[3:], live)
    got = streams.run_idempotent_creates(spark, live, out, name=None, max_files=1)
    expected = duck.execute("""
        SELECT arg_min(request_id, seq), min(seq), resource_type, idempotency_key FROM change_requests
        WHERE op = 'create' AND idempotency_key IS NOT NULL AND regexp_matches(idempotency_key, '[^\\x00-\\x20]')
          AND length(idempotency_key) <= 128
        GROUP BY resource_type, idempotency_key""").fetchall()
    assert spark_rows(got) == rows(expected)


def _quota_model(records, limit=120):
    state, out = {}, []
    for rid, client, minute in sorted(records):
        cur, count = state.get(client, (None, 0))
        if cur is None or minute > cur:
            cur, count = minute, 1
        else:
            count += 1
        state[client] = (cur, count)
        out.append((rid, client, cur, "pass" if count <= limit else "reject"))
    return out


def test_quota_stream_matches_sequential_model(spark, tables, scratch, duck):
    paths, live = _staged(tables, scratch, "request_log", "request_id", parts=4)
    out = os.path.join(scratch, "out")
    _move(paths[:2], live)
    streams.run_quota_stream(spark, live, out, name=None, max_files=1)
    _move(paths[2:], live)
    got = streams.run_quota_stream(spark, live, out, name=None, max_files=1)
    records = duck.execute("SELECT DISTINCT request_id, client_id, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) "
                           "FROM request_log").fetchall()
    assert spark_rows(got) == rows(_quota_model(records))


def test_quota_stream_equals_batch_for_rows_in_time_order(spark, scratch):
    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    data = [(i, f"c{i % 3}", base + dt.timedelta(seconds=i // 2)) for i in range(1, 800)]
    live = os.path.join(scratch, "live")
    for part in range(4):
        chunk = [r for r in data if (r[0] - 1) // 200 == part]
        spark.createDataFrame(chunk, "request_id long, client_id string, ts timestamp_ntz").coalesce(1).write.parquet(
            os.path.join(scratch, f"p{part}"))
        for name in os.listdir(os.path.join(scratch, f"p{part}")):
            if name.endswith(".parquet"):
                os.makedirs(live, exist_ok=True)
                os.replace(os.path.join(scratch, f"p{part}", name), os.path.join(live, f"chunk-{part}.parquet"))
    got = streams.run_quota_stream(spark, live, os.path.join(scratch, "out"), name=None, max_files=1)
    df = spark.createDataFrame(data, "request_id long, client_id string, ts timestamp_ntz")
    batch = traffic.rate_limit(df, "client_id", "ts", "request_id", limit=120).select(
        "request_id", "client_id", "minute", "verdict")
    assert spark_rows(got) == spark_rows(batch)


def test_quota_stream_drops_a_repeat_in_a_later_micro_batch(spark, scratch):
    # Made-up requests: the last row of the first file is delivered again at
    # the start of the second one, and a third file repeats one more row.
    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    first = [(i, "c1", base) for i in range(1, 6)]
    second = [first[-1]] + [(i, "c1", base) for i in range(6, 9)]
    third = [second[2], (9, "c2", base)]
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    for part, chunk in enumerate([first, second, third]):
        folder = os.path.join(scratch, f"p{part}")
        spark.createDataFrame(chunk, "request_id long, client_id string, ts timestamp_ntz").coalesce(1).write.parquet(
            folder)
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.replace(os.path.join(folder, name), os.path.join(live, f"chunk-{part}.parquet"))
    got = streams.run_quota_stream(spark, live, os.path.join(scratch, "out"), name=None, max_files=1)
    assert sorted(r.request_id for r in got.collect()) == list(range(1, 10))


def test_first_batch_is_not_shuffled_to_meet_an_empty_state(spark, scratch):
    state = carried._state_before(spark, scratch, 0, ["client"], "client string, __count long")
    joined = spark.createDataFrame([("c1", 1), (None, 2)], "client string, n int").join(state, "client", "left")
    assert "Join" not in joined._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(joined) == rows([("c1", 1, None), (None, 2, None)])
