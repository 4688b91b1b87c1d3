"""Tables stored as folders, late requests, time zones and shared folders."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from tessera import session
from tessera.functions.json import decode_columns
from tessera.functions.time import literal
from tessera.plans.streams import run_quota_stream


def test_quota_stream_keeps_requests_that_arrive_out_of_order(spark, scratch):
    """The requests are made up; the table is a folder of two files, read one per micro-batch."""
    for ids in ((1, 3, 5, 5), (2, 4, 6, 3)):
        rows = [(i, "10.0.0.1", dt.datetime(2026, 3, 1, 12, 0, i)) for i in ids]
        spark.createDataFrame(rows, "request_id long, client_id string, ts timestamp_ntz").coalesce(1).write.mode(
            "append").parquet(f"{scratch}/request_log.parquet")
        time.sleep(1.1)  # files are taken in order of their time
    got = run_quota_stream(spark, scratch, f"{scratch}/out", max_files=1).collect()
    assert sorted(r.request_id for r in got) == [1, 2, 3, 4, 5, 6]
    assert {r.verdict for r in got} == {"pass"}


def test_time_literals_do_not_follow_the_zone_of_the_process(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Europe/Madrid"
        time.tzset()
        text = spark.range(1).select(literal(dt.datetime(2026, 4, 1, 0, 0)).cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert text == "2026-04-01 00:00:00"


def test_only_whole_objects_are_decoded(spark):
    # Made-up payloads: whole objects first, then text that begins like one.
    whole = ['{"a": 1}', ' {"b": {"a": 2}, "a": 1}\n', '{"a": 5, "a": 1}', '{"a": 1, "x": ["end", null]}']
    broken = ['{"a": 1} rest', '{"a": 1} {"a": 1}', '{"a": 1}}', '{"a": 1},{"a": 1}', '{"a": 1},"end"', '{"a": 1},"end",{}',
              '{"a": 1}] {}', '{"a": 1},"end"] {}', '[{"a": 1}]', "1", "", " ", '"{}"', '{"a": 1', "null", "{", "}"]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    df = spark.createDataFrame([(i, text) for i, text in enumerate([None, *whole, *broken])], "i int, payload string")
    got = decode_columns(df, "payload", [("a", "a", "number")], ["i"]).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == (
        [(True, True, None)] + [(False, True, 1.0)] * len(whole) + [(False, False, None)] * len(broken))


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="shares"):
        session.ensure_checkpoint_dir(Session())
