"""One stored copy serves lookups on several columns."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest

from tessera.sources.clustering import lookup_sink
from tests.helpers import spark_rows


def _share_read(path, column, value, until=None):
    """Share of rows in row groups whose statistics allow a ``column`` value from ``value`` to ``until``."""
    read = total = 0
    for name in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(name).metadata
        place = meta.schema.names.index(column)
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            stats = group.column(place).statistics
            total += group.num_rows
            if stats.has_min_max and stats.min <= (until or value) and value <= stats.max:
                read += group.num_rows
    return read / total


def test_each_column_alone_skips_most_rows(spark, tables, scratch):
    log = spark.read.parquet(f"{tables}/request_log.parquet")
    path = os.path.join(scratch, "log")
    lookup_sink(log, path, ["client_id", "user_name", "ts"], "request_id", group_rows=100)
    clients = [r[0] for r in log.select("client_id").distinct().limit(20).collect()]
    users = [r[0] for r in log.select("user_name").where("user_name is not null").distinct().limit(20).collect()]
    assert max(_share_read(path, "client_id", c) for c in clients) < 0.5
    assert max(_share_read(path, "user_name", u) for u in users) < 0.5
    for day in (2, 15, 30):
        start = dt.datetime(2026, 3, day, 12)
        assert _share_read(path, "ts", start, start + dt.timedelta(minutes=1)) < 0.5


def test_rows_stay_whole_and_a_second_write_is_refused(spark, scratch):
    # Made-up rows: nulls, a repeated row, text that differs in case and padding.
    data = [(1, "a", None), (2, None, 1.5), (2, None, 1.5), (3, " A ", float("nan")), (4, "é", None)]
    df = spark.createDataFrame(data, "id long, name string, x double")
    path = os.path.join(scratch, "few")
    lookup_sink(df, path, ["name", "x"], "id")
    assert spark_rows(spark.read.parquet(path)) == spark_rows(df.distinct())
    with pytest.raises(Exception, match="(?i)exists"):
        lookup_sink(df, path, ["name", "x"], "id")


def test_empty_and_all_null_tables(spark, scratch):
    df = spark.createDataFrame([(1, None)], "id long, name string")
    lookup_sink(df, os.path.join(scratch, "null"), ["name"], "id")
    lookup_sink(df.where("id > 1"), os.path.join(scratch, "empty"), ["name"], "id")
    assert spark.read.parquet(os.path.join(scratch, "null")).count() == 1
    assert spark.read.schema(df.schema).parquet(os.path.join(scratch, "empty")).count() == 0
