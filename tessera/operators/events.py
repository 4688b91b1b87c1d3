"""Keyed event operators: decode, filter, re-key, totals and running totals.

These are the batch forms of the stream jobs in :mod:`tessera.streaming`,
and produce the same rows as them over a whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.json import decode_columns
from tessera.functions.ordered import DEFAULT_CHUNK_WIDTH, running_sum

# Key given to events whose grouping field is null.
UNKNOWN_KEY = "UNKNOWN"

# Order payload fields: output column, JSON field name, JSON type.
ORDER_FIELDS = (("order_id", "orderId", "string"),
                ("customer_id", "customerId", "string"),
                ("amount", "amount", "number"))


def decode_events(df: DataFrame, payload: str, fields: Sequence[tuple[str, str, str]],
                  keep: Sequence[str] = ("offset", "key")) -> DataFrame:
    """Typed nullable fields from JSON payload text, with ``tombstone`` (null
    payload) and ``decodable`` (null or a JSON object) flags. Tombstones and
    undecodable payloads have all fields null."""
    return decode_columns(df, payload, fields, keep)


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events with a value, undecodable records); tombstones are in neither."""
    live = decoded.where(~F.col("tombstone") & F.col("decodable"))
    bad = decoded.where(~F.col("decodable"))
    return live.drop("tombstone", "decodable"), bad


def drop_tombstones(df: DataFrame, value: str) -> DataFrame:
    """Events whose whole value is null are dropped."""
    return df.where(F.col(value).isNotNull())


_OPS = {">": "__gt__", ">=": "__ge__", "<": "__lt__", "<=": "__le__", "==": "__eq__", "!=": "__ne__"}


def threshold_condition(c: Column, op: str, value: float) -> Column:
    """One numeric comparison where null never passes and NaN passes only ``!=``."""
    if op not in _OPS:
        raise ValueError(f"unknown comparison {op!r}")
    compared = getattr(c, _OPS[op])(F.lit(value))
    nan = F.isnan(c.cast("double"))
    if op == "!=":
        return c.isNotNull() & (nan | compared)
    return c.isNotNull() & ~nan & compared


def filter_threshold(df: DataFrame, field: str, op: str, value: float) -> DataFrame:
    return df.where(threshold_condition(F.col(field), op, value))


def rekey(df: DataFrame, field: str, key: str = "key", fallback: str = UNKNOWN_KEY) -> DataFrame:
    """Set the event key from a field; null becomes ``fallback``, text is kept as is."""
    return df.withColumn(key, F.coalesce(F.col(field).cast("string"), F.lit(fallback)))


def keyed_totals(df: DataFrame, key: str, field: str, alias: str, count_alias: str | None = None) -> DataFrame:
    """Final sum of ``field`` per key, nulls adding nothing; a partial and a final aggregate."""
    aggs = [F.sum(F.coalesce(F.col(field).cast("double"), F.lit(0.0))).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(key).agg(*aggs)


def running_total(df: DataFrame, key: str, field: str, alias: str, order: str,
                  chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Every event with its key's total so far, itself included, in ``order``.
    Hot keys are split into ranges of ``order`` (see :mod:`tessera.functions.ordered`)."""
    return running_sum(df, [key], order, field, alias, chunk_width)


def encode_events(df: DataFrame, key: str, fields: dict[str, str], keep: Sequence[str] = ("offset",)) -> DataFrame:
    """(key, value) records: value is JSON text of ``fields`` (JSON name to
    column), null fields written as JSON null."""
    value = F.to_json(F.struct(*[F.col(c).alias(name) for name, c in fields.items()]),
                      {"ignoreNullFields": "false"})
    return df.select(*keep, F.col(key).alias("key"), value.alias("value"))
