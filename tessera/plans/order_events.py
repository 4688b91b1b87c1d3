"""Batch jobs over the keyed order event stream table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import events
from tessera.session import run_dir
from tessera.tables import read_table

# Events worth more than this reach the totals.
AMOUNT_THRESHOLD = 10.0


def decoded_orders(stream: DataFrame) -> DataFrame:
    """Every record with its decode flags and typed order fields."""
    return events.decode_events(stream, "payload", events.ORDER_FIELDS, keep=("offset", "key"))


def kept_order_events(stream: DataFrame, threshold: float | None = AMOUNT_THRESHOLD) -> DataFrame:
    """Decoded, tombstones and undecodable payloads dropped, optionally
    filtered on amount, and re-keyed by customer."""
    live, _ = events.split_decoded(decoded_orders(stream))
    if threshold is not None:
        live = events.filter_threshold(live, "amount", ">", threshold)
    return events.rekey(live.drop("key"), "customer_id").select(
        "offset", "key", "order_id", "customer_id", "amount")


def decode_order_payloads(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed payload fields of every order_stream record; undecodable records
    are written with their raw payload to a quarantine table."""
    stream = read_table(spark, tables_dir, "order_stream")
    decoded = decoded_orders(stream)
    target = quarantine_path or f"{run_dir(spark, 'order-quarantine')}/quarantine"
    bad = stream.join(decoded.where(~F.col("decodable")).select("offset"), "offset", "left_semi")
    bad.write.mode("errorifexists").parquet(target)
    return decoded


def order_running_total_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order event over 10 with its customer's total so far, in offset order."""
    kept = kept_order_events(read_table(spark, tables_dir, "order_stream"))
    return events.running_total(kept, "key", "amount", "total_amount", "offset")


RUNNING_TOTAL_ORDER_EVENTS_SQL = """
WITH d AS (
  SELECT "offset", payload, try_cast(payload AS JSON) AS j FROM order_stream WHERE payload IS NOT NULL
), o AS (
  SELECT "offset",
    CASE WHEN json_type(j, '$."orderId"') = 'VARCHAR' THEN j->>'$."orderId"' END AS order_id,
    CASE WHEN json_type(j, '$."customerId"') = 'VARCHAR' THEN j->>'$."customerId"' END AS customer_id,
    CASE WHEN json_type(j, '$."amount"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(j->>'$."amount"' AS DOUBLE) END AS amount
  FROM d WHERE json_type(j) = 'OBJECT'
)
SELECT "offset", coalesce(customer_id, 'UNKNOWN') AS key, order_id, customer_id, amount,
  sum(amount) OVER (PARTITION BY coalesce(customer_id, 'UNKNOWN') ORDER BY "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_amount
FROM o WHERE amount > 10
"""


def order_keyed_totals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final amount total and event count per customer key over events worth more than 10."""
    kept = kept_order_events(read_table(spark, tables_dir, "order_stream"))
    return events.keyed_totals(kept, "key", "amount", "total_amount", count_alias="events")


def encode_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals packed as output records: key and a camelCase JSON value."""
    totals = order_running_total_batch(spark, tables_dir)
    return events.encode_events(totals, "key", {
        "orderId": "order_id", "customerId": "customer_id",
        "amount": "amount", "totalAmount": "total_amount"})


def order_stream_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer key, over order events worth more than 10: the first and
    last offset, the number of events, the total and the largest amount.
    Partial aggregates, so a hot customer is combined map-side."""
    kept = kept_order_events(read_table(spark, tables_dir, "order_stream"))
    return kept.groupBy("key").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"))


CUSTOMER_SUMMARY_SQL = """
WITH d AS (
  SELECT "offset", try_cast(payload AS JSON) AS j FROM order_stream WHERE payload IS NOT NULL
), o AS (
  SELECT "offset",
    CASE WHEN json_type(j, '$."customerId"') = 'VARCHAR' THEN j->>'$."customerId"' END AS customer_id,
    CASE WHEN json_type(j, '$."amount"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(j->>'$."amount"' AS DOUBLE) END AS amount
  FROM d WHERE json_type(j) = 'OBJECT'
)
SELECT coalesce(customer_id, 'UNKNOWN') AS key, min("offset") AS first_offset, max("offset") AS last_offset,
  count(*) AS events, sum(amount) AS total_amount, max(amount) AS max_amount
FROM o WHERE amount > 10 GROUP BY 1
"""
