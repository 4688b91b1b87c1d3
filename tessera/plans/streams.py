"""Stream jobs over the order stream and the request tables.

Each job reads a stored table as a stream from its earliest file, runs
until the available input is consumed, appends results and quarantined
records to Parquet below a run folder with checkpoints, and returns the
results read back. Rerunning with the same folder resumes from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.plans.order_events import AMOUNT_THRESHOLD
from tessera.session import run_dir
from tessera.streaming import io, jobs

ORDER_COLUMNS = ["offset", "key", "order_id", "customer_id", "amount"]


def _order_stream(spark: SparkSession, source: str, name: str | None, max_files: int | None) -> DataFrame:
    return io.table_stream(spark, source, name, max_files)


def _quarantine(bad: DataFrame, out: str) -> None:
    io.run_to_end(bad, f"{out}/quarantine", f"{out}/_checkpoints/quarantine")


def run_order_running_total(spark: SparkSession, source: str, out: str, name: str | None = "order_stream",
                            threshold: float | None = AMOUNT_THRESHOLD, max_files: int | None = None) -> DataFrame:
    """Stream job: decode, quarantine, filter, re-key by customer and attach running totals."""
    live, bad = jobs.decode_order_stream(_order_stream(spark, source, name, max_files))
    _quarantine(bad, out)
    if threshold is not None:
        live = jobs.stream_relay(live, ("amount", ">", threshold))
    keyed = live.drop("key").withColumn("key", F.coalesce(F.col("customer_id"), F.lit("UNKNOWN")))
    keyed = keyed.select(*ORDER_COLUMNS)
    return jobs.stream_running_total(keyed, "key", "amount", "total_amount", "offset", out)


def order_stream_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events worth more than 10 with the customer's running total, as a stream job."""
    return run_order_running_total(spark, tables_dir, run_dir(spark, "order-running-total"))


def order_stream_running_total_unfiltered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable order event with the customer's running total, as a stream job."""
    return run_order_running_total(spark, tables_dir, run_dir(spark, "order-running-total-all"), threshold=None)


def run_order_totals(spark: SparkSession, source: str, out: str, name: str | None = "order_stream",
                     max_files: int | None = None) -> DataFrame:
    """Stream job: per-customer totals of events over 10, written as they change."""
    live, bad = jobs.decode_order_stream(_order_stream(spark, source, name, max_files))
    _quarantine(bad, out)
    live = jobs.stream_relay(live, ("amount", ">", AMOUNT_THRESHOLD))
    keyed = live.drop("key").withColumn("key", F.coalesce(F.col("customer_id"), F.lit("UNKNOWN")))
    totals = jobs.stream_totals(keyed, "key", "amount", "total_amount")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/updates")

    io.run_batches_to_end(totals, write, f"{out}/_checkpoints/totals")
    updates = spark.read.parquet(f"{out}/updates")
    return updates.groupBy("key").agg(F.max_by("total_amount", "batch_id").alias("total_amount"))


def order_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-customer totals of the order stream, kept across restarts."""
    return run_order_totals(spark, tables_dir, run_dir(spark, "order-totals"))


def run_order_relay(spark: SparkSession, source: str, out: str, name: str | None = "order_stream",
                    max_files: int | None = None) -> DataFrame:
    """Stream job: decoded records relayed with their stored key."""
    live, bad = jobs.decode_order_stream(_order_stream(spark, source, name, max_files))
    _quarantine(bad, out)
    io.run_to_end(jobs.stream_relay(live).select(*ORDER_COLUMNS), f"{out}/results", f"{out}/_checkpoints/results")
    return spark.read.parquet(f"{out}/results").select(*ORDER_COLUMNS)


def order_stream_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stateless relay of the order stream."""
    return run_order_relay(spark, tables_dir, run_dir(spark, "order-relay"))


def run_idempotent_creates(spark: SparkSession, source: str, out: str, name: str | None = "change_requests",
                           max_files: int | None = None) -> DataFrame:
    """Stream job: the first valid create per idempotency key and resource type."""
    reqs = io.table_stream(spark, source, name, max_files)
    creates = reqs.where((F.col("op") == "create") & F.col("idempotency_key").isNotNull()).select(
        "request_id", "seq", "resource_type", "idempotency_key")
    return jobs.stream_idempotent(creates, "idempotency_key", "resource_type", "seq", out)


def stream_idempotent_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First valid create request per idempotency key and resource type, as a stream job."""
    return run_idempotent_creates(spark, tables_dir, run_dir(spark, "idempotent-stream"))


def run_quota_stream(spark: SparkSession, source: str, out: str, name: str | None = "request_log",
                     max_files: int | None = None) -> DataFrame:
    """Stream job: a quota verdict per distinct request of the log."""
    log = io.table_stream(spark, source, name, max_files).select("request_id", "client_id", "ts")
    verdicts = jobs.stream_rate_limit(log, "client_id", "ts", "request_id", out)
    return verdicts.select("request_id", "client_id", "minute", "verdict")


def request_quota_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-request quota verdicts on the request log read as a stream."""
    return run_quota_stream(spark, tables_dir, run_dir(spark, "quota-stream"))
