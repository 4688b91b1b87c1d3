"""Traffic jobs over the request log, application logs and scraped metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import access, traffic
from tessera.session import run_dir
from tessera.sources.clustering import lookup_sink
from tessera.tables import read_table

SERVICE = "order-service"
LOOKBACK_SECONDS = 3600
RECENT_LIMIT = 100


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def request_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: the client's minute and 'pass' for the first 120 of
    that minute in request_id order, 'reject' beyond."""
    log = _requests(spark, tables_dir).select("request_id", "client_id", "ts")
    return traffic.rate_limit(log, "client_id", "ts", "request_id").select(
        "request_id", "client_id", "minute", "verdict")


REQUEST_QUOTA_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_id,
             CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS minute FROM request_log)
SELECT request_id, client_id, minute,
  CASE WHEN row_number() OVER (PARTITION BY client_id, minute ORDER BY request_id) <= 120
       THEN 'pass' ELSE 'reject' END AS verdict
FROM r
"""


def request_quota_planning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every possible quota per minute, the logged requests, clients and minutes that it would have refused."""
    return traffic.refusals_by_limit(_requests(spark, tables_dir), "client_id", "ts", "request_id")


QUOTA_PLANNING_SQL = """
WITH busy AS (
  SELECT client_id, time_bucket(INTERVAL 1 MINUTE, ts) AS minute, count(DISTINCT request_id) AS n FROM request_log GROUP BY 1, 2)
SELECT l AS request_limit, coalesce(sum(n - l) FILTER (WHERE n > l), 0) AS refused_requests,
  count(DISTINCT client_id) FILTER (WHERE n > l) AS refused_clients, count(*) FILTER (WHERE n > l) AS refused_minutes
FROM busy, (SELECT unnest(range(1, max(n) + 1)) AS l FROM busy) GROUP BY l
"""


def request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API requests per second in one-minute windows."""
    log = traffic.api_requests(_requests(spark, tables_dir).select("request_id", "ts", "path"))
    return traffic.request_rate(log, "ts", 60).select("window_start", "requests", "rate")


_API_DISTINCT = ("(SELECT DISTINCT request_id, ts, status, latency_s, service FROM request_log "
                 "WHERE regexp_full_match(path, '/api/.*'))")

REQUEST_RATE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS requests, count(*) / 60.0 AS rate
FROM {_API_DISTINCT} GROUP BY 1
"""


def request_rate_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API requests per second over five-minute windows sliding by a minute."""
    log = traffic.api_requests(_requests(spark, tables_dir).select("request_id", "ts", "path"))
    return traffic.sliding_request_rate(log, "ts", 5)


REQUEST_RATE_SLIDING_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, ts) - INTERVAL (k) MINUTE AS window_start,
  count(*) AS requests, count(*) / 300.0 AS rate
FROM {_API_DISTINCT}, range(5) t(k) GROUP BY 1
"""


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API server errors per second in one-minute windows (a rate, not a ratio)."""
    log = traffic.api_requests(_requests(spark, tables_dir).select("request_id", "ts", "path", "status"))
    out = traffic.request_rate(log, "ts", 60, status="status")
    return out.select("window_start", "errors", F.col("error_rate").alias("rate"))


ERROR_RATE_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / 60.0 AS rate
FROM {_API_DISTINCT} GROUP BY 1
"""


def latency_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95th percentile API latency per five-minute window from cumulative buckets."""
    log = traffic.api_requests(_requests(spark, tables_dir).select("request_id", "ts", "path", "latency_s"))
    return traffic.latency_quantile(log, "ts", "latency_s", seconds=300)


def traffic_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and five-minute window: request rate, error rate and p95 latency."""
    log = traffic.api_requests(_requests(spark, tables_dir).select(
        "request_id", "ts", "service", "path", "status", "latency_s"))
    d = log.dropDuplicates(["request_id"]).withColumn("window_start", traffic.window_start(F.col("ts"), 300))
    agg = d.groupBy("service", "window_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("errors"),
        *traffic.latency_counts(F.col("latency_s")))
    bounds = F.array(*[F.lit(float(b)) for b in traffic.LATENCY_BOUNDS])
    return agg.select(
        "service", "window_start", "requests", (F.col("requests") / F.lit(300.0)).alias("request_rate"),
        "errors", (F.col("errors") / F.lit(300.0)).alias("error_rate"),
        traffic.histogram_quantile(0.95, bounds, F.col("__c"), F.col("__n").cast("double")).alias("p95"))


def counter_increase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter series and minute: increase allowing for resets, and its rate."""
    samples = read_table(spark, tables_dir, "metric_samples").where(
        F.col("metric") == "http_server_requests_total")
    return traffic.counter_rate(samples, ["instance", "uri", "status"], "ts", "value", 60)


COUNTER_INCREASE_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE metric = 'http_server_requests_total'),
w AS (SELECT instance, uri, status, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, ts, value,
        lag(value) OVER (PARTITION BY instance, uri, status, time_bucket(INTERVAL 1 MINUTE, ts)
                         ORDER BY ts, value) AS prev FROM s)
SELECT instance, uri, status, window_start,
  sum(CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END) AS increase,
  sum(CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END) / 60.0 AS rate
FROM w GROUP BY ALL HAVING count(*) >= 2
"""


def bucket_latency_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95th percentile latency per five-minute window from scraped bucket counters."""
    samples = read_table(spark, tables_dir, "metric_samples").where(
        F.col("metric") == "http_server_requests_seconds_bucket")
    return traffic.bucket_quantile(samples, ["instance", "uri", "le"], "le", "ts", "value", 300)


# Resources of the API that have panels of their own.
DASHBOARD_RESOURCES = ("accounts", "purchase-orders", "products")
REQUEST_COUNTER, LATENCY_BUCKETS = "http_server_requests_total", "http_server_requests_seconds_bucket"


def scraped_service_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per API resource and every ten seconds: request rate and server error rate over the last
    minute, and 95th percentile latency over the last five, from scraped counters."""
    resource = F.coalesce(*[F.when(F.startswith("uri", F.lit(f"/api/{name}")), F.lit(name)) for name in DASHBOARD_RESOURCES])
    counter = F.col("metric") == REQUEST_COUNTER
    samples = read_table(spark, tables_dir, "metric_samples").where(
        F.col("metric").isin(REQUEST_COUNTER, LATENCY_BUCKETS)).select(
        "*", resource.alias("resource"), (counter & F.startswith("status", F.lit("5")) & (F.char_length("status") == 3)).alias("failed"),
        F.when(~counter, F.col("le")).alias("bound")).where("resource is not null")
    rises = traffic.sliding_increase(
        samples, ["instance", "metric", "uri", "status", "le"], ["resource", "metric", "failed", "bound"],
        "ts", "value", F.when(F.col("metric") == REQUEST_COUNTER, 60).otherwise(300)).where("pairs > 0")
    is_counter = F.col("metric") == REQUEST_COUNTER
    panels = rises.groupBy("resource", "at").agg(
        F.sum(F.when(is_counter, F.col("increase"))).alias("requests"),
        F.sum(F.when(is_counter & F.col("failed"), F.col("increase"))).alias("errors"),
        F.collect_list(F.when(~is_counter & F.col("bound").isNotNull(), F.struct(
            F.col("bound").alias("le"), F.col("increase").alias("count")))).alias("buckets"))
    return panels.where("requests is not null").select(
        "resource", "at", (F.col("requests") / 60).alias("request_rate"),
        (F.coalesce("errors", F.lit(0.0)) / 60).alias("error_rate"),
        traffic.quantile_of_bounds(0.95, F.col("buckets")).alias("p95"))


SCRAPED_DASHBOARD_SQL = """
WITH s AS (
  SELECT regexp_extract(uri, '^/api/(accounts|purchase-orders|products)', 1) AS resource,
    instance, metric, uri, status, le, ts, max(value) AS value,
    CASE WHEN metric = 'http_server_requests_total' THEN 60 ELSE 300 END AS len
  FROM metric_samples
  WHERE metric IN ('http_server_requests_total', 'http_server_requests_seconds_bucket')
    AND regexp_matches(uri, '^/api/(accounts|purchase-orders|products)')
  GROUP BY ALL),
steps AS (
  SELECT *, lag(ts) OVER w AS before, lag(value) OVER w AS old FROM s
  WINDOW w AS (PARTITION BY instance, metric, uri, status, le ORDER BY ts)),
rises AS (  -- each pair of samples, in every range that holds both
  SELECT resource, metric, status, le, CASE WHEN value < old THEN value ELSE value - old END AS rise,
    unnest(range(CAST(ceil(epoch_us(ts) / 10000000) AS BIGINT),
                 CAST(ceil((epoch_us(before) + len * 1000000) / 10000000) AS BIGINT))) AS k
  FROM steps WHERE before IS NOT NULL),
bounds AS (
  SELECT resource, k, le, CASE le WHEN '+Inf' THEN 'inf' ELSE le END::DOUBLE AS bound, sum(rise) AS c
  FROM rises WHERE metric = 'http_server_requests_seconds_bucket' AND le IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, 0.95 * max(CASE WHEN le = '+Inf' THEN c END) OVER (PARTITION BY resource, k) AS rank,
    coalesce(lag(bound) OVER w, 0) AS lower, coalesce(lag(c) OVER w, 0) AS below,
    max(CASE WHEN le <> '+Inf' THEN bound END) OVER (PARTITION BY resource, k) AS highest
  FROM bounds WINDOW w AS (PARTITION BY resource, k ORDER BY bound)),
latency AS (
  SELECT resource, k, arg_min(CASE WHEN le = '+Inf' THEN highest
    ELSE lower + (bound - lower) * (rank - below) / (c - below) END, bound) AS p95
  FROM ranked WHERE rank > 0 AND c >= rank GROUP BY ALL)
SELECT r.resource, make_timestamp(r.k * 10000000) AS at, sum(rise) / 60 AS request_rate,
  coalesce(sum(rise) FILTER (WHERE length(status) = 3 AND status LIKE '5%'), 0) / 60 AS error_rate, any_value(l.p95) AS p95
FROM rises r LEFT JOIN latency l ON l.resource = r.resource AND l.k = r.k
WHERE r.metric = 'http_server_requests_total' GROUP BY r.resource, r.k
"""


def recent_service_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 lines of order-service within an hour of its last line."""
    logs = read_table(spark, tables_dir, "app_logs")
    as_of = logs.where(F.col("service") == SERVICE).agg(F.max("ts")).first()[0]
    if as_of is None:
        return logs.select(F.lit(None).cast("int").alias("position"), "log_id", "ts", "level", "message").where(
            F.lit(False))
    out = traffic.recent_logs(logs, "service", SERVICE, "ts", as_of, LOOKBACK_SECONDS, RECENT_LIMIT, "log_id")
    return out.select("position", "log_id", "ts", "level", "message")


RECENT_LOGS_SQL = """
WITH m AS (SELECT max(ts) AS as_of FROM app_logs WHERE service = 'order-service'),
d AS (SELECT DISTINCT log_id, ts, level, message FROM app_logs, m
      WHERE service = 'order-service' AND ts > as_of - INTERVAL 1 HOUR AND ts <= as_of)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, log_id DESC) AS INTEGER) AS position, log_id, ts, level, message
FROM d ORDER BY ts DESC, log_id DESC LIMIT 100
"""


def _judged(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Each distinct request with the verdict of the access rules.

    Copies are dropped after the verdict, so that paths and methods need not be shuffled."""
    log = _requests(spark, tables_dir).select("request_id", "user_name", "method", "path", *columns)
    return access.audit_access(log, read_table(spark, tables_dir, "access_rules"),
                               read_table(spark, tables_dir, "user_grants")).dropDuplicates(["request_id"])


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request allowed or denied under the access rules and grants."""
    return _judged(spark, tables_dir).select("request_id", "allowed", "status", "rule_order")


def request_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quota first (429), then the access rules (401, 403); null when admitted."""
    judged = _judged(spark, tables_dir, "client_id", "ts").select("request_id", "client_id", "ts", "status")
    quota = traffic.rate_limit(judged, "client_id", "ts", "request_id")
    status = F.when(F.col("verdict") == "reject", F.lit(429)).otherwise(F.col("status"))
    return quota.select("request_id", "client_id", status.cast("int").alias("status"))


def access_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every right that an enabled user holds under the access rules, with its use in the log; unused ones have 0."""
    used = _judged(spark, tables_dir, "ts").where("allowed and rule_order is not null").groupBy("user_name", "rule_order").agg(
        F.count("*").alias("requests"), F.max("ts").alias("last_used"))
    held = access.held_rights(read_table(spark, tables_dir, "access_rules"), read_table(spark, tables_dir, "user_grants"))
    return held.join(used, ["user_name", "rule_order"], "left").select(
        "user_name", "rule_order", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "last_used")


def access_rules_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and deciding rule, the logged requests that the rule table would newly deny or allow,
    compared with the default rules for the API."""
    judged = _judged(spark, tables_dir).where("user_name is not null").withColumnRenamed("allowed", "after")
    both = access.default_access(judged.select("user_name", "method", "path", "rule_order", "after"),
                                 read_table(spark, tables_dir, "user_grants"))
    return both.where(F.col("after") != F.col("allowed")).groupBy("user_name", "rule_order").agg(
        F.count_if("allowed").alias("lost"), F.count_if("after").alias("gained"))


def service_log_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per service, level and five-minute window, repeated lines
    once: the log panel beside the recent lines. Rows are de-duplicated by
    log_id (a balanced shuffle) before the small grouped count."""
    logs = read_table(spark, tables_dir, "app_logs").select("log_id", "ts", "service", "level")
    d = logs.dropDuplicates(["log_id"]).withColumn("window_start", traffic.window_start(F.col("ts"), 300))
    return d.groupBy("service", "level", "window_start").agg(F.count(F.lit(1)).alias("lines"))


SERVICE_LOG_LEVELS_SQL = """
SELECT service, level,
  make_timestamp(CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000) AS window_start,
  count(*) AS lines
FROM (SELECT DISTINCT log_id, ts, service, level FROM app_logs)
GROUP BY 1, 2, 3
"""


def request_archive_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the access log, copies once, so that finding a client, a user or a span of time each
    reads little of it; return the archive read back."""
    path = f"{out_dir or run_dir(spark, 'request-archive')}/request_log"
    lookup_sink(read_table(spark, tables_dir, "request_log"), path, ["client_id", "user_name", "ts"], "request_id")
    return spark.read.parquet(path)


ARCHIVED_REQUESTS_SQL = "SELECT DISTINCT * FROM request_log"
