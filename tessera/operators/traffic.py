"""Traffic analytics over request logs and scraped metrics.

Quota verdicts, request and error rates, latency quantiles from cumulative
buckets, counter increases with resets, recent log lines and access-rule
audits. Exact repeats are removed inside the stage that groups the rows
anyway: copies of a row share its grouping keys, so one shuffle serves
both the de-duplication and the grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.functions.ordered import rank_distinct
from tessera.functions.time import EPOCH, epoch_micros, epoch_minute, from_epoch_minute, literal, window_start

__all__ = ["window_start"]

# Cumulative latency bucket bounds in seconds; above the last is overflow.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
DEFAULT_QUOTA = 120
API_PREFIX = "/api/"


def dedup_within(df: DataFrame, cluster: Sequence[Column | str], key: Sequence[str]) -> DataFrame:
    """Drop copies of rows equal in ``key`` after hash-partitioning on
    ``cluster``, which copies share; later windows and aggregates on
    ``cluster`` (or a superset) reuse this partitioning."""
    cluster_names = [c if isinstance(c, str) else c for c in cluster]
    d = df.repartition(*cluster_names)
    w = Window.partitionBy(*cluster_names, *key).orderBy(*key)
    return d.withColumn("__copy", F.row_number().over(w)).where(F.col("__copy") == 1).drop("__copy")


def api_requests(df: DataFrame, path: str = "path") -> DataFrame:
    """Requests whose whole path matches /api/.* (case-sensitive)."""
    return df.where(F.startswith(F.col(path), F.lit(API_PREFIX)) & ~F.col(path).rlike("[\\n\\r\\u0085\\u2028\\u2029]"))


def rate_limit(df: DataFrame, client: str, ts: str, order: str, limit: int = DEFAULT_QUOTA) -> DataFrame:
    """Add ``minute`` (epoch minute of ``ts``) and ``verdict``: 'pass' for the
    first ``limit`` requests of each client and minute in ``order``, 'reject'
    for later ones. Copies equal in ``order`` count once and appear once.
    A client's busy minute is numbered in ranges of ``order`` in parallel."""
    d = df.withColumn("minute", epoch_minute(F.col(ts)))
    d = rank_distinct(d, [client, "minute"], order, "__rank")
    return d.withColumn("verdict", F.when(F.col("__rank") <= limit, F.lit("pass")).otherwise(F.lit("reject"))
                        ).drop("__rank")


def refusals_by_limit(df: DataFrame, client: str, ts: str, key: str) -> DataFrame:
    """What every limit of requests per client and minute would refuse: request_limit,
    from 1 to the largest number that any client sent in a minute, refused_requests,
    refused_clients and refused_minutes. Copies equal in ``key`` count once.

    The log is counted once, per client and minute. Each limit then needs only how
    many minutes, and how many clients at their busiest, had each number of requests."""
    busy = df.select(key, client, epoch_minute(F.col(ts)).alias("__minute")).dropDuplicates([key]).groupBy(
        client, "__minute").agg(F.count("*").alias("n"))
    minutes = busy.groupBy("n", F.lit(0).alias("peaks")).agg(F.count("*").alias("minutes"))
    peaks = busy.groupBy(client).agg(F.max("n").alias("n")).groupBy("n").agg(F.count("*").alias("peaks"))
    sizes = minutes.select("n", "minutes", "peaks").union(peaks.select("n", F.lit(0), "peaks")).groupBy("n").agg(
        F.sum("minutes").alias("minutes"), F.sum("peaks").alias("peaks"))
    limits = sizes.agg(F.max("n").alias("most")).where("most is not null").select(
        F.explode(F.sequence(F.lit(1).cast("long"), "most")).alias("n"))
    above = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)  # one row per limit
    total = lambda value: F.coalesce(F.sum(value).over(above), F.lit(0))
    return limits.join(sizes, "n", "left").select(
        F.col("n").alias("request_limit"), (total(F.col("n") * F.col("minutes")) - F.col("n") * total("minutes")).alias("refused_requests"),
        total("peaks").alias("refused_clients"), total("minutes").alias("refused_minutes"))


def request_rate(df: DataFrame, ts: str, seconds: int = 60, status: str | None = None,
                 key: str = "request_id") -> DataFrame:
    """Per tumbling window: requests and rate per second; with ``status``
    also server errors (500 to 599) and their rate."""
    d = df.withColumn("window_start", window_start(F.col(ts), seconds))
    d = d.dropDuplicates([key])
    aggs = [F.count(F.lit(1)).alias("requests")]
    if status:
        aggs.append(F.count_if(F.col(status).between(500, 599)).alias("errors"))
    out = d.groupBy("window_start").agg(*aggs)
    out = out.withColumn("rate", F.col("requests") / F.lit(float(seconds)))
    if status:
        out = out.withColumn("error_rate", F.col("errors") / F.lit(float(seconds)))
    return out


def sliding_request_rate(df: DataFrame, ts: str, length_minutes: int = 5, key: str = "request_id") -> DataFrame:
    """Requests per second over windows of ``length_minutes`` starting on every
    minute. Requests are counted per minute first, so each row is expanded
    only after aggregation."""
    per_minute = (df.dropDuplicates([key]).withColumn("__m", epoch_minute(F.col(ts)))
                  .groupBy("__m").agg(F.count(F.lit(1)).alias("__n")))
    spread = per_minute.select(
        F.explode(F.sequence(F.col("__m") - (length_minutes - 1), F.col("__m"))).alias("__start"), "__n")
    out = spread.groupBy("__start").agg(F.sum("__n").alias("requests"))
    return out.select(from_epoch_minute(F.col("__start")).alias("window_start"), "requests",
                      (F.col("requests") / F.lit(float(length_minutes * 60))).alias("rate"))


def histogram_quantile(q: float, bounds: Column, counts: Column, n: Column) -> Column:
    """Quantile interpolated in cumulative buckets: rank = q * n; the first
    bound whose count reaches the rank gives
    lower + (upper - lower) * (rank - below) / in_bucket, the first bucket
    starting at 0; a rank in the overflow bucket gives the highest bound."""
    rank = F.lit(q) * n
    idx = F.array_position(F.transform(counts, lambda c: c >= rank), True).cast("int")
    upper = F.try_element_at(bounds, idx)
    lower = F.when(idx > 1, F.try_element_at(bounds, idx - 1)).otherwise(F.lit(0.0))
    below = F.when(idx > 1, F.try_element_at(counts, idx - 1)).otherwise(F.lit(0.0))
    in_bucket = F.try_element_at(counts, idx) - below
    inside = lower + (upper - lower) * (rank - below) / in_bucket
    highest = F.try_element_at(bounds, F.lit(-1))
    return F.when(n.isNull() | (n <= 0), F.lit(None).cast("double")).when(idx == 0, highest).otherwise(inside)


def latency_counts(latency: Column, bounds: Sequence[float] = LATENCY_BOUNDS) -> list[Column]:
    """Aggregates: non-null count and cumulative count per bound."""
    return [F.count(latency).alias("__n"),
            F.array(*[F.count_if(latency <= F.lit(b)).cast("double") for b in bounds]).alias("__c")]


def latency_quantile(df: DataFrame, ts: str, latency: str, group: Sequence[str] = (),
                     seconds: int = 300, q: float = 0.95,
                     bounds: Sequence[float] = LATENCY_BOUNDS, key: str = "request_id") -> DataFrame:
    """Per group and tumbling window: requests with a latency and the
    quantile interpolated from cumulative bucket counts (one count per bound,
    combined map-side)."""
    d = df.where(F.col(latency).isNotNull()).dropDuplicates([key])
    d = d.withColumn("window_start", window_start(F.col(ts), seconds))
    agg = d.groupBy(*group, "window_start").agg(*latency_counts(F.col(latency), bounds))
    bound_arr = F.array(*[F.lit(float(b)) for b in bounds])
    return agg.select(*group, "window_start", F.col("__n").alias("requests"),
                      histogram_quantile(q, bound_arr, F.col("__c"), F.col("__n").cast("double")).alias("p95"))


def series_increase(samples: DataFrame, series: Sequence[str], ts: str, value: str,
                    seconds: int) -> DataFrame:
    """Per series and tumbling window: the increase over consecutive samples
    inside the window (a fall is a reset, adding the new value) and the
    number of samples. Exact copies of a sample count once."""
    d = samples.withColumn("window_start", window_start(F.col(ts), seconds))
    cluster = [*series, "window_start"]
    d = dedup_within(d, cluster, [c for c in samples.columns if c not in series])
    w = Window.partitionBy(*cluster).orderBy(ts, value)
    prev = F.lag(value).over(w)
    step = F.when(prev.isNull(), F.lit(0.0)).when(F.col(value) < prev, F.col(value)).otherwise(F.col(value) - prev)
    d = d.withColumn("__step", step)
    return d.groupBy(*cluster).agg(F.sum("__step").alias("increase"), F.count(F.lit(1)).alias("samples"))


def counter_rate(samples: DataFrame, series: Sequence[str], ts: str, value: str, seconds: int = 60) -> DataFrame:
    """Per-second increase of each counter series per window with two or more samples."""
    inc = series_increase(samples, series, ts, value, seconds).where(F.col("samples") >= 2)
    return inc.select(*series, "window_start", "increase",
                      (F.col("increase") / F.lit(float(seconds))).alias("rate"))


def bucket_quantile(samples: DataFrame, series: Sequence[str], le: str, ts: str, value: str,
                    seconds: int = 300, q: float = 0.95) -> DataFrame:
    """Quantile per window from cumulative histogram bucket counters: the
    increase of each series, summed per bound over the other labels, then
    interpolated over the bounds present; '+Inf' gives the total."""
    inc = series_increase(samples, series, ts, value, seconds)
    per_bound = inc.groupBy("window_start", le).agg(F.sum("increase").alias("__count"))
    bound = F.when(F.col(le) == "+Inf", F.lit(float("inf"))).otherwise(F.col(le).try_cast("double"))
    per_bound = per_bound.withColumn("__bound", bound).where(F.col("__bound").isNotNull())
    buckets = per_bound.groupBy("window_start").agg(
        F.array_sort(F.collect_list(F.struct("__bound", "__count"))).alias("__b"))
    finite = F.filter(F.col("__b"), lambda x: ~F.isnan(x["__bound"]) & (x["__bound"] < F.lit(float("inf"))))
    total = F.try_element_at(F.filter(F.col("__b"), lambda x: x["__bound"] == F.lit(float("inf"))), F.lit(1))["__count"]
    out = buckets.select(
        "window_start", total.alias("observations"),
        F.transform(finite, lambda x: x["__bound"]).alias("__bounds"),
        F.transform(finite, lambda x: x["__count"]).alias("__counts"))
    out = out.where(F.col("observations") > 0)
    return out.select("window_start", "observations",
                      histogram_quantile(q, F.col("__bounds"), F.col("__counts"), F.col("observations")).alias("p95"))


# Samples of a series are numbered in blocks of this many seconds, so that none has to be read whole.
BLOCK_SECONDS = 3600


def sliding_increase(samples: DataFrame, series: Sequence[str], group: Sequence[str], ts: str, value: str,
                     length: Column, step_seconds: int = 10) -> DataFrame:
    """Increase of counters over overlapping ranges: per ``group`` and ``at``, a
    multiple of ``step_seconds``, the ``increase`` of all its series over
    (at - ``length`` seconds, at], and ``pairs``, the number of consecutive samples in it.

    ``group`` and ``length`` must be the same for all samples of a series. A fall
    is a reset and adds the new value; of samples at the same time the largest
    counts. Ranges without samples have no row.

    A series' steps are summed up once. Its increase over a range is the running
    sum at the last sample inside minus that at the first, so each sample is sent
    to the few ranges that it opens or closes, not to every range that holds it.
    Samples near the end of a block are copied to the next, whose ranges reach back."""
    micros, block, step = 1_000_000, BLOCK_SECONDS * 1_000_000, step_seconds * 1_000_000
    d = samples.select(*dict.fromkeys([*series, *group]), F.col(value).cast("double").alias("__v"),
                       epoch_micros(F.col(ts)).alias("__t"), (length * micros).cast("long").alias("__w"))
    at, reach = F.floor(F.col("__t") / block).cast("long"), F.floor((F.col("__t") + F.col("__w") - 1) / block).cast("long")
    d = d.withColumn("__block", F.explode(F.sequence(at, reach)))
    cluster = Window.partitionBy(*series, "__block")
    d = d.withColumn("__next", F.lead("__t").over(cluster.orderBy("__t", "__v")))
    d = d.where(F.col("__next").isNull() | (F.col("__next") > F.col("__t")))
    inside = cluster.orderBy("__t")
    before, previous = F.lag("__t").over(inside), F.lag("__v").over(inside)
    rise = F.when(previous.isNull(), 0.0).when(F.col("__v") < previous, F.col("__v")).otherwise(F.col("__v") - previous)
    d = d.withColumns({"__before": before, "__rise": rise, "__place": F.row_number().over(inside).cast("long")})
    d = d.withColumn("__sum", F.sum("__rise").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def ranges(first: Column, end: Column, sign: int) -> Column:
        """The ranges whose ``at`` lies from ``first`` up to, but not at, ``end``, within the block."""
        first = F.greatest(first, F.col("__block") * block)
        end = F.least(end, (F.col("__block") + 1) * block)
        low, high = F.ceil(first / step).cast("long"), F.ceil(end / step).cast("long") - 1
        found = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<long>"))
        return F.transform(found, lambda k: F.struct(k.alias("k"), F.lit(sign).alias("sign")))

    leaves = F.col("__t") + F.col("__w")
    closes = ranges(F.col("__t"), F.least(F.coalesce("__next", leaves), leaves), 1)
    opens = ranges(F.greatest(F.col("__t"), F.coalesce(F.col("__before") + F.col("__w"), F.col("__t"))), leaves, -1)
    d = d.select(*group, "__sum", "__place", F.inline(F.concat(closes, opens)))
    out = d.groupBy(*group, "k").agg(F.sum(F.col("sign") * F.col("__sum")).alias("increase"),
                                     F.sum(F.col("sign") * F.col("__place")).alias("pairs"))
    return out.select(*group, F.timestamp_add("MICROSECOND", F.col("k") * step, F.expr(EPOCH)).alias("at"), "increase", "pairs")


def quantile_of_bounds(q: float, buckets: Column) -> Column:
    """Quantile from an array of (le, count) structs, cumulative counts per bound as
    text; '+Inf' gives the total, without which the quantile is null."""
    bounds = F.array_sort(F.filter(F.transform(buckets, lambda b: F.struct(
        b["le"].try_cast("double").alias("bound"), b["count"].alias("count"))),
        lambda b: b["bound"].isNotNull() & ~F.isnan(b["bound"]) & (b["bound"] < float("inf"))))
    total = F.try_element_at(F.filter(buckets, lambda b: b["le"] == "+Inf"), F.lit(1))["count"]
    return histogram_quantile(q, F.transform(bounds, lambda b: b["bound"]), F.transform(bounds, lambda b: b["count"]), total)


def recent_logs(df: DataFrame, service_col: str, service: str, ts: str, as_of, lookback_seconds: int,
                limit: int, order_key: str) -> DataFrame:
    """Newest lines of one service with as_of - lookback < ts <= as_of,
    copies once, newest first (ties by ``order_key`` descending), at most
    ``limit``, numbered from 1. The range is a literal, pushed to the scan."""
    import datetime as dt
    lo = as_of - dt.timedelta(seconds=lookback_seconds)
    d = df.where((F.col(service_col) == service) & (F.col(ts) > literal(lo)) & (F.col(ts) <= literal(as_of)))
    d = d.dropDuplicates([order_key])
    order = [F.col(ts).desc(), F.col(order_key).desc()]
    top = d.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
