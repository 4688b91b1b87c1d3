"""Stream operators: relay, per-key totals, running totals, first request
per idempotency key, and per-client minute quotas.

Each has a batch twin over a whole table (:mod:`tessera.operators.events`,
:mod:`tessera.operators.traffic`) that gives the same final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.functions.ordered import rank_distinct, running_max
from tessera.functions.text import is_blank
from tessera.functions.time import epoch_minute
from tessera.operators import events
from tessera.streaming.carried import run_carrying


def decode_order_stream(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded live events, undecodable raw records) of a keyed order stream."""
    decoded = events.decode_events(stream, "payload", events.ORDER_FIELDS, keep=("offset", "key", "payload"))
    live = decoded.where(~F.col("tombstone") & F.col("decodable")).drop("tombstone", "decodable", "payload")
    bad = decoded.where(~F.col("decodable")).select("offset", "key", "payload")
    return live, bad


def stream_relay(live: DataFrame, threshold: tuple[str, str, float] | None = None) -> DataFrame:
    """Stateless copy of decoded events, key kept, optionally filtered."""
    if threshold:
        live = events.filter_threshold(live, *threshold)
    return live


def stream_totals(live: DataFrame, key: str, field: str, alias: str) -> DataFrame:
    """Current sum per key, kept in the state store across restarts (update mode)."""
    return live.groupBy(key).agg(F.sum(F.coalesce(F.col(field), F.lit(0.0))).alias(alias),
                                 F.count(F.lit(1)).alias("events"))


def stream_running_total(live: DataFrame, key: str, field: str, alias: str, order: str, out: str) -> DataFrame:
    """Every event with its key's total so far; results and carried totals are stored below ``out``."""
    def attach(batch: DataFrame, totals: DataFrame) -> DataFrame:
        rows = events.running_total(batch, key, field, "__here", order).join(totals, key, "left")
        total = F.coalesce(F.col("__before"), F.lit(0.0)) + F.col("__here")
        return rows.select(*batch.columns, total.alias(alias))

    def carry(results: DataFrame) -> DataFrame:
        return results.groupBy(key).agg(F.max_by(alias, order).alias("__before"))

    return run_carrying(live, out, [key], f"`{key}` string, __before double", attach, carry)


def stream_idempotent(requests: DataFrame, key: str, scope: str, order: str, out: str,
                      max_key_length: int = 128) -> DataFrame:
    """The first request by ``order`` of each (key, scope) with a valid key, across
    micro-batches; later ones are dropped. ``scope`` is never null."""
    valid = requests.where(F.col(key).isNotNull() & ~is_blank(F.col(key))
                           & (F.char_length(F.col(key)) <= max_key_length))

    def attach(batch: DataFrame, seen: DataFrame) -> DataFrame:
        firsts = batch.groupBy(key, scope).agg(F.min_by(F.struct(*batch.columns), order).alias("__first"))
        return firsts.join(seen, [key, scope], "left_anti").select("__first.*")

    def carry(results: DataFrame) -> DataFrame:
        return results.select(key, scope, F.col(order).alias("__seen"))

    return run_carrying(valid, out, [key, scope], f"`{key}` string, `{scope}` string, __seen long", attach, carry)


def stream_rate_limit(requests: DataFrame, client: str, ts: str, order: str, out: str, limit: int = 120) -> DataFrame:
    """A quota verdict per distinct request, charged in ``order``.

    A client has one current minute: a request of a later minute makes that minute
    current, one of an earlier minute is charged to the current one. The current minute
    and its count are carried per client. The stream's own state holds the ids seen, so
    that repeated rows are dropped in whatever order they arrive."""
    d = requests.dropDuplicates([order]).withColumn("__minute", epoch_minute(F.col(ts)))

    def attach(batch: DataFrame, clients: DataFrame) -> DataFrame:
        # Stored first: the state of seen ids must not be computed twice for one batch.
        rows = running_max(batch.checkpoint(), [client], order, "__minute", "__latest").join(clients, client, "left")
        rows = rows.withColumn("minute", F.greatest("__latest", "__current"))
        rows = rank_distinct(rows, [client, "minute"], order, "__here")
        before = F.when(F.col("minute") == F.col("__current"), F.col("__count")).otherwise(F.lit(0))
        charged = F.col("__here") + before
        return rows.select(*requests.columns, "minute", charged.alias("charged"),
                           F.when(charged <= limit, F.lit("pass")).otherwise(F.lit("reject")).alias("verdict"))

    def carry(results: DataFrame) -> DataFrame:
        last = results.groupBy(client).agg(F.max_by(F.struct("minute", "charged"), order).alias("last"))
        return last.select(client, F.col("last.minute").alias("__current"), F.col("last.charged").alias("__count"))

    return run_carrying(d, out, [client], f"`{client}` string, __current long, __count long", attach, carry)
