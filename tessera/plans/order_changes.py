"""Change jobs on purchase orders: conform, create, replace, patch, delete,
idempotent and versioned changes, and the fold of a whole change log.

Each job reads the requests of ``change_requests`` (copies of a request
count once), judges them against the tables as they were before the batch,
writes the new table and the outcomes below a run folder, and returns the
outcomes read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.functions.ordered import previous_non_null
from tessera.functions.text import DECIMAL_SHAPE, fits_precision, is_blank, parse_bigint, round_decimal
from tessera.functions.time import literal
from tessera.operators import changes
from tessera.operators.conform import conform_types
from tessera.operators.quality import classify_outcomes
from tessera.plans.specs import ORDER_STATUSES, PURCHASE_ORDERS
from tessera.session import run_dir
from tessera.tables import read_table

# Time stamped on rows written by a run.
RUN_AT = dt.datetime(2026, 4, 1, 0, 0, 0)
# Longest accepted idempotency key.
MAX_KEY_LENGTH = 128
ORDER_FIELDS = ["account_id", "status", "total"]


def order_requests(spark: SparkSession, tables_dir: str, ops: list[str]) -> DataFrame:
    """Purchase order requests with one of ``ops``, copies once."""
    return (read_table(spark, tables_dir, "change_requests")
            .where((F.col("resource_type") == "purchase_order") & F.col("op").isin(ops))
            .dropDuplicates(["request_id"]))


def _positive_text(c: Column) -> Column:
    # On the decimal shape: no sign and some non-zero digit.
    return ~F.startswith(c, F.lit("-")) & c.rlike("[1-9]")


def with_order_payload(df: DataFrame, partial: Column | bool = False) -> DataFrame:
    """Typed payload (``__acct``, ``__status``, ``__total``) and flags:
    ``__bad400`` (format, enum and sign rules; with ``partial`` only on
    present fields) and ``__total_bad`` (present total that, stored as
    decimal(12,2), is not positive or does not fit)."""
    acct_t, status, total_t = F.col("account_id"), F.col("status"), F.col("total")
    acct = parse_bigint(acct_t)
    acct_bad = acct_t.isNotNull() & acct.isNull()
    shaped = total_t.rlike(DECIMAL_SHAPE)
    total_bad = total_t.isNotNull() & (~shaped | ~_positive_text(total_t))
    status_bad = status.isNotNull() & ~status.isin(list(ORDER_STATUSES))
    format_bad = acct_bad | total_bad | status_bad
    missing = acct_t.isNull() | status.isNull() | total_t.isNull()
    partial_c = partial if isinstance(partial, Column) else F.lit(bool(partial))
    bad400 = format_bad | (~partial_c & missing)
    stored = round_decimal(total_t, 2)
    stored_ok = fits_precision(stored, 12, 2) & (stored > 0)
    return df.select(
        "*", acct.alias("__acct"), status.alias("__status"),
        F.when(stored_ok, stored.cast("decimal(12,2)")).alias("__total"),
        bad400.alias("__bad400"),
        (total_t.isNotNull() & ~F.coalesce(stored_ok, F.lit(False))).alias("__total_bad"))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _new_rows(accepted: DataFrame, at: dt.datetime) -> DataFrame:
    at_lit = literal(at)
    return accepted.select(
        F.col("order_id").cast("long"), F.col("__acct").alias("account_id"), F.col("__status").alias("status"),
        F.col("__total").alias("total"), at_lit.alias("created_at"), at_lit.alias("updated_at"),
        F.lit(0).cast("long").alias("version"))


def conform_order_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed purchase order payloads; malformed rows are flagged and written
    to a rejected table."""
    reqs = order_requests(spark, tables_dir, ["create", "replace", "patch"])
    typed = conform_types(reqs, PURCHASE_ORDERS, ["request_id"], ["account_id", "status", "total"])
    out = out_dir or run_dir(spark, "conform-orders")
    result = _write(typed, f"{out}/conformed")
    reqs.join(result.where(~F.col("ok")).select("request_id", "bad_field"), "request_id").write.parquet(
        f"{out}/rejected")
    return result


def assign_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense new ids for order create requests in seq order, after the stored maximum."""
    reqs = order_requests(spark, tables_dir, ["create"]).select("request_id", "seq")
    start = changes.next_id(read_table(spark, tables_dir, "purchase_orders"), "order_id")
    return changes.assign_ids(reqs, "seq", start, "new_id")


ASSIGNED_ORDER_IDS_SQL = """
SELECT request_id, seq, (SELECT max(order_id) FROM purchase_orders) + row_number() OVER (ORDER BY seq) AS new_id
FROM (SELECT DISTINCT request_id, seq FROM change_requests
      WHERE resource_type = 'purchase_order' AND op = 'create')
"""


def stamp_order_audit(spark: SparkSession, tables_dir: str, at: dt.datetime = RUN_AT) -> DataFrame:
    """Update time set to ``at`` on orders targeted by replaces or patches."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    targets = (order_requests(spark, tables_dir, ["replace", "patch"]).select(F.col("target_id"))
               .where(F.col("target_id").isNotNull()).distinct())
    flagged = changes.exists_flag(orders, "order_id", targets, "target_id", "__changed")
    stamped = changes.stamp_audit(flagged, PURCHASE_ORDERS, at, changed=F.col("__changed"))
    return stamped.select("order_id", "created_at", "updated_at")


STAMPED_ORDERS_SQL = """
SELECT order_id, created_at,
  CASE WHEN order_id IN (SELECT target_id FROM change_requests WHERE resource_type = 'purchase_order'
                         AND op IN ('replace', 'patch') AND target_id IS NOT NULL)
       THEN TIMESTAMP '2026-04-01 00:00:00' ELSE updated_at END AS updated_at
FROM purchase_orders
"""


def _judge_creates(reqs: DataFrame, accounts: DataFrame) -> DataFrame:
    c = with_order_payload(reqs)
    c = changes.exists_flag(c, "__acct", accounts, "account_id", "__acct_ok", unique=True)
    return c


def decide_order_creates(reqs: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome (201, 400, 404, 409) and new order_id of each create request."""
    c = _judge_creates(reqs, accounts)
    c = changes.checkpointed(c.withColumn("outcome", classify_outcomes(
        [(F.col("__bad400"), 400), (~F.col("__acct_ok"), 404), (F.col("__total_bad"), 409)], 201)))
    ids = changes.assign_ids(c.where(F.col("outcome") == 201).select("request_id", "seq"), "seq",
                             changes.next_id(orders, "order_id"), "order_id").select("request_id", "order_id")
    return c.join(ids, "request_id", "left")


def write_order_creates(decided: DataFrame, orders: DataFrame, out: str, at: dt.datetime) -> DataFrame:
    """Write outcomes and the new purchase_orders table; return the outcomes."""
    result = _write(decided.select("request_id", "outcome", "order_id", "__acct", "__status", "__total"),
                    f"{out}/outcomes")
    orders.unionByName(_new_rows(result.where(F.col("outcome") == 201), at)).write.parquet(
        f"{out}/purchase_orders")
    return result.select("request_id", "outcome", "order_id")


def create_purchase_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           at: dt.datetime = RUN_AT) -> DataFrame:
    """Validate order creates, check the account, assign ids and version 0,
    and append accepted rows to a new purchase_orders table."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    accounts = read_table(spark, tables_dir, "accounts")
    decided = decide_order_creates(order_requests(spark, tables_dir, ["create"]), orders, accounts)
    return write_order_creates(decided, orders, out_dir or run_dir(spark, "create-orders"), at)


def idempotent_order_creates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             at: dt.datetime = RUN_AT) -> DataFrame:
    """Order creates at most once per idempotency key: repeats replay the
    recorded id (or 404 when that order is gone); the ledger is extended."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    accounts = read_table(spark, tables_dir, "accounts")
    ledger = read_table(spark, tables_dir, "idempotency_ledger")
    c = _judge_creates(order_requests(spark, tables_dir, ["create"]), accounts)
    key = F.col("idempotency_key")
    key_bad = key.isNotNull() & (is_blank(key) | (F.char_length(key) > MAX_KEY_LENGTH))
    c = c.withColumn("__key_bad", key_bad)
    would_create = F.col("__acct_ok") & ~F.col("__total_bad")
    # Judged once; the keyed and plain branches below both read it.
    c = changes.checkpointed(c.withColumn("__creates", would_create))

    recorded = (ledger.where(F.col("resource_type") == "purchase_order")
                .dropDuplicates(["idempotency_key"])
                .select(F.col("idempotency_key").alias("__lkey"), F.col("resource_id").alias("__ledger_id")))
    recorded = changes.exists_flag(recorded, "__ledger_id", orders, "order_id", "__ledger_live", unique=True)
    valid = ~F.col("__bad400") & ~F.col("__key_bad")
    keyed = c.where(key.isNotNull())
    keyed = keyed.join(recorded, keyed["idempotency_key"] == recorded["__lkey"], "left").drop("__lkey")
    firsts = (keyed.where(valid & F.col("__ledger_id").isNull() & F.col("__creates"))
              .groupBy("idempotency_key").agg(F.min("seq").alias("__first_seq")))
    keyed = keyed.join(firsts, "idempotency_key", "left")
    plain = c.where(key.isNull()).select(
        "*", F.lit(None).cast("long").alias("__ledger_id"), F.lit(None).cast("boolean").alias("__ledger_live"),
        F.lit(None).cast("long").alias("__first_seq"))
    allc = keyed.unionByName(plain)
    outcome = classify_outcomes([
        (F.col("__bad400"), 400), (F.col("__key_bad"), 400),
        (F.col("__ledger_id").isNotNull() & F.col("__ledger_live"), 200),
        (F.col("__ledger_id").isNotNull(), 404),
        (F.col("__first_seq").isNotNull() & (F.col("seq") > F.col("__first_seq")), 200),
        (~F.col("__acct_ok"), 404), (F.col("__total_bad"), 409)], 201)
    allc = changes.checkpointed(allc.withColumn("outcome", outcome))
    ids = changes.assign_ids(allc.where(F.col("outcome") == 201).select("request_id", "seq"), "seq",
                             changes.next_id(orders, "order_id"), "__new_id").select("request_id", "__new_id")
    allc = allc.join(ids, "request_id", "left")
    created_by_key = allc.where((F.col("outcome") == 201) & key.isNotNull()).select(
        F.col("idempotency_key").alias("__ckey"), F.col("__new_id").alias("__replay_id"))
    allc = allc.join(created_by_key, allc["idempotency_key"] == created_by_key["__ckey"], "left").drop("__ckey")
    order_id = (F.when(F.col("outcome") == 201, F.col("__new_id"))
                .when((F.col("outcome") == 200) & F.col("__ledger_id").isNotNull(), F.col("__ledger_id"))
                .when(F.col("outcome") == 200, F.col("__replay_id")))
    decided = allc.select("request_id", "outcome", order_id.alias("order_id"), "idempotency_key",
                          "__acct", "__status", "__total")
    out = out_dir or run_dir(spark, "idempotent-orders")
    result = _write(decided, f"{out}/outcomes")
    created = result.where(F.col("outcome") == 201)
    orders.unionByName(_new_rows(created, at)).write.parquet(f"{out}/purchase_orders")
    ledger.unionByName(created.where(F.col("idempotency_key").isNotNull()).select(
        "idempotency_key", F.lit("purchase_order").alias("resource_type"),
        F.col("order_id").alias("resource_id"), literal(at).alias("created_at"))
    ).write.parquet(f"{out}/idempotency_ledger")
    return result.select("request_id", "outcome", "order_id")


def judge_update_payloads(reqs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests with payload flags and ``__acct_missing``: the account that they name is unknown."""
    c = with_order_payload(reqs, partial=F.col("op") != "replace")
    c = changes.exists_flag(c, "__acct", accounts, "account_id", "__acct_ok", unique=True)
    # A patch without account_id leaves the reference alone.
    return c.withColumn("__acct_missing", F.col("__acct").isNotNull() & ~F.col("__acct_ok")
                        | (F.col("op") == "replace") & F.col("__acct").isNull())


def _judge_updates(spark: SparkSession, tables_dir: str, ops: list[str]) -> DataFrame:
    """Requests with payload flags, target existence and account check."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    accounts = read_table(spark, tables_dir, "accounts")
    c = judge_update_payloads(order_requests(spark, tables_dir, ops), accounts)
    return changes.exists_flag(c, "target_id", orders, "order_id", "__target_ok", unique=True)


def _apply_updates(spark: SparkSession, tables_dir: str, ops: list[str], job: str,
                   out_dir: str | None, at: dt.datetime) -> DataFrame:
    orders = read_table(spark, tables_dir, "purchase_orders")
    c = _judge_updates(spark, tables_dir, ops)
    c = c.withColumn("outcome", classify_outcomes([
        (F.col("__bad400"), 400), (~F.col("__target_ok"), 404), (F.col("__acct_missing"), 404),
        (F.col("__total_bad"), 409)], 200))
    out = out_dir or run_dir(spark, job)
    result = _write(c.select("request_id", "target_id", "outcome", "seq", "__acct", "__status", "__total"),
                    f"{out}/outcomes")
    accepted = result.where(F.col("outcome") == 200).select(
        "target_id", "seq", F.col("__acct").alias("account_id"), F.col("__status").alias("status"),
        F.col("__total").alias("total"))
    changes.fold_changes(orders, accepted, "order_id", "target_id", "seq", ORDER_FIELDS, at).write.parquet(
        f"{out}/purchase_orders")
    return result.select("request_id", "target_id", "outcome")


def replace_purchase_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            at: dt.datetime = RUN_AT) -> DataFrame:
    """Full replacements of stored orders; unknown ids are 404, never inserts."""
    return _apply_updates(spark, tables_dir, ["replace"], "replace-orders", out_dir, at)


def patch_purchase_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          at: dt.datetime = RUN_AT) -> DataFrame:
    """Partial updates of stored orders: only present fields change."""
    return _apply_updates(spark, tables_dir, ["patch"], "patch-orders", out_dir, at)


def delete_purchase_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hard deletes of orders: 204 for the first request of a stored id, else 404."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    reqs = order_requests(spark, tables_dir, ["delete"]).select("request_id", "seq", "target_id")
    # The new table is written from the stored outcomes, so both agree on a rerun.
    _, decided = changes.delete_rows(orders, "order_id", reqs, "target_id", "seq")
    out = out_dir or run_dir(spark, "delete-orders")
    result = _write(decided.select("request_id", "target_id", "outcome"), f"{out}/outcomes")
    gone = result.where(F.col("outcome") == 204).select(F.col("target_id").alias("order_id"))
    orders.join(gone, "order_id", "left_anti").write.parquet(f"{out}/purchase_orders")
    return result


ORDER_DELETES_SQL = """
WITH r AS (SELECT DISTINCT request_id, seq, target_id FROM change_requests
           WHERE resource_type = 'purchase_order' AND op = 'delete'),
e AS (SELECT r.*, target_id IN (SELECT order_id FROM purchase_orders) AS ex FROM r)
SELECT request_id, target_id,
  CASE WHEN ex IS NOT TRUE THEN 404
       WHEN row_number() OVER (PARTITION BY target_id, ex ORDER BY seq) = 1 THEN 204 ELSE 404 END AS outcome
FROM e
"""


def versioned_order_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            at: dt.datetime = RUN_AT) -> DataFrame:
    """Replaces and patches with an expected version, applied only when it
    equals the row's current version; each accepted change raises it by one."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    c = _judge_updates(spark, tables_dir, ["replace", "patch"]).where(F.col("expected_version").isNotNull())
    c = c.join(orders.select(F.col("order_id").alias("target_id"), F.col("version").alias("__v0")),
               "target_id", "left")
    pre = classify_outcomes([
        (F.col("__bad400"), 400), (~F.col("__target_ok"), 404), (F.col("__acct_missing"), 404),
        (F.col("__total_bad"), 409)], 0)
    c = changes.checkpointed(c.withColumn("__pre", pre))
    eligible = c.where(F.col("__pre") == 0).select(
        "request_id", "target_id", "seq", F.col("expected_version").alias("__ev"), "__v0")
    accepted = _version_chain(eligible)
    decided = c.join(accepted, "request_id", "left")
    outcome = F.when(F.col("__pre") != 0, F.col("__pre")).when(F.col("__won"), F.lit(200)).otherwise(F.lit(409))
    decided = decided.withColumn("outcome", outcome).withColumn(
        "new_version", F.when(F.col("outcome") == 200, F.col("expected_version") + 1))
    out = out_dir or run_dir(spark, "versioned-orders")
    result = _write(decided.select("request_id", "target_id", "outcome", "new_version", "seq",
                                   "__acct", "__status", "__total"), f"{out}/outcomes")
    applied = result.where(F.col("outcome") == 200).select(
        "target_id", "seq", F.col("__acct").alias("account_id"), F.col("__status").alias("status"),
        F.col("__total").alias("total"))
    changes.fold_changes(orders, applied, "order_id", "target_id", "seq", ORDER_FIELDS, at,
                         count_every_change=True).write.parquet(f"{out}/purchase_orders")
    return result.select("request_id", "target_id", "outcome", "new_version")


def _version_chain(eligible: DataFrame) -> DataFrame:
    """Requests accepted by optimistic versioning: per row, the first request
    expecting the stored version, then the first later one expecting the next
    version, and so on.

    Each request's successor (the first later request on its row expecting
    the next version) is found by a chunked window, so a busy row is split.
    The chain from each row's first acceptable request is then followed by
    pointer doubling: every round doubles the length of the jumps, so a
    chain of n accepted changes takes about log2(n) rounds of joins."""
    live = eligible.where(F.col("__ev") >= F.col("__v0")).select("request_id", "target_id", "seq", "__ev", "__v0")
    probes = live.select("target_id", F.col("__ev").alias("__level"), "seq", "request_id",
                         F.lit(None).cast("struct<request_id:bigint>").alias("__cand"))
    cands = live.select("target_id", (F.col("__ev") - 1).alias("__level"), "seq",
                        F.lit(None).cast("bigint").alias("request_id"), F.struct("request_id").alias("__cand"))
    both = probes.unionByName(cands).withColumn("__neg_seq", -F.col("seq"))
    # With the order reversed, the previous candidate is the next one by seq.
    nxt = previous_non_null(both, ["target_id", "__level"], "__neg_seq", ["__cand"], prefix="__next")
    jump = changes.checkpointed(nxt.where(F.col("request_id").isNotNull() & F.col("__next__cand").isNotNull())
                                .select("request_id", F.col("__next__cand")["request_id"].alias("__to")))
    on_chain = changes.checkpointed(
        live.where(F.col("__ev") == F.col("__v0")).groupBy("target_id")
        .agg(F.min_by("request_id", "seq").alias("request_id")).select("request_id"))
    while not jump.isEmpty():
        reached = on_chain.join(jump, "request_id").select(F.col("__to").alias("request_id"))
        on_chain = changes.checkpointed(on_chain.unionByName(reached).distinct())
        further = jump.alias("a").join(jump.alias("b"), F.col("a.__to") == F.col("b.request_id")).select(
            F.col("a.request_id").alias("request_id"), F.col("b.__to").alias("__to"))
        jump = changes.checkpointed(further)
    return on_chain.withColumn("__won", F.lit(True))


def apply_change_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     at: dt.datetime = RUN_AT) -> DataFrame:
    """Fold the purchase order change log into the final table and one
    outcome per request. Creates are judged as in create_purchase_orders and
    get new ids; replaces, patches and deletes address rows that are stored or
    that the log created before them: the first delete of a row is 204 and
    anything after it 404; changes before it are judged and folded as replaces
    and patches."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    accounts = read_table(spark, tables_dir, "accounts")
    reqs = order_requests(spark, tables_dir, ["create", "replace", "patch", "delete"])
    creates = _judge_creates(reqs.where(F.col("op") == "create"), accounts)
    creates = changes.checkpointed(creates.withColumn("outcome", classify_outcomes(
        [(F.col("__bad400"), 400), (~F.col("__acct_ok"), 404), (F.col("__total_bad"), 409)], 201)))
    ids = changes.assign_ids(creates.where(F.col("outcome") == 201).select("request_id", "seq"), "seq",
                             changes.next_id(orders, "order_id"), "order_id").select("request_id", "order_id")
    creates = changes.checkpointed(creates.join(ids, "request_id", "left"))

    updates = reqs.where(F.col("op") != "create")
    u = with_order_payload(updates, partial=F.col("op") == "patch")
    known = orders.select(F.col("order_id").alias("target_id"), F.lit(-1).cast("long").alias("__since")).unionByName(
        creates.where(F.col("outcome") == 201).select(F.col("order_id").alias("target_id"), F.col("seq").alias("__since")))
    u = u.join(known, "target_id", "left").withColumn(
        "__target_ok", F.coalesce((F.col("__since") == -1) | (F.col("seq") > F.col("__since")), F.lit(False)))
    u = changes.exists_flag(u, "__acct", accounts, "account_id", "__acct_ok", unique=True)
    u = u.withColumn("__acct_missing", F.col("__acct").isNotNull() & ~F.col("__acct_ok")
                     | (F.col("op") == "replace") & F.col("__acct").isNull())
    first_delete = (u.where((F.col("op") == "delete") & F.col("__target_ok"))
                    .groupBy("target_id").agg(F.min("seq").alias("__del_seq")))
    u = u.join(first_delete, "target_id", "left")
    after_delete = F.col("__del_seq").isNotNull() & (F.col("seq") > F.col("__del_seq"))
    is_delete = F.col("op") == "delete"
    outcome = (F.when(~F.col("__target_ok") | after_delete, F.lit(404))
               .when(is_delete, F.lit(204))
               .when(F.col("__bad400"), F.lit(400))
               .when(F.col("__acct_missing"), F.lit(404))
               .when(F.col("__total_bad"), F.lit(409))
               .otherwise(F.lit(200)))
    u = u.withColumn("outcome", outcome).withColumn("order_id", F.lit(None).cast("long"))
    cols = ["request_id", "seq", "op", "target_id", "outcome", "order_id", "__acct", "__status", "__total"]
    decided = creates.select(*cols).unionByName(u.select(*cols))
    out = out_dir or run_dir(spark, "order-change-log")
    result = _write(decided, f"{out}/outcomes")
    deleted = result.where(F.col("outcome") == 204).select(F.col("target_id").alias("order_id"))
    applied = result.where(F.col("outcome") == 200).select(
        "target_id", "seq", F.col("__acct").alias("account_id"), F.col("__status").alias("status"),
        F.col("__total").alias("total"))
    rows = orders.unionByName(_new_rows(result.where(F.col("outcome") == 201), at))
    changes.fold_changes(rows, applied, "order_id", "target_id", "seq", ORDER_FIELDS, at).join(
        deleted, "order_id", "left_anti").write.parquet(f"{out}/purchase_orders")
    return result.select("request_id", "seq", "op", "target_id", "outcome", "order_id")
