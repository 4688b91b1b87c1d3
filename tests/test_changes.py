"""Table changes against a row-by-row model that applies requests one at a time."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

import pytest
from pyspark.sql import Window, functions as F

from tessera.functions.ordered import dense_ids
from tessera.operators import changes
from tessera.plans import account_changes, order_changes
from tests.helpers import rows, spark_rows

AT = order_changes.RUN_AT
STATUSES = ("PENDIENTE", "PAGADO", "ENVIADO")
D = decimal.Decimal


def _blank(s):
    return s is None or not any(ord(ch) > 0x20 for ch in s)


def _int_text(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _dec_text(s):
    return s is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) is not None


def _stored(s):
    v = D(s).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
    return v if (v > 0 and abs(v) < D(10) ** 10) else None


def _requests(duck, resource, ops):
    cols = ("request_id, seq, op, target_id, idempotency_key, expected_version, name, email, "
            "account_id, status, total")
    q = (f"SELECT DISTINCT {cols} FROM change_requests WHERE resource_type = '{resource}' "
         f"AND op IN ({', '.join(repr(o) for o in ops)}) ORDER BY seq")
    names = [c.strip() for c in cols.split(",")]
    return [dict(zip(names, r)) for r in duck.execute(q).fetchall()]


def _order_payload_400(r, partial):
    acct, status, total = r["account_id"], r["status"], r["total"]
    if not partial and (acct is None or status is None or total is None):
        return True
    if acct is not None and _int_text(acct) is None:
        return True
    if status is not None and status not in STATUSES:
        return True
    if total is not None and (not _dec_text(total) or D(total) <= 0):
        return True
    return False


def _orders(duck):
    return {r[0]: list(r[1:]) for r in duck.execute(
        "SELECT order_id, account_id, status, total, created_at, updated_at, version FROM purchase_orders").fetchall()}


def _accounts(duck):
    return {r[0]: list(r[1:]) for r in duck.execute(
        "SELECT account_id, name, email, created_at, updated_at, version FROM accounts").fetchall()}


def _table_rows(spark, path):
    return spark_rows(spark.read.parquet(path))


def test_create_purchase_orders(spark, tables, duck, scratch):
    accounts = set(_accounts(duck))
    orders = _orders(duck)
    next_id = max(orders) + 1
    expected = []
    for r in _requests(duck, "purchase_order", ["create"]):
        if _order_payload_400(r, False):
            expected.append((r["request_id"], 400, None))
        elif _int_text(r["account_id"]) not in accounts:
            expected.append((r["request_id"], 404, None))
        elif _stored(r["total"]) is None:
            expected.append((r["request_id"], 409, None))
        else:
            expected.append((r["request_id"], 201, next_id))
            orders[next_id] = [_int_text(r["account_id"]), r["status"], _stored(r["total"]), AT, AT, 0]
            next_id += 1
    got = order_changes.create_purchase_orders(spark, tables, out_dir=scratch)
    assert spark_rows(got) == rows(expected)
    assert _table_rows(spark, f"{scratch}/purchase_orders") == rows([(k, *v) for k, v in orders.items()])


def _key_bad(k):
    return k is not None and (_blank(k) or len(k) > 128)


def test_idempotent_order_creates(spark, tables, duck, scratch):
    accounts = set(_accounts(duck))
    orders = _orders(duck)
    ledger = {}
    for k, rt, rid in duck.execute("SELECT idempotency_key, resource_type, resource_id FROM idempotency_ledger").fetchall():
        if rt == "purchase_order":
            ledger.setdefault(k, rid)
    stored_ids = set(orders)
    next_id = max(orders) + 1
    expected = []
    for r in _requests(duck, "purchase_order", ["create"]):
        k = r["idempotency_key"]
        if _order_payload_400(r, False) or _key_bad(k):
            expected.append((r["request_id"], 400, None))
        elif k is not None and k in ledger:
            rid = ledger[k]
            expected.append((r["request_id"], 200, rid) if rid in stored_ids else (r["request_id"], 404, None))
        elif _int_text(r["account_id"]) not in accounts:
            expected.append((r["request_id"], 404, None))
        elif _stored(r["total"]) is None:
            expected.append((r["request_id"], 409, None))
        else:
            expected.append((r["request_id"], 201, next_id))
            stored_ids.add(next_id)
            if k is not None:
                ledger[k] = next_id
            next_id += 1
    got = order_changes.idempotent_order_creates(spark, tables, out_dir=scratch)
    assert spark_rows(got) == rows(expected)


def _account_400(r, partial):
    for field, limit in (("name", 100), ("email", 150)):
        v = r[field]
        if v is None and partial:
            continue
        if _blank(v) or len(v) > limit:
            return True
    return False


def test_create_accounts(spark, tables, duck, scratch):
    accounts = _accounts(duck)
    emails = {v[1] for v in accounts.values() if v[1] is not None}
    next_id = max(accounts) + 1
    expected = []
    for r in _requests(duck, "account", ["create"]):
        if _account_400(r, False):
            expected.append((r["request_id"], 400, None))
        elif r["email"] in emails:
            expected.append((r["request_id"], 409, None))
        else:
            expected.append((r["request_id"], 201, next_id))
            emails.add(r["email"])
            next_id += 1
    got = account_changes.create_accounts(spark, tables, out_dir=scratch)
    assert spark_rows(got) == rows(expected)


def _idempotent_accounts_model(reqs, accounts, ledger_rows):
    emails = {v[1] for v in accounts.values() if v[1] is not None}
    live = set(accounts)
    ledger = {}
    for k, rt, rid in ledger_rows:
        if rt == "account":
            ledger.setdefault(k, rid)
    next_id = max(accounts) + 1
    out = []
    for r in reqs:
        k = r["idempotency_key"]
        if _account_400(r, False) or _key_bad(k):
            out.append((r["request_id"], 400, None))
        elif k is not None and k in ledger:
            rid = ledger[k]
            out.append((r["request_id"], 200, rid) if rid in live else (r["request_id"], 404, None))
        elif r["email"] in emails:
            out.append((r["request_id"], 409, None))
        else:
            out.append((r["request_id"], 201, next_id))
            emails.add(r["email"])
            live.add(next_id)
            if k is not None:
                ledger[k] = next_id
            next_id += 1
    return out


def test_idempotent_account_creates(spark, tables, duck, scratch):
    expected = _idempotent_accounts_model(
        _requests(duck, "account", ["create"]), _accounts(duck),
        duck.execute("SELECT idempotency_key, resource_type, resource_id FROM idempotency_ledger").fetchall())
    got = account_changes.idempotent_account_creates(spark, tables, out_dir=scratch)
    assert spark_rows(got) == rows(expected)


def test_idempotent_accounts_where_keys_and_emails_interact(spark, scratch):
    # Made-up requests: B loses its email to A, so B's key stays free for C;
    # D repeats A's key with another email and replays A.
    folder = os.path.join(scratch, "tables")
    reqs = [
        (1, 1, "create", None, "k1", None, "A", "a@x", None, None, None),
        (2, 2, "create", None, "k2", None, "B", "a@x", None, None, None),
        (3, 3, "create", None, "k2", None, "C", "c@x", None, None, None),
        (4, 4, "create", None, "k1", None, "D", "d@x", None, None, None),
        (5, 5, "create", None, None, None, "E", "c@x", None, None, None),
        (6, 6, "create", None, "k3", None, "F", "old@x", None, None, None),
        (7, 7, "create", None, "k3", None, "G", "g@x", None, None, None),
        (8, 8, "create", None, "k4", None, " ", "h@x", None, None, None),
        (9, 9, "create", None, "k4", None, "H", "h@x", None, None, None),
    ]
    schema = ("request_id long, seq long, op string, target_id long, idempotency_key string, "
              "expected_version long, name string, email string, account_id string, status string, total string")
    df = spark.createDataFrame(reqs, schema).withColumn("resource_type", F.lit("account"))
    df.write.parquet(f"{folder}/change_requests.parquet")
    ts = dt.datetime(2026, 1, 1)
    spark.createDataFrame([(10, "Old", "old@x", ts, None, 0)],
                          "account_id long, name string, email string, created_at timestamp_ntz, "
                          "updated_at timestamp_ntz, version long").write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame([], "idempotency_key string, resource_type string, resource_id long, "
                          "created_at timestamp_ntz").write.parquet(f"{folder}/idempotency_ledger.parquet")
    got = spark_rows(account_changes.idempotent_account_creates(spark, folder, out_dir=f"{scratch}/out"))
    assert got == rows([(1, 201, 11), (2, 409, None), (3, 201, 12), (4, 200, 11), (5, 409, None),
                        (6, 409, None), (7, 201, 13), (8, 400, None), (9, 201, 14)])


REQUESTS = ("request_id long, seq long, op string, target_id long, idempotency_key string, expected_version long, "
            "name string, email string, account_id string, status string, total string, resource_type string")


def _made_up_tables(spark, folder, requests, schema=REQUESTS):
    """The given requests, one stored account (10, old@x), one order of it (5) and an empty ledger."""
    ts = dt.datetime(2026, 1, 1)
    audit = "created_at timestamp_ntz, updated_at timestamp_ntz, version long"
    spark.createDataFrame(requests, schema).write.parquet(f"{folder}/change_requests.parquet")
    spark.createDataFrame([(10, "Old", "old@x", ts, None, 0)], f"account_id long, name string, email string, {audit}"
                          ).write.parquet(f"{folder}/accounts.parquet")
    spark.createDataFrame([(5, 10, "PAGADO", D(3), ts, None, 0)],
                          f"order_id long, account_id long, status string, total decimal(12,2), {audit}"
                          ).write.parquet(f"{folder}/purchase_orders.parquet")
    spark.createDataFrame([], "idempotency_key string, resource_type string, resource_id long, created_at timestamp_ntz"
                          ).write.parquet(f"{folder}/idempotency_ledger.parquet")


def test_many_retries_of_a_refused_create_settle(spark, scratch):
    # Made-up requests: the same key is tried 600 times with a taken email, then once with a free one, then again.
    emails = ["old@x"] * 600 + ["new@x", "old@x", "new@x"]
    _made_up_tables(spark, f"{scratch}/tables", [
        (i, i, "create", None, "k", None, "A", email, None, None, None, "account") for i, email in enumerate(emails)])
    got = spark_rows(account_changes.idempotent_account_creates(spark, f"{scratch}/tables", out_dir=f"{scratch}/out"))
    assert got == rows([(i, 409, None) for i in range(600)] + [(600, 201, 11), (601, 200, 11), (602, 200, 11)])
    stored = spark.read.parquet(f"{scratch}/out/accounts").select("account_id", "email")
    assert spark_rows(stored) == rows([(10, "old@x"), (11, "new@x")])
    ledger = spark.read.parquet(f"{scratch}/out/idempotency_ledger")
    assert spark_rows(ledger) == rows([("k", "account", 11, AT)])


def test_orders_load_with_the_accounts_of_their_batch(spark, scratch):
    # Made-up batch: order 4 belongs to the new account of request 1, order 5 to the refused one of request 2,
    # order 6 names an id that is only given out in this run, order 7 a stored account,
    # order 8 a request that does not exist.
    def order(i, account):
        return (i, i, "create", None, None, None, None, None, account, "PAGADO", "2", "purchase_order")

    _made_up_tables(spark, f"{scratch}/tables", [
        (1, 1, "create", None, None, None, "A", "a@x", None, None, None, "account"),
        (2, 2, "create", None, None, None, "B", "old@x", None, None, None, "account"),
        order(4, "10"), order(5, "10"), order(6, "11"), order(7, "10"), order(8, "10")])
    spark.createDataFrame([(4, 1), (5, 2), (8, 99)], "request_id long, parent_request_id long").write.parquet(
        f"{scratch}/tables/request_parents.parquet")
    got = account_changes.load_accounts_with_orders(spark, f"{scratch}/tables", out_dir=f"{scratch}/out")
    assert spark_rows(got.select("request_id", "outcome", "id")) == rows(
        [(1, 201, 11), (2, 409, None), (4, 201, 6), (5, 404, None), (6, 404, None), (7, 201, 7), (8, 404, None)])
    stored = spark.read.parquet(f"{scratch}/out/order_batch/purchase_orders").select("order_id", "account_id")
    assert spark_rows(stored) == rows([(5, 10), (6, 11), (7, 10)])


def test_change_log_changes_rows_that_it_created(spark, scratch):
    # Made-up log: order 6 is addressed before and after its creation, then deleted.
    def step(i, op, target, status):
        payload = ("10", status, "2") if op == "create" else (None, status, None)
        return (i, i, op, target, None, None, None, None, *payload, "purchase_order")

    _made_up_tables(spark, f"{scratch}/tables", [
        step(1, "patch", 6, "PAGADO"), step(2, "create", None, "PAGADO"), step(3, "patch", 6, "ENVIADO"),
        step(4, "create", None, "PAGADO"), step(5, "patch", 7, "ENVIADO"), step(6, "delete", 6, None),
        step(7, "patch", 6, "PAGADO")])
    got = order_changes.apply_change_log(spark, f"{scratch}/tables", out_dir=f"{scratch}/out")
    assert spark_rows(got.select("request_id", "outcome")) == rows(
        [(1, 404), (2, 201), (3, 200), (4, 201), (5, 200), (6, 204), (7, 404)])
    stored = spark.read.parquet(f"{scratch}/out/purchase_orders").select("order_id", "status", "version")
    assert spark_rows(stored) == rows([(5, "PAGADO", 0), (7, "ENVIADO", 1)])


def test_positions_with_further_columns_and_outliers(spark):
    df = spark.range(0, 300_000, numPartitions=7).select(
        F.when(F.col("id") == 5, 1 << 60).otherwise(F.col("id") * 7919 % 300_007).alias("seq"),
        F.sha2(F.col("id").cast("string"), 256).alias("more"))
    numbered = dense_ids(df, "seq", 11, "n").withColumn("before", F.lag("seq").over(Window.orderBy("n")))
    assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()[:] == (11, 300_010, 300_000)
    assert numbered.where("before >= seq").isEmpty()


def _apply_order_updates(duck, ops, partial_for_patch=True):
    accounts = set(_accounts(duck))
    orders = _orders(duck)
    outcomes = []
    for r in _requests(duck, "purchase_order", ops):
        partial = r["op"] == "patch"
        t = r["target_id"]
        acct = _int_text(r["account_id"])
        if _order_payload_400(r, partial):
            outcomes.append((r["request_id"], t, 400))
        elif t not in orders:
            outcomes.append((r["request_id"], t, 404))
        elif (r["account_id"] is not None or not partial) and acct not in accounts:
            outcomes.append((r["request_id"], t, 404))
        elif r["total"] is not None and _stored(r["total"]) is None:
            outcomes.append((r["request_id"], t, 409))
        else:
            outcomes.append((r["request_id"], t, 200))
            row = orders[t]
            new = [acct if r["account_id"] is not None else row[0],
                   r["status"] if r["status"] is not None else row[1],
                   _stored(r["total"]) if r["total"] is not None else row[2]]
            if new != row[:3]:
                orders[t] = new + [row[3], AT, row[5] + 1]
    return outcomes, orders


@pytest.mark.parametrize("op,job", [("replace", order_changes.replace_purchase_orders),
                                    ("patch", order_changes.patch_purchase_orders)])
def test_order_updates(spark, tables, duck, scratch, op, job):
    outcomes, orders = _apply_order_updates(duck, [op])
    got = job(spark, tables, out_dir=scratch)
    assert spark_rows(got) == rows(outcomes)
    assert _table_rows(spark, f"{scratch}/purchase_orders") == rows([(k, *v) for k, v in orders.items()])


def test_versioned_order_changes(spark, tables, duck, scratch):
    accounts = set(_accounts(duck))
    orders = _orders(duck)
    expected = []
    for r in _requests(duck, "purchase_order", ["replace", "patch"]):
        if r["expected_version"] is None:
            continue
        partial = r["op"] == "patch"
        t = r["target_id"]
        acct = _int_text(r["account_id"])
        out = None
        if _order_payload_400(r, partial):
            out = 400
        elif t not in orders:
            out = 404
        elif (r["account_id"] is not None or not partial) and acct not in accounts:
            out = 404
        elif r["expected_version"] != orders[t][5]:
            out = 409
        elif r["total"] is not None and _stored(r["total"]) is None:
            out = 409
        if out is not None:
            expected.append((r["request_id"], t, out, None))
            continue
        row = orders[t]
        orders[t] = [acct if r["account_id"] is not None else row[0],
                     r["status"] if r["status"] is not None else row[1],
                     _stored(r["total"]) if r["total"] is not None else row[2], row[3], AT, row[5] + 1]
        expected.append((r["request_id"], t, 200, row[5] + 1))
    got = order_changes.versioned_order_changes(spark, tables, out_dir=scratch)
    assert spark_rows(got) == rows(expected)
    assert _table_rows(spark, f"{scratch}/purchase_orders") == rows([(k, *v) for k, v in orders.items()])


@pytest.mark.parametrize("op,job", [("replace", account_changes.replace_accounts),
                                    ("patch", account_changes.patch_accounts)])
def test_account_updates(spark, tables, duck, scratch, op, job):
    accounts = _accounts(duck)
    stored = {k: v[1] for k, v in accounts.items()}
    claims = {}
    outcomes = []
    for r in _requests(duck, "account", [op]):
        t, e = r["target_id"], r["email"]
        if _account_400(r, op == "patch"):
            outcomes.append((r["request_id"], t, 400))
        elif t not in accounts:
            outcomes.append((r["request_id"], t, 404))
        elif e is not None and any(a != t and v == e for a, v in stored.items()):
            outcomes.append((r["request_id"], t, 409))
        elif e is not None and claims.get(e, t) != t:
            outcomes.append((r["request_id"], t, 409))
        else:
            outcomes.append((r["request_id"], t, 200))
            if e is not None:
                claims.setdefault(e, t)
            row = accounts[t]
            new = [r["name"] if r["name"] is not None else row[0], e if e is not None else row[1]]
            if new != row[:2]:
                accounts[t] = new + [row[2], AT, row[4] + 1]
    got = job(spark, tables, out_dir=scratch)
    assert spark_rows(got) == rows(outcomes)
    assert _table_rows(spark, f"{scratch}/accounts") == rows([(k, *v) for k, v in accounts.items()])


def test_change_log_fold(spark, tables, duck, scratch):
    accounts = set(_accounts(duck))
    orders = _orders(duck)
    next_id = max(orders) + 1
    deleted = set()
    expected = []
    for r in _requests(duck, "purchase_order", ["create", "replace", "patch", "delete"]):
        t, op = r["target_id"], r["op"]
        acct = _int_text(r["account_id"])
        if op == "create":
            if _order_payload_400(r, False):
                expected.append((r["request_id"], 400, None))
            elif acct not in accounts:
                expected.append((r["request_id"], 404, None))
            elif _stored(r["total"]) is None:
                expected.append((r["request_id"], 409, None))
            else:
                expected.append((r["request_id"], 201, next_id))
                orders[next_id] = [acct, r["status"], _stored(r["total"]), AT, AT, 0]
                next_id += 1
            continue
        if t not in orders or t in deleted:
            expected.append((r["request_id"], 404, None))
        elif op == "delete":
            expected.append((r["request_id"], 204, None))
            deleted.add(t)
        elif _order_payload_400(r, op == "patch"):
            expected.append((r["request_id"], 400, None))
        elif (r["account_id"] is not None or op == "replace") and acct not in accounts:
            expected.append((r["request_id"], 404, None))
        elif r["total"] is not None and _stored(r["total"]) is None:
            expected.append((r["request_id"], 409, None))
        else:
            expected.append((r["request_id"], 200, None))
            row = orders[t]
            new = [acct if r["account_id"] is not None else row[0],
                   r["status"] if r["status"] is not None else row[1],
                   _stored(r["total"]) if r["total"] is not None else row[2]]
            if new != row[:3]:
                orders[t] = new + [row[3], AT, row[5] + 1]
    got = order_changes.apply_change_log(spark, tables, out_dir=scratch).select("request_id", "outcome", "order_id")
    assert spark_rows(got) == rows(expected)
    final = {k: v for k, v in orders.items() if k not in deleted}
    assert _table_rows(spark, f"{scratch}/purchase_orders") == rows([(k, *v) for k, v in final.items()])


def test_versioned_changes_follow_a_long_chain(spark, scratch):
    # Made-up requests: one order patched 300 times in a row with the right
    # expected version, mixed with stale and early requests, and a second
    # order whose stored version is 5.
    folder = os.path.join(scratch, "tables")
    ts = dt.datetime(2026, 3, 1)
    reqs, seq = [], 0
    for v in range(300):
        seq += 1
        reqs.append((seq, seq, "patch", 1, v, "PAGADO"))
        if v % 7 == 0:
            seq += 1
            reqs.append((seq, seq, "patch", 1, v, "ENVIADO"))
        if v % 11 == 0:
            seq += 1
            reqs.append((seq, seq, "patch", 1, v + 2, "ENVIADO"))
    for ev in (4, 5, 5, 6, 7):
        seq += 1
        reqs.append((seq, seq, "patch", 2, ev, "PAGADO"))
    schema = ("request_id long, seq long, op string, target_id long, expected_version long, status string")
    df = (spark.createDataFrame(reqs, schema)
          .withColumn("received_at", F.lit(ts)).withColumn("resource_type", F.lit("purchase_order"))
          .withColumn("idempotency_key", F.lit(None).cast("string"))
          .withColumn("name", F.lit(None).cast("string")).withColumn("email", F.lit(None).cast("string"))
          .withColumn("account_id", F.lit(None).cast("string")).withColumn("total", F.lit(None).cast("string")))
    df.write.parquet(f"{folder}/change_requests.parquet")
    spark.createDataFrame([(1, 7, "PENDIENTE", 10, ts, None, 0), (2, 7, "PENDIENTE", 10, ts, None, 5)],
                          "order_id long, account_id long, status string, total int, created_at timestamp_ntz, "
                          "updated_at timestamp_ntz, version long").withColumn(
        "total", F.col("total").cast("decimal(12,2)")).write.parquet(f"{folder}/purchase_orders.parquet")
    spark.createDataFrame([(7, "Ana", "ana@x", ts, None, 0)],
                          "account_id long, name string, email string, created_at timestamp_ntz, "
                          "updated_at timestamp_ntz, version long").write.parquet(f"{folder}/accounts.parquet")
    current = {1: 0, 2: 5}
    expected = []
    for rid, _, _, target, ev, _ in reqs:
        if ev == current[target]:
            current[target] += 1
            expected.append((rid, target, 200, current[target]))
        else:
            expected.append((rid, target, 409, None))
    got = order_changes.versioned_order_changes(spark, folder, out_dir=f"{scratch}/out")
    assert spark_rows(got) == rows(expected)
    assert current[1] == 300


def test_delete_rows_against_a_row_by_row_model(spark):
    # Made-up parents, children (one with a null reference) and delete requests,
    # including repeats, an absent id and a referenced parent.
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id long, name string")
    children = spark.createDataFrame([(10, 2), (11, None), (12, 2)], "cid long, parent long")
    reqs = [(100, 1, 3), (101, 2, 2), (102, 3, 9), (103, 4, 3), (104, 5, 1), (105, 6, None)]
    requests = spark.createDataFrame(reqs, "request_id long, seq long, target long")
    remaining, decided = changes.delete_rows(parents, "id", requests, "target", "seq",
                                             children=[(children, "parent")])
    stored, referenced, done, expected = {1, 2, 3, 4}, {2}, set(), {}
    for rid, _, target in sorted(reqs, key=lambda r: r[1]):
        if target not in stored or target in done:
            expected[rid] = 404
        elif target in referenced:
            expected[rid] = 409
        else:
            expected[rid] = 204
            done.add(target)
    assert {r.request_id: r.outcome for r in decided.collect()} == expected
    assert sorted(r.id for r in remaining.collect()) == sorted(stored - done)
