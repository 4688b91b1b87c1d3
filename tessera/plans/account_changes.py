"""Change jobs on accounts: creates with unique emails, idempotent creates,
replaces, patches, deletes, and loading accounts with their orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.ordered import flag_first
from tessera.functions.text import is_blank, parse_bigint
from tessera.functions.time import literal
from tessera.operators import changes
from tessera.operators.quality import classify_outcomes, error_map
from tessera.plans import order_changes
from tessera.plans.order_changes import MAX_KEY_LENGTH, RUN_AT, _write
from tessera.plans.specs import ACCOUNTS
from tessera.session import run_dir
from tessera.tables import read_table

ACCOUNT_FIELDS = ["name", "email"]
# An id that no account has: ids count up from 1.
NO_ACCOUNT = "-1"


def account_requests(spark: SparkSession, tables_dir: str, ops: list[str]) -> DataFrame:
    """Account requests with one of ``ops``, copies once."""
    return (read_table(spark, tables_dir, "change_requests")
            .where((F.col("resource_type") == "account") & F.col("op").isin(ops))
            .select("request_id", "seq", "op", "target_id", "idempotency_key", "expected_version", "name", "email")
            .dropDuplicates(["request_id"]))


def _with_rules(df: DataFrame, present_only: bool = False) -> DataFrame:
    return df.withColumn("__bad400", F.size(error_map(ACCOUNTS.fields, present_only=present_only)) > 0)


def _stored_email(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``__taken``: the request's email is held by a stored account."""
    held = accounts.where(F.col("email").isNotNull()).select(F.col("email").alias("__held")).distinct()
    out = df.join(held.withColumn("__taken", F.lit(True)), df["email"] == held["__held"], "left").drop("__held")
    return out.withColumn("__taken", F.coalesce(F.col("__taken"), F.lit(False)))


def _new_accounts(created: DataFrame, at: dt.datetime) -> DataFrame:
    at_lit = literal(at)
    return created.select(F.col("account_id").cast("long"), "name", "email", at_lit.alias("created_at"),
                          at_lit.alias("updated_at"), F.lit(0).cast("long").alias("version"))


def decide_account_creates(reqs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome (201, 400, 409) and new account_id of each create request:
    rule failures are 400; an email already stored, or taken by an earlier
    accepted request, is 409."""
    c = _stored_email(_with_rules(reqs), accounts)
    open_rows = c.where(~F.col("__bad400") & ~F.col("__taken"))
    firsts = flag_first(open_rows, ["email"], "seq", "__first").select("request_id", "__first")
    c = c.join(firsts, "request_id", "left")
    c = changes.checkpointed(c.withColumn("outcome", classify_outcomes([
        (F.col("__bad400"), 400), (F.col("__taken"), 409),
        (~F.coalesce(F.col("__first"), F.lit(False)), 409)], 201)))
    ids = changes.assign_ids(c.where(F.col("outcome") == 201).select("request_id", "seq"), "seq",
                             changes.next_id(accounts, "account_id"), "account_id")
    return c.join(ids.select("request_id", "account_id"), "request_id", "left")


def write_account_creates(decided: DataFrame, accounts: DataFrame, out: str, at: dt.datetime) -> DataFrame:
    result = _write(decided.select("request_id", "outcome", "account_id", "name", "email"), f"{out}/outcomes")
    accounts.unionByName(_new_accounts(result.where(F.col("outcome") == 201), at)).write.parquet(
        f"{out}/accounts")
    return result


def create_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    at: dt.datetime = RUN_AT) -> DataFrame:
    """Validate account creates, keep emails unique, assign ids, append."""
    accounts = read_table(spark, tables_dir, "accounts")
    decided = decide_account_creates(account_requests(spark, tables_dir, ["create"]), accounts)
    out = out_dir or run_dir(spark, "create-accounts")
    return write_account_creates(decided, accounts, out, at).select("request_id", "outcome", "account_id")


def _settled_creations(contest: DataFrame) -> DataFrame:
    """The requests (request_id, seq, idempotency_key) that create an account,
    out of those with a free email and a free key."""
    found = f"{run_dir(contest.sparkSession, 'account-claims')}/created"
    contest = changes.checkpointed(contest.select("request_id", "seq", "idempotency_key", "email"))
    schema = contest.drop("email").schema
    contest.limit(0).drop("email").write.parquet(found)
    while not contest.isEmpty():
        f = flag_first(contest, ["email"], "seq", "__fe")
        f = changes.checkpointed(flag_first(f, ["idempotency_key"], "seq", "__fk"))
        wins = F.col("__fe") & F.col("__fk")
        created = f.where(wins)
        created.select(*schema.names).write.mode("append").parquet(found)
        contest = changes.checkpointed(
            f.where(~wins).drop("__fe", "__fk").join(created.select("email"), "email", "left_anti")
            .join(created.select("idempotency_key"), "idempotency_key", "left_anti"))
    return contest.sparkSession.read.schema(schema).parquet(found)


def idempotent_account_creates(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               at: dt.datetime = RUN_AT) -> DataFrame:
    """Account creates at most once per idempotency key with unique emails,
    equal to applying the requests one at a time in seq order.

    Keys and emails interact (a request refused for its email leaves its key
    free), so creations are settled in rounds. A request whose email is taken
    can never create and takes no part. Of the others, one that is first on
    both its email and its key is created; later holders of either leave.
    Every round settles at least the earliest open request. In the end a
    request that was not created replays the account of its key if that came
    before it, and is 409 otherwise."""
    accounts = read_table(spark, tables_dir, "accounts")
    ledger = read_table(spark, tables_dir, "idempotency_ledger")
    key = F.col("idempotency_key")
    c = _with_rules(account_requests(spark, tables_dir, ["create"]))
    c = c.withColumn("__key_bad", key.isNotNull() & (is_blank(key) | (F.char_length(key) > MAX_KEY_LENGTH)))
    recorded = (ledger.where(F.col("resource_type") == "account").dropDuplicates(["idempotency_key"])
                .select(F.col("idempotency_key").alias("__lkey"), F.col("resource_id").alias("__ledger_id")))
    recorded = changes.exists_flag(recorded, "__ledger_id", accounts, "account_id", "__ledger_live", unique=True)
    c = c.join(recorded, c["idempotency_key"] == recorded["__lkey"], "left").drop("__lkey")
    c = changes.checkpointed(_stored_email(c, accounts))
    pre = classify_outcomes([
        (F.col("__bad400"), 400), (F.col("__key_bad"), 400),
        (F.col("__ledger_id").isNotNull() & F.col("__ledger_live"), 200),
        (F.col("__ledger_id").isNotNull(), 404)], 0)
    c = c.withColumn("__pre", pre)
    created = _settled_creations(c.where((F.col("__pre") == 0) & ~F.col("__taken")))
    created = changes.assign_ids(created, "seq", changes.next_id(accounts, "account_id"), "__new_id")
    replay = created.where(key.isNotNull()).select(
        F.col("idempotency_key").alias("__rkey"), F.col("seq").alias("__rseq"), F.col("__new_id").alias("__replay_id"))
    d = c.join(created.select("request_id", "__new_id"), "request_id", "left")
    d = d.join(replay, (d["idempotency_key"] == replay["__rkey"]) & (d["seq"] > replay["__rseq"]), "left")
    d = d.withColumn("outcome", classify_outcomes([
        (F.col("__pre") == 400, 400), (F.col("__pre") == 404, 404), (F.col("__pre") == 200, 200),
        (F.col("__new_id").isNotNull(), 201), (F.col("__replay_id").isNotNull(), 200)], 409))
    account_id = (F.when(F.col("outcome") == 201, F.col("__new_id"))
                  .when((F.col("outcome") == 200) & F.col("__ledger_id").isNotNull(), F.col("__ledger_id"))
                  .when(F.col("outcome") == 200, F.col("__replay_id")))
    out = out_dir or run_dir(spark, "idempotent-accounts")
    result = _write(d.select("request_id", "outcome", account_id.alias("account_id"), "idempotency_key",
                             "name", "email"), f"{out}/outcomes")
    created = result.where(F.col("outcome") == 201)
    accounts.unionByName(_new_accounts(created, at)).write.parquet(f"{out}/accounts")
    ledger.unionByName(created.where(F.col("idempotency_key").isNotNull()).select(
        "idempotency_key", F.lit("account").alias("resource_type"), F.col("account_id").alias("resource_id"),
        literal(at).alias("created_at"))).write.parquet(f"{out}/idempotency_ledger")
    return result.select("request_id", "outcome", "account_id")


def _apply_account_updates(spark: SparkSession, tables_dir: str, op: str, out_dir: str | None,
                           at: dt.datetime) -> DataFrame:
    accounts = read_table(spark, tables_dir, "accounts")
    c = _with_rules(account_requests(spark, tables_dir, [op]), present_only=(op == "patch"))
    c = c.join(accounts.select(F.col("account_id").alias("target_id"), F.col("email").alias("__own"),
                               F.lit(True).alias("__target_ok")), "target_id", "left")
    c = c.withColumn("__target_ok", F.coalesce(F.col("__target_ok"), F.lit(False)))
    holders = (accounts.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("__he"))
               .agg(F.count(F.lit(1)).alias("__holders")))
    c = c.join(holders, c["email"] == holders["__he"], "left").drop("__he")
    own = F.when(F.col("__own").eqNullSafe(F.col("email")), F.lit(1)).otherwise(F.lit(0))
    c = c.withColumn("__other_holds", F.coalesce(F.col("__holders"), F.lit(0)) > own)
    claimable = c.where(~F.col("__bad400") & F.col("__target_ok") & ~F.col("__other_holds")
                        & F.col("email").isNotNull())
    owners = changes.first_claims(claimable.select("request_id", "seq", "email", "target_id"),
                                  "email", "target_id", "seq", "__owner").select("request_id", "__owner")
    c = c.join(owners, "request_id", "left")
    c = c.withColumn("outcome", classify_outcomes([
        (F.col("__bad400"), 400), (~F.col("__target_ok"), 404),
        (F.col("email").isNotNull() & F.col("__other_holds"), 409),
        (F.col("__owner").isNotNull() & (F.col("__owner") != F.col("target_id")), 409)], 200))
    out = out_dir or run_dir(spark, f"{op}-accounts")
    result = _write(c.select("request_id", "target_id", "outcome", "seq", "name", "email"), f"{out}/outcomes")
    applied = result.where(F.col("outcome") == 200).select("target_id", "seq", "name", "email")
    changes.fold_changes(accounts, applied, "account_id", "target_id", "seq", ACCOUNT_FIELDS, at).write.parquet(
        f"{out}/accounts")
    return result.select("request_id", "target_id", "outcome")


def replace_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     at: dt.datetime = RUN_AT) -> DataFrame:
    """Full replacements of accounts keeping emails unique; unknown ids are 404."""
    return _apply_account_updates(spark, tables_dir, "replace", out_dir, at)


def patch_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   at: dt.datetime = RUN_AT) -> DataFrame:
    """Partial updates of accounts; a present email must stay unique."""
    return _apply_account_updates(spark, tables_dir, "patch", out_dir, at)


def delete_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hard deletes of accounts: 404 absent, 409 while an order references it."""
    accounts = read_table(spark, tables_dir, "accounts")
    orders = read_table(spark, tables_dir, "purchase_orders")
    reqs = account_requests(spark, tables_dir, ["delete"]).select("request_id", "seq", "target_id")
    # The new table is written from the stored outcomes, so both agree on a rerun.
    _, decided = changes.delete_rows(accounts, "account_id", reqs, "target_id", "seq",
                                     children=[(orders, "account_id")])
    out = out_dir or run_dir(spark, "delete-accounts")
    result = _write(decided.select("request_id", "target_id", "outcome"), f"{out}/outcomes")
    gone = result.where(F.col("outcome") == 204).select(F.col("target_id").alias("account_id"))
    accounts.join(gone, "account_id", "left_anti").write.parquet(f"{out}/accounts")
    return result


ACCOUNT_DELETES_SQL = """
WITH r AS (SELECT DISTINCT request_id, seq, target_id FROM change_requests
           WHERE resource_type = 'account' AND op = 'delete'),
e AS (SELECT r.*, target_id IN (SELECT account_id FROM accounts) AS ex,
             target_id IN (SELECT account_id FROM purchase_orders WHERE account_id IS NOT NULL) AS rf FROM r)
SELECT request_id, target_id,
  CASE WHEN ex IS NOT TRUE THEN 404 WHEN rf THEN 409
       WHEN row_number() OVER (PARTITION BY target_id, ex ORDER BY seq) = 1 THEN 204 ELSE 404 END AS outcome
FROM e
"""


def load_accounts_with_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              at: dt.datetime = RUN_AT) -> DataFrame:
    """Load the account and order create batches together, parents first.

    An order names a stored account by ``account_id``, or one of the same batch
    through ``request_parents``, which holds the request that creates it. Orders of
    a refused account find no parent (404), and so does an ``account_id`` that was
    not stored before, even if a new account happens to get that id."""
    accounts = read_table(spark, tables_dir, "accounts")
    orders = read_table(spark, tables_dir, "purchase_orders")
    first_new = changes.next_id(accounts, "account_id")
    out = out_dir or run_dir(spark, "load-accounts-orders")
    acc = write_account_creates(
        decide_account_creates(account_requests(spark, tables_dir, ["create"]), accounts), accounts,
        f"{out}/account_batch", at)
    new_accounts = spark.read.parquet(f"{out}/account_batch/accounts")
    reqs = order_changes.order_requests(spark, tables_dir, ["create"])
    named = F.when(parse_bigint(F.col("account_id")) >= first_new, F.lit(NO_ACCOUNT)).otherwise(F.col("account_id"))
    parents = read_table(spark, tables_dir, "request_parents").join(
        acc.select(F.col("request_id").alias("parent_request_id"), F.col("account_id").cast("string").alias("__parent")),
        "parent_request_id", "left")
    reqs = reqs.join(parents, "request_id", "left")
    named = F.when(F.col("parent_request_id").isNull(), named).otherwise(F.coalesce("__parent", F.lit(NO_ACCOUNT)))
    decided = order_changes.decide_order_creates(reqs.withColumn("account_id", named), orders, new_accounts)
    ords = order_changes.write_order_creates(decided, orders, f"{out}/order_batch", at)
    return (acc.select(F.lit("account").alias("resource_type"), "request_id", "outcome",
                       F.col("account_id").alias("id"))
            .unionByName(ords.select(F.lit("purchase_order").alias("resource_type"), "request_id", "outcome",
                                     F.col("order_id").alias("id"))))
