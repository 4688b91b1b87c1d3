"""Quotas, rates, quantiles, counters and access rules."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from tessera.operators import traffic
from tessera.plans import traffic as jobs
from tests.helpers import rows, spark_rows


def test_quota_resets_each_minute(spark):
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    data = [(i + 1, "c", base + dt.timedelta(seconds=s)) for i, s in enumerate([57, 58, 59, 60])]
    df = spark.createDataFrame(data, "request_id long, client string, ts timestamp_ntz")
    got = [r.verdict for r in traffic.rate_limit(df, "client", "ts", "request_id", limit=2).orderBy("request_id").collect()]
    assert got == ["pass", "pass", "reject", "pass"]


def test_quota_counts_copies_once(spark):
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    data = [(1, "c", base), (1, "c", base), (2, "c", base), (3, "c", base)]
    df = spark.createDataFrame(data, "request_id long, client string, ts timestamp_ntz")
    got = [(r.request_id, r.verdict) for r in traffic.rate_limit(df, "client", "ts", "request_id", 2).orderBy("request_id").collect()]
    assert got == [(1, "pass"), (2, "pass"), (3, "reject")]


def test_counter_reset_adds_new_value(spark):
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    data = [("i", "u", "200", base + dt.timedelta(seconds=10 * k), v) for k, v in enumerate([10.0, 25.0, 5.0, 15.0])]
    df = spark.createDataFrame(data, "instance string, uri string, status string, ts timestamp_ntz, value double")
    got = traffic.counter_rate(df, ["instance", "uri", "status"], "ts", "value", 60).collect()
    assert [(r.increase, r.rate) for r in got] == [(30.0, 0.5)]


def test_histogram_quantile_interpolates(spark):
    df = spark.createDataFrame([(1,)], "x int")
    bounds = F.array(F.lit(0.1), F.lit(0.5), F.lit(1.0))
    counts = F.array(F.lit(50.0), F.lit(90.0), F.lit(100.0))
    got = df.select(traffic.histogram_quantile(0.95, bounds, counts, F.lit(100.0)).alias("q")).first().q
    assert abs(got - 0.75) < 1e-12
    overflow = F.array(F.lit(50.0), F.lit(60.0), F.lit(70.0))
    got = df.select(traffic.histogram_quantile(0.95, bounds, overflow, F.lit(100.0)).alias("q")).first().q
    assert got == 1.0


def _p95(latencies):
    bounds = traffic.LATENCY_BOUNDS
    n = len(latencies)
    rank = 0.95 * n
    below, lower = 0.0, 0.0
    for b in bounds:
        c = sum(1 for x in latencies if x <= b)
        if c >= rank:
            return lower + (b - lower) * (rank - below) / (c - below)
        below, lower = c, b
    return bounds[-1]


def test_latency_p95_matches_brute_force(spark, tables, duck):
    data = duck.execute("SELECT DISTINCT request_id, time_bucket(INTERVAL 5 MINUTE, ts) AS w, latency_s "
                        "FROM request_log WHERE regexp_full_match(path, '/api/.*') AND latency_s IS NOT NULL").fetchall()
    by_window = {}
    for _, w, lat in data:
        by_window.setdefault(w, []).append(lat)
    expected = rows([(w, len(v), _p95(v)) for w, v in by_window.items()])
    assert spark_rows(jobs.latency_p95(spark, tables)) == expected


def test_dashboard_agrees_with_single_panels(spark, tables):
    dash = jobs.traffic_dashboard(spark, tables)
    per_window = dash.groupBy("window_start").agg(F.sum("requests").alias("n"), F.sum("errors").alias("e"))
    log = traffic.api_requests(spark.read.parquet(f"{tables}/request_log.parquet")).dropDuplicates(["request_id"])
    direct = (log.withColumn("window_start", traffic.window_start(F.col("ts"), 300)).groupBy("window_start")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status").between(500, 599)).alias("e")))
    assert spark_rows(per_window) == spark_rows(direct)


def _audit_model(req, rules, grants):
    """Access decision of one request, written out rule by rule."""
    request_id, user, method, path = req
    path = path.split("?", 1)[0]
    grant = grants.get(user)
    signed_in = grant is not None
    roles, perms = (grant if grant else ([], []))
    deny = 401 if not signed_in else 403
    if path in ("/actuator/health", "/v3/api-docs") or path.startswith(("/v3/api-docs/", "/swagger-ui/")):
        return (request_id, True, None, None)
    if path.startswith("/actuator/"):
        ok = signed_in and "ADMIN" in roles
        return (request_id, ok, None if ok else deny, None)
    for order, r_method, pattern, r_roles, r_perms in rules:
        regex = "^" + "/".join("[^/]+" if seg == "{id}" else re.escape(seg) for seg in pattern.split("/")) + "$"
        if r_method == method and re.match(regex, path):
            ok = signed_in and (not r_roles or any(x in roles for x in r_roles)) and all(p in perms for p in r_perms)
            return (request_id, ok, None if ok else deny, order)
    if path.startswith("/api/"):
        return (request_id, False, deny, None)
    return (request_id, signed_in, None if signed_in else 401, None)


def test_access_audit_matches_model(spark, tables, duck):
    reqs = duck.execute("SELECT DISTINCT request_id, user_name, method, path FROM request_log").fetchall()
    rules = sorted(duck.execute("SELECT rule_order, method, path_pattern, roles, permissions FROM access_rules").fetchall())
    grants = {u: (list(r), list(p)) for u, r, p, e in
              duck.execute("SELECT user_name, roles, permissions, enabled FROM user_grants").fetchall() if e}
    expected = rows([_audit_model(r, rules, grants) for r in reqs])
    assert spark_rows(jobs.access_audit(spark, tables)) == expected


def test_admission_matches_quota_then_rules(spark, tables, duck):
    want = duck.execute("""SELECT request_id, client_id, row_number() OVER (
        PARTITION BY client_id, time_bucket(INTERVAL 1 MINUTE, ts) ORDER BY request_id) > 120
        FROM (SELECT DISTINCT request_id, client_id, ts FROM request_log)""").fetchall()
    verdicts = {r.request_id: r.status for r in jobs.access_audit(spark, tables).collect()}
    expected = [(i, client, 429 if refused else verdicts[i]) for i, client, refused in want]
    assert {status for *_, status in expected} == {None, 401, 403, 429}
    assert spark_rows(jobs.request_admission(spark, tables)) == rows(expected)


# Made-up rules and users: overlapping patterns, a repeated pattern, an {id} in two places, empty segments.
RULES = [(1, "GET", "/api/a/{id}", ["R1"], []), (2, "GET", "/api/a/me", [], ["p1", "p2"]), (3, "GET", "/api/{id}/me", [], []),
         (4, "GET", "/api/{id}/{id}", ["R1", "R2"], ["p1"]), (5, "POST", "/api/a/{id}", [], ["p3"]), (6, "GET", "/api/a/{id}", [], []),
         (7, "GET", "/api/a/{id}/", ["R3"], []), (8, "GET", "/web/{id}", [], ["nobody"]), (9, "PUT", "/api/a", ["R1", "R2", "R2"], [])]
GRANTS = [("u1", ["R1"], ["p1"], True), ("u2", ["R2", "R1"], ["p1", "p2", "p3"], True), ("u3", [], [], True), ("u4", ["R1"], ["p1"], False),
          ("u5", ["ADMIN", "USER"], ["p3"], True), ("u6", ["r1", "USER"], ["p2", "p2"], True)]


def _made_up_log():
    paths = ["/api/a/me", "/api/a/7", "/api/a/", "/api/b/me", "/api/b/{id}", "/api/b/c?x=/api/a", "/api/a/7/", "/api/a/7/8", "/web/1", "/web",
             "/API/a/7", "/actuator/env", "/actuator/health", "/swagger-ui/x", "/v3/api-docs", "/api/a", ""]
    users = [*(g[0] for g in GRANTS), "nobody", None]
    return [(i, user, method, path, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=i)) for i, (user, method, path) in enumerate(
        (u, m, p) for u in users for m in ("GET", "POST", "PUT") for p in paths)]


def _access_tables(spark, folder):
    spark.createDataFrame(RULES, "rule_order int, method string, path_pattern string, roles array<string>, permissions array<string>"
                          ).write.parquet(f"{folder}/access_rules.parquet")
    spark.createDataFrame(GRANTS, "user_name string, roles array<string>, permissions array<string>, enabled boolean"
                          ).write.parquet(f"{folder}/user_grants.parquet")
    log = _made_up_log()
    spark.createDataFrame(log + log[:50], "request_id long, user_name string, method string, path string, ts timestamp_ntz"
                          ).write.parquet(f"{folder}/request_log.parquet")
    return log, {u: (r, p) for u, r, p, enabled in GRANTS if enabled}


def test_overlapping_patterns_and_their_use(spark, scratch):
    log, grants = _access_tables(spark, scratch)
    verdicts = {r[0]: _audit_model(r[:4], RULES, grants) for r in log}
    assert spark_rows(jobs.access_audit(spark, scratch)) == rows(verdicts.values())
    used = {}
    for i, user, _, _, ts in log:
        _, allowed, _, order = verdicts[i]
        if allowed and order is not None:
            count, last = used.get((user, order), (0, ts))
            used[user, order] = (count + 1, max(last, ts))
    held = [(user, order) for user, (roles, perms) in grants.items() for order, _, _, any_role, all_perms in RULES
            if (not any_role or set(any_role) & set(roles)) and set(all_perms) <= set(perms)]
    assert spark_rows(jobs.access_review(spark, scratch)) == rows([(*right, *used.get(right, (0, None))) for right in held])


def test_review_counts_only_held_rights(spark, tables, duck):
    got = jobs.access_review(spark, tables)
    want = duck.execute("""SELECT user_name, rule_order FROM user_grants g, access_rules r WHERE enabled
        AND (len(r.roles) = 0 OR list_has_any(g.roles, r.roles)) AND list_has_all(g.permissions, r.permissions)""").fetchall()
    assert spark_rows(got.select("user_name", "rule_order")) == rows(want)
    allowed = jobs.access_audit(spark, tables).where("allowed and rule_order is not null").count()
    assert got.agg(F.sum("requests")).first()[0] == allowed


def test_switch_to_the_rule_table(spark, scratch):
    log, grants = _access_tables(spark, scratch)
    want = {}
    for i, user, method, path, _ in log:
        _, after, _, order = _audit_model((i, user, method, path), RULES, grants)
        before = after
        if path.split("?")[0].startswith("/api/"):
            roles = grants.get(user, ([],))[0]
            before = "ADMIN" in roles or (method == "GET" and "USER" in roles)
        elif order is not None:
            before = user in grants
        if before != after:
            lost, gained = want.get((user, order), (0, 0))
            want[user, order] = (lost + before, gained + after)
    assert want and spark_rows(jobs.access_rules_switch(spark, scratch)) == rows([(*k, *v) for k, v in want.items()])


def test_bucket_p95_matches_brute_force(spark, tables, duck):
    samples = duck.execute("""SELECT DISTINCT instance, uri, le, ts, value, time_bucket(INTERVAL 5 MINUTE, ts) FROM metric_samples
        WHERE metric = 'http_server_requests_seconds_bucket' ORDER BY ts, value""").fetchall()
    last, counts = {}, {}
    for instance, uri, le, _, value, window in samples:
        old = last.get((instance, uri, le, window))
        rise = 0.0 if old is None else value if value < old else value - old
        counts.setdefault(window, {}).setdefault(le, 0.0)
        counts[window][le] += rise
        last[instance, uri, le, window] = value
    want = []
    for window, held in counts.items():
        if held.get("+Inf", 0) > 0:
            bounds = sorted((float(le), c) for le, c in held.items() if le not in ("+Inf", None))
            rank, lower, below, p95 = 0.95 * held["+Inf"], 0.0, 0.0, bounds[-1][0]
            for bound, c in bounds:
                if c >= rank:
                    p95 = lower + (bound - lower) * (rank - below) / (c - below)
                    break
                lower, below = bound, c
            want.append((window, held["+Inf"], p95))
    assert want and spark_rows(jobs.bucket_latency_p95(spark, tables)) == rows(want)


def test_sliding_increase_counts_each_pair_once_per_range(spark):
    # Made-up counters: resets, gaps longer than a range, samples on and just off range edges, two at one time.
    pick, base, data = random.Random(8), dt.datetime(2026, 3, 1, 0, 57), []
    for series in range(12):
        at, value = pick.uniform(0, 50), 0.0
        for _ in range(60):
            at += pick.choice([10, 10, 10, 9.999999, 10.000001, 0, 45, 130])
            value = 1.0 if pick.random() < 0.1 else value + pick.randrange(5)
            data.append((series, series % 3, base + dt.timedelta(seconds=round(at, 6) if series % 2 else round(at, -1)), value))
    df = spark.createDataFrame(data, "series int, grp int, ts timestamp_ntz, value double")
    got = traffic.sliding_increase(df, ["series"], ["grp"], "ts", "value", F.lit(60)).where("pairs > 0")
    held = {}
    for series, group, ts, value in data:
        held.setdefault((series, group), {})[ts] = max(value, held.get((series, group), {}).get(ts, 0.0))
    want, edge = {}, dt.timedelta(seconds=60)
    for (_, group), samples in held.items():
        times = sorted(samples)
        for early, late in zip(times, times[1:]):
            rise = samples[late] if samples[late] < samples[early] else samples[late] - samples[early]
            at = dt.datetime(2026, 3, 1) + dt.timedelta(seconds=10 * math.ceil((late - dt.datetime(2026, 3, 1)) / dt.timedelta(seconds=10)))
            while at - edge < early:
                total, pairs = want.get((group, at), (0.0, 0))
                want[group, at] = (total + rise, pairs + 1)
                at += dt.timedelta(seconds=10)
    assert len(want) > 300 and spark_rows(got) == rows([(*k, *v) for k, v in want.items()])


def test_paths_and_methods_are_not_shuffled_to_drop_copies(spark, tables):
    plan = jobs.request_admission(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "first(status" in plan or "first(CASE" in plan
    assert "first(path" not in plan and "first(method" not in plan


def test_admission_counts_copies_once_and_keeps_null_clients(spark, scratch):
    # Made-up requests of one minute: each comes twice, some have no client or no user.
    log = [(i, ("u1", None)[i % 5 == 0], "GET", "/api/a/7", (None, "c1")[i % 3 == 0], dt.datetime(2026, 3, 1)) for i in range(200)]
    folder = f"{scratch}/tables"
    _access_tables(spark, f"{scratch}/rules")
    for name in ("access_rules", "user_grants"):
        spark.read.parquet(f"{scratch}/rules/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(log + log, "request_id long, user_name string, method string, path string, client_id string, ts timestamp_ntz"
                          ).write.parquet(f"{folder}/request_log.parquet")
    seen, expected = {}, []
    for i, user, _, _, client, _ in log:
        seen[client] = seen.get(client, 0) + 1
        expected.append((i, client, 429 if seen[client] > 120 else None if user else 401))
    assert {status for *_, status in expected} == {None, 401, 429}
    assert spark_rows(jobs.request_admission(spark, folder)) == rows(expected)
