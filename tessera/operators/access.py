"""Access rules applied to a request log, and the rights that users hold under them.

Each request is decided by the first match of: open paths, the management
prefix (role ADMIN), the ordered rules (method and path pattern, ``{id}``
standing for one segment), the API prefix (denied), anything else (sign-in
needed).

Patterns are found by equality. Rules are sorted into kinds by where their
``{id}`` segments stand; a request's path with ``{id}`` put in the same places
equals every pattern of that kind that it matches. So each kind takes one join
on method and pattern, whatever the number of rules, and requests are neither
copied nor compared with rules that cannot match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# Paths open to everyone: exact paths and prefixes.
OPEN_PATHS = ("/actuator/health", "/v3/api-docs")
OPEN_PREFIXES = ("/v3/api-docs/", "/swagger-ui/")
# Management paths need this role.
ADMIN_PREFIX = "/actuator/"
ADMIN_ROLE = "ADMIN"
# Unmatched paths under this prefix are denied to all.
API_PREFIX = "/api/"
# Placeholder of one path segment in a rule's pattern.
ID_SEGMENT = "{id}"
# Roles that the default rules ask for under the API prefix: one of these to read, ADMIN for all else.
READER_ROLES = ("USER", ADMIN_ROLE)


def path_only(path: Column) -> Column:
    """The path up to any '?'."""
    return F.substring_index(path, "?", 1)


def _id_places(segments: Column) -> Column:
    """Where ``{id}`` stands in a pattern, as an array of places from 0."""
    return F.filter(F.transform(segments, lambda s, i: F.when(s == ID_SEGMENT, i)), lambda i: i.isNotNull())


def _with_ids(path: Column, places: list[int]) -> Column:
    """The path with ``{id}`` at ``places``, where a segment stands there."""
    if not places:
        return path
    return F.array_join(F.transform(F.split(path, "/", -1), lambda segment, i: F.when(
        i.isin(places) & (segment != ""), F.lit(ID_SEGMENT)).otherwise(segment)), "/")


def first_rules(requests: DataFrame, rules: DataFrame, method: str, path: str, alias: str) -> DataFrame:
    """Add ``alias``: rule_order, roles and permissions of the first rule that matches
    the whole of ``path``, or null."""
    segments = F.split("path_pattern", "/", -1)
    rules = rules.select("method", "path_pattern", _id_places(segments).alias("places"),
                         F.struct("rule_order", "roles", "permissions").alias("rule"))
    rules = rules.groupBy("method", "path_pattern", "places").agg(F.min("rule").alias("rule"))
    kinds = [row.places for row in rules.select("places").distinct().orderBy("places").collect()]
    d = requests
    for at, places in enumerate(kinds):
        wanted = F.array(*[F.lit(p) for p in places]).cast("array<int>")
        kind = rules.where(F.col("places") == wanted).select(
            F.col("method").alias("__method"), F.col("path_pattern").alias("__pattern"), F.col("rule").alias(f"__rule_{at}"))
        d = d.join(kind, (F.col(method) == F.col("__method")) & (_with_ids(F.col(path), places) == F.col("__pattern")), "left").drop("__method", "__pattern")
    found = [F.col(f"__rule_{at}") for at in range(len(kinds))]
    nothing = F.lit(None).cast("struct<rule_order:int,roles:array<string>,permissions:array<string>>")
    return d.select(*requests.columns, (F.least(*found) if len(found) > 1 else found[0] if found else nothing).alias(alias))


def _with_grants(requests: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """Add ``__user``, null unless signed in as an enabled user, ``__roles`` and ``__perms``."""
    held = grants.where("enabled").select(F.col("user_name").alias("__user"), F.col("roles").alias("__roles"),
                                          F.col("permissions").alias("__perms"))
    return requests.join(held, F.col(user) == F.col("__user"), "left")


def _any_of(wanted: Column, held: Column) -> Column:
    return F.coalesce(F.arrays_overlap(wanted, held), F.lit(False))


def _fulfils(rule_roles: Column, rule_permissions: Column, roles: Column, permissions: Column) -> Column:
    """One of the rule's roles, if it names any, and all of its permissions."""
    return ((F.size(rule_roles) == 0) | _any_of(rule_roles, roles)) & (F.size(F.array_except(rule_permissions, permissions)) == 0)


def _allowed(path: Column, api: Column) -> Column:
    """The verdict on a request whose path decides it, or else by ``api``, which is null where no API rule applies."""
    signed_in = F.col("__user").isNotNull()
    return (F.when(_is_open(path), F.lit(True))
            .when(F.startswith(path, F.lit(ADMIN_PREFIX)), signed_in & _any_of(F.array(F.lit(ADMIN_ROLE)), F.col("__roles")))
            .when(api.isNotNull(), signed_in & api)
            .when(F.startswith(path, F.lit(API_PREFIX)), F.lit(False))
            .otherwise(signed_in))


def _is_open(path: Column) -> Column:
    return reduce(Column.__or__, [F.startswith(path, F.lit(prefix)) for prefix in OPEN_PREFIXES], path.isin(list(OPEN_PATHS)))


def audit_access(requests: DataFrame, rules: DataFrame, grants: DataFrame,
                 path: str = "path", method: str = "method", user: str = "user_name") -> DataFrame:
    """Add ``allowed``, ``status`` (null, 401 not signed in, 403 otherwise)
    and ``rule_order`` (of the deciding rule) to each request."""
    d = first_rules(requests.withColumn("__path", path_only(F.col(path))), rules, method, "__path", "__rule")
    d = _with_grants(d, grants, user)
    rule, p = F.col("__rule"), F.col("__path")
    by_rule = F.when(rule.isNotNull(), F.coalesce(
        _fulfils(rule["roles"], rule["permissions"], F.col("__roles"), F.col("__perms")), F.lit(False)))
    by_path = _is_open(p) | F.startswith(p, F.lit(ADMIN_PREFIX))
    return d.withColumn("allowed", _allowed(p, by_rule)).select(
        *requests.columns, "allowed",
        F.when(F.col("allowed"), F.lit(None)).when(F.col("__user").isNull(), 401).otherwise(403).cast("int").alias("status"),
        F.when(~by_path, rule["rule_order"]).cast("int").alias("rule_order"))


def default_access(requests: DataFrame, grants: DataFrame, path: str = "path", method: str = "method",
                   user: str = "user_name") -> DataFrame:
    """Add ``allowed`` under the default rules, which hold without a rule table: under the
    API prefix, GET needs role USER or ADMIN and any other method ADMIN."""
    p = path_only(F.col(path))
    wanted = F.when(F.col(method) == "GET", F.array(*map(F.lit, READER_ROLES))).otherwise(F.array(F.lit(ADMIN_ROLE)))
    api = F.when(F.startswith(p, F.lit(API_PREFIX)), _any_of(wanted, F.col("__roles")))
    return _with_grants(requests, grants, user).withColumn("allowed", _allowed(p, api)).select(*requests.columns, "allowed")


def held_rights(rules: DataFrame, grants: DataFrame) -> DataFrame:
    """(user_name, rule_order) for every rule that an enabled user fulfils.

    Users and rules meet on one right only: the rule's rarest permission, or else its
    roles, or else nothing at all, which everyone holds. The rest is checked on the
    pairs that met. A user who holds several of the roles meets the rule on the first."""
    users = grants.where("enabled").select("user_name", "roles", "permissions")
    prefixed = lambda kind, names: F.transform(F.array_distinct(names), lambda name: F.concat(F.lit(kind), name))
    rights = users.select("*", F.explode(F.concat(
        prefixed("permission ", "permissions"), prefixed("role ", "roles"), F.array(F.lit("everyone")))).alias("right"))
    holders = rights.where(F.startswith("right", F.lit("permission "))).groupBy("right").agg(F.count("*").alias("holders"))

    wanted = rules.select("rule_order", F.col("roles").alias("any_role"), F.col("permissions").alias("all_permissions"))
    rarest = wanted.select("rule_order", F.explode(prefixed("permission ", "all_permissions")).alias("right")).join(
        holders, "right", "left").groupBy("rule_order").agg(
        F.min(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "right"))["right"].alias("rarest"))
    wanted = wanted.join(rarest, "rule_order", "left")
    meeting = (F.when(F.col("rarest").isNotNull(), F.array("rarest"))
               .when(F.size("any_role") > 0, prefixed("role ", "any_role")).otherwise(F.array(F.lit("everyone"))))
    wanted = wanted.withColumn("right", F.explode(meeting))
    first = F.concat(F.lit("role "), F.try_element_at(F.array_intersect("any_role", "roles"), F.lit(1)))
    met_first = ~F.startswith("right", F.lit("role ")) | (F.col("right") == first)
    return rights.join(wanted, "right").where(
        met_first & _fulfils(F.col("any_role"), F.col("all_permissions"), F.col("roles"), F.col("permissions"))).select(
        "user_name", F.col("rule_order").cast("int").alias("rule_order"))
