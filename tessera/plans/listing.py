"""Listing jobs over stored purchase orders: filters, sorting, pages, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.ordered import global_positions
from tessera.operators import query, relations
from tessera.plans.specs import PURCHASE_ORDERS
from tessera.tables import read_table

# The listing request: equality filters, sort, page and size.
LIST_FILTERS = {"accountId": "1", "status": "PAGADO"}
LIST_SORT = [("total", "desc")]
LIST_PAGE = 1
LIST_SIZE = 5

# A filter map with a blank value, an unknown key and an empty value.
EQUALS_FILTERS = {"status": "ENVIADO", "total": " ", "colour": "red", "account_id": ""}

# Sort keys of the full ordering.
ORDER_SORT = [("status", "asc"), ("total", "desc"), ("order_id", "asc")]


def list_orders_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 1 (zero-based) of 5 purchase orders of account 1 with status
    PAGADO, by total descending then id, under API names."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    page = query.list_page(orders, PURCHASE_ORDERS, LIST_FILTERS, LIST_PAGE, LIST_SIZE, LIST_SORT)
    return page.select("position", *[F.col(c).alias(query.output_name(PURCHASE_ORDERS, c))
                                     for c in PURCHASE_ORDERS.all_columns])


ORDERS_PAGE_SQL = """
SELECT CAST(rn - 5 AS INTEGER) AS position, id, accountId, status, total, version, createdAt, updatedAt
FROM (SELECT row_number() OVER (ORDER BY total DESC NULLS FIRST, order_id) AS rn,
        order_id AS id, account_id AS accountId, status, total, version, created_at AS createdAt,
        updated_at AS updatedAt
      FROM purchase_orders WHERE account_id = 1 AND status = 'PAGADO')
WHERE rn BETWEEN 6 AND 10
"""


def order_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching purchase orders and pages of 5 for the listing filters."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    return query.page_totals(orders, PURCHASE_ORDERS, LIST_FILTERS, LIST_SIZE)


ORDER_PAGE_TOTALS_SQL = """
SELECT count(*) AS total_elements, CAST(ceil(count(*) / 5) AS BIGINT) AS total_pages
FROM purchase_orders WHERE account_id = 1 AND status = 'PAGADO'
"""


def filter_orders_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase orders selected by a text filter map; blank values and unknown keys skipped."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    return query.filter_equals(orders, PURCHASE_ORDERS, EQUALS_FILTERS).select("order_id")


ORDERS_EQUALS_SQL = "SELECT order_id FROM purchase_orders WHERE status = 'ENVIADO'"


def orders_of_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase orders of account 1, by foreign key."""
    orders = read_table(spark, tables_dir, "purchase_orders")
    return query.filter_by_parent(orders, "account_id", 1).select("order_id", "status", "total")


ORDERS_OF_ACCOUNT_SQL = "SELECT order_id, status, total FROM purchase_orders WHERE account_id = 1"


def sort_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase order's position by status, total descending and id."""
    orders = read_table(spark, tables_dir, "purchase_orders").select("order_id", "status", "total")
    order = query.sort_columns(orders, PURCHASE_ORDERS, ORDER_SORT)
    return global_positions(orders, order, "position").select("order_id", "position")


SORTED_ORDERS_SQL = """
SELECT order_id, row_number() OVER (ORDER BY status ASC NULLS LAST, total DESC NULLS FIRST, order_id)
  AS position FROM purchase_orders
"""


def lookup_orders_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders targeted by replace requests, 404 for unknown ids."""
    requests = read_table(spark, tables_dir, "change_requests")
    ids = (requests.where((F.col("resource_type") == "purchase_order") & (F.col("op") == "replace")
                          & F.col("target_id").isNotNull())
           .select("target_id").distinct())
    orders = read_table(spark, tables_dir, "purchase_orders")
    out = relations.lookup_by_id(orders, ids, "order_id", "target_id", ["account_id", "status", "total"])
    return out.select("target_id", "outcome", "account_id", "status", "total")


ORDER_LOOKUP_SQL = """
SELECT t.target_id, CASE WHEN o.order_id IS NULL THEN 404 ELSE 200 END AS outcome,
  o.account_id, o.status, o.total
FROM (SELECT DISTINCT target_id FROM change_requests WHERE resource_type = 'purchase_order'
      AND op = 'replace' AND target_id IS NOT NULL) t
LEFT JOIN purchase_orders o ON o.order_id = t.target_id
"""


def project_order_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored purchase orders under the API's camelCase names."""
    return query.project_output(read_table(spark, tables_dir, "purchase_orders"), PURCHASE_ORDERS)


ORDER_OUTPUT_SQL = """
SELECT order_id AS id, account_id AS accountId, status, total, version, created_at AS createdAt,
  updated_at AS updatedAt FROM purchase_orders
"""
