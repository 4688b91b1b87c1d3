"""Relation jobs: parents, orphans, child lists, self references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import relations
from tessera.tables import read_table

# Children listed per account.
ORDER_LIST_CAP = 50


def resolve_order_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase order with its account's name and email, null when unresolved."""
    orders = read_table(spark, tables_dir, "purchase_orders").select("order_id", "account_id")
    accounts = read_table(spark, tables_dir, "accounts")
    return relations.resolve_reference(orders, accounts, "account_id", "account_id",
                                       {"name": "account_name", "email": "account_email"})


ORDER_ACCOUNTS_SQL = """
SELECT o.order_id, o.account_id, a.name AS account_name, a.email AS account_email
FROM purchase_orders o LEFT JOIN accounts a ON a.account_id = o.account_id
"""


def find_order_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase orders whose account reference dangles."""
    orders = read_table(spark, tables_dir, "purchase_orders").select("order_id", "account_id")
    accounts = read_table(spark, tables_dir, "accounts")
    return relations.find_orphans(orders, accounts, "account_id", "account_id")


ORDER_ORPHANS_SQL = """
SELECT order_id, account_id FROM purchase_orders o WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = o.account_id)
"""


def account_order_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account with its order count and its first 50 orders by id."""
    accounts = read_table(spark, tables_dir, "accounts")
    orders = read_table(spark, tables_dir, "purchase_orders")
    return relations.collect_children(accounts, "account_id", orders, "account_id", "order_id",
                                      ["status", "total"], ORDER_LIST_CAP,
                                      list_alias="orders", count_alias="order_count")


ACCOUNT_ORDER_LISTS_SQL = """
SELECT a.account_id, coalesce(c.n, 0) AS order_count,
  coalesce(c.items, []) AS orders
FROM accounts a LEFT JOIN (
  SELECT account_id, count(*) AS n,
    list(struct_pack(order_id := order_id, status := status, total := total) ORDER BY order_id)[1:50] AS items
  FROM purchase_orders WHERE account_id IS NOT NULL GROUP BY account_id) c USING (account_id)
"""


def category_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category with its parent's name, one hop."""
    categories = read_table(spark, tables_dir, "categories")
    return relations.resolve_self_reference(categories, "category_id", "parent_id",
                                            {"name": "parent_name"}).select(
        "category_id", "name", "parent_id", "parent_name")


CATEGORY_PARENTS_SQL = """
SELECT c.category_id, c.name, c.parent_id, p.name AS parent_name
FROM categories c LEFT JOIN categories p ON p.category_id = c.parent_id
"""


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product with its category's name."""
    products = read_table(spark, tables_dir, "products").select("product_id", "category_id")
    categories = read_table(spark, tables_dir, "categories")
    return relations.resolve_reference(products, categories, "category_id", "category_id",
                                       {"name": "category_name"})


PRODUCT_CATEGORIES_SQL = """
SELECT p.product_id, p.category_id, c.name AS category_name
FROM products p LEFT JOIN categories c ON c.category_id = p.category_id
"""


def referenced_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that still have purchase orders, with how many."""
    accounts = read_table(spark, tables_dir, "accounts")
    orders = read_table(spark, tables_dir, "purchase_orders")
    out = relations.find_referenced(accounts, "account_id", [(orders, "account_id")])
    return out.withColumnRenamed("references", "orders")


REFERENCED_ACCOUNTS_SQL = """
SELECT a.account_id, count(*) AS orders FROM accounts a JOIN purchase_orders o USING (account_id)
GROUP BY a.account_id
"""
