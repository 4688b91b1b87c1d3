"""Catalogue jobs over the category tree: joint loading and the tree report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import trees
from tessera.operators.loading import load_related
from tessera.plans.specs import CATEGORIES, PRODUCTS
from tessera.session import run_dir
from tessera.tables import read_table


def load_product_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load categories and products together into an empty catalogue.

    Both new tables, under new ids, and the refused rows are written below ``out_dir``."""
    loaded = load_related([(PRODUCTS, read_table(spark, tables_dir, "products")),
                           (CATEGORIES, read_table(spark, tables_dir, "categories"))],
                          out_dir or run_dir(spark, "load-catalogue"))
    shown = [loaded[name].outcomes.select(
        F.lit(kind).alias("kind"), F.col(key).alias("batch_key"), "outcome", "new_id", F.col(parent).alias("new_parent_id"))
        for name, kind, key, parent in (("categories", "category", "category_id", "new_parent_id"),
                                        ("products", "product", "product_id", "new_category_id"))]
    return shown[0].unionByName(shown[1])


LOADED_CATALOGUE_SQL = r"""
WITH RECURSIVE good AS (
  SELECT category_id, parent_id FROM categories WHERE regexp_matches(name, '[^\x00-\x20]') AND length(name) <= 100),
taken AS (
  SELECT category_id, parent_id FROM good WHERE parent_id IS NULL
  UNION SELECT g.category_id, g.parent_id FROM good g JOIN taken t ON g.parent_id = t.category_id),
category_ids AS (SELECT category_id, row_number() OVER (ORDER BY category_id) AS new_id FROM taken),
checked AS (
  SELECT product_id, sku, warehouse, category_id, CASE
    WHEN NOT coalesce(regexp_matches(sku, '[^\x00-\x20]') AND length(sku) <= 40
      AND regexp_matches(warehouse, '[^\x00-\x20]') AND length(warehouse) <= 20
      AND regexp_matches(name, '[^\x00-\x20]') AND length(name) <= 150
      AND price > 0 AND active IS NOT NULL AND listed_on IS NOT NULL, false)
      OR cost < 0 OR stock < 0 OR weight_kg <= 0 OR isnan(weight_kg) OR volume_m3 < 0 OR isnan(volume_m3) THEN 400
    WHEN category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM taken) THEN 404 ELSE 201 END AS state
  FROM products),
judged AS (
  SELECT *, CASE WHEN state = 201 AND row_number() OVER (PARTITION BY state, sku, warehouse ORDER BY product_id) > 1
    THEN 409 ELSE state END AS outcome FROM checked),
product_ids AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS new_id FROM judged WHERE outcome = 201)
SELECT 'category' AS kind, c.category_id AS batch_key,
  CASE WHEN i.new_id IS NOT NULL THEN 201 WHEN g.category_id IS NULL THEN 400 ELSE 404 END AS outcome,
  i.new_id, CASE WHEN i.new_id IS NOT NULL THEN p.new_id END AS new_parent_id
FROM categories c LEFT JOIN good g USING (category_id) LEFT JOIN category_ids i USING (category_id)
  LEFT JOIN category_ids p ON p.category_id = c.parent_id
UNION ALL
SELECT 'product', j.product_id, j.outcome, i.new_id, CASE WHEN i.new_id IS NOT NULL THEN p.new_id END
FROM judged j LEFT JOIN product_ids i USING (product_id) LEFT JOIN category_ids p ON p.category_id = j.category_id
"""


def category_tree_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: its root and depth, and the categories, products and stock value of its whole subtree."""
    categories = read_table(spark, tables_dir, "categories").select("category_id", "parent_id")
    # Products are summed per category first, so the rounds over the tree see one row per category.
    value = (F.col("price") * F.col("stock")).cast("decimal(38,2)")
    own = read_table(spark, tables_dir, "products").where("category_id is not null").groupBy("category_id").agg(
        F.count("*").alias("products"), F.sum(value).alias("stock_value"))
    rows = categories.join(own, "category_id", "left").select(
        "category_id", "parent_id", F.lit(1).cast("long").alias("subtree_categories"), "products", "stock_value")
    totals = trees.subtree_totals(rows, "category_id", "parent_id", ["subtree_categories", "products", "stock_value"])
    places = trees.roots_and_depths(categories, "category_id", "parent_id")
    return places.withColumnRenamed("root", "root_id").join(totals, "category_id")


CATEGORY_TREE_SQL = """
WITH RECURSIVE links AS (
  SELECT c.category_id AS node, p.category_id AS up FROM categories c LEFT JOIN categories p ON p.category_id = c.parent_id),
reached AS (
  SELECT node, node AS top FROM links
  UNION SELECT r.node, l.up FROM reached r JOIN links l ON l.node = r.top WHERE l.up IS NOT NULL),
place AS (
  SELECT r.node, max(CASE WHEN l.up IS NULL THEN r.top END) AS root, count(*) - 1 AS steps
  FROM reached r JOIN links l ON l.node = r.top GROUP BY r.node),
own AS (SELECT category_id, count(*) AS products, coalesce(sum(price * stock), 0) AS worth FROM products GROUP BY 1)
SELECT p.node AS category_id, p.root AS root_id, CASE WHEN p.root IS NOT NULL THEN p.steps END AS depth,
  count(*) AS subtree_categories, coalesce(sum(o.products), 0) AS products, coalesce(sum(o.worth), 0) AS stock_value
FROM place p JOIN reached r ON r.top = p.node LEFT JOIN own o ON o.category_id = r.node
GROUP BY 1, 2, 3
"""
