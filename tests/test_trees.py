"""Trees and joint loading against walks along single links."""

from __future__ import annotations

import random

import pytest

from tessera.operators import trees
from tessera.operators.loading import load_related, parents_first
from tessera.plans import catalogue
from tessera.spec import Field, Spec
from tests.helpers import rows, spark_rows


def _walk(parents, node):
    """The nodes met from ``node`` upward, each once, and whether the last one is a root."""
    met = []
    while node is not None and node not in met:
        met.append(node)
        up = parents[node]
        node = up if up in parents else None
    return met, node is None


def _made_up_tree():
    pick = random.Random(11)
    parents = {i: i - 1 if i else None for i in range(70)}  # a chain of 70
    parents |= {i: pick.choice([None, *range(100, i)]) for i in range(100, 220)}
    parents |= {300: 300, 301: 300, 302: 301}  # its own parent, with rows below
    parents |= {400: 404, 404: 402, 402: 400, 403: 402, 405: 403, 406: 400}  # a cycle of three
    parents |= {500: 501, 501: 500, 600: 9999, 601: 600, 602: 601}  # a cycle of two, and a parent that does not exist
    items = list(parents.items())
    pick.shuffle(items)
    return items


def test_roots_depths_and_cycles(spark):
    links = _made_up_tree()
    parents = dict(links)
    df = spark.createDataFrame(links, "id long, parent long")
    want = []
    for node in parents:
        met, rooted = _walk(parents, node)
        want.append((node, met[-1] if rooted else None, len(met) - 1 if rooted else None))
    assert spark_rows(trees.roots_and_depths(df, "id", "parent")) == rows(want)
    strict = [(n, r, d) if r != 600 else (n, None, None) for n, r, d in want]
    assert spark_rows(trees.roots_and_depths(df, "id", "parent", dangling_is_root=False)) == rows(strict)
    assert spark_rows(trees.cycle_members(df, "id", "parent")) == rows(
        [(300, 300), (400, 400), (402, 400), (404, 400), (500, 500), (501, 500)])
    assert trees.roots_and_depths(df.limit(0), "id", "parent").count() == 0


def test_subtree_totals_count_every_row_once(spark):
    links = _made_up_tree()
    parents = dict(links)
    weight = {node: None if node % 7 == 0 else node % 13 - 4 for node in parents}
    df = spark.createDataFrame([(n, p, 1, weight[n]) for n, p in links], "id long, parent long, size long, worth long")
    below = {node: [other for other in parents if node in _walk(parents, other)[0]] for node in parents}
    want = [(node, len(found), sum(weight[o] or 0 for o in found)) for node, found in below.items()]
    assert spark_rows(trees.subtree_totals(df, "id", "parent", ["size", "worth"])) == rows(want)
    assert trees.subtree_totals(df.limit(0), "id", "parent", ["size"]).count() == 0


def test_catalogue_jobs_equal_reference_sql(spark, tables, duck):
    got = catalogue.category_tree_rollup(spark, tables)
    assert got.columns == ["category_id", "root_id", "depth", "subtree_categories", "products", "stock_value"]
    assert dict(got.dtypes)["stock_value"] == "decimal(38,2)"
    assert spark_rows(got) == rows(duck.execute(catalogue.CATEGORY_TREE_SQL).fetchall())


def test_loaded_catalogue_links_new_ids(spark, tables, duck, scratch):
    got = catalogue.load_product_catalogue(spark, tables, out_dir=scratch)
    assert spark_rows(got) == rows(duck.execute(catalogue.LOADED_CATALOGUE_SQL).fetchall())
    products, categories = (spark.read.parquet(f"{scratch}/{name}/table") for name in ("products", "categories"))
    assert products.where("version <> 0 or cost is null or stock is null or last_update is null").count() == 0
    assert products.where("category_id is not null").join(categories, "category_id", "left_anti").count() == 0
    assert products.columns == spark.read.parquet(f"{tables}/products.parquet").columns
    taken = got.where("outcome = 201").groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in taken} == {"product": products.count(), "category": categories.count()}
    refused = spark.read.parquet(f"{scratch}/products/refused")
    assert refused.count() + products.count() == spark.read.parquet(f"{tables}/products.parquet").count()


REGION = Spec("regions", "region_id", (Field("name", not_blank=True), Field("inside", "reference", references="regions")),
              created=None, updated=None)
SHOP = Spec("shops", "shop_id", (Field("code", unique=True), Field("region_id", "reference", required=True, references="regions")),
            created=None, updated=None)
TILL = Spec("tills", "till_id", (Field("shop_id", "reference", references="shops"), Field("floor", "int", default=1)),
            created=None, updated=None)


def test_any_specs_load_in_the_order_of_their_references(spark, scratch):
    # Made-up shops: region 4 has no name, so all below it is refused; shop 12 repeats the code of shop 11.
    regions = spark.createDataFrame([(7, "b", 5, 3), (5, "a", None, 1), (4, " ", None, 1), (3, "c", 4, 1), (2, "d", 3, 1)],
                                    "region_id long, name string, inside long, version long")
    shops = spark.createDataFrame([(12, "x", 5, 0), (11, "x", 7, 0), (10, "x", 2, 0), (13, None, 7, 0), (14, None, 7, 0), (15, "y", None, 0)],
                                  "shop_id long, code string, region_id long, version long")
    tills = spark.createDataFrame([(1, 11, None, 4), (2, 12, 2, 4), (3, None, 3, 4)], "till_id long, shop_id long, floor int, version long")
    loaded = load_related([(TILL, tills), (SHOP, shops), (REGION, regions)], scratch)
    assert spark_rows(loaded["regions"].outcomes) == rows(
        [(2, 404, None, None), (3, 404, None, None), (4, 400, None, None), (5, 201, 1, None), (7, 201, 2, 1)])
    assert spark_rows(loaded["shops"].outcomes) == rows(
        [(10, 404, None, None), (11, 201, 1, 2), (12, 409, None, None), (13, 201, 2, 2), (14, 201, 3, 2), (15, 400, None, None)])
    assert spark_rows(loaded["tills"].table) == rows([(1, 1, 1, 0), (2, None, 3, 0)])
    assert spark_rows(loaded["tills"].refused.select("till_id", "outcome")) == rows([(2, 404)])


def test_tables_that_refer_to_each_other_in_a_circle_are_refused():
    one = Spec("one", "id", (Field("other", "reference", references="two"),))
    two = Spec("two", "id", (Field("other", "reference", references="one"),))
    assert [spec.name for spec in parents_first([TILL, SHOP, REGION])] == ["regions", "shops", "tills"]
    with pytest.raises(ValueError):
        parents_first([one, two])
