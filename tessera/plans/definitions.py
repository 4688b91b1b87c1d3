"""Drafting entity definitions for a database that already holds rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.profiling import draft_definitions
from tessera.tables import read_table

SALES_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region")


def draft_entity_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field rules and likely references of every column of the sales database."""
    return draft_definitions({name: read_table(spark, tables_dir, name) for name in SALES_TABLES})
