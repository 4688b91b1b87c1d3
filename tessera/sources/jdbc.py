"""Relational database tables through Spark's JDBC source and sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.spec import Spec


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str], partition_column: str,
              lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Chosen columns of a table, read in ``partitions`` parallel ranges of
    ``partition_column``. The bounds only set the range width: the first and
    last ranges are open, so rows outside them are read too, each once."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return df.select(*columns)


def column_types(spec: Spec, lengths: dict[str, int] | None = None) -> str:
    """``createTableColumnTypes`` text declaring text columns with their lengths."""
    lengths = lengths or {}
    parts = []
    for f in spec.fields:
        if f.is_text and (f.max_length or lengths.get(f.name)):
            parts.append(f"{f.name} VARCHAR({lengths.get(f.name, f.max_length)})")
    return ", ".join(parts)


def split_fitting(df: DataFrame, lengths: dict[str, int], key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose text fits every declared length, (key, field) of the rest):
    a database would reject or truncate them, so they are set aside."""
    too_long = [F.when(F.char_length(F.col(c)) > n, F.lit(c)) for c, n in lengths.items()]
    flagged = df.withColumn("__too_long", F.array_compact(F.array(*too_long)))
    fits = flagged.where(F.size("__too_long") == 0).drop("__too_long")
    rejected = flagged.where(F.size("__too_long") > 0).select(key, F.col("__too_long").alias("fields"))
    return fits, rejected


def jdbc_sink(df: DataFrame, spec: Spec, url: str, table: str, properties: dict | None = None,
              lengths: dict[str, int] | None = None, mode: str = "append") -> DataFrame:
    """Store rows with the declared column types; rows too long for a column
    are returned instead of being truncated."""
    limits = {f.name: f.max_length for f in spec.fields if f.is_text and f.max_length}
    limits.update(lengths or {})
    fits, rejected = split_fitting(df, limits, spec.key)
    writer = fits.write.option("createTableColumnTypes", column_types(spec, limits))
    writer.jdbc(url, table, mode=mode, properties=properties or {})
    return rejected
