"""File sinks: ordered CSV export and clustered Parquet layout."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

# CSV options that keep values intact: no trimming, quoting where needed,
# null as an empty field, records spanning lines when quoted.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
}


def csv_sink(df: DataFrame, path: str, columns: Sequence[str], order: Sequence[str]) -> None:
    """Write ``columns`` in that order with a header, records sorted by
    ``order`` across part files (a range shuffle, then one sorted file per
    range, part files named in key order)."""
    out = df.select(*columns).orderBy(*order)
    out.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def export_job(source: DataFrame, processor: Callable[[DataFrame], DataFrame] | None, columns: Sequence[str],
               order: Sequence[str], path: str) -> None:
    """Batch export: apply the caller's step to the rows (any DataFrame
    transformation, which may use pandas UDFs or ``mapInPandas``), then write
    ``columns`` as ordered CSV with :func:`csv_sink`."""
    rows = source.transform(processor) if processor else source
    csv_sink(rows, path, columns, order)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read back a written CSV with every column as text; empty fields are null."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])


def clustered_sink(df: DataFrame, path: str, columns: Sequence[str], partitions: int | None = None) -> None:
    """Write Parquet files that each hold a contiguous range of ``columns``,
    sorted within the file (nulls together), so that row-group statistics
    let filters on those columns skip most of the data."""
    ranged = df.repartitionByRange(partitions, *columns) if partitions else df.repartitionByRange(*columns)
    ranged.sortWithinPartitions(*columns).write.mode("errorifexists").parquet(path)
